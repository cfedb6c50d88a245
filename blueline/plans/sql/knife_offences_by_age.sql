-- Knife offenders per year and quarter, minors and adults.
SELECT TRY_CAST(regexp_extract(right(trim(f1), 4), '^([0-9]{4})$', 1) AS INTEGER) AS year,
       CASE WHEN starts_with(trim(f1), 'Q1') THEN 1 WHEN starts_with(trim(f1), 'Q2') THEN 2
            WHEN starts_with(trim(f1), 'Q3') THEN 3 ELSE 4 END AS quarter,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f2), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f2) AS DOUBLE) END) AS INTEGER) AS minors,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f3), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f3) AS DOUBLE) END) AS INTEGER) AS adults
FROM sheet_grid
WHERE sheet_id = 'knife_quarters' AND row_no >= 2 AND f1 IS NOT NULL
