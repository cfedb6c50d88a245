-- Drug deaths per area and year after 1999, the sparse year filled down first.
WITH r AS (
    SELECT *, CASE WHEN f1 IS NOT NULL THEN coalesce(CAST(CAST(trunc(CASE WHEN regexp_full_match(trim(f1), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f1) AS DOUBLE) END) AS INTEGER) AS VARCHAR), '') END AS y_marker
    FROM sheet_grid WHERE sheet_id = 'drug_deaths' AND row_no >= 2
), f AS (
    SELECT *, last_value(y_marker IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ym
    FROM r
)
SELECT TRY_CAST(ym AS INTEGER) AS year, trim(f2) AS area_code, trim(f3) AS area_name,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) - CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS poison_deaths, CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS misuse_deaths
FROM f
WHERE trim(f3) IS NOT NULL AND NOT coalesce(trim(f2) = 'E92000001', false)
  AND TRY_CAST(ym AS INTEGER) > 1999
