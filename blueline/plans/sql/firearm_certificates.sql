-- Firearm certificate figures per year and force, totals dropped.
SELECT TRY_CAST(regexp_extract(f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, trim(f2) AS region, trim(f3) AS force_area,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS new_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS new_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS renewal_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS renewal_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS variation_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f9), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f9) AS DOUBLE) END) AS INTEGER) AS variation_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f10), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f10) AS DOUBLE) END) AS INTEGER) AS revocations,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f11), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f11) AS DOUBLE) END) AS INTEGER) AS certificates,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f12), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f12) AS DOUBLE) END) AS INTEGER) AS firearms,
       CASE WHEN regexp_full_match(trim(f13), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f13) AS DOUBLE) END AS firearms_per_100k
FROM sheet_grid
WHERE sheet_id = 'firearm_certificates' AND row_no >= 2 AND trim(f3) IS NOT NULL AND NOT starts_with(trim(f3), '*')
