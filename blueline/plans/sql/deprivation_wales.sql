-- Welsh deprivation ranks per LSOA, the code cut from the label column.
SELECT left(trim(f1), 9) AS lsoa_code,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f2), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f2) AS DOUBLE) END) AS INTEGER) AS wimd_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f3), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f3) AS DOUBLE) END) AS INTEGER) AS income_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS employment_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS health_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS education_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS access_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS crime_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f9), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f9) AS DOUBLE) END) AS INTEGER) AS physical_environment_rank,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f10), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f10) AS DOUBLE) END) AS INTEGER) AS housing_rank
FROM sheet_grid
WHERE sheet_id = 'deprivation_wales' AND row_no >= 2 AND f1 IS NOT NULL
  AND starts_with(left(trim(f1), 9), 'W01')
