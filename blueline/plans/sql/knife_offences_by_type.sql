-- Knife offences per fiscal year by offence type; the label row is deleted.
SELECT TRY_CAST(regexp_extract(f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f2), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f2) AS DOUBLE) END) AS INTEGER) AS murder,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f3), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f3) AS DOUBLE) END) AS INTEGER) AS attempted_murder,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS threats_to_kill,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS assault_with_injury,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS robbery,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS rape,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS sexual_assault
FROM sheet_grid
WHERE sheet_id = 'knife_offence_types' AND row_no >= 2
  AND NOT coalesce(starts_with(trim(f1), 'Year ending'), false)
