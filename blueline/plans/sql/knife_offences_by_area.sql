-- Knife offences per area and year, each value its area-year minimum.
WITH rows AS (
    SELECT trim(f1) AS area, * FROM sheet_grid
    WHERE sheet_id = 'knife_offences_by_area' AND row_no >= 3 AND trim(f1) IS NOT NULL
      AND lower(trim(f1)) NOT IN ('region', 'wales', 'england')
), long AS (
    SELECT area, 2009 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f2), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f2) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2010 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f3), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f3) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2011 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2012 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2013 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2014 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2015 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2016 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f9), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f9) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
    UNION ALL SELECT area, 2017 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f10), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f10) AS DOUBLE) END) AS INTEGER) AS offences FROM rows
)
SELECT year, area, CAST(min(offences) OVER (PARTITION BY year, area) AS INTEGER) AS offences
FROM long WHERE offences IS NOT NULL
