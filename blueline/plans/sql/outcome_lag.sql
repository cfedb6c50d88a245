-- Crimes, crimes reaching a positive outcome and mean months to the first one.
WITH street AS (
WITH r AS (
    SELECT *, coalesce(ends_with(trim(lsoa_code), '"'), false) AS shifted,
           TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(latitude AS DOUBLE) AS lat
    FROM street_records
), c AS (
    SELECT crime_id,
           TRY_CAST(regexp_extract(month, '^\s*([0-9]{4})-', 1) AS INTEGER) AS year,
           TRY_CAST(regexp_extract(month, '^\s*[0-9]{4}-([0-9]{1,2})', 1) AS INTEGER) AS month,
           falls_within AS force_label, lon AS longitude, lat AS latitude,
           CASE WHEN shifted THEN lsoa_name ELSE lsoa_code END AS lsoa_code,
           CASE WHEN shifted THEN crime_type ELSE lsoa_name END AS lsoa_name,
           CASE WHEN shifted THEN last_outcome_category ELSE crime_type END AS crime_type,
           CASE WHEN shifted THEN nullif(split_part(context, ',', 1), '') ELSE last_outcome_category END AS last_outcome,
           CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'lon': lon, 'lat': lat} END AS point,
           source_file, longitude IS NULL AS no_lon
    FROM r
)
SELECT crime_id, year, month, force_label, longitude, latitude, lsoa_code, lsoa_name, crime_type,
       last_outcome, point, source_file
FROM c
WHERE crime_type IS NOT NULL AND NOT no_lon
  AND lower(trim(crime_type)) NOT IN ('anti-social behaviour', 'bicycle theft', 'burglary',
      'criminal damage and arson', 'other crime', 'other theft', 'public order', 'shoplifting',
      'vehicle crime')
), outcomes AS (
WITH s AS (
    SELECT crime_id,
           CASE WHEN coalesce(ends_with(trim(lsoa_code), '"'), false) THEN last_outcome_category ELSE crime_type END AS ct
    FROM street_records
    WHERE longitude IS NOT NULL
), ids AS (
    SELECT DISTINCT crime_id FROM s
    WHERE crime_id IS NOT NULL AND ct IS NOT NULL
      AND lower(trim(ct)) NOT IN ('anti-social behaviour', 'bicycle theft', 'burglary',
          'criminal damage and arson', 'other crime', 'other theft', 'public order', 'shoplifting',
          'vehicle crime')
), o AS (
    SELECT *, coalesce(ends_with(trim(lsoa_code), '"'), false) AS shifted,
           strpos(outcome_type, ',') > 0 AS has_comma
    FROM outcome_records
)
SELECT crime_id,
       TRY_CAST(regexp_extract(month, '^\s*([0-9]{4})-', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(month, '^\s*[0-9]{4}-([0-9]{1,2})', 1) AS INTEGER) AS month,
       falls_within AS force_label,
       TRY_CAST(longitude AS DOUBLE) AS longitude, TRY_CAST(latitude AS DOUBLE) AS latitude,
       CASE WHEN shifted THEN lsoa_name ELSE lsoa_code END AS lsoa_code,
       CASE WHEN shifted THEN (CASE WHEN has_comma THEN split_part(outcome_type, ',', 1) ELSE outcome_type END)
            ELSE lsoa_name END AS lsoa_name,
       CASE WHEN shifted THEN (CASE WHEN has_comma THEN substr(outcome_type, strpos(outcome_type, ',') + 1) END)
            ELSE outcome_type END AS outcome_type
FROM o
WHERE crime_id IN (SELECT crime_id FROM ids)
), crimes AS (
    SELECT DISTINCT crime_id, force_label, crime_type, year, month FROM street WHERE crime_id IS NOT NULL
), pos_keys AS (
    SELECT DISTINCT lower(rtrim(CASE WHEN og_outcome != 'NULL' THEN og_outcome END)) AS k FROM outcome_map WHERE outcome_flag = 1
), pos AS (
    SELECT crime_id, min(year * 12 + month) AS first_ym FROM outcomes o
    WHERE EXISTS (SELECT 1 FROM pos_keys p WHERE lower(rtrim(o.outcome_type)) IS NOT DISTINCT FROM p.k)
    GROUP BY crime_id
)
SELECT c.force_label, c.crime_type, c.year, count(*) AS crimes, count(p.first_ym) AS resolved,
       avg(p.first_ym - (c.year * 12 + c.month)) AS mean_lag_months
FROM crimes c LEFT JOIN pos p USING (crime_id) GROUP BY ALL
