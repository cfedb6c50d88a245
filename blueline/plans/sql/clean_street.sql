-- Repaired, in-scope street incidents with a location and a point.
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
