-- Repaired outcome updates whose crime ID occurs among clean street rows.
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
