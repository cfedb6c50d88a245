-- Pairs of crimes of one type within 500 metres, by the months between them, found by comparing all pairs.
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
), targets AS (
    SELECT DISTINCT lower(rtrim(CASE WHEN og <> 'NULL' THEN og END)) AS k, crime_type AS target FROM crime_type_map WHERE crime_type <> 'NULL'
), crimes AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT s.crime_id, t.target, s.year * 12 + s.month AS month_no, s.year, s.month, s.longitude, s.latitude
        FROM street s JOIN targets t ON lower(rtrim(s.crime_type)) IS NOT DISTINCT FROM t.k WHERE s.point IS NOT NULL)
), pairs AS (
    SELECT a.target AS crime_type, abs(a.month_no - b.month_no) AS gap,
           2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 500 AS near
    FROM crimes a JOIN crimes b ON a.target = b.target AND a.id < b.id
), totals AS (
    SELECT crime_type, count(*) AS total, count(*) FILTER (near) AS near_total FROM pairs GROUP BY crime_type
), gaps AS (
    SELECT crime_type, gap, count(*) AS total, count(*) FILTER (near) AS near FROM pairs GROUP BY crime_type, gap
), found AS (
    SELECT t.crime_type, CAST(r.range AS INTEGER) AS months_apart, coalesce(g.near, 0) AS near_pairs,
           CAST(t.near_total AS DOUBLE) * coalesce(g.total, 0) / t.total AS expected_pairs
    FROM totals t CROSS JOIN range(13) r LEFT JOIN gaps g ON g.crime_type = t.crime_type AND g.gap = r.range
)
SELECT *, CASE WHEN expected_pairs > 0 THEN near_pairs / expected_pairs END AS ratio FROM found
