-- Months with located street incidents in which a force has none.
WITH located AS (
WITH street AS (
    SELECT row_number() OVER () AS pid, * FROM (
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
    )
), force_rings AS (
    SELECT pfa16cd AS code, pfa16nm AS name,
           unnest(regexp_extract_all(WKT, '\(([^()]+)\)', 1)) AS ring
    FROM force_shapes

), force_pts AS (
    SELECT code, name,
           list_transform(string_split(ring, ','),
                          lambda p: [CAST(regexp_split_to_array(trim(p), '\s+')[1] AS DOUBLE),
                                CAST(regexp_split_to_array(trim(p), '\s+')[2] AS DOUBLE)]) AS raw
    FROM force_rings
), force_closed AS (
    SELECT code, name, CASE WHEN raw[1] != raw[len(raw)] THEN list_append(raw, raw[1]) ELSE raw END AS c
    FROM force_pts
), force_clean AS (
    SELECT code, name, list_filter(c, lambda x, i: i = 1 OR x != c[i - 1]) AS v FROM force_closed
), force_edges AS (
    SELECT code, name, v[i][1] AS x1, v[i][2] AS y1, v[i + 1][1] AS x2, v[i + 1][2] AS y2
    FROM (SELECT code, name, v, unnest(range(1, len(v))) AS i FROM force_clean WHERE len(v) >= 4)
),
force_hits AS (
    SELECT p.pid, e.code, e.name,
           bool_or((p.longitude - e.x1) * (e.y2 - e.y1) - (p.latitude - e.y1) * (e.x2 - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
           sum(CASE WHEN (e.y1 > p.latitude) != (e.y2 > p.latitude)
                     AND p.longitude < e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings
    FROM street p JOIN force_edges e
      ON p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AND p.longitude <= greatest(e.x1, e.x2)
    WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL
    GROUP BY p.pid, e.code, e.name
), force_in AS (
    SELECT pid, code, name FROM force_hits WHERE on_edge OR crossings % 2 = 1
)
SELECT s.year, s.month, s.longitude, s.latitude, s.lsoa_code, s.lsoa_name, s.crime_type, s.last_outcome,
       f.code AS force_code, f.name AS force_name
FROM street s JOIN force_in f ON s.pid = f.pid
), months AS (SELECT DISTINCT year, month FROM located),
forces AS (SELECT DISTINCT pfa16cd AS force_code FROM force_shapes)
SELECT m.year, m.month, f.force_code FROM months m CROSS JOIN forces f
WHERE NOT EXISTS (SELECT 1 FROM located l WHERE l.year = m.year AND l.month = m.month AND l.force_code = f.force_code)
