-- Located street and search incidents with a shared crime type and outcome flag.
WITH ls AS (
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
), lq AS (
WITH search AS (
    SELECT row_number() OVER () AS pid, * FROM (
WITH r AS (
    SELECT *, TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(latitude AS DOUBLE) AS lat,
           substr(search_date, 1, 19) AS t19
    FROM search_records
)
SELECT lon AS longitude, lat AS latitude,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'lon': lon, 'lat': lat} END AS point,
       search_type,
       CASE WHEN regexp_full_match(t19, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN date_trunc('minute', try_strptime(replace(t19, 'T', ' '), '%Y-%m-%d %H:%M:%S') + INTERVAL 30 SECOND)
       END AS searched_at,
       CASE part_of_a_policing_operation WHEN 'True' THEN true WHEN 'False' THEN false END AS police_operation,
       gender,
       CASE age_range WHEN 'under 10' THEN '0-10' WHEN 'over 34' THEN '34+' ELSE age_range END AS age_range,
       legislation,
       CASE WHEN object_of_search IN ('Article for use in theft', 'Stolen goods') THEN 'Theft'
            WHEN object_of_search IN ('Controlled drugs', 'Psychoactive substances') THEN 'Drugs'
            WHEN object_of_search IN ('Crossbows', 'Offensive weapons', 'Anything to threaten or harm anyone', 'Firearms') THEN 'Weapons'
            WHEN object_of_search IN ('Articles for use in criminal damage') THEN 'Criminal damage'
            ELSE object_of_search END AS object_of_search,
       outcome, source_file
FROM r
    )
), one_lsoa AS (
    SELECT lsoa11cd, arg_min(lsoa11nm, WKT) AS lsoa11nm, min(WKT) AS WKT FROM lsoa_shapes GROUP BY lsoa11cd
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
lsoa_rings AS (
    SELECT lsoa11cd AS code, lsoa11nm AS name,
           unnest(regexp_extract_all(WKT, '\(([^()]+)\)', 1)) AS ring
    FROM one_lsoa

), lsoa_pts AS (
    SELECT code, name,
           list_transform(string_split(ring, ','),
                          lambda p: [CAST(regexp_split_to_array(trim(p), '\s+')[1] AS DOUBLE),
                                CAST(regexp_split_to_array(trim(p), '\s+')[2] AS DOUBLE)]) AS raw
    FROM lsoa_rings
), lsoa_closed AS (
    SELECT code, name, CASE WHEN raw[1] != raw[len(raw)] THEN list_append(raw, raw[1]) ELSE raw END AS c
    FROM lsoa_pts
), lsoa_clean AS (
    SELECT code, name, list_filter(c, lambda x, i: i = 1 OR x != c[i - 1]) AS v FROM lsoa_closed
), lsoa_edges AS (
    SELECT code, name, v[i][1] AS x1, v[i][2] AS y1, v[i + 1][1] AS x2, v[i + 1][2] AS y2
    FROM (SELECT code, name, v, unnest(range(1, len(v))) AS i FROM lsoa_clean WHERE len(v) >= 4)
),
force_hits AS (
    SELECT p.pid, e.code, e.name,
           bool_or((p.longitude - e.x1) * (e.y2 - e.y1) - (p.latitude - e.y1) * (e.x2 - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
           sum(CASE WHEN (e.y1 > p.latitude) != (e.y2 > p.latitude)
                     AND p.longitude < e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings
    FROM search p JOIN force_edges e
      ON p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AND p.longitude <= greatest(e.x1, e.x2)
    WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL
    GROUP BY p.pid, e.code, e.name
), force_in AS (
    SELECT pid, code, name FROM force_hits WHERE on_edge OR crossings % 2 = 1
),
lsoa_hits AS (
    SELECT p.pid, e.code, e.name,
           bool_or((p.longitude - e.x1) * (e.y2 - e.y1) - (p.latitude - e.y1) * (e.x2 - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
           sum(CASE WHEN (e.y1 > p.latitude) != (e.y2 > p.latitude)
                     AND p.longitude < e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings
    FROM search p JOIN lsoa_edges e
      ON p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AND p.longitude <= greatest(e.x1, e.x2)
    WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL
    GROUP BY p.pid, e.code, e.name
), lsoa_in AS (
    SELECT pid, code, name FROM lsoa_hits WHERE on_edge OR crossings % 2 = 1
)
SELECT s.searched_at, s.search_type, s.gender, s.age_range, s.legislation, s.object_of_search, s.outcome,
       s.police_operation, s.longitude, s.latitude, f.code AS force_code, f.name AS force_name,
       l.code AS lsoa_code, l.name AS lsoa_name
FROM search s JOIN force_in f ON s.pid = f.pid JOIN lsoa_in l ON s.pid = l.pid
), rows AS (
    SELECT 'street' AS source, year, month, lsoa_code, force_code, crime_type AS raw_crime, last_outcome AS raw_outcome,
           NULL::VARCHAR AS search_type, NULL::VARCHAR AS gender, NULL::VARCHAR AS age_range, NULL::VARCHAR AS legislation
    FROM ls
    UNION ALL
    SELECT 'search', CAST(year(searched_at) AS INTEGER), CAST(month(searched_at) AS INTEGER), lsoa_code, force_code,
           object_of_search, outcome, search_type, gender, age_range, legislation
    FROM lq
), cm AS (
    SELECT DISTINCT lower(rtrim(CASE WHEN og != 'NULL' THEN og END)) AS k,
           CASE WHEN crime_type != 'NULL' THEN crime_type END AS crime_type FROM crime_type_map
), om AS (
    SELECT DISTINCT lower(rtrim(CASE WHEN og_outcome != 'NULL' THEN og_outcome END)) AS k,
           CAST(outcome_flag AS INTEGER) AS outcome_flag FROM outcome_map
)
SELECT r.source, r.year, r.month, r.lsoa_code, r.force_code, cm.crime_type, om.outcome_flag,
       r.search_type, r.gender, r.age_range, r.legislation
FROM rows r
JOIN cm ON lower(rtrim(r.raw_crime)) IS NOT DISTINCT FROM cm.k
JOIN om ON lower(rtrim(r.raw_outcome)) IS NOT DISTINCT FROM om.k
