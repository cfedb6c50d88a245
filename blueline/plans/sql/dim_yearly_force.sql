-- Yearly force dimension: years after 2008 times forces with nine measures.
WITH conformed AS (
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
), hierarchy AS (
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
), dealers AS (
SELECT TRY_CAST(regexp_extract(f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, trim(f2) AS region, trim(f3) AS force_area,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS new_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS new_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS renewal_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS renewal_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS dealers_removed,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f9), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f9) AS DOUBLE) END) AS INTEGER) AS dealers_registered
FROM sheet_grid
WHERE sheet_id = 'firearm_dealers' AND row_no >= 2 AND trim(f3) IS NOT NULL AND NOT starts_with(trim(f3), '*')
), seizures AS (
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), rows AS (
    SELECT r.*, f.force_code, f.force_name FROM sheet_grid r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
    WHERE r.sheet_id = 'drug_seizures' AND r.row_no >= 2
), long AS (SELECT force_code, force_name, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}]) AS c FROM rows),
hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}]) AS h FROM sheet_grid WHERE sheet_id = 'drug_seizures' AND row_no = 1)
SELECT TRY_CAST(regexp_extract(hdr.h.t, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, force_code, force_name, CAST(trunc(CASE WHEN regexp_full_match(trim(long.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(long.c.t) AS DOUBLE) END) AS INTEGER) AS seizures
FROM long JOIN hdr ON long.c.i = hdr.h.i
), regions AS (SELECT DISTINCT lower(trim(region)) AS rk FROM dealers WHERE region IS NOT NULL),
cand AS (
    SELECT DISTINCT LSOA11CD, LSOA11NM, RGN11CD, RGN11NM FROM lsoa_lookup
    WHERE RGN11NM != 'Scotland' AND lower(trim(RGN11NM)) IN (SELECT rk FROM regions)
), counts AS (
    SELECT lsoa_name, force_code, count(*) AS n FROM ls WHERE lsoa_name IS NOT NULL GROUP BY ALL
), best AS (
    SELECT lsoa_name, force_code FROM (
        SELECT lsoa_name, force_code,
               row_number() OVER (PARTITION BY lsoa_name ORDER BY n DESC, force_code) AS rn FROM counts
    ) WHERE rn = 1
), named AS (SELECT force_code, min(force_name) AS force_name FROM seizures GROUP BY force_code),
joined AS (
    SELECT c.LSOA11NM AS lsoa_name, c.LSOA11CD AS lsoa_code, n.force_name, b.force_code,
           c.RGN11NM AS region_name, c.RGN11CD AS region_code
    FROM cand c JOIN best b ON c.LSOA11NM = b.lsoa_name JOIN named n ON b.force_code = n.force_code
)
SELECT lsoa_name, lsoa_code, force_name, force_code, region_name, region_code FROM (
    SELECT *, row_number() OVER (PARTITION BY lsoa_name ORDER BY lsoa_code, force_name, force_code, region_name, region_code) AS rn
    FROM joined
) WHERE rn = 1
), wales AS (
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
), england AS (
SELECT lsoa_code_2011 AS lsoa_code, lsoa_name_2011 AS lsoa_name,
       CAST(imd_rank AS INTEGER) AS imd_rank, CAST(income_rank AS INTEGER) AS income_rank,
       CAST(employment_rank AS INTEGER) AS employment_rank, CAST(education_rank AS INTEGER) AS education_rank,
       CAST(health_rank AS INTEGER) AS health_rank, CAST(crime_rank AS INTEGER) AS crime_rank,
       CAST(barriers_rank AS INTEGER) AS housing_rank,
       CAST(living_environment_rank AS INTEGER) AS living_environment_rank
FROM deprivation_england
), ranks AS (
    SELECT lsoa_code, 'England' AS domain, imd_rank, income_rank, employment_rank, education_rank, health_rank,
           crime_rank, housing_rank, living_environment_rank FROM england
    UNION ALL
    SELECT lsoa_code, 'Wales', wimd_rank, income_rank, employment_rank, education_rank, health_rank,
           crime_rank, housing_rank, physical_environment_rank FROM wales
), geo AS (
    SELECT h.*, r.* EXCLUDE (lsoa_code) FROM hierarchy h JOIN ranks r USING (lsoa_code)
    WHERE h.lsoa_code IN (SELECT lsoa11cd FROM lsoa_shapes) AND h.force_code IN (SELECT pfa16cd FROM force_shapes)
), cells AS (
    SELECT g.lsoa_code, g.lsoa_name, g.force_code, g.force_name, g.region_code, g.region_name, g.domain,
           c.year, c.month, c.outcome_flag,
           CASE WHEN c.crime_type IN ('Drugs', 'Weapons', 'Violence & sexual crime', 'Theft & robbery',
                                      'Criminal damage or disorder') THEN c.crime_type END AS crime_type,
           CASE WHEN c.month BETWEEN 3 AND 5 THEN 'Spring' WHEN c.month BETWEEN 6 AND 8 THEN 'Summer'
                WHEN c.month BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS season
    FROM conformed c JOIN geo g ON c.lsoa_code = g.lsoa_code
    WHERE c.year * 12 + c.month BETWEEN 2005 * 12 + 1 AND 2018 * 12 + 10
), forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), cal AS (SELECT DISTINCT CAST(year(d) AS INTEGER) AS year FROM (SELECT unnest(generate_series(DATE '2005-01-01', DATE '2018-10-01', INTERVAL 1 MONTH)) AS d)),
fc_raw AS (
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
), sc_raw AS (
SELECT TRY_CAST(regexp_extract(f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, trim(f2) AS region, trim(f3) AS force_area,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS new_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS new_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS renewal_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS renewal_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS revocations,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f9), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f9) AS DOUBLE) END) AS INTEGER) AS certificates,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f10), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f10) AS DOUBLE) END) AS INTEGER) AS shotguns,
       CASE WHEN regexp_full_match(trim(f11), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f11) AS DOUBLE) END AS shotguns_per_100k
FROM sheet_grid
WHERE sheet_id = 'shotgun_certificates' AND row_no >= 2 AND trim(f3) IS NOT NULL AND NOT starts_with(trim(f3), '*')
), dl_raw AS (
SELECT TRY_CAST(regexp_extract(f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, trim(f2) AS region, trim(f3) AS force_area,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS new_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS new_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS renewal_granted,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS renewal_refused,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS dealers_removed,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f9), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f9) AS DOUBLE) END) AS INTEGER) AS dealers_registered
FROM sheet_grid
WHERE sheet_id = 'firearm_dealers' AND row_no >= 2 AND trim(f3) IS NOT NULL AND NOT starts_with(trim(f3), '*')
), fo AS (
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), rows AS (
    SELECT r.*, f.force_code, f.force_name FROM sheet_grid r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
    WHERE r.sheet_id = 'firearm_offences_by_area' AND r.row_no >= 2
), long AS (
    SELECT force_code, force_name, c.i + 2006 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(c.t) AS DOUBLE) END) AS INTEGER) AS v FROM (SELECT *, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}]) AS c FROM rows)
)
SELECT year, force_code, force_name, min(v) AS offences FROM long WHERE v IS NOT NULL
GROUP BY year, force_code, force_name
), ka_raw AS (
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
), tu AS (
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), half_rows AS (
    SELECT trim(f1) AS label, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}]) AS c FROM sheet_grid
    WHERE sheet_id = 'taser_half_years' AND row_no >= 2 AND trim(f1) IS NOT NULL AND trim(f1) != 'Total'
), hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}]) AS h FROM sheet_grid WHERE sheet_id = 'taser_half_years' AND row_no = 1),
half AS (
    SELECT label, TRY_CAST(regexp_extract(trim(hdr.h.t), '([0-9]{2})$', 1) AS INTEGER) + 2000 AS year,
           CAST(sum(CAST(trunc(CASE WHEN regexp_full_match(trim(half_rows.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(half_rows.c.t) AS DOUBLE) END) AS BIGINT)) AS BIGINT) AS v
    FROM half_rows JOIN hdr ON half_rows.c.i = hdr.h.i
    WHERE CAST(trunc(CASE WHEN regexp_full_match(trim(half_rows.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(half_rows.c.t) AS DOUBLE) END) AS BIGINT) IS NOT NULL
    GROUP BY 1, 2
), annual AS (
    SELECT trim(f2) AS label, CAST(trunc(CASE WHEN regexp_full_match(trim(f1), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f1) AS DOUBLE) END) AS INTEGER) AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS BIGINT) AS v FROM sheet_grid
    WHERE sheet_id = 'taser_annual' AND row_no >= 2
      AND NOT coalesce(lower(trim(f2)) IN ('wales', 'london'), false)
      AND CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS BIGINT) IS NOT NULL AND CAST(trunc(CASE WHEN regexp_full_match(trim(f1), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f1) AS DOUBLE) END) AS INTEGER) IS NOT NULL
), both_parts AS (SELECT * FROM half UNION ALL SELECT * FROM annual)
SELECT b.year, f.force_code, f.force_name, min(b.v) AS taser_uses
FROM both_parts b JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(b.label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(b.label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(b.label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(b.label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
GROUP BY b.year, f.force_code, f.force_name
), ds AS (
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), rows AS (
    SELECT r.*, f.force_code, f.force_name FROM sheet_grid r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
    WHERE r.sheet_id = 'drug_seizures' AND r.row_no >= 2
), long AS (SELECT force_code, force_name, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}]) AS c FROM rows),
hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}]) AS h FROM sheet_grid WHERE sheet_id = 'drug_seizures' AND row_no = 1)
SELECT TRY_CAST(regexp_extract(hdr.h.t, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, force_code, force_name, CAST(trunc(CASE WHEN regexp_full_match(trim(long.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(long.c.t) AS DOUBLE) END) AS INTEGER) AS seizures
FROM long JOIN hdr ON long.c.i = hdr.h.i
), fc AS (
    SELECT r.year, f.force_code, min(new_granted) AS ng, min(renewal_granted) AS rg, min(new_refused) AS nr,
           min(renewal_refused) AS rr, min(revocations) AS rv, min(certificates) AS ce, min(firearms) AS fa
    FROM fc_raw r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey GROUP BY ALL
), sc AS (
    SELECT r.year, f.force_code, min(new_granted) AS ng, min(renewal_granted) AS rg, min(new_refused) AS nr,
           min(renewal_refused) AS rr, min(revocations) AS rv, min(certificates) AS ce, min(shotguns) AS sg
    FROM sc_raw r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey GROUP BY ALL
), dl AS (
    SELECT r.year, f.force_code, min(dealers_registered) AS dealers
    FROM dl_raw r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.force_area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey GROUP BY ALL
), ka AS (
    SELECT r.year, f.force_code, min(offences) AS offences FROM ka_raw r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.area), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey GROUP BY ALL
), fo2 AS (SELECT year, force_code, min(offences) AS offences FROM fo GROUP BY ALL),
tu2 AS (SELECT year, force_code, min(taser_uses) AS taser_uses FROM tu GROUP BY ALL),
ds2 AS (SELECT year, force_code, min(seizures) AS seizures FROM ds GROUP BY ALL),
gf AS (SELECT force_code, min(force_name) AS force_name FROM geo GROUP BY force_code),
grid AS (SELECT c.year, g.force_code, g.force_name FROM cal c CROSS JOIN gf g WHERE c.year > 2008),
rows AS (
    SELECT g.year, g.force_code, g.force_name,
           CAST(ds2.seizures AS INTEGER) AS drug_seizures, CAST(tu2.taser_uses AS BIGINT) AS taser_uses,
           CAST(ka.offences AS INTEGER) AS knife_offences, CAST(fo2.offences AS INTEGER) AS firearm_offences,
           CAST(fc.ng AS BIGINT) + fc.rg + sc.ng + sc.rg AS licences_granted,
           CAST(fc.nr AS BIGINT) + fc.rr + sc.nr + sc.rr + fc.rv + sc.rv AS licences_refused,
           CAST(fc.ce AS BIGINT) + sc.ce AS certificates_on_issue,
           CAST(fc.fa AS BIGINT) + sc.sg AS licensed_firearms,
           CAST(dl.dealers AS INTEGER) AS dealers
    FROM grid g
    LEFT JOIN fc USING (year, force_code) LEFT JOIN sc USING (year, force_code) LEFT JOIN dl USING (year, force_code)
    LEFT JOIN fo2 USING (year, force_code) LEFT JOIN ka USING (year, force_code) LEFT JOIN tu2 USING (year, force_code)
    LEFT JOIN ds2 USING (year, force_code)
)
SELECT CAST(row_number() OVER (ORDER BY year, force_name) AS BIGINT) AS id, * FROM rows
