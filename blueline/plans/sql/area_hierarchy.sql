-- LSOA to force to region from the lookup, located crimes, dealers and seizures.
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
