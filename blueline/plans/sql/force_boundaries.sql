-- Force boundaries: cleaned, oriented polygons with key, box and ellipsoid area.
WITH rings AS (
    SELECT pfa16cd AS code, pfa16nm AS name,
           unnest(regexp_extract_all(trim(WKT, '"'), '(\(|,)\s*\(([^()]+)\)', 1)) AS opener,
           unnest(regexp_extract_all(trim(WKT, '"'), '(\(|,)\s*\(([^()]+)\)', 2)) AS ring,
           unnest(range(1, len(regexp_extract_all(trim(WKT, '"'), '(\(|,)\s*\(([^()]+)\)', 1)) + 1)) AS ring_idx
    FROM force_shapes
), pts AS (
    SELECT code, name, ring_idx, opener,
           sum(CASE WHEN opener = '(' THEN 1 ELSE 0 END) OVER (PARTITION BY code ORDER BY ring_idx) AS poly_idx,
           list_transform(string_split(ring, ','),
               lambda p: {'lon': CAST(regexp_split_to_array(trim(p), '\s+')[1] AS DOUBLE),
                          'lat': CAST(regexp_split_to_array(trim(p), '\s+')[2] AS DOUBLE)}) AS raw
    FROM rings
), closed AS (
    SELECT *, CASE WHEN raw[1] != raw[len(raw)] THEN list_append(raw, raw[1]) ELSE raw END AS c FROM pts
), clean AS (
    SELECT code, name, ring_idx, opener, poly_idx, list_filter(c, lambda x, i: i = 1 OR x != c[i - 1]) AS v FROM closed
), signed AS (
    SELECT *, list_sum(list_transform(range(1, len(v)),
               lambda i: v[i].lon * v[i + 1].lat - v[i + 1].lon * v[i].lat)) / 2.0 AS s
    FROM clean
), kept_polys AS (
    SELECT code, poly_idx FROM signed WHERE opener = '(' AND len(v) >= 4
), oriented AS (
    SELECT g.code, g.name, g.ring_idx, g.poly_idx,
           CASE WHEN (g.opener = '(' AND g.s >= 0) OR (g.opener = ',' AND g.s <= 0) THEN g.v ELSE list_reverse(g.v) END AS v
    FROM signed g JOIN kept_polys k ON g.code = k.code AND g.poly_idx = k.poly_idx
    WHERE len(g.v) >= 4
), ring_area AS (
    SELECT code, ring_idx, poly_idx,
           abs(list_sum(list_transform(range(1, len(w)), lambda i: w[i][1] * w[i + 1][2] - w[i + 1][1] * w[i][2])))
           / 2.0 * 20340315795384.5 AS area,
           ring_idx = min(ring_idx) OVER (PARTITION BY code, poly_idx) AS is_shell
    FROM (SELECT *, list_transform(v, lambda p: [radians(p.lon), ((1 - 0.0066943799901413165) * (sin(radians(p.lat)) / (1 - 0.0066943799901413165 * sin(radians(p.lat)) * sin(radians(p.lat))) - (1 / (2 * 0.08181919084262149)) * ln((1 - 0.08181919084262149 * sin(radians(p.lat))) / (1 + 0.08181919084262149 * sin(radians(p.lat))))))]) AS w FROM oriented)
), polys AS (
    SELECT code, poly_idx, list(v ORDER BY ring_idx) AS rings FROM oriented GROUP BY code, poly_idx
), shapes AS (
    SELECT p.code, min(o.name) AS name, list(p.rings ORDER BY p.poly_idx) AS polygons
    FROM polys p JOIN (SELECT DISTINCT code, name FROM oriented) o USING (code) GROUP BY p.code
), areas AS (
    SELECT code, round(sum(CASE WHEN is_shell THEN area ELSE -area END) / 1.0e6, 2) AS area_km2
    FROM ring_area GROUP BY code
), boxes AS (
    SELECT code, {'min_lon': min(p.lon), 'min_lat': min(p.lat), 'max_lon': max(p.lon), 'max_lat': max(p.lat)} AS bbox
    FROM (SELECT code, unnest(v) AS p FROM oriented) GROUP BY code
)
SELECT CAST(row_number() OVER (ORDER BY s.code) AS BIGINT) AS id, s.name AS area_name, s.code AS area_code,
       a.area_km2, s.polygons, b.bbox
FROM shapes s JOIN areas a USING (code) JOIN boxes b USING (code)
