-- Firearm robberies per year by location, bank and building society combined.
WITH rows AS (
    SELECT trim(f1) AS label, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}]) AS c FROM sheet_grid WHERE sheet_id = 'firearm_locations' AND row_no >= 2
), hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}]) AS h FROM sheet_grid WHERE sheet_id = 'firearm_locations' AND row_no = 1),
cellv AS (
    SELECT label, TRY_CAST(regexp_extract(hdr.h.t, 'Mar ''([0-9]{2})', 1) AS INTEGER) + 2000 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(rows.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(rows.c.t) AS DOUBLE) END) AS BIGINT) AS v FROM rows JOIN hdr ON rows.c.i = hdr.h.i
), agg AS (
    SELECT year,
           CAST(sum(CASE WHEN label = 'Shop, stall etc.' THEN v END) AS BIGINT) AS "shop",
           CAST(sum(CASE WHEN label = 'Garage, service station' THEN v END) AS BIGINT) AS "garage",
           CAST(sum(CASE WHEN label = 'Post Office' THEN v END) AS BIGINT) AS "post_office",
           CAST(sum(CASE WHEN label = 'Residential2' THEN v END) AS BIGINT) AS "residential",
           CAST(sum(CASE WHEN label = 'Public highway' THEN v END) AS BIGINT) AS "road",
           CAST(sum(CASE WHEN label = 'Other premises or open space' THEN v END) AS BIGINT) AS "other",
           CAST(sum(CASE WHEN label = 'Bank' THEN v END) AS BIGINT) AS "b1",
           CAST(sum(CASE WHEN label = 'Building society' THEN v END) AS BIGINT) AS "b2",
           bool_or(v IS NOT NULL) AS any_number
    FROM cellv WHERE year IS NOT NULL GROUP BY year
)
SELECT year, shop, garage, post_office, b1 + b2 AS bank, residential, road, other FROM agg WHERE any_number
