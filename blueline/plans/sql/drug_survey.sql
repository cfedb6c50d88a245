-- Survey percentages per region, year and drug heading carried down.
WITH rows AS (
    SELECT *, CASE WHEN lower(trim(f1)) = 'any drug' THEN 'Any drug' WHEN lower(trim(f1)) = 'any class a drug' THEN 'Any Class A drug' WHEN lower(trim(f1)) = 'cannabis' THEN 'Cannabis' WHEN lower(trim(f1)) = 'cocaine' THEN 'Cocaine' WHEN lower(trim(f1)) = 'ecstasy' THEN 'Ecstasy' WHEN lower(trim(f1)) = 'hallucinogens' THEN 'Hallucinogens' WHEN lower(trim(f1)) = 'amphetamines' THEN 'Amphetamines' END AS heading FROM sheet_grid WHERE sheet_id = 'drug_survey' AND row_no >= 2
), carried AS (
    SELECT *, last_value(heading IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drug
    FROM rows
), regions AS (SELECT DISTINCT RGN11CD AS region_code, RGN11NM AS region_name FROM lsoa_lookup),
region_rows AS (
    SELECT c.*, g.region_code, g.region_name FROM carried c JOIN regions g
      ON lower(CASE WHEN lower(trim(c.f1)) = 'humbervale and the wolds' THEN 'Humbervale' ELSE trim(c.f1) END)
         = lower(g.region_name)
    WHERE c.heading IS NULL
), long AS (SELECT region_code, region_name, drug, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 22, 't': f22}, {'i': 23, 't': f23}, {'i': 24, 't': f24}, {'i': 25, 't': f25}, {'i': 26, 't': f26}]) AS c FROM region_rows),
hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 22, 't': f22}, {'i': 23, 't': f23}, {'i': 24, 't': f24}, {'i': 25, 't': f25}, {'i': 26, 't': f26}]) AS h FROM sheet_grid WHERE sheet_id = 'drug_survey' AND row_no = 1)
SELECT CAST(right(trim(hdr.h.t), 2) AS INTEGER) + 2000 AS year, region_code, region_name, drug,
       CASE WHEN regexp_full_match(trim(long.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(long.c.t) AS DOUBLE) END AS percent_users
FROM long JOIN hdr ON long.c.i = hdr.h.i
WHERE regexp_full_match(trim(hdr.h.t), '[0-9]{4}/[0-9]{2}')
