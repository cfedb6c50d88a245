-- 2017 seizures per force and drug, class totals and non-force rows left out.
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), kept AS (
    SELECT * FROM sheet_grid WHERE sheet_id = 'seizure_snapshot' AND row_no >= 2
      AND NOT coalesce(length(trim(f1)) >= 25 OR contains(lower(trim(f1)), 'england')
                       OR contains(lower(trim(f1)), 'british') OR contains(lower(trim(f1)), 'border'), false)
), rows AS (
    SELECT r.*, f.force_code, f.force_name FROM kept r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
), long AS (SELECT force_code, force_name, unnest([{'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 25, 't': f25}]) AS c FROM rows),
hdr AS (SELECT unnest([{'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 25, 't': f25}]) AS h FROM sheet_grid WHERE sheet_id = 'seizure_snapshot' AND row_no = 1)
SELECT 2017 AS year, force_code, force_name,
       CASE WHEN hdr.h.i = 25 THEN 'Unknown' ELSE hdr.h.t END AS drug, CAST(trunc(CASE WHEN regexp_full_match(trim(long.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(long.c.t) AS DOUBLE) END) AS INTEGER) AS seizures
FROM long JOIN hdr ON long.c.i = hdr.h.i
