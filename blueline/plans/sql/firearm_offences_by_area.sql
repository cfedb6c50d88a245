-- Firearm offences per force and year, the minimum over kept cells.
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), rows AS (
    SELECT r.*, f.force_code, f.force_name FROM sheet_grid r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f1), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
    WHERE r.sheet_id = 'firearm_offences_by_area' AND r.row_no >= 2
), long AS (
    SELECT force_code, force_name, c.i + 2006 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(c.t) AS DOUBLE) END) AS INTEGER) AS v FROM (SELECT *, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}]) AS c FROM rows)
)
SELECT year, force_code, force_name, min(v) AS offences FROM long WHERE v IS NOT NULL
GROUP BY year, force_code, force_name
