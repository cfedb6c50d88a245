-- Certificate holders per year, force, weapon type and age band named by the header.
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), rows AS (
    SELECT r.*, TRY_CAST(regexp_extract(r.f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, f.force_code, f.force_name
    FROM sheet_grid r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
    WHERE r.sheet_id = 'certificate_holders' AND r.row_no >= 2 AND trim(r.f3) IS NOT NULL
      AND NOT starts_with(trim(r.f3), '*')
), long AS (SELECT year, force_code, force_name, unnest([{'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}]) AS c FROM rows),
hdr AS (SELECT unnest([{'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}]) AS h FROM sheet_grid WHERE sheet_id = 'certificate_holders' AND row_no = 1)
SELECT year, force_code, force_name, CASE WHEN long.c.i <= 14 THEN 'Firearm' ELSE 'Shotgun' END AS weapon_type,
       regexp_extract(hdr.h.t, 'certs (.*)$', 1) AS age_range, CAST(trunc(CASE WHEN regexp_full_match(trim(long.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(long.c.t) AS DOUBLE) END) AS INTEGER) AS certificates
FROM long JOIN hdr ON long.c.i = hdr.h.i
