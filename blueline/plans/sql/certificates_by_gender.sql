-- Certificate holders per year, force, weapon type and gender.
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), rows AS (
    SELECT r.*, TRY_CAST(regexp_extract(r.f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year, f.force_code, f.force_name
    FROM sheet_grid r JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(r.f3), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
    WHERE r.sheet_id = 'certificate_holders' AND r.row_no >= 2 AND trim(r.f3) IS NOT NULL
      AND NOT starts_with(trim(r.f3), '*')
), long AS (SELECT year, force_code, force_name, unnest([{'w': 'Firearm', 'g': 'Male', 't': f4}, {'w': 'Firearm', 'g': 'Female', 't': f5}, {'w': 'Firearm', 'g': 'Unknown', 't': f6}, {'w': 'Shotgun', 'g': 'Male', 't': f7}, {'w': 'Shotgun', 'g': 'Female', 't': f8}, {'w': 'Shotgun', 'g': 'Unknown', 't': f9}]) AS c FROM rows)
SELECT year, force_code, force_name, c.w AS weapon_type, c.g AS gender, CAST(trunc(CASE WHEN regexp_full_match(trim(c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(c.t) AS DOUBLE) END) AS INTEGER) AS certificates FROM long
