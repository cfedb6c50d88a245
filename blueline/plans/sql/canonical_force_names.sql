-- Every force label of the sheets with the official force it names, or NULLs.
WITH forces AS (SELECT lower(trim(pfa16nm)) AS fkey, min(pfa16nm) AS force_name, min(pfa16cd) AS force_code FROM force_shapes GROUP BY 1), labels AS (
    SELECT sheet_id, f3 AS raw_label FROM sheet_grid WHERE sheet_id = 'firearm_certificates' AND row_no >= 2 AND f3 IS NOT NULL
    UNION
    SELECT sheet_id, f3 AS raw_label FROM sheet_grid WHERE sheet_id = 'shotgun_certificates' AND row_no >= 2 AND f3 IS NOT NULL
    UNION
    SELECT sheet_id, f3 AS raw_label FROM sheet_grid WHERE sheet_id = 'firearm_dealers' AND row_no >= 2 AND f3 IS NOT NULL
    UNION
    SELECT sheet_id, f3 AS raw_label FROM sheet_grid WHERE sheet_id = 'certificate_holders' AND row_no >= 2 AND f3 IS NOT NULL
    UNION
    SELECT sheet_id, f1 AS raw_label FROM sheet_grid WHERE sheet_id = 'firearm_offences_by_area' AND row_no >= 2 AND f1 IS NOT NULL
    UNION
    SELECT sheet_id, f1 AS raw_label FROM sheet_grid WHERE sheet_id = 'knife_offences_by_area' AND row_no >= 3 AND f1 IS NOT NULL
    UNION
    SELECT sheet_id, f1 AS raw_label FROM sheet_grid WHERE sheet_id = 'taser_half_years' AND row_no >= 2 AND f1 IS NOT NULL
    UNION
    SELECT sheet_id, f1 AS raw_label FROM sheet_grid WHERE sheet_id = 'drug_seizures' AND row_no >= 2 AND f1 IS NOT NULL
    UNION
    SELECT sheet_id, f1 AS raw_label FROM sheet_grid WHERE sheet_id = 'seizure_snapshot' AND row_no >= 2 AND f1 IS NOT NULL
    UNION
    SELECT sheet_id, f2 AS raw_label FROM sheet_grid WHERE sheet_id = 'taser_annual' AND row_no >= 2 AND f2 IS NOT NULL
)
SELECT l.sheet_id, l.raw_label, f.force_name, f.force_code
FROM labels l LEFT JOIN forces f ON lower((CASE WHEN contains(lower((CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(l.raw_label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(l.raw_label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END)), 'metropolitan') THEN 'Greater Aldmoor' ELSE (CASE WHEN lower(regexp_replace(regexp_replace(trim(regexp_replace(trim(l.raw_label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i')) = 'dun varrow' THEN 'Dun-Varrow' ELSE regexp_replace(regexp_replace(trim(regexp_replace(trim(l.raw_label), '(\s+[0-9]+)+$', '')), '\s*&\s*', ' and ', 'g'), '^(.*?),\s*city of$', 'City of \1', 'i') END) END)) = f.fkey
