-- Taser uses per force and year from the half-year and annual sheets (minimum per key).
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
