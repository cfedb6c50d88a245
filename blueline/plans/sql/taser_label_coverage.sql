-- Labels of the yearly taser sheet, the official names that contain them, and the uses under each.
WITH labels AS (
    SELECT lower(trim(regexp_replace(trim(f2), '(\s+[0-9]+)+$', ''))) AS label,
           CASE WHEN regexp_full_match(trim(f8), '[0-9]+') THEN CAST(trim(f8) AS BIGINT) END AS uses
    FROM sheet_grid WHERE sheet_id = 'taser_annual' AND row_no > 1
), grouped AS (
    SELECT label, count(*) AS sheet_rows, CAST(sum(uses) AS BIGINT) AS taser_uses FROM labels WHERE label <> '' GROUP BY label
), counted AS (
    SELECT g.*, (SELECT count(*) FROM force_shapes WHERE contains(lower(pfa16nm), g.label)) AS forces FROM grouped g
)
SELECT label, forces,
       (forces > 0 OR label IN ('avonmere & selbrook', 'pelling & ware', 'ashcombe & tide')) AND label NOT IN ('wales', 'london') AS kept,
       sheet_rows, taser_uses
FROM counted
