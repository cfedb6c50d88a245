-- Distinct search details plus one all-NULL member, keyed with NULLs first.
WITH d AS (
    SELECT DISTINCT search_type, gender,
           CASE age_range WHEN 'under 10' THEN '0-10' WHEN 'over 34' THEN '34+' ELSE age_range END AS age_range,
           legislation
    FROM search_records
    UNION
    SELECT NULL, NULL, NULL, NULL
)
SELECT CAST(row_number() OVER (ORDER BY search_type ASC NULLS FIRST, gender ASC NULLS FIRST,
                                         age_range ASC NULLS FIRST, legislation ASC NULLS FIRST) AS BIGINT) AS id,
       search_type, gender, age_range, legislation
FROM d
