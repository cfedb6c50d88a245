-- Each column of the three feeds: NULLs, different values, lengths and the most frequent value.
WITH cells AS (
    SELECT 'street' AS feed, column_name, value FROM street_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'search' AS feed, column_name, value FROM search_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'outcomes' AS feed, column_name, value FROM outcome_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT feed, column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT feed, column_name, CAST(sum(n) AS BIGINT) AS rows, CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS nulls,
       count(value) AS distinct_values, CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts GROUP BY feed, column_name
