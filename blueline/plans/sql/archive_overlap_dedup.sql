-- Street rows, keeping only the smallest archive's copy of files delivered in several archives.
WITH t AS (
    SELECT *, split_part(source_file, '/', 1) AS archive,
           substr(source_file, length(split_part(source_file, '/', 1)) + 2) AS rel
    FROM street_records
), keep AS (
    SELECT rel, min(archive) AS archive FROM t GROUP BY rel
)
SELECT crime_id, month, reported_by, falls_within, longitude, latitude, location, lsoa_code,
       lsoa_name, crime_type, last_outcome_category, context, source_file
FROM t SEMI JOIN keep USING (rel, archive)
