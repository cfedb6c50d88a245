-- Every over-long value of the three raw feeds with the action the load takes.
SELECT 'street' AS feed, source_file, 'crime_id' AS column_name, CAST(length(crime_id) AS INTEGER) AS length, 200 AS width, 'reject' AS action FROM street_records WHERE length(crime_id) > 200
UNION ALL
SELECT 'street' AS feed, source_file, 'month' AS column_name, CAST(length(month) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM street_records WHERE length(month) > 50
UNION ALL
SELECT 'street' AS feed, source_file, 'reported_by' AS column_name, CAST(length(reported_by) AS INTEGER) AS length, 200 AS width, 'reject' AS action FROM street_records WHERE length(reported_by) > 200
UNION ALL
SELECT 'street' AS feed, source_file, 'falls_within' AS column_name, CAST(length(falls_within) AS INTEGER) AS length, 200 AS width, 'reject' AS action FROM street_records WHERE length(falls_within) > 200
UNION ALL
SELECT 'street' AS feed, source_file, 'longitude' AS column_name, CAST(length(longitude) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM street_records WHERE length(longitude) > 50
UNION ALL
SELECT 'street' AS feed, source_file, 'latitude' AS column_name, CAST(length(latitude) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM street_records WHERE length(latitude) > 50
UNION ALL
SELECT 'street' AS feed, source_file, 'location' AS column_name, CAST(length(location) AS INTEGER) AS length, 100 AS width, 'reject' AS action FROM street_records WHERE length(location) > 100
UNION ALL
SELECT 'street' AS feed, source_file, 'lsoa_code' AS column_name, CAST(length(lsoa_code) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM street_records WHERE length(lsoa_code) > 50
UNION ALL
SELECT 'street' AS feed, source_file, 'lsoa_name' AS column_name, CAST(length(lsoa_name) AS INTEGER) AS length, 100 AS width, 'reject' AS action FROM street_records WHERE length(lsoa_name) > 100
UNION ALL
SELECT 'street' AS feed, source_file, 'crime_type' AS column_name, CAST(length(crime_type) AS INTEGER) AS length, 500 AS width, 'reject' AS action FROM street_records WHERE length(crime_type) > 500
UNION ALL
SELECT 'street' AS feed, source_file, 'last_outcome_category' AS column_name, CAST(length(last_outcome_category) AS INTEGER) AS length, 1000 AS width, 'truncate' AS action FROM street_records WHERE length(last_outcome_category) > 1000
UNION ALL
SELECT 'street' AS feed, source_file, 'context' AS column_name, CAST(length(context) AS INTEGER) AS length, 1000 AS width, 'reject' AS action FROM street_records WHERE length(context) > 1000
UNION ALL
SELECT 'search' AS feed, source_file, 'search_type' AS column_name, CAST(length(search_type) AS INTEGER) AS length, 100 AS width, 'reject' AS action FROM search_records WHERE length(search_type) > 100
UNION ALL
SELECT 'search' AS feed, source_file, 'search_date' AS column_name, CAST(length(search_date) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM search_records WHERE length(search_date) > 50
UNION ALL
SELECT 'search' AS feed, source_file, 'part_of_a_policing_operation' AS column_name, CAST(length(part_of_a_policing_operation) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM search_records WHERE length(part_of_a_policing_operation) > 50
UNION ALL
SELECT 'search' AS feed, source_file, 'policing_operation' AS column_name, CAST(length(policing_operation) AS INTEGER) AS length, 50 AS width, 'truncate' AS action FROM search_records WHERE length(policing_operation) > 50
UNION ALL
SELECT 'search' AS feed, source_file, 'latitude' AS column_name, CAST(length(latitude) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM search_records WHERE length(latitude) > 50
UNION ALL
SELECT 'search' AS feed, source_file, 'longitude' AS column_name, CAST(length(longitude) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM search_records WHERE length(longitude) > 50
UNION ALL
SELECT 'search' AS feed, source_file, 'gender' AS column_name, CAST(length(gender) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM search_records WHERE length(gender) > 50
UNION ALL
SELECT 'search' AS feed, source_file, 'age_range' AS column_name, CAST(length(age_range) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM search_records WHERE length(age_range) > 50
UNION ALL
SELECT 'search' AS feed, source_file, 'self_defined_ethnicity' AS column_name, CAST(length(self_defined_ethnicity) AS INTEGER) AS length, 100 AS width, 'reject' AS action FROM search_records WHERE length(self_defined_ethnicity) > 100
UNION ALL
SELECT 'search' AS feed, source_file, 'officer_defined_ethnicity' AS column_name, CAST(length(officer_defined_ethnicity) AS INTEGER) AS length, 100 AS width, 'reject' AS action FROM search_records WHERE length(officer_defined_ethnicity) > 100
UNION ALL
SELECT 'search' AS feed, source_file, 'legislation' AS column_name, CAST(length(legislation) AS INTEGER) AS length, 1000 AS width, 'reject' AS action FROM search_records WHERE length(legislation) > 1000
UNION ALL
SELECT 'search' AS feed, source_file, 'object_of_search' AS column_name, CAST(length(object_of_search) AS INTEGER) AS length, 1000 AS width, 'reject' AS action FROM search_records WHERE length(object_of_search) > 1000
UNION ALL
SELECT 'search' AS feed, source_file, 'outcome' AS column_name, CAST(length(outcome) AS INTEGER) AS length, 1000 AS width, 'truncate' AS action FROM search_records WHERE length(outcome) > 1000
UNION ALL
SELECT 'search' AS feed, source_file, 'outcome_linked_to_object_of_search' AS column_name, CAST(length(outcome_linked_to_object_of_search) AS INTEGER) AS length, 1000 AS width, 'truncate' AS action FROM search_records WHERE length(outcome_linked_to_object_of_search) > 1000
UNION ALL
SELECT 'search' AS feed, source_file, 'removal_of_more_than_just_outer_clothing' AS column_name, CAST(length(removal_of_more_than_just_outer_clothing) AS INTEGER) AS length, 1000 AS width, 'truncate' AS action FROM search_records WHERE length(removal_of_more_than_just_outer_clothing) > 1000
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'crime_id' AS column_name, CAST(length(crime_id) AS INTEGER) AS length, 200 AS width, 'reject' AS action FROM outcome_records WHERE length(crime_id) > 200
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'month' AS column_name, CAST(length(month) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM outcome_records WHERE length(month) > 50
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'reported_by' AS column_name, CAST(length(reported_by) AS INTEGER) AS length, 200 AS width, 'reject' AS action FROM outcome_records WHERE length(reported_by) > 200
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'falls_within' AS column_name, CAST(length(falls_within) AS INTEGER) AS length, 200 AS width, 'reject' AS action FROM outcome_records WHERE length(falls_within) > 200
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'longitude' AS column_name, CAST(length(longitude) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM outcome_records WHERE length(longitude) > 50
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'latitude' AS column_name, CAST(length(latitude) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM outcome_records WHERE length(latitude) > 50
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'location' AS column_name, CAST(length(location) AS INTEGER) AS length, 100 AS width, 'reject' AS action FROM outcome_records WHERE length(location) > 100
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'lsoa_code' AS column_name, CAST(length(lsoa_code) AS INTEGER) AS length, 50 AS width, 'reject' AS action FROM outcome_records WHERE length(lsoa_code) > 50
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'lsoa_name' AS column_name, CAST(length(lsoa_name) AS INTEGER) AS length, 100 AS width, 'reject' AS action FROM outcome_records WHERE length(lsoa_name) > 100
UNION ALL
SELECT 'outcomes' AS feed, source_file, 'outcome_type' AS column_name, CAST(length(outcome_type) AS INTEGER) AS length, 1000 AS width, 'truncate' AS action FROM outcome_records WHERE length(outcome_type) > 1000
