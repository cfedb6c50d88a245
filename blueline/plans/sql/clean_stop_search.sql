-- Typed stop-and-search rows, times rounded to the minute, recoded, without ethnicity.
WITH r AS (
    SELECT *, TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(latitude AS DOUBLE) AS lat,
           substr(search_date, 1, 19) AS t19
    FROM search_records
)
SELECT lon AS longitude, lat AS latitude,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'lon': lon, 'lat': lat} END AS point,
       search_type,
       CASE WHEN regexp_full_match(t19, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN date_trunc('minute', try_strptime(replace(t19, 'T', ' '), '%Y-%m-%d %H:%M:%S') + INTERVAL 30 SECOND)
       END AS searched_at,
       CASE part_of_a_policing_operation WHEN 'True' THEN true WHEN 'False' THEN false END AS police_operation,
       gender,
       CASE age_range WHEN 'under 10' THEN '0-10' WHEN 'over 34' THEN '34+' ELSE age_range END AS age_range,
       legislation,
       CASE WHEN object_of_search IN ('Article for use in theft', 'Stolen goods') THEN 'Theft'
            WHEN object_of_search IN ('Controlled drugs', 'Psychoactive substances') THEN 'Drugs'
            WHEN object_of_search IN ('Crossbows', 'Offensive weapons', 'Anything to threaten or harm anyone', 'Firearms') THEN 'Weapons'
            WHEN object_of_search IN ('Articles for use in criminal damage') THEN 'Criminal damage'
            ELSE object_of_search END AS object_of_search,
       outcome, source_file
FROM r
