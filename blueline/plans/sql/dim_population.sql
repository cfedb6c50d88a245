-- Population dimension keyed 1..N in (year, LSOA) order.
SELECT CAST(row_number() OVER (ORDER BY year, lsoa_code) AS BIGINT) AS id, year, lsoa_code, population FROM (
    SELECT TRY_CAST(regexp_extract(sheet, 'Mid-([0-9]{4})', 1) AS INTEGER) AS year, code AS lsoa_code,
           CASE WHEN TRY_CAST(regexp_extract(sheet, 'Mid-([0-9]{4})', 1) AS INTEGER) = 2011
                THEN people_per_sq_km * area_sq_km ELSE CAST(mid_year_population AS DOUBLE) END AS population
    FROM lsoa_population
)
