-- Population per LSOA and mid-year; 2011 is density times area.
WITH p AS (
    SELECT *, TRY_CAST(regexp_extract(sheet, 'Mid-([0-9]{4})', 1) AS INTEGER) AS year FROM lsoa_population
)
SELECT year, code AS lsoa_code, trim(name) AS lsoa_name, area_sq_km AS area_km2, people_per_sq_km AS density,
       CASE WHEN year = 2011 THEN people_per_sq_km * area_sq_km ELSE CAST(mid_year_population AS DOUBLE) END AS population
FROM p
