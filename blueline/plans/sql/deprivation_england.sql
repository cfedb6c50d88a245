-- English deprivation ranks per LSOA.
SELECT lsoa_code_2011 AS lsoa_code, lsoa_name_2011 AS lsoa_name,
       CAST(imd_rank AS INTEGER) AS imd_rank, CAST(income_rank AS INTEGER) AS income_rank,
       CAST(employment_rank AS INTEGER) AS employment_rank, CAST(education_rank AS INTEGER) AS education_rank,
       CAST(health_rank AS INTEGER) AS health_rank, CAST(crime_rank AS INTEGER) AS crime_rank,
       CAST(barriers_rank AS INTEGER) AS housing_rank,
       CAST(living_environment_rank AS INTEGER) AS living_environment_rank
FROM deprivation_england
