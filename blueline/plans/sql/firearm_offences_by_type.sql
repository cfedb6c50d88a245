-- Firearm offences per year by type (first seventeen data rows), attempted murder stitched.
WITH rows AS (
    SELECT trim(f1) AS label, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}]) AS c FROM sheet_grid WHERE sheet_id = 'firearm_offence_types' AND row_no >= 2 AND row_no <= 18
), hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}]) AS h FROM sheet_grid WHERE sheet_id = 'firearm_offence_types' AND row_no = 1),
cellv AS (
    SELECT label, TRY_CAST(regexp_extract(hdr.h.t, 'Mar ''([0-9]{2})', 1) AS INTEGER) + 2000 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(rows.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(rows.c.t) AS DOUBLE) END) AS BIGINT) AS v FROM rows JOIN hdr ON rows.c.i = hdr.h.i
), agg AS (
    SELECT year,
           CAST(sum(CASE WHEN label = 'Homicide3' THEN v END) AS BIGINT) AS "homicide",
           CAST(sum(CASE WHEN label = 'Other' THEN v END) AS BIGINT) AS "other_violence",
           CAST(sum(CASE WHEN label = 'Robbery' THEN v END) AS BIGINT) AS "robbery",
           CAST(sum(CASE WHEN label = 'Burglary' THEN v END) AS BIGINT) AS "burglary",
           CAST(sum(CASE WHEN label = 'Criminal damage' THEN v END) AS BIGINT) AS "criminal_damage",
           CAST(sum(CASE WHEN label = 'Public fear, alarm or distress' THEN v END) AS BIGINT) AS "public_fear",
           CAST(sum(CASE WHEN label = 'Possession of weapons' THEN v END) AS BIGINT) AS "possession",
           CAST(sum(CASE WHEN label = 'Other firearm offences' THEN v END) AS BIGINT) AS "other",
           CAST(sum(CASE WHEN label = 'Attempted murder and other most serious violence' THEN v END) AS BIGINT) AS "am1",
           CAST(sum(CASE WHEN label = 'Attempted murder and GBH with intent offences4' THEN v END) AS BIGINT) AS "am2",
           CAST(sum(CASE WHEN label = 'Attempted murder, assault with intent to cause serious harm and endangering life4' THEN v END) AS BIGINT) AS "am3",
           bool_or(v IS NOT NULL) AS any_number
    FROM cellv WHERE year IS NOT NULL GROUP BY year
)
SELECT year, homicide, coalesce(am1, am2, am3) AS attempted_murder, other_violence, robbery, burglary, criminal_damage, public_fear, possession, other FROM agg WHERE any_number
