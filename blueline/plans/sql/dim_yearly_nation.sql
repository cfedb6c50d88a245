-- Yearly national dimension before 2018 with 36 firearm and knife measures.
WITH cal AS (SELECT DISTINCT CAST(year(d) AS INTEGER) AS year FROM (SELECT unnest(generate_series(DATE '2005-01-01', DATE '2018-10-01', INTERVAL 1 MONTH)) AS d)),
inj AS (
WITH rows AS (
    SELECT trim(f1) AS label, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}]) AS c FROM sheet_grid WHERE sheet_id = 'firearm_injuries' AND row_no >= 2 AND row_no <= 11
), hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}]) AS h FROM sheet_grid WHERE sheet_id = 'firearm_injuries' AND row_no = 1),
cellv AS (
    SELECT label, TRY_CAST(regexp_extract(hdr.h.t, 'Mar ''([0-9]{2})', 1) AS INTEGER) + 2000 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(rows.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(rows.c.t) AS DOUBLE) END) AS BIGINT) AS v FROM rows JOIN hdr ON rows.c.i = hdr.h.i
), agg AS (
    SELECT year,
           CAST(sum(CASE WHEN label = 'Fatal injury4' THEN v END) AS BIGINT) AS "fatal",
           CAST(sum(CASE WHEN label = 'Serious injury5' THEN v END) AS BIGINT) AS "serious",
           CAST(sum(CASE WHEN label = 'Slight injury' THEN v END) AS BIGINT) AS "lesser",
           CAST(sum(CASE WHEN label = 'No injury' THEN v END) AS BIGINT) AS "no_injury",
           bool_or(v IS NOT NULL) AS any_number
    FROM cellv WHERE year IS NOT NULL GROUP BY year
)
SELECT year, fatal, serious, lesser, no_injury FROM agg WHERE any_number AND year BETWEEN 2003 AND 2017
), loc AS (
WITH rows AS (
    SELECT trim(f1) AS label, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}]) AS c FROM sheet_grid WHERE sheet_id = 'firearm_locations' AND row_no >= 2
), hdr AS (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}]) AS h FROM sheet_grid WHERE sheet_id = 'firearm_locations' AND row_no = 1),
cellv AS (
    SELECT label, TRY_CAST(regexp_extract(hdr.h.t, 'Mar ''([0-9]{2})', 1) AS INTEGER) + 2000 AS year, CAST(trunc(CASE WHEN regexp_full_match(trim(rows.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(rows.c.t) AS DOUBLE) END) AS BIGINT) AS v FROM rows JOIN hdr ON rows.c.i = hdr.h.i
), agg AS (
    SELECT year,
           CAST(sum(CASE WHEN label = 'Shop, stall etc.' THEN v END) AS BIGINT) AS "shop",
           CAST(sum(CASE WHEN label = 'Garage, service station' THEN v END) AS BIGINT) AS "garage",
           CAST(sum(CASE WHEN label = 'Post Office' THEN v END) AS BIGINT) AS "post_office",
           CAST(sum(CASE WHEN label = 'Residential2' THEN v END) AS BIGINT) AS "residential",
           CAST(sum(CASE WHEN label = 'Public highway' THEN v END) AS BIGINT) AS "road",
           CAST(sum(CASE WHEN label = 'Other premises or open space' THEN v END) AS BIGINT) AS "other",
           CAST(sum(CASE WHEN label = 'Bank' THEN v END) AS BIGINT) AS "b1",
           CAST(sum(CASE WHEN label = 'Building society' THEN v END) AS BIGINT) AS "b2",
           bool_or(v IS NOT NULL) AS any_number
    FROM cellv WHERE year IS NOT NULL GROUP BY year
)
SELECT year, shop, garage, post_office, b1 + b2 AS bank, residential, road, other FROM agg WHERE any_number
), typ AS (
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
), kt AS (
SELECT TRY_CAST(regexp_extract(f1, '/([0-9]{2})', 1) AS INTEGER) + 2000 AS year,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f2), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f2) AS DOUBLE) END) AS INTEGER) AS murder,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f3), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f3) AS DOUBLE) END) AS INTEGER) AS attempted_murder,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS threats_to_kill,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS assault_with_injury,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS robbery,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS rape,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS sexual_assault
FROM sheet_grid
WHERE sheet_id = 'knife_offence_types' AND row_no >= 2
  AND NOT coalesce(starts_with(trim(f1), 'Year ending'), false)
), kage AS (
SELECT TRY_CAST(regexp_extract(right(trim(f1), 4), '^([0-9]{4})$', 1) AS INTEGER) AS year,
       CASE WHEN starts_with(trim(f1), 'Q1') THEN 1 WHEN starts_with(trim(f1), 'Q2') THEN 2
            WHEN starts_with(trim(f1), 'Q3') THEN 3 ELSE 4 END AS quarter,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f2), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f2) AS DOUBLE) END) AS INTEGER) AS minors,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f3), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f3) AS DOUBLE) END) AS INTEGER) AS adults
FROM sheet_grid
WHERE sheet_id = 'knife_quarters' AND row_no >= 2 AND f1 IS NOT NULL
), kout AS (
SELECT TRY_CAST(regexp_extract(right(trim(f1), 4), '^([0-9]{4})$', 1) AS INTEGER) AS year,
       CASE WHEN starts_with(trim(f1), 'Q1') THEN 1 WHEN starts_with(trim(f1), 'Q2') THEN 2
            WHEN starts_with(trim(f1), 'Q3') THEN 3 ELSE 4 END AS quarter,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f4), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f4) AS DOUBLE) END) AS INTEGER) AS immediate_custody,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f5), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f5) AS DOUBLE) END) AS INTEGER) AS suspended_sentence,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f6), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f6) AS DOUBLE) END) AS INTEGER) AS community_sentence,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f7), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f7) AS DOUBLE) END) AS INTEGER) AS caution,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f8), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f8) AS DOUBLE) END) AS INTEGER) AS fine,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f9), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f9) AS DOUBLE) END) AS INTEGER) AS discharge,
       CAST(trunc(CASE WHEN regexp_full_match(trim(f10), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(f10) AS DOUBLE) END) AS INTEGER) AS otherwise_dealt_with
FROM sheet_grid
WHERE sheet_id = 'knife_quarters' AND row_no >= 2 AND f1 IS NOT NULL
), ka AS (SELECT year, sum(minors) AS knife_minors, sum(adults) AS knife_adults FROM kage WHERE year BETWEEN 2008 AND 2016 GROUP BY year),
ko AS (
    SELECT year, sum(immediate_custody) AS knife_custody, sum(suspended_sentence) AS knife_suspended,
           sum(community_sentence) AS knife_community, sum(caution) AS knife_caution, sum(fine) AS knife_fine,
           sum(discharge) AS knife_discharge, sum(otherwise_dealt_with) AS knife_otherwise
    FROM kout WHERE year BETWEEN 2008 AND 2016 GROUP BY year
), kt2 AS (
    SELECT year, min(murder) AS knife_murder, min(attempted_murder) AS knife_attempted_murder,
           min(threats_to_kill) AS knife_threats, min(assault_with_injury) AS knife_assault, min(robbery) AS knife_robbery,
           min(rape) AS knife_rape, min(sexual_assault) AS knife_sexual_assault
    FROM kt GROUP BY year
), rows AS (
    SELECT c.year,
           inj.fatal AS fatal_injuries, inj.serious AS serious_injuries, inj.lesser AS lesser_injuries, inj.no_injury AS no_injuries,
           loc.shop AS loc_shop, loc.garage AS loc_garage, loc.post_office AS loc_post_office, loc.bank AS loc_bank,
           loc.residential AS loc_residential, loc.road AS loc_road, loc.other AS loc_other,
           typ.homicide AS type_homicide, typ.attempted_murder AS type_attempted_murder, typ.other_violence AS type_other_violence,
           typ.robbery AS type_robbery, typ.burglary AS type_burglary, typ.criminal_damage AS type_criminal_damage,
           typ.public_fear AS type_public_fear, typ.possession AS type_possession, typ.other AS type_other,
           ka.knife_minors, ka.knife_adults, ko.knife_custody, ko.knife_suspended, ko.knife_community, ko.knife_caution,
           ko.knife_fine, ko.knife_discharge, ko.knife_otherwise, kt2.knife_murder, kt2.knife_attempted_murder,
           kt2.knife_threats, kt2.knife_assault, kt2.knife_robbery, kt2.knife_rape, kt2.knife_sexual_assault
    FROM cal c LEFT JOIN inj USING (year) LEFT JOIN loc USING (year) LEFT JOIN typ USING (year)
    LEFT JOIN ka USING (year) LEFT JOIN ko USING (year) LEFT JOIN kt2 USING (year)
    WHERE c.year < 2018
)
SELECT CAST(row_number() OVER (ORDER BY year) AS BIGINT) AS id, year, COLUMNS(* EXCLUDE (year))::BIGINT FROM rows
