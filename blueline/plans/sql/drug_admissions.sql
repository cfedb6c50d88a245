-- Drug-related admissions per year, region and gender from two sheets joined.
WITH admissions_mental_long AS (
    SELECT trim(r.f1) AS region_code, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 22, 't': f22}, {'i': 23, 't': f23}, {'i': 24, 't': f24}, {'i': 25, 't': f25}, {'i': 26, 't': f26}]) AS c FROM sheet_grid r
    WHERE r.sheet_id = 'admissions_mental' AND r.row_no >= 2 AND trim(r.f1) IN (SELECT RGN11CD FROM lsoa_lookup)
), admissions_mental_hdr AS (
    SELECT h.i, CAST(regexp_extract(trim(h.t), '^([0-9]{4}) (Male|Female)$', 1) AS INTEGER) AS year,
           regexp_extract(trim(h.t), '^([0-9]{4}) (Male|Female)$', 2) AS gender
    FROM (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 22, 't': f22}, {'i': 23, 't': f23}, {'i': 24, 't': f24}, {'i': 25, 't': f25}, {'i': 26, 't': f26}]) AS h FROM sheet_grid WHERE sheet_id = 'admissions_mental' AND row_no = 1)
    WHERE regexp_full_match(trim(h.t), '[0-9]{4} (Male|Female)')
), admissions_mental AS (
    SELECT x.year, l.region_code, x.gender, CAST(trunc(CASE WHEN regexp_full_match(trim(l.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(l.c.t) AS DOUBLE) END) AS INTEGER) AS mental_admissions
    FROM admissions_mental_long l JOIN admissions_mental_hdr x ON l.c.i = x.i
), admissions_poisoning_long AS (
    SELECT trim(r.f1) AS region_code, unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 22, 't': f22}, {'i': 23, 't': f23}, {'i': 24, 't': f24}, {'i': 25, 't': f25}, {'i': 26, 't': f26}]) AS c FROM sheet_grid r
    WHERE r.sheet_id = 'admissions_poisoning' AND r.row_no >= 2 AND trim(r.f1) IN (SELECT RGN11CD FROM lsoa_lookup)
), admissions_poisoning_hdr AS (
    SELECT h.i, CAST(regexp_extract(trim(h.t), '^([0-9]{4}) (Male|Female)$', 1) AS INTEGER) AS year,
           regexp_extract(trim(h.t), '^([0-9]{4}) (Male|Female)$', 2) AS gender
    FROM (SELECT unnest([{'i': 2, 't': f2}, {'i': 3, 't': f3}, {'i': 4, 't': f4}, {'i': 5, 't': f5}, {'i': 6, 't': f6}, {'i': 7, 't': f7}, {'i': 8, 't': f8}, {'i': 9, 't': f9}, {'i': 10, 't': f10}, {'i': 11, 't': f11}, {'i': 12, 't': f12}, {'i': 13, 't': f13}, {'i': 14, 't': f14}, {'i': 15, 't': f15}, {'i': 16, 't': f16}, {'i': 17, 't': f17}, {'i': 18, 't': f18}, {'i': 19, 't': f19}, {'i': 20, 't': f20}, {'i': 21, 't': f21}, {'i': 22, 't': f22}, {'i': 23, 't': f23}, {'i': 24, 't': f24}, {'i': 25, 't': f25}, {'i': 26, 't': f26}]) AS h FROM sheet_grid WHERE sheet_id = 'admissions_poisoning' AND row_no = 1)
    WHERE regexp_full_match(trim(h.t), '[0-9]{4} (Male|Female)')
), admissions_poisoning AS (
    SELECT x.year, l.region_code, x.gender, CAST(trunc(CASE WHEN regexp_full_match(trim(l.c.t), '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(l.c.t) AS DOUBLE) END) AS INTEGER) AS poisoning_admissions
    FROM admissions_poisoning_long l JOIN admissions_poisoning_hdr x ON l.c.i = x.i
),
names AS (SELECT RGN11CD AS region_code, min(RGN11NM) AS region_name FROM lsoa_lookup GROUP BY 1)
SELECT m.year, m.region_code, n.region_name, m.gender, m.mental_admissions, p.poisoning_admissions
FROM admissions_mental m JOIN admissions_poisoning p USING (year, region_code, gender) JOIN names n USING (region_code)
