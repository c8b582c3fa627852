-- Hospitals per district code: count, names by arrival, first-seen funding kinds.
WITH h AS (
  SELECT record_no, name,
    CASE WHEN regexp_full_match(regexp_replace(district_code, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN CAST(regexp_replace(district_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS district_id,
    CASE WHEN funding IS NULL OR funding = '' THEN 'No especificado' ELSE funding END AS kind
  FROM places WHERE dataset = 'hospitals' AND kind = 'Hospital'
), k AS (
  SELECT district_id, kind, min(record_no) AS first_no FROM h WHERE district_id IS NOT NULL GROUP BY ALL
), f AS (
  SELECT district_id, string_agg(kind, ', ' ORDER BY first_no) AS funding_types FROM k GROUP BY district_id
)
SELECT h.district_id, count(*) AS hospitals, string_agg(name, ', ' ORDER BY record_no) AS hospital_names,
       any_value(f.funding_types) AS funding_types
FROM h JOIN f USING (district_id)
WHERE h.district_id IS NOT NULL
GROUP BY h.district_id
