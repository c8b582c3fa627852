-- Every hospital row with its text district code resolved to a district.
WITH h AS (
  SELECT record_no, district_code,
    CASE WHEN regexp_full_match(regexp_replace(district_code, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN CAST(regexp_replace(district_code, '^\s+|\s+$', '', 'g') AS BIGINT) END AS code_value
  FROM places WHERE dataset = 'hospitals'
)
SELECT h.record_no, h.district_code, h.code_value, d.district_id, d.name AS district_name
FROM h LEFT JOIN districts d ON d.district_id = h.code_value
