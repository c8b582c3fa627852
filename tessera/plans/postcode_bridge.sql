-- Distinct (postcode, district) pairs from the districts' postcode lists.
SELECT DISTINCT unnest(postcodes) AS postcode, district_id FROM districts
