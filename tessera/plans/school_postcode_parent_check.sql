-- School rows whose trimmed postcode is one of the district postcodes.
SELECT school_id, name, regexp_replace(postcode, '^\s+|\s+$', '', 'g') AS postcode, regime, loaded_at
FROM schools
WHERE regexp_replace(postcode, '^\s+|\s+$', '', 'g') IN (SELECT unnest(postcodes) FROM districts)
