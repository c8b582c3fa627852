-- Per postcode, the clean schools there sorted by school_id.
WITH t AS (
  SELECT school_id,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(postcode, '^\s+|\s+$', '', 'g') AS postcode,
         regime, loaded_at
  FROM schools
), clean AS (
  SELECT * FROM t
  WHERE name IS NOT NULL AND name <> '' AND postcode IS NOT NULL AND postcode <> ''
  QUALIFY row_number() OVER (PARTITION BY school_id
    ORDER BY loaded_at DESC, name DESC NULLS LAST, postcode DESC NULLS LAST, regime DESC NULLS LAST) = 1
)
SELECT postcode, count(*) AS count,
       list({'school_id': school_id, 'name': name, 'regime': regime} ORDER BY school_id) AS schools
FROM clean GROUP BY postcode
