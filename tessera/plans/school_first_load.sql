-- Insert-ignore over batches in loaded_at order: earliest row per school wins.
SELECT school_id, name, postcode, regime, loaded_at FROM schools
QUALIFY row_number() OVER (PARTITION BY school_id
  ORDER BY loaded_at, name NULLS FIRST, postcode NULLS FIRST, regime NULLS FIRST) = 1
