-- Upsert over batches in loaded_at order: latest row per school wins.
SELECT school_id, name, postcode, regime, loaded_at FROM schools
QUALIFY row_number() OVER (PARTITION BY school_id
  ORDER BY loaded_at DESC, name DESC NULLS LAST, postcode DESC NULLS LAST, regime DESC NULLS LAST) = 1
