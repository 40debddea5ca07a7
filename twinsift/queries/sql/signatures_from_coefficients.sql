WITH $sent_shingles
SELECT id AS record_id, hash_id, min($affine_hash)::INT AS min_hash FROM shingles, hash_coefficients GROUP BY ALL
