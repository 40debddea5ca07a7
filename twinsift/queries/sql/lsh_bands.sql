WITH settings(hash_count, band_size) AS (VALUES (NULL::INT, 4)),
$stored_signatures,
$bands
SELECT id AS record_id, band_idx, band_hash FROM bands
