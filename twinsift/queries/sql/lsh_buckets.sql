WITH settings(hash_count, band_size) AS (VALUES (NULL::INT, 4)),
$stored_signatures,
$bands
SELECT band_idx, band_hash, count(*) AS n_records, string_agg(id, ',' ORDER BY id) AS record_ids FROM bands GROUP BY ALL
