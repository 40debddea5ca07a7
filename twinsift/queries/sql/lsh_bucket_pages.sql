WITH settings(hash_count, band_size) AS (VALUES (NULL::INT, 4)),
$stored_signatures,
$bands
SELECT band_idx, band_hash, page, string_agg(id, ',' ORDER BY id) AS record_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY band_idx, band_hash ORDER BY id) - 1) // 25 AS page FROM bands)
GROUP BY ALL
