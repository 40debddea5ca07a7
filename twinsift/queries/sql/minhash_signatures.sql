WITH settings(hash_count) AS (VALUES (100)),
$sent_shingles,
$signatures
SELECT id AS record_id, pos, value AS min_hash FROM signatures
