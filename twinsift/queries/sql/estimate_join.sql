WITH settings(hash_count) AS (VALUES (100)),
$stored_signatures,
$estimated
SELECT * FROM estimated WHERE estimate >= 0.7
