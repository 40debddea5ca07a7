WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$changed_records,
$shingles,
$index_lists
SELECT id AS article_id, change_id, signature, band_hashes FROM records JOIN index_lists USING (id)
