WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$article_records,
$shingles,
$index_lists
SELECT id AS article_id, len(words)::INT AS n_words, signature, band_hashes FROM records JOIN index_lists USING (id)
