WITH settings(threshold, shingle_size, hash_count, band_size, do_jaccard, do_all_minhash) AS (
    VALUES (0.8::DOUBLE, 3, 100, 4, TRUE, TRUE)
),
records AS (SELECT id, $body_words FROM (SELECT doc_id::VARCHAR AS id, text AS body FROM documents)),
$shingles,
$comparison
SELECT * FROM comparison
