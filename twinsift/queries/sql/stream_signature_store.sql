WITH settings(shingle_size, hash_count) AS (VALUES (3, 100)),
$line_records,
$shingles,
$signatures
SELECT id, len(words)::INT AS n_words, string_agg(value, ',' ORDER BY pos) AS signature
FROM records JOIN signatures USING (id) GROUP BY ALL
