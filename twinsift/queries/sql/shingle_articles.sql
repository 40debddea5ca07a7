WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles
SELECT
    id AS article_id,
    n_words,
    count(shingle)::INT AS n_shingles,
    string_agg(shingle, ',' ORDER BY shingle) AS shingles
FROM (SELECT id, len(words)::INT AS n_words FROM records) LEFT JOIN shingles USING (id)
GROUP BY id, n_words
