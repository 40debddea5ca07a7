WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$split_lines,
records AS (
    SELECT {'corpus': corpus, 'name': split_lines.id} AS id, arg_min(words, line) AS words
    FROM split_lines WHERE len(words) >= 3 GROUP BY 1
),
$shingles,
$signatures,
$estimated,
$banded
SELECT id_a.corpus AS corpus, id_a.name AS id_a, id_b.name AS id_b, estimate
FROM (SELECT * FROM estimated JOIN banded USING (id_a, id_b))
WHERE id_a.corpus = id_b.corpus AND estimate >= 0.8
