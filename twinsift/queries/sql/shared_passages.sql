WITH settings(shingle_size) AS (VALUES (3)),
$archive_and_submissions,
$shingles,
$exact,
hits AS (
    SELECT id_a, id_b, word_no, word_no - row_number() OVER (PARTITION BY id_a, id_b ORDER BY word_no) AS stretch
    FROM exact
    JOIN (SELECT id AS id_b, word_no, shingle FROM runs JOIN run_hashes USING (run)) USING (id_b)
    JOIN shingles source(id_a, shingle) USING (id_a, shingle)
    WHERE id_a[1] != id_b[1] AND jaccard >= 0.3
),
stretches AS (
    SELECT id_a, id_b, min(word_no)::INT AS first_word, max(word_no)::INT + 2 AS last_word
    FROM hits GROUP BY id_a, id_b, stretch
)
SELECT
    id_b[2:] AS submission_id,
    id_a[2:] AS article_id,
    first_word,
    last_word,
    array_to_string(words[first_word:last_word], ' ') AS passage
FROM stretches JOIN records ON id = id_b
