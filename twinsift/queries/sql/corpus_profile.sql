WITH settings(shingle_size) AS (VALUES (3)),
$split_lines,
records AS MATERIALIZED (
    SELECT corpus, split_lines.id AS name, words, row_number() OVER () AS id FROM split_lines WHERE len(words) >= 3
),
$shingles
SELECT
    corpus,
    count(*) AS n_records,
    count(DISTINCT name) AS n_ids,
    sum(len(words))::BIGINT AS total_words,
    list(len(words) ORDER BY len(words))[(count(*) + 1) // 2]::INT AS median_words,
    max(len(words))::INT AS max_words,
    sum(size)::BIGINT AS total_shingles
FROM records JOIN (SELECT id, count(*) AS size FROM shingles GROUP BY id) USING (id)
GROUP BY corpus
