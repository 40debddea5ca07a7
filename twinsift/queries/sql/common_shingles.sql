WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles
SELECT
    row_number() OVER (ORDER BY count(DISTINCT id) DESC, shingle)::INT AS place,
    shingle,
    count(DISTINCT id) AS n_articles,
    count(DISTINCT feed) AS n_feeds,
    min(text) AS shingle_text
FROM runs JOIN run_hashes USING (run) JOIN records USING (id)
GROUP BY shingle QUALIFY place <= 1000
