WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles
SELECT
    shingle,
    count(DISTINCT run) AS n_runs,
    min(array_to_string(run, ' ')) AS first_run,
    max(array_to_string(run, ' ')) AS last_run,
    count(DISTINCT id) AS n_articles
FROM runs JOIN run_hashes USING (run)
GROUP BY shingle HAVING n_runs > 1
