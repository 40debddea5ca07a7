WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles,
$exact
SELECT percent::INT AS threshold_pct, count(id) // 2 AS n_pairs, count(DISTINCT id) AS n_articles
FROM range(50, 101, 5) AS thresholds(percent) LEFT JOIN near ON 100 * n_shared >= percent * n_union
GROUP BY percent
