WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 200, 10)),
$article_records,
$shingles,
$scores,
calls AS (
    SELECT method, jaccard >= 0.7 AS is_true, estimate >= 0.7 AND (method = 'minhash' OR n_bands > 0) AS found
    FROM (VALUES ('minhash'), ('lsh')) AS methods(method) LEFT JOIN scores ON TRUE
)
SELECT
    method,
    count(*) FILTER (found AND is_true) AS n_right,
    count(*) FILTER (found AND NOT is_true) AS n_wrong,
    count(*) FILTER (is_true AND NOT found) AS n_missed,
    n_right / nullif(n_right + n_wrong, 0) AS precision,
    n_right / nullif(n_right + n_missed, 0) AS recall
FROM calls GROUP BY method
