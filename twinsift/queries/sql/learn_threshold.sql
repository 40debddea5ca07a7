WITH settings(shingle_size, hash_count) AS (VALUES (3, 100)),
$article_records,
$shingles,
$signatures,
$exact,
$estimated,
usable AS (
    SELECT review_id % 5 = 0 AS held_out, is_copy, least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b
    FROM pair_reviews WHERE is_copy IS NOT NULL AND id_a IN (SELECT id FROM sizes) AND id_b IN (SELECT id FROM sizes)
),
calls AS (
    SELECT
        *,
        is_copy != (coalesce(if(method = 'jaccard', jaccard, estimate), (id_a = id_b)::INT) >= percent / 100) AS wrong
    FROM (SELECT unnest(['jaccard', 'estimate']) AS method, range::INT AS percent FROM range(1, 101))
    LEFT JOIN (SELECT * FROM usable LEFT JOIN exact USING (id_a, id_b) LEFT JOIN estimated USING (id_a, id_b)) ON TRUE
)
SELECT
    method,
    percent AS threshold_pct,
    count(*) FILTER (NOT held_out) AS n_train,
    count(*) FILTER (wrong AND NOT held_out) AS train_errors,
    count(*) FILTER (held_out) AS n_test,
    count(*) FILTER (wrong AND held_out) AS test_errors
FROM calls GROUP BY method, percent
QUALIFY row_number() OVER (PARTITION BY method ORDER BY train_errors, percent DESC) = 1
