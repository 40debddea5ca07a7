WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$archive_and_submissions,
$shingles,
$signatures,
$estimated,
$banded,
candidates AS (
    SELECT id_b[2:] AS submission_id, id_a[2:] AS article_id, if(estimate >= 0.8, estimate, NULL) AS matching
    FROM banded LEFT JOIN estimated USING (id_a, id_b) WHERE id_a[1] != id_b[1]
)
SELECT
    submission_id,
    count(article_id) AS n_candidates,
    count(matching) AS n_matches,
    first(article_id ORDER BY matching DESC, article_id) FILTER (matching IS NOT NULL) AS best_id,
    max(matching) AS best_estimate
FROM sent LEFT JOIN candidates USING (submission_id) GROUP BY submission_id
