WITH settings(shingle_size) AS (VALUES (3)),
$archive_and_submissions,
$shingles,
$exact
SELECT id_b[2:] AS submission_id, id_a[2:] AS article_id, n_shared, jaccard
FROM exact WHERE id_a[1] != id_b[1] AND jaccard >= 0.7
