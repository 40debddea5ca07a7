WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$archive_and_submissions,
$shingles,
$signatures,
$estimated,
$banded
SELECT submission_id, id_a[2:] AS article_id, feed, estimate
FROM estimated JOIN banded USING (id_a, id_b) JOIN sent ON id_b = 's' || submission_id
WHERE id_a[1] = 'a' AND estimate >= 0.8
