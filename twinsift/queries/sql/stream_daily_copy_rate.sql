WITH settings(shingle_size, hash_count) AS (VALUES (3, 100)),
$archive_and_submissions,
$shingles,
$signatures,
$estimated,
copies AS (SELECT DISTINCT id_b FROM estimated WHERE id_a[1] = 'a' AND estimate >= 0.8)
SELECT
    feed,
    written_at::DATE AS day,
    count(*) AS n_submissions,
    count(id_b) AS n_copies,
    count(id_b) / count(*) AS copy_rate
FROM sent LEFT JOIN copies ON id_b = 's' || submission_id
WHERE feed IS NOT NULL AND written_at IS NOT NULL GROUP BY feed, day
