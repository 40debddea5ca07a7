WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 10)),
$submission_records,
$shingles,
$signatures,
$bands
SELECT
    written_at::DATE AS day,
    hour(written_at)::INT AS hour,
    band_idx,
    band_hash,
    count(*) AS n_submissions,
    min(id) AS first_id
FROM records JOIN bands USING (id) WHERE written_at IS NOT NULL
GROUP BY ALL HAVING n_submissions >= 5
