WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$submission_records,
$shingles,
$scores,
members AS (SELECT id, batch_id FROM records SEMI JOIN sizes USING (id))
SELECT a.batch_id, a.id AS id_a, b.id AS id_b, coalesce(jaccard, 0) AS jaccard, coalesce(estimate, 0) AS estimate
FROM members a JOIN members b ON a.batch_id = b.batch_id AND a.id < b.id
LEFT JOIN scores ON scores.id_a = a.id AND scores.id_b = b.id
