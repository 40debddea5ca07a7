WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 200, 10)),
$article_records,
$shingles,
$scores
SELECT *, CASE
    WHEN estimate < 0.7 THEN 'underestimated'
    WHEN jaccard < 0.7 THEN 'overestimated'
    WHEN n_bands = 0 THEN 'missed_by_bands' END AS reason
FROM scores WHERE greatest(jaccard, estimate) >= 0.7 AND reason IS NOT NULL
