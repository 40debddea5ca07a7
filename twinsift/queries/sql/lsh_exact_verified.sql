WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 5)),
$article_records,
$shingles,
$scores
SELECT id_a, id_b, jaccard, estimate FROM scores WHERE n_bands > 0 AND jaccard >= 0.7
