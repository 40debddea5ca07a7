WITH settings(threshold, shingle_size, hash_count, band_size, do_jaccard, do_all_minhash) AS (
    VALUES (0.7::DOUBLE, 3, 200, 10, TRUE, TRUE)
),
$line_records,
$shingles,
$cells
SELECT * FROM cells
