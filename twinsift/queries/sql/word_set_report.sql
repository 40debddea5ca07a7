WITH settings(threshold, shingle_size, hash_count, band_size, do_jaccard, do_all_minhash) AS (
    VALUES (0.8::DOUBLE, 1, 100, 4, TRUE, TRUE)
),
$line_records,
$shingles,
$cells
SELECT * FROM cells
