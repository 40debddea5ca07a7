WITH settings(threshold, shingle_size, hash_count, band_size, do_jaccard, do_all_minhash) AS (
    VALUES (0.8::DOUBLE, 3, 100, 5, FALSE, TRUE)
),
$line_records,
$shingles,
$cells
SELECT * FROM cells
