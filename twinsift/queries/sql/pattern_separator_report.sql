WITH settings(threshold, shingle_size, hash_count, band_size, do_jaccard, do_all_minhash) AS (
    VALUES (0.8::DOUBLE, 3, 100, 4, TRUE, TRUE)
),
records AS (
    SELECT pieces[1] AS id, arg_min(pieces[2:], line) AS words
    FROM (SELECT line, regexp_extract_all(line, '[^ \t]+') AS pieces FROM corpus_lines), settings
    WHERE len(pieces) > shingle_size GROUP BY id
),
$shingles,
$cells
SELECT * FROM cells
