WITH settings(threshold, shingle_size, hash_count, band_size, do_jaccard, do_all_minhash) AS (
    VALUES (0.8::DOUBLE, 1, 100, 4, TRUE, TRUE)
),
records AS (
    SELECT pieces[1] AS id, first(pieces[2:] ORDER BY line, sep) AS words
    FROM (SELECT *, list_filter(string_split(line, sep), lambda piece: piece != '') AS pieces FROM delimited_lines)
    WHERE sep != '' AND len(pieces) > 1 GROUP BY id
),
$shingles,
$cells
SELECT * FROM cells
