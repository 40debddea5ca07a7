WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$line_records,
$shingles,
$signatures,
$estimated,
$banded
SELECT id_a, id_b, n_bands, estimate FROM estimated JOIN banded USING (id_a, id_b) WHERE estimate >= 0.8
