WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$changed_records,
$shingles,
$signatures,
$estimated,
$banded
SELECT * FROM estimated SEMI JOIN banded USING (id_a, id_b) WHERE estimate >= 0.8
