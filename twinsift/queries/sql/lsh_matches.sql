WITH settings(hash_count, band_size) AS (VALUES (100, 4)),
$stored_signatures,
$estimated,
$banded
SELECT * FROM estimated SEMI JOIN banded USING (id_a, id_b) WHERE estimate >= 0.7
