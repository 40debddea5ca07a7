WITH settings(hash_count, band_size) AS (VALUES (100, 4)),
$stored_signatures,
$estimated,
$banded
SELECT id_a, id_b, estimate AS minhash, if(n_bands > 0, estimate, NULL) AS lsh
FROM estimated LEFT JOIN banded USING (id_a, id_b) WHERE estimate >= 0.7
