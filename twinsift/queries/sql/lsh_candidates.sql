WITH settings(hash_count, band_size) AS (VALUES (NULL::INT, 4)),
$stored_signatures,
$banded
SELECT * FROM banded
