WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$submission_records,
$shingles,
$signatures,
$estimated,
$banded,
timely AS (SELECT id, written_at FROM records WHERE abs(epoch_us(received_at) - epoch_us(written_at)) <= 86400000000),
gaps AS (
    SELECT id_a, id_b, estimate, abs(epoch_us(a.written_at) - epoch_us(b.written_at)) AS gap
    FROM estimated JOIN banded USING (id_a, id_b) JOIN timely a ON a.id = id_a JOIN timely b ON b.id = id_b
)
SELECT id_a, id_b, estimate, gap // 1000000 AS gap_seconds FROM gaps WHERE estimate >= 0.8 AND gap <= 86400000000
