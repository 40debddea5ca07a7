WITH settings(hash_count) AS (VALUES (100)),
$stored_signatures,
$estimated,
bands AS (
    SELECT id, band_idx, list_reduce(
        list(value::BIGINT ORDER BY pos), lambda h, v: ((31 * h + v + 2147483648) & 4294967295) - 2147483648, band_idx
    ) AS band_hash
    FROM (SELECT *, pos // 4 AS band_idx FROM signatures) WHERE pos % 4 != band_idx % 4 GROUP BY id, band_idx
),
candidates AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS n_bands
    FROM bands a JOIN bands b ON a.band_idx = b.band_idx AND a.band_hash = b.band_hash AND a.id < b.id GROUP BY ALL
)
SELECT id_a, id_b, n_bands, coalesce(e.estimate, 0) AS estimate, coalesce(e.estimate >= 0.7, FALSE) AS is_match
FROM candidates LEFT JOIN estimated e USING (id_a, id_b)
