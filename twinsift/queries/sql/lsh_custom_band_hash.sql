WITH settings(hash_count) AS (VALUES (NULL::INT)),
$stored_signatures,
bands AS (
    SELECT id, band_idx::INT AS band_idx, list_reduce(
        list(value::BIGINT ORDER BY pos), lambda h, v: ((31 * h + v + 2147483648) & 4294967295) - 2147483648, band_idx
    )::INT AS band_hash
    FROM (SELECT *, pos // 3 AS band_idx FROM signatures) GROUP BY id, band_idx
)
SELECT band_idx, band_hash, count(*) AS n_records, min(id) AS first_id, max(id) AS last_id
FROM bands GROUP BY ALL HAVING n_records > 1
