WITH settings(shingle_size, hash_count) AS (VALUES (3, 100)),
$article_records,
$shingles,
$signatures,
$estimated
SELECT
    later.id AS article_id,
    count(*) OVER (PARTITION BY later.id) AS n_sources,
    source.id AS source_id,
    estimate,
    (epoch_us(later.published_at) - epoch_us(source.published_at)) // 1000000 AS lag_seconds
FROM (SELECT unnest([id_a, id_b]) AS later_id, unnest([id_b, id_a]) AS other_id, estimate FROM estimated)
JOIN records later ON later.id = later_id
JOIN records source ON source.id = other_id
WHERE estimate >= 0.8
    AND (source.published_at < later.published_at OR source.published_at = later.published_at AND source.id < later.id)
QUALIFY row_number() OVER (PARTITION BY later.id ORDER BY source.published_at, source.id) = 1
