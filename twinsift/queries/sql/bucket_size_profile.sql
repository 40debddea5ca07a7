WITH settings(shingle_size, hash_count, band_size) AS (VALUES (1, 100, 4)),
$line_records,
$shingles,
$signatures,
$bands
SELECT
    band_idx,
    (2 ** floor(log2(size)))::BIGINT AS size_class,
    count(*) AS n_buckets,
    sum(size)::BIGINT AS n_entries,
    max(size) AS max_size,
    sum(size * (size - 1) // 2)::BIGINT AS n_pairs
FROM (SELECT band_idx, count(*) AS size FROM bands GROUP BY band_idx, band_hash)
GROUP BY band_idx, size_class
