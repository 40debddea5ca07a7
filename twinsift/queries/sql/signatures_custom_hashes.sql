WITH $sent_shingles
SELECT id AS record_id, pos, min(((factor * shingle::BIGINT + 2147483648) & 4294967295) - 2147483648)::INT AS min_hash
FROM shingles, (VALUES (0, 1), (1, -1), (2, 2), (3, 3), (4, 5)) AS hashes(pos, factor)
GROUP BY ALL
