$signatures,
$bands,
index_lists AS (
    SELECT *
    FROM (SELECT id, string_agg(value, ',' ORDER BY pos) AS signature FROM signatures GROUP BY id)
    JOIN (SELECT id, string_agg(band_hash, ',' ORDER BY band_idx) AS band_hashes FROM bands GROUP BY id) USING (id)
)
