WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$article_records,
$shingles,
$scores,
requested AS (
    SELECT request_id, least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b, (id_a = id_b)::INT AS same
    FROM pair_requests WHERE id_a IN (SELECT id FROM sizes) AND id_b IN (SELECT id FROM sizes)
),
scored AS (
    SELECT request_id, coalesce(jaccard, same), coalesce(estimate, same), coalesce(n_bands, 25 * same)
    FROM requested LEFT JOIN scores USING (id_a, id_b)
)
SELECT request_id, jaccard, estimate, n_bands
FROM pair_requests LEFT JOIN scored s(request_id, jaccard, estimate, n_bands) USING (request_id)
WHERE store = 'articles'
