WITH sets AS (
    SELECT DISTINCT record_id, list_sort(list_distinct(coalesce(shingles, []))) AS members FROM shingled_records
)
SELECT
    request_id,
    id_a,
    id_b,
    CASE WHEN a.record_id IS NULL OR b.record_id IS NULL THEN 'unknown_id'
         WHEN len(a.members) = 0 OR len(b.members) = 0 THEN 'no_shingles'
         ELSE 'ok' END AS status,
    if(status = 'ok', len(list_intersect(a.members, b.members)), NULL)::INT AS n_shared,
    (len(a.members) + len(b.members) - n_shared)::INT AS n_union,
    n_shared / n_union AS jaccard
FROM pair_requests LEFT JOIN sets a ON a.record_id = id_a LEFT JOIN sets b ON b.record_id = id_b
WHERE store = 'shingled_records'
