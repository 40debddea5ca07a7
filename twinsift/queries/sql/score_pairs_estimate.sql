WITH kept AS (
    SELECT DISTINCT *, len(signature) > 0 AND list_count(signature) = len(signature) AS whole FROM signature_records
)
SELECT
    request_id,
    id_a,
    id_b,
    CASE WHEN a.record_id IS NULL OR b.record_id IS NULL THEN 'unknown_id'
         WHEN a.whole AND b.whole THEN 'ok'
         ELSE 'bad_signature' END AS status,
    if(status = 'ok', len(list_filter(list_zip(a.signature, b.signature), lambda z: z[1] = z[2])), NULL)::INT
        AS n_equal,
    n_equal / len(a.signature) AS estimate
FROM pair_requests LEFT JOIN kept a ON a.record_id = id_a LEFT JOIN kept b ON b.record_id = id_b
WHERE store = 'signature_records'
