WITH settings(hash_count) AS (VALUES (NULL::INT)),
$stored_signatures
SELECT
    request_id,
    id_a,
    id_b,
    len(list_filter(list_zip(a.signature, b.signature), lambda z: z[1] = z[2])) / len(a.signature) AS estimate
FROM pair_requests JOIN whole a ON a.record_id = id_a JOIN whole b ON b.record_id = id_b
WHERE store = 'signature_records' AND estimate >= 0.7
