whole AS (SELECT DISTINCT * FROM signature_records WHERE len(signature) > 0 AND list_count(signature) = len(signature)),
signatures AS (
    SELECT record_id AS id, generate_subscripts(signature, 1) - 1 AS pos, unnest(signature) AS value
    FROM whole, settings WHERE hash_count IS NULL OR len(signature) = hash_count
)
