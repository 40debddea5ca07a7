shingles AS (
    SELECT DISTINCT * FROM (SELECT record_id AS id, unnest(shingles) AS shingle FROM shingled_records)
    WHERE shingle IS NOT NULL
)
