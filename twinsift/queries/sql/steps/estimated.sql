estimated AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) / (SELECT hash_count FROM settings) AS estimate
    FROM signatures a JOIN signatures b ON a.pos = b.pos AND a.value = b.value AND a.id < b.id GROUP BY a.id, b.id
)
