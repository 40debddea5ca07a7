$comparison,
cells AS (
    SELECT id_a, id_b, coalesce(printf('%.5f', floor(COLUMNS('jaccard|minhash|lsh') * 100000) / 100000), '---')
    FROM comparison
)
