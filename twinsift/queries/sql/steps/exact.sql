sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
exact AS (
    SELECT *, (size_a + size_b - n_shared)::INT AS n_union, n_shared / n_union AS jaccard
    FROM (
        SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS n_shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id < b.id GROUP BY ALL
    )
    JOIN sizes a(id_a, size_a) USING (id_a)
    JOIN sizes b(id_b, size_b) USING (id_b)
),
near AS (SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS other_id, n_shared, n_union, jaccard FROM exact)
