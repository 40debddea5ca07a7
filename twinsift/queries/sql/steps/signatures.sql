draws AS (
    WITH RECURSIVE states AS (
        SELECT -1 AS step, xor(4294967311, 25214903917)::HUGEINT AS state
        UNION ALL
        SELECT step + 1, (state * 25214903917 + 11) % 281474976710656
        FROM states, settings WHERE step < 4 * hash_count - 1
    )
    SELECT
        step // 2 AS place,
        sum((((state >> 16) + 2147483648) % 4294967296 - 2147483648) * if(step % 2 = 0, 4294967296, 1)) AS drawn
    FROM states WHERE step >= 0 GROUP BY place
),
coefficients AS (
    SELECT a.place::INT AS pos, a.drawn::BIGINT AS coef_a, b.drawn::BIGINT AS coef_b
    FROM draws a JOIN draws b ON b.place = a.place + (SELECT hash_count FROM settings)
),
signatures AS (SELECT id, pos, min($affine_hash)::INT AS value FROM shingles, coefficients GROUP BY id, pos)
