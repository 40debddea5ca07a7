bands AS (
    SELECT id, band_idx, ($crc32)::INT AS band_hash
    FROM (
        SELECT id, band_idx, 'List(' || band_idx || ', ' || string_agg(value, ', ' ORDER BY pos) || ')' AS text
        FROM (SELECT *, (pos // band_size)::INT AS band_idx FROM signatures, settings)
        GROUP BY id, band_idx
    )
)
