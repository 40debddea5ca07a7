$bands,
banded AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS n_bands
    FROM bands a JOIN bands b ON a.band_idx = b.band_idx AND a.band_hash = b.band_hash AND a.id < b.id GROUP BY ALL
)
