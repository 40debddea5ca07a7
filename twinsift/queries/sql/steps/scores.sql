$signatures,
$exact,
$estimated,
$banded,
scores AS (
    SELECT id_a, id_b, coalesce(COLUMNS('jaccard|estimate|n_bands'), 0)
    FROM exact FULL JOIN estimated USING (id_a, id_b) FULL JOIN banded USING (id_a, id_b)
)
