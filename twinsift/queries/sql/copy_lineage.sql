WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles,
$exact,
dated AS (
    SELECT id, row_number() OVER (ORDER BY published_at, id) AS turn
    FROM records SEMI JOIN sizes USING (id) WHERE published_at IS NOT NULL
),
parents AS (
    SELECT child.id, model.id AS parent_id, jaccard
    FROM near JOIN dated child USING (id) JOIN dated model ON model.id = other_id AND model.turn < child.turn
    WHERE jaccard >= 0.7
    QUALIFY row_number() OVER (PARTITION BY child.id ORDER BY jaccard DESC, model.turn) = 1
),
traced AS (
    WITH RECURSIVE descent AS (
        SELECT id, id AS root_id, 0 AS depth FROM dated ANTI JOIN parents USING (id)
        UNION ALL
        SELECT parents.id, root_id, depth + 1 FROM descent JOIN parents ON parent_id = descent.id
    )
    SELECT * FROM descent
)
SELECT id AS article_id, parent_id, jaccard, root_id, depth FROM traced LEFT JOIN parents USING (id)
