WITH $sent_shingles,
$exact
SELECT id_a, id_b, n_shared, n_union, jaccard FROM exact WHERE jaccard >= 0.8
