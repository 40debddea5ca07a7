$scores,
comparison AS (
    SELECT * FROM (
        SELECT
            id_a,
            id_b,
            if(do_jaccard AND jaccard >= threshold, jaccard, NULL) AS jaccard,
            if(do_all_minhash AND estimate >= threshold, estimate, NULL) AS minhash,
            if(n_bands > 0 AND estimate >= threshold, estimate, NULL) AS lsh
        FROM scores, settings
    )
    WHERE coalesce(jaccard, minhash, lsh) IS NOT NULL
)
