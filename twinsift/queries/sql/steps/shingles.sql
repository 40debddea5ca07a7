runs AS (
    SELECT
        id,
        word_no,
        list(word) OVER (PARTITION BY id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND shingle_size - 1 FOLLOWING) AS run
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM records), settings
    QUALIFY len(run) = shingle_size
),
run_hashes AS (
    SELECT run, text, ($crc32)::INT AS shingle
    FROM (SELECT DISTINCT run, array_to_string(run, ';') AS text FROM runs)
),
shingles AS (SELECT DISTINCT id, shingle FROM runs JOIN run_hashes USING (run))
