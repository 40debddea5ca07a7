"""Corpus profiling before pair generation: record lengths, LSH bucket sizes and shingle statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.analysis.texts import build_shingle_sets, tokenize_texts
from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.scores import find_matching_spans
from twinsift.functions.text import narrow_hash, ngram_text, wide_hash, map_word_ngrams
from twinsift.operators.buckets import BUCKET_COLUMNS
from twinsift.operators.records import drop_short, explode_ngrams, shingle
from twinsift.scaling.frequencies import rarest_tokens
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.ordering import top_n_rows
from twinsift.scaling.staging import stage
from twinsift.settings import Settings

# Approximate combined size of a word and its shingle hash.
_BYTES_PER_NGRAM = 10


def corpus_profile(records: DataFrame, shingle_size: int) -> DataFrame:
    """Compute record, id, word and shingle counts and the median and maximum length per ``corpus``.

    Records too short to compare are excluded. The median is exact (the lower of the two middle values) and is
    computed from a histogram of lengths to avoid sorting the corpus.
    """
    record_sizes = shingle(drop_short(records, shingle_size), shingle_size)
    record_sizes = stage(
        record_sizes.selectExpr(
            "corpus", "id", "n_words", "size(shingles) AS n_shingles"
        )
    ).frame
    histogram = record_sizes.groupBy("corpus", "n_words").agg(
        F.count("*").alias("records"), F.sum("n_shingles").alias("shingles")
    )
    running_total_sql = "sum(records) OVER (PARTITION BY corpus ORDER BY n_words)"
    with_median_flag = histogram.selectExpr(
        "*",
        f"2 * {running_total_sql} >= sum(records) OVER (PARTITION BY corpus) AS past_middle",
    )
    profile = with_median_flag.groupBy("corpus").agg(
        F.expr("sum(records) AS n_records"),
        F.expr("sum(records * n_words) AS total_words"),
        F.expr("min(n_words) FILTER (WHERE past_middle) AS median_words"),
        F.expr("max(n_words) AS max_words"),
        F.expr("sum(shingles) AS total_shingles"),
    )
    id_counts = record_sizes.groupBy("corpus").agg(
        F.count_distinct("id").alias("n_ids")
    )
    return profile.join(id_counts.hint("merge"), "corpus").select(
        "corpus",
        "n_records",
        "n_ids",
        "total_words",
        "median_words",
        "max_words",
        "total_shingles",
    )


def bucket_size_profile(bands: DataFrame) -> DataFrame:
    """Compute bucket, entry and pair counts and the maximum bucket size per band and power-of-two ``size_class``."""
    bucket_sizes = bands.groupBy(*BUCKET_COLUMNS).agg(F.count("*").alias("size"))
    return bucket_sizes.groupBy(
        "band_idx", F.expr("shiftleft(1L, length(bin(size)) - 1) AS size_class")
    ).agg(
        F.expr("count(*) AS n_buckets"),
        F.expr("sum(size) AS n_entries"),
        F.expr("max(size) AS max_size"),
        F.expr("sum(size * (size - 1) DIV 2) AS n_pairs"),
    )


def common_shingles(texts: DataFrame, settings: Settings, count: int) -> DataFrame:
    """Return the top ``count`` shingles by document frequency.

    The output columns are ``place``, ``shingle``, ``n_articles``, ``n_feeds`` and ``shingle_text``.

    The first pass counts hashes only. The second looks up the text and feeds of the top shingles, so the text of
    all other shingles is never shuffled.
    """
    shingles = build_shingle_sets(texts, settings).select(
        F.explode_outer("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("n_articles"))
    top_shingles = stage(top_n_rows(doc_frequencies, ["-n_articles", "shingle"], count))

    ngrams, word_cols = explode_ngrams(
        tokenize_texts(texts, settings), settings.shingle_size
    )
    ngrams = ngrams.select(
        "id",
        "feed",
        settings.run_hash(*word_cols).alias("shingle"),
        ngram_text(*word_cols).alias("text"),
    )
    occurrences = lookup_join(ngrams, top_shingles, ["shingle"]).groupBy(
        "place", "shingle", "n_articles"
    )
    return occurrences.agg(
        F.count_distinct("feed").alias("n_feeds"), F.min("text").alias("shingle_text")
    )


def shingle_collisions(texts: DataFrame, settings: Settings) -> DataFrame:
    """Find hash collisions, where distinct word n-grams map to the same shingle.

    The output columns are ``shingle``, ``n_runs``, ``first_run``, ``last_run`` and ``n_articles``.

    The first pass compares 64-bit hashes to detect collisions. Each text is then matched to the colliding shingles
    it contains, so only those n-grams are exploded into rows of text, regardless of the number of collisions.
    """
    shingle_size = settings.shingle_size
    ngrams, word_cols = explode_ngrams(tokenize_texts(texts, settings), shingle_size)
    hashed = ngrams.select(
        narrow_hash(*word_cols).alias("shingle"), wide_hash(*word_cols).alias("wide")
    )
    collision_flags = hashed.groupBy("shingle").agg(
        F.expr("min(wide) != max(wide) AS mixed"), F.count("*").alias("runs")
    )
    collision_buckets = collision_flags.groupBy(
        F.expr("-1L - IF(mixed, shingle & 65535, 0) AS node")
    ).agg(
        F.expr("collect_list(shingle) FILTER (WHERE mixed) AS tokens"),
        F.sum("runs").alias("runs"),
    )
    collisions = stage(collision_buckets, runs="zeroifnull(sum(runs))")

    records = drop_short(
        tokenize_texts(texts.withColumn("raw", F.col("body").cast("binary")), settings),
        shingle_size,
    )
    text_tokens = with_materialized_column(
        records, "tokens", map_word_ngrams("words", shingle_size)
    )
    text_tokens = text_tokens.selectExpr(
        "shiftrightunsigned(xxhash64(id), 1) AS node", "id", "raw", "tokens"
    )
    all_tokens = text_tokens.unionByName(
        collisions.frame.drop("runs"), allowMissingColumns=True
    ).withColumn("skipped", F.lit(0))
    affected_texts = rarest_tokens(
        all_tokens, collisions.measures["runs"] * _BYTES_PER_NGRAM, across=True
    ).where("node >= 0")
    affected_texts = tokenize_texts(
        affected_texts.selectExpr("id", "STRING(raw) AS body", "tokens"), settings
    )
    spans = affected_texts.select(
        "id",
        "words",
        F.inline(find_matching_spans(map_word_ngrams("words", shingle_size), "tokens")),
    )
    span_ngrams = spans.selectExpr(
        "id",
        f"explode(transform(sequence(first, last), at -> slice(words, at, {shingle_size}))) run",
    )
    colliding_ngrams = span_ngrams.select(
        "id",
        narrow_hash(*(F.col("run")[i] for i in range(shingle_size))).alias("shingle"),
        F.array_join("run", " " if settings.regex else settings.separator).alias("run"),
    )
    return colliding_ngrams.groupBy("shingle").agg(
        F.count_distinct("run").alias("n_runs"),
        F.min("run").alias("first_run"),
        F.max("run").alias("last_run"),
        F.count_distinct("id").alias("n_articles"),
    )
