"""URL filtering against host and path rules, using a Bloom filter cascade (Larisch et al., 2017).

Each URL has one candidate *key* for each way a rule could match it. The first filter contains the rule keys. The
second contains the corpus keys that are false positives of the first, the third contains the rule keys that are
false positives of the second, and so on until none remain. Membership tests are then exact for every key in the
corpus, so rules are evaluated map-side, without joining or shuffling the pages.
"""

import math
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.evaluation import bind_once, with_materialized_column
from twinsift.llm.rows import ascii_lower, unused_column_name
from twinsift.scaling.bloom import MAX_FILTER_WORDS, build_bloom_filter, might_contain
from twinsift.scaling.joins import union_all
from twinsift.scaling.staging import Staged, stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# The first filter gets more bits per key: the whole corpus probes it, and each false positive enlarges the second.
_FIRST_LEVEL_FACTOR = 4


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame for ``apply_url_rules`` from a small collection of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    *,
    default: str = "allow",
    bits_per_key: float = 16,
    rules_per_cascade: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule`` (host plus path) and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Every row is evaluated, and
    duplicates get the same result.

    Args:
        pages: The rows to evaluate. They are read twice, so the input must be deterministic.
        rules: Any number of rows with ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches
            its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence,
            with ties going to the longer host, then to ``block``. A null path matches every path. Rules with no host
            or verdict, or with a path that does not start with ``/``, never match.
        url_col: The name of the URL column.
        default: The verdict when no rule matches, in which case ``rule`` is null.
        bits_per_key: Bloom filter bits per key. Fewer bits give smaller filters but more levels.
        rules_per_cascade: Longer rule lists are split into several cascades, which are applied sequentially.
    """
    if bits_per_key < 2:
        raise ValueError(
            f"a cascade needs at least 2 bits per key to come to an end, not {bits_per_key}"
        )
    valid_rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
    )
    valid_rules = valid_rules.where("host != '' AND verdict IN ('allow', 'block')")
    rule_keys = stage(
        valid_rules.select(
            _rule_key(F.col("host"), F.col("path"), F.col("verdict")).alias("key")
        ).distinct(),
        shapes="to_json(collect_set(array(size(split(key.host, '[.]')), length(key.path))))",
    )
    candidate_keys = _candidate_rule_keys(
        F.from_json(F.lit(rule_keys.measures["shapes"]), "array<array<int>>")
    )

    best_col = unused_column_name(pages, "_best")
    matches_col = unused_column_name(pages, "_fitting")
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    result = pages.withColumns(
        {"host": ascii_lower(host), "path": path, best_col: F.lit(None)}
    )
    universe = result.select(F.explode(candidate_keys).alias("key"))

    num_cascades = max(math.ceil(rule_keys.rows / rules_per_cascade), 1)
    for cascade_idx in range(num_cascades):
        shard = (
            rule_keys
            if num_cascades == 1
            else stage(
                rule_keys.frame.where(
                    f"pmod(hash(key), {num_cascades}) = {cascade_idx}"
                )
            )
        )
        cascade = build_bloom_cascade(shard, universe, bits_per_key)
        result = with_listed_keys(
            stage(result).frame if cascade_idx else result,
            matches_col,
            candidate_keys,
            cascade,
        )
        result = result.withColumn(
            best_col, F.greatest(best_col, F.array_max(matches_col))
        ).drop(matches_col)

    rule = F.concat(f"{best_col}.host", f"{best_col}.path")
    verdict = F.coalesce(f"{best_col}.verdict", F.lit(default))
    return result.withColumns({"rule": rule, "verdict": verdict}).drop(best_col)


def build_bloom_cascade(
    listed_keys: Staged, universe: DataFrame, bits_per_key: float = 16
) -> DataFrame:
    """Build one row of filter ``levels`` giving exact membership for each ``key`` in ``universe`` (keys may repeat)."""
    filters = [
        build_bloom_filter(
            listed_keys.frame, listed_keys.rows, bits_per_key * _FIRST_LEVEL_FACTOR
        )
    ]
    positives = universe.where(
        might_contain(filters[0].scalar(), F.col("key"), F.lit(0))
    )
    combined = positives.selectExpr("key", "FALSE AS listed").union(
        listed_keys.frame.selectExpr("key", "TRUE")
    )
    unresolved = combined.groupBy("key").agg(F.bool_or("listed").alias("listed"))
    for level in count(1):
        is_false_positive = "NOT listed" if level % 2 else "listed"
        staged = stage(unresolved, mistakes=f"count_if({is_false_positive})")
        if not staged.measures["mistakes"]:
            break
        filters.append(
            build_bloom_filter(
                staged.frame.where(is_false_positive),
                staged.measures["mistakes"],
                bits_per_key,
                level,
            )
        )
        unresolved = staged.frame.where(
            might_contain(filters[-1].scalar(), F.col("key"), F.lit(level))
        )
    indexed_filters = union_all(
        bloom_filter.withColumn("level", F.lit(level))
        for level, bloom_filter in enumerate(filters)
    )
    return indexed_filters.agg(
        F.expr("sort_array(collect_list(struct(level, words))).words AS levels")
    )


def with_listed_keys(
    df: DataFrame, output_col: str, keys: Column, cascade: DataFrame
) -> DataFrame:
    """Add a column with the ``keys`` array filtered to listed keys. All keys must be in the cascade's universe."""
    # Spark does not allow subqueries inside higher-order functions, so pass the cascade in through a column.
    with_levels = df.withColumn(output_col, cascade.scalar())
    members = bind_once(
        output_col, lambda levels: F.filter(keys, lambda key: _is_listed(levels, key))
    )
    return with_materialized_column(
        with_levels.withColumn(output_col, members), output_col, F.col(output_col)
    )


def _is_listed(levels: Column, key: Column) -> Column:
    """Test membership: a listed key passes an odd number of levels before its first miss or the end of the cascade."""
    passed = F.transform(levels, lambda words, level: might_contain(words, key, level))
    return might_contain(levels[0], key, F.lit(0)) & (
        F.array_position(F.array_append(passed, False), False) % 2 == 0
    )


def _rule_key(host: Column, path: Column, verdict: Column) -> Column:
    """Build a struct key that sorts by rule precedence."""
    lengths = (F.length(host) + F.length(path)).alias("length"), F.length(host).alias(
        "host_length"
    )
    return F.struct(
        *lengths, verdict.alias("verdict"), host.alias("host"), path.alias("path")
    )


def _candidate_rule_keys(shapes: Column) -> Column:
    """Generate all rule keys that would match the row's URL for the given (host label count, path length) shapes."""

    def keys_for_shape(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.array(
            *(
                _rule_key(domain, F.left("path", shape[1]), F.lit(verdict))
                for verdict in ("allow", "block")
            )
        )

    return F.flatten(F.transform(shapes, keys_for_shape))
