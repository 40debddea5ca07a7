"""Score documents by the cross-entropy difference between a target and a background model (Moore and Lewis, 2010).

Both are unpruned n-gram models with a shared vocabulary, trained on all of their documents. Counts are
hash-partitioned into shards and never collected. Each slab (batch of documents) sends its partial counts to the
shards, which aggregate them and return totals for only those n-grams (Brants et al., 2007). An n-gram is shuffled once
per slab regardless of frequency. If that would still overload a task, intermediate relays pre-aggregate the counts.

The full vocabulary is never collected either. Tasks hold only the frequent words (the *head*). The remaining words
(the *tail*) are also sharded, and each slab looks up their word ids in the same way.
"""

import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.kernels import ngrams
from twinsift.llm.kernels.ngrams import (
    SmoothingParams,
    cross_entropies,
    remap_pending_words,
    assign_tail_word_ids,
)
from twinsift.llm.rows import to_valid_utf8
from twinsift.scaling.limits import get_task_count
from twinsift.scaling.staging import Staged, stage
from twinsift.validation import require_positive

_SLAB_SCHEMA = (
    "contents binary, pending binary, tokens bigint, of_target bigint, n_pending bigint"
)
_SHARD_MESSAGE_SCHEMA = "slab bigint, shard bigint, contents binary"
_LOSSES_SCHEMA = "n_tokens bigint, target_entropy double, background_entropy double"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    order: int = 2,
    prior_weight: float = 100.0,
    slab_bytes: int = 4 * 2**20,
    ngrams_per_shard: int = 2**21,
    fan_in: int = 2**16,
    head_words: int = 10**6,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``target_entropy``, ``background_entropy`` and their difference, ``score``.

    Entropies are mean losses in bits per token, so a lower score means a document is more similar to the target.
    Tokens are whitespace-separated words with ASCII letters lowercased, plus an end-of-text token. The vocabulary has
    no size limit and contains every word that occurs at least twice in the target; all other words map to a single
    unknown token. Scoring is leave-one-out: a document's own counts are excluded so they cannot bias its score.
    Its duplicates still bias any model that counts them, so scores are most reliable after deduplication.

    Null or blank text has only the end-of-text token. Rows are counted and scored individually, regardless of id.
    If the target is empty, every word is unknown. Other columns are ignored, and empty input gives an empty result.

    Args:
        docs: The corpus. All rows are used to train the background model.
        in_target: Boolean column that selects the target rows. Null is treated as false.
        id_col: The id column.
        text_col: The text column.
        order: Maximum n-gram length: 1, 2 or 3 words.
        prior_weight: Pseudo-count used to smooth each n-gram estimate with the next lower-order estimate.
        slab_bytes: Approximate number of bytes of text a task processes at a time.
        ngrams_per_shard: Approximate number of partial counts a task aggregates at a time, at about 80 bytes each.
        fan_in: Approximate limit on the slabs or relays that send counts to one task. Does not affect the result.
        head_words: Maximum number of words replicated to every task. A word qualifies if it accounts for at least
            ``1 / head_words`` of the target. Does not affect the result.
    """
    require_positive(
        slab_bytes=slab_bytes, ngrams_per_shard=ngrams_per_shard, head_words=head_words
    )
    if fan_in < 2:
        raise ValueError(
            f"a task must be able to add up the counts of at least 2 slabs, not {fan_in}"
        )
    if not 1 <= order <= 3 or prior_weight <= 0:
        raise ValueError(
            f"the order must be 1, 2 or 3 and the prior positive, not {order} and {prior_weight}"
        )
    texts = docs.select(
        F.col(id_col).alias("id"),
        to_valid_utf8(text_col).alias("text"),
        in_target.eqNullSafe(True).alias("in_target"),
    )
    target_counts = texts.where("in_target").select("text")
    target_counts = target_counts.mapInArrow(
        partial(ngrams.word_counts, slab_bytes=slab_bytes), "word bigint, count bigint"
    )
    word_counts = stage(
        target_counts.groupBy("word").agg(F.sum("count").alias("count")),
        total="zeroifnull(sum(count))",
        repeated="count_if(count >= 2)",
    )
    vocabulary = word_counts.frame.where("count >= 2")
    vocab_size = word_counts.measures["repeated"]
    in_head = F.col("count") >= word_counts.measures["total"] / head_words
    head = (
        vocabulary.where(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])["word"]
    )
    tail_size = vocab_size - len(head)

    id_type = texts.schema["id"].dataType.simpleString()
    build_slabs = partial(
        ngrams.slabs,
        head=head.to_numpy(),
        has_tail=tail_size > 0,
        slab_bytes=slab_bytes,
    )
    slabs = stage(
        texts.mapInArrow(
            build_slabs, f"ids array<{id_type}>, {_SLAB_SCHEMA}"
        ).withColumn("slab", F.monotonically_increasing_id()),
        tokens="array(zeroifnull(sum(of_target)), zeroifnull(sum(tokens)))",
        pending="zeroifnull(sum(n_pending))",
    )
    smoothing = SmoothingParams(
        order, vocab_size + 2, tuple(slabs.measures["tokens"]), prior_weight
    )
    num_word_shards = max(
        math.ceil((tail_size + slabs.measures["pending"]) / ngrams_per_shard),
        get_task_count(docs),
    )
    tail_ids = docs.sparkSession.createDataFrame([], _SHARD_MESSAGE_SCHEMA).limit(0)
    tail_id_range = 0
    if tail_size:
        tail_ids, tail_id_range = _resolve_pending_word_ids(
            slabs, vocabulary.where(~in_head), len(head), num_word_shards, fan_in
        )
    head_size = len(head)
    word_bits = (smoothing.symbols - tail_size + tail_id_range).bit_length()
    num_shards = max(
        math.ceil(smoothing.tokens[1] * max(order - 1, 1) / ngrams_per_shard),
        get_task_count(docs),
    )

    # Each step remaps the slab's word ids itself, so both reuse one shuffle of the slabs and no second copy is stored.
    def count_ngrams(slab: pa.Table, word_ids: pa.Table) -> pa.Table:
        slab = remap_pending_words(slab, word_ids, head_size, num_word_shards)
        return pa.Table.from_batches(
            ngrams.partial_counts(slab.to_batches(), order, word_bits, num_shards)
        )

    def score_slab(slab: pa.Table, responses: pa.Table) -> pa.Table:
        slab = remap_pending_words(
            slab, responses.filter(responses["of_words"]), head_size, num_word_shards
        )
        return cross_entropies(
            slab,
            responses.filter(pc.invert(responses["of_words"])),
            smoothing,
            word_bits,
            num_shards,
        )

    grouped_slabs = slabs.frame.groupBy("slab")
    totals = _aggregate_shard_counts(
        grouped_slabs.cogroup(tail_ids.groupBy("slab")).applyInArrow(
            count_ngrams, _SHARD_MESSAGE_SCHEMA
        ),
        slabs.rows,
        fan_in,
    )
    responses = tail_ids.withColumn("of_words", F.lit(True)).union(
        totals.withColumn("of_words", F.lit(False))
    )
    cogrouped = grouped_slabs.cogroup(responses.groupBy("slab"))
    scored = cogrouped.applyInArrow(score_slab, f"id {id_type}, {_LOSSES_SCHEMA}")
    return scored.selectExpr(
        "*", "target_entropy - background_entropy AS score"
    ).withColumnRenamed("id", id_col)


def _resolve_pending_word_ids(
    slabs: Staged, tail: DataFrame, head_size: int, shards: int, fan_in: int
) -> tuple[DataFrame, int]:
    """Return the tail id lookups for each slab's pending words, and the size of the tail id range, including gaps."""

    def assign_ids(words: pa.Table) -> pa.Table:
        return assign_tail_word_ids(words, head_size, shards)

    sharded = tail.select("word", F.pmod("word", shards).alias("shard")).groupBy(
        "shard"
    )
    assigned_ids = sharded.applyInArrow(assign_ids, _SHARD_MESSAGE_SCHEMA)
    max_shard_size = sharded.count().agg(F.max("count")).first()[0]
    requests = slabs.frame.select("slab", "pending").mapInArrow(
        partial(ngrams.pending_words, shards=shards), _SHARD_MESSAGE_SCHEMA
    )
    responses = _aggregate_shard_counts(
        requests.unionByName(assigned_ids), slabs.rows + 1, fan_in
    ).where(F.col("slab") != ngrams.VOCABULARY)
    return stage(responses).frame, max_shard_size * shards


def _aggregate_shard_counts(
    messages: DataFrame, num_senders: int, fan_in: int
) -> DataFrame:
    """Return the global totals for each message of partial counts.

    A frequent n-gram's shard receives a message from every sender, so tree aggregation is used to bound the fan-in.
    """
    if num_senders <= fan_in:
        return messages.groupBy("shard").applyInArrow(
            ngrams.total_counts, _SHARD_MESSAGE_SCHEMA
        )
    num_relays = math.ceil(num_senders / fan_in)
    relay_groups = stage(
        messages.withColumn("relay", F.pmod(F.xxhash64("slab"), num_relays))
    ).frame.groupBy("shard", "relay")
    responses = stage(
        _aggregate_shard_counts(
            relay_groups.applyInArrow(ngrams.relayed_counts, _SHARD_MESSAGE_SCHEMA),
            num_relays,
            fan_in,
        )
    ).frame
    return relay_groups.cogroup(responses.groupBy("shard", "slab")).applyInArrow(
        ngrams.relayed_totals, _SHARD_MESSAGE_SCHEMA
    )
