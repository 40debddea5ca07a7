"""Near-duplicate search on Spark: shingling, MinHash signatures, LSH banding and exact similarity joins."""

from twinsift.functions.minhash import HashFamily
from twinsift.operators.buckets import bucket_pages, lsh_bands, lsh_buckets
from twinsift.operators.comparison import (
    compare_methods,
    find_similar,
    find_similar_sets,
    find_similar_variants,
)
from twinsift.operators.joins import (
    banding_losses,
    jaccard_join,
    lsh_candidates,
    lsh_matches,
    minhash_join,
)
from twinsift.operators.records import (
    drop_short,
    parse_records,
    shingle,
    shingle_sets,
    tokenize,
    unique_records,
)
from twinsift.operators.scoring import score_jaccard, score_minhash, verify_candidates
from twinsift.operators.signatures import (
    custom_signatures,
    signatures,
    usable_sets,
    usable_signatures,
)
from twinsift.settings import Settings
from twinsift.sources.store import Store

__all__ = [
    "HashFamily",
    "Settings",
    "Store",
    "banding_losses",
    "bucket_pages",
    "compare_methods",
    "custom_signatures",
    "drop_short",
    "find_similar",
    "find_similar_sets",
    "find_similar_variants",
    "jaccard_join",
    "lsh_bands",
    "lsh_buckets",
    "lsh_candidates",
    "lsh_matches",
    "minhash_join",
    "parse_records",
    "score_jaccard",
    "score_minhash",
    "shingle",
    "shingle_sets",
    "signatures",
    "tokenize",
    "unique_records",
    "usable_sets",
    "usable_signatures",
    "verify_candidates",
]
