"""Tokenization and shingling expressions. Words are never normalized."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.evaluation import bind_once
from twinsift.functions.hashing import signed_crc32
from twinsift.validation import require_positive

# Matches one or more spaces, tabs, line feeds, vertical tabs, form feeds or carriage returns.
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"

# Delimiter used to join an n-gram's words before hashing. It is not escaped inside words.
SHINGLE_JOINER = ";"

_REGEX_METACHARACTERS = r"[\\.^$|?*+()\[\]{}]"

# Takes one column per word of an n-gram.
NgramFunction = Callable[..., Column]


def split_words(
    text: Column | str, separator: Column | str = " ", *, regex: bool = False
) -> Column:
    """Split text on a separator and drop empty tokens. Return an empty array for null text.

    The separator is treated as a literal unless ``regex`` is set. Pass a column for a per-row separator.
    """
    pattern = (
        F.lit(separator)
        if regex
        else F.regexp_replace(F.lit(separator), _REGEX_METACHARACTERS, r"\\$0")
    )
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), pattern), "")


def ngram_text(*words: Column | str) -> Column:
    """Join an n-gram's words into the string used for hashing."""
    # Inside an array lambda, concat is significantly faster than concat_ws.
    delimiter = F.lit(SHINGLE_JOINER)
    return F.concat(
        words[0], *(part for word in words[1:] for part in (delimiter, word))
    )


def narrow_hash(*words: Column | str) -> Column:
    """Return the default 32-bit shingle hash of an n-gram."""
    return signed_crc32(ngram_text(*words))


def wide_hash(*words: Column | str) -> Column:
    """Return a 64-bit shingle hash, for corpora large enough that 32-bit hashes collide."""
    return F.xxhash64(*words)


def map_word_ngrams(
    words: Column | str, size: int, ngram_fn: NgramFunction = narrow_hash
) -> Column:
    """Apply ``ngram_fn`` to each n-gram of ``size`` words, in text order. Return null if there are too few words."""
    require_positive(shingle_size=size)
    if size == 1:
        return F.transform(
            bind_once(words, lambda arr: F.when(F.size(arr) > 0, arr)),
            lambda word: ngram_fn(word),
        )

    def build_ngrams(all_words: Column) -> Column:
        count = F.size(all_words) - (size - 1)
        return F.when(
            count > 0,
            F.arrays_zip(
                *(F.slice(all_words, start + 1, count) for start in range(size))
            ),
        )

    # Do not nest the two lambdas: Spark cannot pass the result of nested lambdas to an Arrow UDF.
    return F.transform(
        bind_once(words, build_ngrams),
        lambda ngram: ngram_fn(*(ngram[str(i)] for i in range(size))),
    )


def shingle_set(
    words: Column | str, size: int, hash_fn: NgramFunction = narrow_hash
) -> Column:
    """Return a text's distinct shingles in ascending order, or null if it has fewer than ``size`` words."""
    return F.sort_array(F.array_distinct(map_word_ngrams(words, size, hash_fn)))


def as_shingle_set(values: Column | str) -> Column:
    """Convert precomputed hashes to ``shingle_set`` format: drop nulls, deduplicate and sort. Return null if empty."""
    distinct = F.array_except(values, F.array(F.lit(None)))
    return bind_once(
        distinct, lambda hashes: F.when(F.size(hashes) > 0, F.sort_array(hashes))
    )
