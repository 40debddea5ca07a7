"""Tokenise a corpus with a SentencePiece model and decode token ids back to text.

Text is segmented without a shuffle, using the single-pass Viterbi search in ``kernels.viterbi``. Token ids match
those of the SentencePiece library for both unigram and BPE models. The model file is read once on the driver and
serialised with the tasks.
"""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.llm.kernels.pieces import checked_ids, load_codec
from twinsift.llm.rows import apply_in_chunks, to_valid_utf8, with_struct_fields

# Larger chunks benefit more from repeated words but use more memory.
_CHUNK_BYTES = 3 * 2**20


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Tokenise each full text, adding ``ids``, ``round_trips`` (whether they decode to the input) and ``n_tokens``.

    Empty text produces no ids, and null text produces null ids and zero tokens. Both round-trip. Out-of-vocabulary
    characters fall back to bytes if the model has byte pieces, and to the unknown id otherwise. No control ids are
    added, and literal control tokens such as ``<s>`` are treated as ordinary text. A text fails to round-trip if it
    contains U+2581, which the model treats as a space, or if the model's normalisation changes it. Every row is
    encoded, including duplicates.
    """
    encoder, decoder = load_codec(Path(model_path).read_bytes())
    kernel = partial(checked_ids, encoder=encoder, decoder=decoder)
    token_struct = apply_in_chunks(
        kernel,
        "ids array<int>, round_trips boolean",
        to_valid_utf8(text_col),
        _CHUNK_BYTES,
    )
    encoded_df = with_struct_fields(docs, token_struct)
    return encoded_df.withColumn(
        "n_tokens", F.zeroifnull(F.array_size("ids")).cast("bigint")
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each array of token ids into ``text_col``. Null arrays decode to null, and empty arrays to empty text.

    Control ids are skipped, null and out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    _, decoder = load_codec(Path(model_path).read_bytes())
    return df.withColumn(
        text_col,
        apply_in_chunks(decoder, "string", F.col(ids_col).cast("array<bigint>")),
    )
