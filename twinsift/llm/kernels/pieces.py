"""Batch encoding and decoding between texts and SentencePiece token IDs."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from twinsift.llm.kernels.texts import (
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    to_utf8_bytes,
)
from twinsift.llm.kernels.viterbi import Segmenter

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_MAX_CACHED_WORDS = 250_000


class Encoder:
    """Normalises texts per the model, splits them at boundaries no piece can span, and segments each distinct word."""

    def __init__(
        self,
        normalizer: SentencePieceProcessor,
        segmenter: Segmenter,
        ids: dict[str, int],
        byte_ids: list[int],
    ) -> None:
        self._normalizer = normalizer
        self._segmenter = segmenter
        self._ids = ids
        self._byte_ids = byte_ids
        self._known_words, self._known_ids = pa.array(
            [], pa.large_string()
        ), self._segmented([])
        # Word boundary lookup by byte pair: true if the second byte starts a character and no piece contains the pair.
        self._ends_word = np.tile(np.arange(256) >> 6 != 0b10, (256, 1))
        for piece_bytes in map(str.encode, ids):
            for first, second in zip(piece_bytes, piece_bytes[1:]):
                self._ends_word[first, second] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs, preserving nulls."""
        normalized = (
            self._normalizer.normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        )
        data, offsets = to_utf8_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids_by_word = self._ids_of(words.dictionary).take(words.indices)
        ids = ids_by_word.flatten().to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        if not self._byte_ids:
            ids, offsets = _collapse_repeated_id(
                ids, offsets, self._normalizer.unk_id()
            )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, caching results until the task's cache is full."""
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses))]
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        known_ids = pa.concat_arrays(
            [self._known_ids, self._segmented(words.take(misses).to_pylist())]
        )
        if len(self._known_words) < _MAX_CACHED_WORDS:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(misses)]),
                known_ids,
            )
        return known_ids.take(cache_indices)

    def _segmented(self, words: list[str]) -> pa.Array:
        ids, offsets = array("i"), [0]
        for pieces in self._segmenter.segment(words):
            for piece in pieces:
                if piece in self._ids:
                    ids.append(self._ids[piece])
                elif self._byte_ids:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
                else:
                    ids.append(self._normalizer.unk_id())
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), offsets)


class Decoder:
    """Concatenates the bytes of pieces. The first piece of a text uses a variant without the leading space."""

    def __init__(
        self, surfaces: list[bytes], initial_surfaces: list[bytes], unknown_id: int
    ) -> None:
        self._spellings = pa.array(surfaces + initial_surfaces, pa.binary())
        self._unknown_id = unknown_id
        self._is_silent = np.array([not surface for surface in surfaces])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text, preserving nulls."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_silent)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        has_text = ~self._is_silent[ids]
        ids = ids[has_text]
        offsets = lengths_to_offsets(has_text)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        pieces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(ids), mask=id_lists.is_null()
        )
        joined = pc.binary_join(pieces, b"").to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in joined
            ],
            pa.string(),
        )


def load_codec(model_bytes: bytes) -> tuple[Encoder, Decoder]:
    """Build an encoder and decoder from the contents of a ``.model`` file."""
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and byte-pair models can be used")
    if any(
        entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces cannot be used")

    strips_space = (
        model.normalizer_spec.add_dummy_prefix
        or model.normalizer_spec.remove_extra_whitespaces
    )
    scores = {}
    ids = {}
    byte_ids = {}
    surfaces = []
    initial_surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        surface = (
            model.trainer_spec.unk_surface.encode()
            if entry.type == piece_types.UNKNOWN
            else b""
        )
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(_SPACE_MARK, " ")
            scores[piece], ids[piece], surface = entry.score, piece_id, piece.encode()
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece.removeprefix("<0x").removesuffix(">"))
            byte_ids[surface] = piece_id
        surfaces.append(surface)
        initial_surfaces.append(
            surface.removeprefix(b" ")
            if strips_space and entry.type == piece_types.NORMAL
            else surface
        )

    normalizer = SentencePieceProcessor(model_proto=model_bytes)
    segmenter = Segmenter(
        scores, by_merges=model.trainer_spec.model_type == TrainerSpec.BPE
    )
    encoder = Encoder(
        normalizer, segmenter, ids, [byte_ids[byte] for byte in sorted(byte_ids)]
    )
    return encoder, Decoder(surfaces, initial_surfaces, normalizer.unk_id())


def checked_ids(texts: pa.Array, encoder: Encoder, decoder: Decoder) -> pa.Array:
    """Encode each text to ``ids`` and check that decoding reproduces it. ``round_trips`` is true for nulls."""
    ids = encoder(texts)
    decoded = pa.concat_arrays(
        [decoder(ids[rows]) for rows in iter_chunk_slices(texts)]
    )
    return pa.StructArray.from_arrays(
        [ids, pc.equal(decoded, texts).fill_null(True)], ["ids", "round_trips"]
    )


def _collapse_repeated_id(
    ids: np.ndarray, offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``token_id`` within each text into one."""
    keep_mask = np.append((ids != token_id) | (np.roll(ids, 1) != token_id), True)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
