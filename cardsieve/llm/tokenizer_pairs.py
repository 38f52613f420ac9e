"""Align two tokenizers: A, a byte-level ``tokenizers`` file, and B, a SentencePiece model.

Neither has a token that spans a non-whitespace character and a following space. Texts are split at those positions
into *segments*, so segment boundaries are token boundaries for both. Segments are deduplicated per batch, and each
is encoded and aligned once.

A *link code* encodes a pair of token ids. It is the A id itself if the B token is its byte-identical match, and
``(b + 1) * size_a + a`` for any other pair, which is called *irregular*.
"""

import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsieve.llm.arrays import Ragged, expand_group_indices, lengths_to_offsets
from cardsieve.llm.tokenizing import (
    MAX_TOKENIZER_BYTES,
    SharedTokenizer,
    split_segments,
)
from cardsieve.llm.workers import Columns

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SEGMENTS_PER_CALL = 4096

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest, in order, to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_DECODER = dict(enumerate(_NON_PRINTABLE_BYTES, 0x100))


@dataclass(frozen=True)
class Vocabularies:
    """The token bytes of A and B, and a mapping from each A id to the byte-identical B id (-1 if there is none)."""

    bytes_a: pa.Array
    bytes_b: pa.Array
    same_bytes: np.ndarray

    @classmethod
    def of(cls, a: Tokenizer, b: SentencePieceProcessor) -> "Vocabularies":
        tokens_a = [
            a.id_to_token(token_id) or "" for token_id in range(a.get_vocab_size())
        ]
        bytes_a = [
            token.translate(_BYTE_DECODER).encode("latin-1", "ignore")
            for token in tokens_a
        ]
        pieces = [b.id_to_piece(token_id) for token_id in range(len(b))]
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
            raise ValueError(
                "Pieces that reach into a following space are not supported"
            )
        bytes_b = [
            (
                bytes.fromhex(piece[3:5])
                if b.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        # B uses byte fallback only when it has no regular piece, so regular pieces take precedence.
        valid_ids = [
            token_id
            for token_id in range(len(b))
            if not (b.is_control(token_id) or b.is_unknown(token_id))
        ]
        bytes_to_id_b = {
            bytes_b[token_id]: token_id
            for token_id in sorted(valid_ids, key=b.is_byte, reverse=True)
        }
        a_to_b = np.array([bytes_to_id_b.get(token, -1) for token in bytes_a], np.int32)
        return cls(
            pa.array(bytes_a, pa.large_binary()),
            pa.array(bytes_b, pa.large_binary()),
            a_to_b,
        )


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers, broadcast to executors. Only the driver needs access to their files."""

    a: SharedTokenizer
    digest_b: str
    size_b: int
    model_b: Broadcast = field(compare=False)
    vocabularies: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls, spark: SparkSession, file_a: str, file_b: str, folder: str | None = None
    ) -> "TokenizerPair":
        """Load both tokenizers. Relative paths resolve against ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        a = SharedTokenizer.load(spark, file_a, folder, special_as_text=True)
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file_b)
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        model = path.read_bytes()
        b = SentencePieceProcessor(model_proto=model)
        vocabularies = Vocabularies.of(Tokenizer.from_str(a.definition.value), b)
        broadcasts = map(spark.sparkContext.broadcast, (model, vocabularies))
        return cls(a, hashlib.sha256(model).hexdigest(), len(b), *broadcasts)

    @property
    def code_type(self) -> np.dtype:
        """The narrowest dtype that can hold every link code."""
        return np.dtype("<u4" if (self.size_b + 1) * self.a.size <= 2**32 else "<i8")

    def align(self, texts: pa.Array) -> Columns:
        """Compute the ``token_alignment.align_tokens`` columns for a batch of texts."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        segments, indices = _deduplicate_segments(prefixed_texts)
        ids_a = self.a.encoder().encode(segments)
        ids_b = _get_cached_piece_encoder(self).encode(segments)

        vocabularies = self.vocabularies.value
        is_lossless = _tokens_match_segments(
            ids_a, vocabularies.bytes_a, segments
        ) & _tokens_match_segments(ids_b, vocabularies.bytes_b, segments)
        ids_a = _mask_rows(ids_a, is_lossless)
        ids_b = _mask_rows(ids_b, is_lossless)
        indices = _mask_rows(
            indices,
            indices.holding(is_lossless[indices.values]).reduced(np.logical_and),
        )
        groups = _Groups.of(ids_a, ids_b, vocabularies)

        def sum_per_text(per_segment: np.ndarray) -> np.ndarray:
            return indices.holding(per_segment[indices.values]).reduced(np.add)

        codes, counts = _aggregate_link_counts(
            indices,
            *groups.links(vocabularies.same_bytes),
            (self.size_b + 1) * self.a.size,
        )
        serialized = (
            Ragged.of_bytes(groups.written().take(indices.values))
            .joined(indices.offsets)
            .to_binary()
        )
        return {
            "n_a": sum_per_text(ids_a.lengths),
            "n_b": sum_per_text(ids_b.lengths),
            "n_groups": sum_per_text(np.diff(groups.first_of_segment)),
            "n_links": counts.reduced(np.add),
            "groups": pc.binary_slice(serialized, 0, -1),
            "link_codes": codes.holding(
                codes.values.astype(self.code_type)
            ).to_binary(),
            "link_times": counts.to_binary(),
        }


@dataclass(frozen=True)
class _Groups:
    """The A ids and B ids of each alignment group, and the offsets that delimit each segment's groups."""

    a: Ragged
    b: Ragged
    first_of_segment: np.ndarray

    @classmethod
    def of(cls, ids_a: Ragged, ids_b: Ragged, vocabularies: Vocabularies) -> "_Groups":
        ends_a = lengths_to_offsets(
            pc.binary_length(vocabularies.bytes_a).to_numpy()[ids_a.values]
        )
        ends_b = lengths_to_offsets(
            pc.binary_length(vocabularies.bytes_b).to_numpy()[ids_b.values]
        )
        end_counts = np.zeros(ends_a[-1] + 1, np.int8)
        end_counts[ends_a] = 1
        end_counts[ends_b] += 1
        bounds_a = np.flatnonzero(end_counts[ends_a] == 2)
        bounds_b = np.flatnonzero(end_counts[ends_b] == 2)
        return cls(
            Ragged(ids_a.values, bounds_a),
            Ragged(ids_b.values, bounds_b),
            bounds_a.searchsorted(ids_a.offsets),
        )

    def links(self, a_to_b: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the link codes of each segment and the link count of each entry.

        A group of two byte-identical tokens is encoded as its A id. Only the other groups are expanded into pairs.
        Their ids are deduplicated first, so a long run of one character produces few pairs.
        """
        first_a = self.a.values[self.a.offsets[:-1]]
        first_b = self.b.values[self.b.offsets[:-1]]
        is_exact = (
            (self.a.lengths == 1) & (self.b.lengths == 1) & (a_to_b[first_a] == first_b)
        )
        inexact_idx = np.flatnonzero(~is_exact)
        (ids_a, counts_a), (ids_b, counts_b) = (
            side.take(inexact_idx).counted(2**32) for side in (self.a, self.b)
        )
        group_idx, pair_idx = expand_group_indices(ids_a.lengths * ids_b.lengths)
        row, column = np.divmod(pair_idx, ids_b.lengths[group_idx])
        idx_a = ids_a.offsets[group_idx] + row
        idx_b = ids_b.offsets[group_idx] + column
        a, b = ids_a.values[idx_a], ids_b.values[idx_b]

        sizes = np.ones(len(is_exact), np.int64)
        sizes[inexact_idx] = ids_a.lengths * ids_b.lengths
        codes = first_a.astype(np.int64).repeat(sizes)
        is_expanded = ~is_exact.repeat(sizes)
        counts = np.ones_like(codes)
        codes[is_expanded] = np.where(a_to_b[a] == b, a, (b + 1) * len(a_to_b) + a)
        counts[is_expanded] = counts_a.values[idx_a] * counts_b.values[idx_b]
        return Ragged.of_lengths(codes, sizes).joined(self.first_of_segment), counts

    def written(self) -> pa.Array:
        """Serialize each segment's groups in the format ``a1,a2|b1;a3|b2,b3;``."""
        size = (
            1
            << int(
                max(self.a.values.max(initial=0), self.b.values.max(initial=0))
            ).bit_length()
        )
        entries = np.empty(len(self.a.values) + len(self.b.values), np.int64)
        is_b = np.tile([False, True], len(self.a)).repeat(
            np.column_stack([self.a.lengths, self.b.lengths]).ravel()
        )
        entries[~is_b], entries[is_b] = self.a.values, self.b.values
        starts = self.a.offsets + self.b.offsets
        entries[starts[:-1] + self.a.lengths - 1] += size
        entries[starts[1:] - 1] += 2 * size
        return (
            Ragged.of_bytes(_build_id_strings(size).take(entries))
            .joined(starts[self.first_of_segment])
            .to_binary()
        )


class _SentencePieceEncoder:
    """Encodes space-prefixed segments. The leading space is stripped because SentencePiece adds its own."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._lone_space = self._processor.encode("a ")[
            len(self._processor.encode("a")) :
        ]

    def encode(self, segments: pa.Array) -> Ragged:
        batches = [Ragged.of_rows([])]
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            texts = (
                pc.utf8_slice_codeunits(segments.slice(start, _SEGMENTS_PER_CALL), 1)
                .to_numpy(False)
                .tolist()
            )
            ids = self._processor.encode(texts)
            if "" in texts:
                ids[texts.index("")] = self._lone_space
            batches.append(Ragged.of_rows(ids))
        return Ragged.stacked(batches)


def _deduplicate_segments(prefixed_texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct segments and, for each text, the indices of its segments in that array."""
    splits, text_offsets = split_segments(prefixed_texts)
    bounds = splits.offsets[np.append(splits.values[splits.offsets[:-1]] == 0x20, True)]
    segments = Ragged(splits.values, bounds).to_binary().dictionary_encode()
    indices = Ragged(
        segments.indices.to_numpy(), bounds.searchsorted(splits.offsets[text_offsets])
    )
    return segments.dictionary.cast(pa.large_string()), indices


def _tokens_match_segments(
    ids: Ragged, token_bytes: pa.Array, segments: pa.Array
) -> np.ndarray:
    """Return a mask of the segments whose tokens decode back to exactly the original bytes."""
    decoded = (
        Ragged.of_bytes(token_bytes.take(ids.values)).joined(ids.offsets).to_binary()
    )
    return np.asarray(pc.equal(decoded, segments.cast(pa.large_binary())))


def _mask_rows(rows: Ragged, mask: np.ndarray) -> Ragged:
    return (
        rows
        if mask.all()
        else Ragged.of_lengths(
            rows.values[mask.repeat(rows.lengths)], rows.lengths * mask
        )
    )


def _aggregate_link_counts(
    indices: Ragged, codes: Ragged, link_counts: np.ndarray, num_codes: int
) -> tuple[Ragged, Ragged]:
    """Aggregate per-segment links into each text's distinct link codes and their counts."""
    distinct_codes, counts = (
        codes.take(indices.values).joined(indices.offsets).counted(num_codes)
    )
    # Few entries have a link count above one, so count each entry once and add the remainder afterwards.
    repeated = np.flatnonzero(link_counts > 1)
    entries = (
        Ragged(repeated, repeated.searchsorted(codes.offsets))
        .take(indices.values)
        .joined(indices.offsets)
    )
    keys = distinct_codes.row_of_value * num_codes + distinct_codes.values
    positions = keys.searchsorted(
        entries.row_of_value * num_codes + codes.values[entries.values]
    )
    np.add.at(counts.values, positions, link_counts[entries.values] - 1)
    return distinct_codes, counts


@lru_cache(maxsize=1)
def _build_id_strings(size: int) -> pa.Array:
    """Build a lookup table of the ids below ``size`` as strings: all suffixed with ``,``, then ``|``, then ``;``."""
    return pa.array(
        [f"{token_id}{delimiter}" for delimiter in ",|;" for token_id in range(size)],
        pa.large_string(),
    )


@lru_cache(maxsize=1)
def _get_cached_piece_encoder(pair: TokenizerPair) -> _SentencePieceEncoder:
    return _SentencePieceEncoder(pair.model_b.value)
