"""Encode texts with a ``tokenizers`` file, using a cache to tokenize each distinct word only once.

No pre-token spans a non-whitespace character and the whitespace after it. Texts are split at those positions
into *segments*, and the token ids of a text are the concatenated ids of its segments. Each worker
process caches the ids of its most frequently used segments.

Most cache misses are *plain words*: letters with at most one leading space. Their pre-token is known in advance,
so they are passed directly to the subword model, which takes less than half the time of the full pipeline.
"""

import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, product
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from cardsieve.llm.arrays import Ragged, is_ascii_space

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
MAX_REMEMBERED_BYTES = 12 * 1024 * 1024

# A Unicode noncharacter, used to delimit segments when many are encoded in one call.
_SEGMENT_SEPARATOR = "\U0010ffff"
_SEGMENTS_PER_CALL = 256

# The first two UTF-8 bytes of the three-byte characters that may be whitespace.
_UNICODE_SPACE_PREFIXES = (0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# The Latin, Greek and Cyrillic blocks of Unicode.
_ALPHABETIC_CHARS = "".join(filter(str.isalpha, map(chr, range(0x530))))

_PROBE_TEXT = "It's  1984,\tisn't it, Mr.X?\n\n  Yes.\r\n«Ça  va» — 12 345 …　 \n终 "


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast to executors. Only the driver needs access to the file."""

    digest: str
    special_as_text: bool
    size: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        file: str,
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> "SharedTokenizer":
        """Load ``file``. A relative path resolves against ``folder``, which defaults to ``$TOKENIZER_DIR``.

        With ``special_as_text``, special tokens that appear in the input are encoded as ordinary text.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        definition = path.read_text(encoding="utf-8")
        encoder = Encoder(definition, special_as_text)
        if encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist() != encoder.encode_whole(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} has tokens that reach into following white space, which is not supported"
            )
        digest = hashlib.sha256(definition.encode()).hexdigest()
        return cls(
            digest,
            special_as_text,
            encoder.size,
            spark.sparkContext.broadcast(definition),
        )

    def encoder(self) -> "Encoder":
        """Return the encoder for this process, cached for reuse across tasks."""
        return _get_cached_encoder(self)

    def markup_ids(self, *markup: str) -> Ragged:
        """Encode trusted strings, always mapping special tokens to their own ids."""
        tokenizer = Tokenizer.from_str(self.definition.value)
        return Ragged.of_rows(
            [tokenizer.encode(text, add_special_tokens=False).ids for text in markup]
        )

    def alphabetical_ids(self) -> np.ndarray:
        """Return all token ids, sorted lexicographically by token."""
        vocabulary = Tokenizer.from_str(self.definition.value).get_vocab()
        return np.array([vocabulary[token] for token in sorted(vocabulary)])


@dataclass(frozen=True)
class WordHabits:
    """A tokenizer's normalization and pre-tokenization rules for words, inferred by probing it.

    ``spelling`` is a translation table from a plain word to its pre-token. It is empty if the tokenizer does more
    than map each character. ``parting_marks`` is the punctuation that never merges with the preceding word, so
    that word needs only one cache entry.
    """

    spelling: dict[int, str]
    parting_marks: bytes

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "WordHabits":
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return cls({}, b"")

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        candidates = sorted(set(punctuation).difference(*added_tokens))
        delimiters = [
            char
            for char in candidates
            if pre_tokenize(f"a{char}s") == pre_tokenize("a") + pre_tokenize(f"{char}s")
        ]

        probe_results = {
            letter: pre_tokenize(f"a{letter}a") for letter in _ALPHABETIC_CHARS
        }
        letter_map = {
            letter: tokens[0][1:-1]
            for letter, tokens in probe_results.items()
            if len(tokens) == 1
        }
        char_map = str.maketrans({" ": "".join(pre_tokenize(" a"))[:-1], **letter_map})
        probe = "".join(chain(*product(ascii_letters, repeat=2), letter_map))
        only_maps_chars = all(
            pre_tokenize(word) == [word.translate(char_map)]
            for word in (probe, f" {probe}")
        )
        has_added_words = any(
            set(content) <= {" ", *letter_map} for content in added_tokens
        )
        return cls(
            char_map if only_maps_chars and not has_added_words else {},
            "".join(delimiters).encode(),
        )

    def are_plain(self, segments: pa.Array) -> np.ndarray:
        if letters := "".join(map(chr, self.spelling)).strip():
            return np.asarray(
                pc.match_substring_regex(segments, rf"\A ?[{letters}]+\z")
            )
        return np.zeros(len(segments), bool)


class Encoder:
    """Caching encoder that matches ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding."""

    def __init__(self, definition: str, special_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self.size = self._tokenizer.get_vocab_size()
        self._definition = definition
        self._habits = WordHabits.of(self._tokenizer)
        self._tokenizer.add_tokens([AddedToken(_SEGMENT_SEPARATOR, normalized=False)])
        self._divider_id = self._tokenizer.token_to_id(_SEGMENT_SEPARATOR)
        self._segments = pa.array([], pa.large_binary())
        self._ids = Ragged.of_rows([])
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        segments, text_offsets = split_segments(texts, self._habits.parting_marks)
        return self.encode_segments(segments.to_binary()).joined(text_offsets)

    def encode_segments(self, segments: pa.Array) -> Ragged:
        cache_idx = self._look_up(segments)
        return self._ids.take(cache_idx)

    def count_segments(self, segments: pa.Array) -> np.ndarray:
        cache_idx = self._look_up(segments)
        return self._ids.offsets[cache_idx + 1] - self._ids.offsets[cache_idx]

    def encode_whole(self, text: str) -> list[int]:
        """Return the token ids of a single text, bypassing segmentation and the cache."""
        tokenizer = self._tokenizer
        if _SEGMENT_SEPARATOR in text:
            tokenizer = _load_raw_tokenizer(self._definition)
            tokenizer.encode_special_tokens = self._tokenizer.encode_special_tokens
        return tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and caching any misses."""
        while self._segments.nbytes > MAX_REMEMBERED_BYTES:
            self._forget_rarer_half()
        distinct = segments.cast(pa.large_binary()).dictionary_encode()
        cache_to_distinct = (
            pc.index_in(self._segments, distinct.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_distinct >= 0)
        self._uses[hits] += 1
        cache_idx = np.full(len(distinct.dictionary), -1)
        cache_idx[cache_to_distinct[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._segments) + np.arange(len(misses))
        new_segments = distinct.dictionary.take(misses)
        if len(new_segments):
            self._ids = Ragged.stacked(
                [self._ids, self._encode_new(new_segments.cast(pa.large_string()))]
            )
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
        return cache_idx[distinct.indices.to_numpy()]

    def _encode_new(self, segments: pa.Array) -> Ragged:
        is_plain = self._habits.are_plain(segments)
        texts = segments.to_numpy(zero_copy_only=False)
        batches = [
            encode(subset[start : start + _SEGMENTS_PER_CALL])
            for encode, subset in (
                (self._encode_divided, texts[~is_plain]),
                (self._encode_plain, texts[is_plain]),
            )
            for start in range(0, len(subset), _SEGMENTS_PER_CALL)
        ]
        return Ragged.stacked(batches).take(
            is_plain.argsort(stable=True).argsort(stable=True)
        )

    def _encode_plain(self, words: np.ndarray) -> Ragged:
        pre_tokens = "\n".join(words).translate(self._habits.spelling).split("\n")
        tokens = list(map(self._tokenizer.model.tokenize, pre_tokens))
        ids = np.array([token.id for token in chain.from_iterable(tokens)], np.int32)
        return Ragged.of_lengths(ids, list(map(len, tokens)))

    def _encode_divided(self, segments: np.ndarray) -> Ragged:
        text = _SEGMENT_SEPARATOR.join(segments) + _SEGMENT_SEPARATOR
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
        ends = np.flatnonzero(ids == self._divider_id)
        if len(ends) != len(segments):
            return Ragged.of_rows([self.encode_whole(segment) for segment in segments])
        return Ragged.of_lengths(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _forget_rarer_half(self) -> None:
        top_idx = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._segments, self._ids, self._uses = (
            self._segments.take(top_idx),
            self._ids.take(top_idx),
            self._uses[top_idx] // 2,
        )


def split_segments(
    texts: pa.Array, delimiters: bytes = b""
) -> tuple[Ragged, np.ndarray]:
    """Split texts into segments, returning the segment bytes and the offsets that delimit each text's segments.

    Any byte in ``delimiters`` also starts a segment if it follows an ASCII letter.
    """
    content = Ragged.of_bytes(texts)
    data = content.values
    splits = np.flatnonzero(is_ascii_space(data[1:]) & (data[:-1] > 0x20)) + 1
    after_multibyte = splits[data[splits - 1] >= 0x80]
    prefixes = data.take(after_multibyte - 3, mode="clip").astype(
        np.int32
    ) << 8 | data.take(after_multibyte - 2, mode="clip")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[splits] = True
    is_start[
        after_multibyte[
            np.isin(prefixes, _UNICODE_SPACE_PREFIXES) | (prefixes & 0xFF == 0xC2)
        ]
    ] = False
    if delimiters:
        is_delimiter = (
            data[1:]
            .tobytes()
            .translate(bytes(byte in delimiters for byte in range(256)))
        )
        delimiter_idx = np.flatnonzero(np.frombuffer(is_delimiter, bool)) + 1
        is_start[delimiter_idx[_IS_LETTER[data[delimiter_idx - 1]]]] = True
    is_start[content.offsets] = True
    bounds = np.flatnonzero(is_start)
    return Ragged(data, bounds), np.searchsorted(bounds, content.offsets)


def pack_token_ids(ids: Ragged) -> pa.Array:
    """Pack each row as little-endian uint32 values, the format used for long token sequences in DataFrames."""
    return ids.holding(ids.values.astype("<u4")).to_binary()


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer: SharedTokenizer) -> Encoder:
    return Encoder(tokenizer.definition.value, tokenizer.special_as_text)


@lru_cache(maxsize=1)
def _load_raw_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)
