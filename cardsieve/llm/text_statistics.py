"""Language-agnostic character, word, line and repetition statistics for document quality filtering."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.arrays import Ragged, is_ascii_space, split_words
from cardsieve.llm.corpus import TEXT_SQL, with_struct_fields
from cardsieve.llm.workers import apply_arrow_udf

# Each character belongs to exactly one class. Caseless letters count as "lower"; "stop" is a sentence terminator.
CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "unprintable",
)

STATISTICS = (
    "characters",
    "words",
    "lines",
    *(f"{char_class}_share" for char_class in CHAR_CLASSES),
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)

_SCHEMA = ", ".join(f"{name} double" for name in STATISTICS)

_SENTENCE_TERMINATORS = ".!?…。！？؟।"

# Unicode classifies these as punctuation, but they are rare in prose.
_MARKUP_CHARS = "#%&*@\\_{}"

_SHORT_WORD_LENGTH = 3

# Character class by code point, populated lazily in each process.
_char_class_cache = np.full(sys.maxunicode + 1, -1, np.int8)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for ``text``, replacing existing ones. All are 0 for null or empty text."""
    return with_struct_fields(docs, compute_text_statistics(docs.sparkSession))


def compute_text_statistics(spark: SparkSession) -> Column:
    """Return a struct column with the ``STATISTICS`` of the ``text`` column."""
    return apply_arrow_udf(
        spark,
        F.expr(f"struct({TEXT_SQL} AS text)"),
        lambda batch: measure(batch["text"]),
        _SCHEMA,
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS``. Words are split on ASCII whitespace and lines on CR or LF, skipping empty lines."""
    text_bytes = Ragged.of_bytes(texts)
    char_classes = _classify_characters(texts)
    vocabulary, words = split_words(text_bytes, ~is_ascii_space(text_bytes.values))
    distinct_lines, lines = split_words(
        text_bytes, (text_bytes.values != 0x0A) & (text_bytes.values != 0x0D)
    )

    class_counts = {
        char_class: char_classes.holding(char_classes.values == i).reduced(
            np.add, 0, np.int32
        )
        for i, char_class in enumerate(CHAR_CLASSES)
    }
    vocab_char_classes = _classify_characters(vocabulary)
    word_lengths = words.holding(vocab_char_classes.lengths[words.values])
    _, word_counts = words.counted(len(vocabulary))

    def compute_word_share(vocab_mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            words.holding(vocab_mask[words.values]).reduced(np.add, 0, np.int64),
            words.lengths,
        )

    has_terminator = _ends_with_terminator(distinct_lines)[lines.values]
    return {
        "characters": char_classes.lengths,
        "words": words.lengths,
        "lines": lines.lengths,
        **{
            f"{char_class}_share": _safe_ratio(count, char_classes.lengths)
            for char_class, count in class_counts.items()
        },
        "mean_word_length": _safe_ratio(word_lengths.reduced(np.add), words.lengths),
        "longest_word": word_lengths.reduced(np.maximum),
        "short_word_share": compute_word_share(
            vocab_char_classes.lengths <= _SHORT_WORD_LENGTH
        ),
        "letterless_word_share": compute_word_share(
            vocab_char_classes.reduced(np.minimum) > CHAR_CLASSES.index("upper")
        ),
        "distinct_word_share": _safe_ratio(word_counts.lengths, words.lengths),
        "top_word_share": _safe_ratio(word_counts.reduced(np.maximum), words.lengths),
        "repeated_trigram_share": _duplicate_ratio(
            *_encode_trigrams(words, len(vocabulary))
        ),
        "words_per_line": _safe_ratio(words.lengths, lines.lengths),
        "repeated_line_share": _duplicate_ratio(lines, len(distinct_lines)),
        "finished_line_share": _safe_ratio(
            lines.holding(has_terminator).reduced(np.add, 0, np.int64), lines.lengths
        ),
    }


def kind_of(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if character in _SENTENCE_TERMINATORS:
        return "stop"
    if character == "\N{REPLACEMENT CHARACTER}" or category[0] == "C":
        return "unprintable"
    if category[0] in "LM":
        return "upper" if category in ("Lu", "Lt") else "lower"
    if category[0] == "P" and character not in _MARKUP_CHARS:
        return "punctuation"
    return "digit" if category[0] == "N" else "symbol"


def _classify_characters(strings: pa.Array) -> Ragged:
    """Return the ``CHAR_CLASSES`` index of every character in each UTF-8 string."""
    text_bytes = Ragged.of_bytes(strings)
    code_points = np.frombuffer(
        str(text_bytes.values.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    char_classes = _char_class_cache[code_points]
    if len(uncached := np.unique(code_points[char_classes < 0])):
        _char_class_cache[uncached] = [
            CHAR_CLASSES.index(kind_of(chr(code_point))) for code_point in uncached
        ]
        char_classes = _char_class_cache[code_points]
    continuation_bytes = np.flatnonzero(text_bytes.values & 0xC0 == 0x80)
    return Ragged(
        char_classes,
        text_bytes.offsets - continuation_bytes.searchsorted(text_bytes.offsets),
    )


def _ends_with_terminator(lines: pa.Array) -> np.ndarray:
    return np.array(
        [
            line.decode().rstrip(" \t\"'”’»)").endswith(tuple(_SENTENCE_TERMINATORS))
            for line in lines.to_pylist()
        ],
        bool,
    )


def _encode_trigrams(words: Ragged, vocab_size: int) -> tuple[Ragged, int]:
    """Dictionary-encode the word trigrams of each text. Return the ids and the number of distinct trigrams."""
    row_indices = words.row_of_value
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = words.values[starts]
    num_distinct = vocab_size
    for offset in (1, 2):
        encoded = pa.array(
            ngram_ids.astype(np.int64) * vocab_size + words.values[starts + offset]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
    return Ragged.of_lengths(ngram_ids, np.maximum(words.lengths - 2, 0)), num_distinct


def _duplicate_ratio(items: Ragged, num_distinct: int) -> np.ndarray:
    return _safe_ratio(
        items.lengths - items.counted(num_distinct)[0].lengths, items.lengths
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
