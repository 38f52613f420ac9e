"""Variable-length lists and text stored as flat NumPy arrays, for vectorized processing on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        return cls.of_arrow(pa.array(rows, pa.list_(pa.int32())))

    @classmethod
    def of_arrow(cls, lists: pa.ListArray) -> "Ragged":
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of non-null string or binary values."""
        if not len(strings):
            return cls.of_lengths(np.empty(0, np.uint8), [])
        binary = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_packed(cls, rows: pa.Array, dtype: np.dtype) -> "Ragged":
        """Deserialize rows produced by ``to_binary`` as values of ``dtype``."""
        byte_rows = cls.of_bytes(rows)
        return cls(
            byte_rows.values.view(dtype), byte_rows.offsets // np.dtype(dtype).itemsize
        )

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_of_value(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.of_arrow(self.to_arrow().take(indices))

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def joined(self, row_splits: np.ndarray) -> "Ragged":
        """Merge consecutive rows: output row ``i`` concatenates rows ``row_splits[i]:row_splits[i + 1]``."""
        return Ragged(self.values, self.offsets[row_splits])

    def ended_with(self, value: int) -> "Ragged":
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def reduced(
        self, ufunc: np.ufunc, fill_value: float = 0, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce each row with ``ufunc``, e.g. ``np.add`` for row sums. Empty rows get ``fill_value``."""
        result = np.full(
            (len(self), *self.values.shape[1:]), fill_value, dtype or self.values.dtype
        )
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def counted(self, upper_bound: int) -> tuple["Ragged", "Ragged"]:
        """Return each row's sorted distinct values and their counts. Values must be below ``upper_bound``."""
        key_bases = np.arange(len(self) + 1) * upper_bound
        keys, counts = np.unique(
            key_bases[:-1].repeat(self.lengths) + self.values, return_counts=True
        )
        offsets = keys.searchsorted(key_bases)
        return Ragged(keys - key_bases[:-1].repeat(np.diff(offsets)), offsets), Ragged(
            counts, offsets
        )

    def to_arrow(self) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return each row's raw bytes as one binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and zero-based position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def is_ascii_space(byte_values: np.ndarray) -> np.ndarray:
    return (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))


def split_words(texts: Ragged, word_mask: np.ndarray) -> tuple[pa.Array, Ragged]:
    """Tokenize and dictionary-encode texts, returning the vocabulary and each text's word indices.

    A word is a run of bytes within one text where ``word_mask`` is true.
    """
    is_boundary = np.diff(word_mask, prepend=False, append=False)
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(word_mask[bounds[:-1]])
    words = Ragged(texts.values, bounds).to_binary().take(word_runs).dictionary_encode()
    return words.dictionary, Ragged(
        words.indices.to_numpy(), np.searchsorted(bounds[word_runs], texts.offsets)
    )


def serialize_columns(**columns: pa.Array | np.ndarray) -> bytes:
    """Serialize columns to one compressed Arrow IPC blob, avoiding Spark's per-value overhead on large tables."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_columns(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch produced by ``serialize_columns``."""
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
