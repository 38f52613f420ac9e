"""Compressed, random-access binary files of token ids for training.

A directory holds one ``.pfor`` file per range of documents, and a Parquet ``manifest`` with the ``file``
names, their ``shard`` order and their sizes. All numbers in a file are little-endian:

==================  ================================================================
blocks              concatenated token ids of all documents; see ``pfor``
block index         8-byte start offset per block, plus the end offset of the last
documents           17 bytes each: ``doc_id``, validity flag, token count
footer              block count and document count, 8 bytes each; magic ``PFORIDS1``
==================  ================================================================

Each task attempt writes to unique file names, and Spark commits the manifest rows of exactly one
attempt, so orphaned files from a lost executor are never read. Executors access the directory
through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.arrays import Ragged, lengths_to_offsets
from cardsieve.llm.corpus import document_key, select_texts
from cardsieve.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from cardsieve.llm.tokenizing import SharedTokenizer, pack_token_ids
from cardsieve.llm.workers import Columns, map_partitions
from cardsieve.operators.ordering import with_cumulative_sums
from cardsieve.settings import get_shuffle_partitions
from cardsieve.sources.filesystem import SharedPath

_MAGIC = b"PFORIDS1"
_BLOCK_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])

_IDS_PER_BATCH = 1024 * BLOCK_VALUES

# Writers and readers keep a file's indexes in memory, so a task rolls over to a new file when they reach this size.
MAX_INDEX_BYTES = 16 * 1024 * 1024


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    percentile: float = 90,
) -> DataFrame:
    """Write each text's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    Each block is packed at the bit width that fits ``percentile`` percent of its ids. The write fails if
    ``output_dir`` already contains a manifest.

    Null and empty texts are written as just ``end_id``. Null ids sort last, ties on id are broken by a hash
    of the text, and duplicate rows are preserved. Other columns are ignored. Empty input gives an empty
    manifest. Long texts are not truncated and span as many blocks as needed.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs.sparkSession
    base_uri = SharedPath(spark, output_dir).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, first_batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            file_name = f"tokens-{shard:016x}-{uuid.uuid4().hex}.pfor"
            fs, path = FileSystem.from_uri(f"{base_uri}/{file_name}")
            with fs.open_output_stream(path) as stream:
                writer = TokenFileWriter(stream, percentile)
                for batch in chain([first_batch], batches):
                    writer.add(
                        batch["doc_id"],
                        tokenizer.encoder().encode(batch["text"]).ended_with(end_id),
                    )
                    if writer.index_bytes >= MAX_INDEX_BYTES:
                        break
                file_stats = writer.finish()
            yield {
                "shard": [shard],
                "file": [file_name],
                **{name: [value] for name, value in file_stats.items()},
            }

    partitioned = select_texts(docs, document_key()).repartitionByRange(
        get_shuffle_partitions(spark), "identity"
    )
    sorted_docs = partitioned.sortWithinPartitions("identity").drop("identity")
    schema = (
        "shard bigint, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
    )
    map_partitions(sorted_docs, write_partition, schema).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    base_uri = SharedPath(spark, input_dir).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            fs, path = FileSystem.from_uri(f"{base_uri}/{shard['file']}")
            with fs.open_input_file(path) as source:
                for documents, starts, ids in TokenFile(source).portions():
                    yield {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": shard["start"] + starts,
                        "n_tokens": ids.lengths,
                        "ids": pack_token_ids(ids) if packed else ids.to_arrow(),
                    }

    manifest = with_cumulative_sums(
        spark.read.parquet(f"{input_dir}/manifest"), ["n_tokens"], ["shard"]
    )
    shards = manifest.selectExpr("shard", "file", "n_tokens_so_far - n_tokens AS start")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    partition_id = F.expr("int(shiftright(shard, 32) + (shard & 4294967295))")
    return map_partitions(
        shards.repartitionById(get_shuffle_partitions(spark), partition_id),
        read_partition,
        schema,
    )


class TokenFileWriter:
    """Streaming writer for a single token file. Only the block and document indexes are kept in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.int32)
        self._block_sizes = [np.empty(0, np.int64)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    @property
    def index_bytes(self) -> int:
        return sum(chunk.nbytes for chunk in (*self._block_sizes, *self._documents))

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            token_ids.lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        values = np.append(self._waiting, token_ids.values)
        full_blocks, self._waiting = np.split(
            values, [len(values) - len(values) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        """Flush the last block, write the indexes and footer, and return the document, token and byte counts."""
        self._write_blocks(self._waiting)
        block_sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        footer = np.array((len(block_sizes), len(documents), _MAGIC), _FOOTER_DTYPE)
        for section in (
            lengths_to_offsets(block_sizes).astype(_BLOCK_OFFSET_DTYPE),
            documents,
            footer,
        ):
            self._stream.write(section.tobytes())
        return {
            "n_documents": len(documents),
            "n_tokens": documents["n_tokens"].sum(),
            "n_bytes": self._stream.tell(),
        }

    def _write_blocks(self, values: np.ndarray) -> None:
        for start in range(0, len(values), _IDS_PER_BATCH):
            encoded, block_sizes = encode_blocks(
                values[start : start + _IDS_PER_BATCH], self._percentile
            )
            self._stream.write(encoded)
            self._block_sizes.append(block_sizes)


class TokenFile:
    """Random-access reader for a single token file, usable in a Spark task or a training loop."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or (footer := self._read(_FOOTER_DTYPE, 1, footer_offset)[0])["magic"]
            != _MAGIC
        ):
            raise ValueError("not a complete token file")
        documents_offset = (
            footer_offset - footer["documents"] * _DOCUMENT_DTYPE.itemsize
        )
        num_offsets = footer["blocks"] + 1
        self._block_starts = self._read(
            _BLOCK_OFFSET_DTYPE,
            num_offsets,
            documents_offset - num_offsets * _BLOCK_OFFSET_DTYPE.itemsize,
        )
        self.documents = self._read(
            _DOCUMENT_DTYPE, footer["documents"], documents_offset
        )
        self.document_starts = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.document_starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        if start == stop:
            return np.empty(0, np.uint32)
        offsets = self._block_starts[
            start // BLOCK_VALUES : (stop - 1) // BLOCK_VALUES + 2
        ]
        values = decode_blocks(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]),
            offsets[:-1] - offsets[0],
        )
        return values[start % BLOCK_VALUES :][: stop - start]

    def portions(self) -> Iterator[tuple[np.ndarray, np.ndarray, Ragged]]:
        """Yield size-bounded batches of whole documents as (index records, start offsets, token ids)."""
        starts = self.document_starts
        batch_starts = np.flatnonzero(
            np.diff(starts[:-1] // _IDS_PER_BATCH, prepend=-1)
        )
        for first, stop in pairwise([*batch_starts, len(self.documents)]):
            ids = Ragged(
                self.ids(starts[first], starts[stop]),
                starts[first : stop + 1] - starts[first],
            )
            yield self.documents[first:stop], starts[first:stop], ids

    def _read(self, dtype: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )
