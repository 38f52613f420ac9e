"""Align the output of two tokenizers by byte offset and count aligned token id pairs across a corpus.

A text is split into *groups* at the token boundaries both tokenizers share. Within a group, every A token is *linked*
to every B token. The *count* of an id pair is its document frequency: the number of documents in which it is linked.

Many links connect tokens with identical bytes. These are counted in dense vectors indexed by A's vocabulary. Only the
remaining *irregular* pairs are shuffled, after pre-aggregation in each slice. See ``tokenizer_pairs`` for link codes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.sql import named_exprs, quoted
from cardsieve.llm.arrays import Ragged
from cardsieve.llm.corpus import select_texts, flatten_row_structs
from cardsieve.llm.tokenizer_pairs import TokenizerPair
from cardsieve.llm.workers import Columns, map_slices, map_partitions, tree_sum_vectors
from cardsieve.operators.ordering import with_cumulative_sums
from cardsieve.sources.scratch import materialize, materialize_with_count

# Maximum number of irregular pair counts, 16 bytes each, to broadcast to the executors.
MAX_BROADCAST_PAIRS = 2_000_000

# Alignment needs on the order of a hundred times the text size in memory.
_SLICE_BYTES = 1536 * 1024

_LINK_COLUMNS = ("link_codes", "link_times")
_ALIGNMENT_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    groups string, link_codes binary, link_times binary"""


def align_tokens(docs: DataFrame, tokenizer_pair: TokenizerPair) -> DataFrame:
    """Return one row per document with ``doc_id``, its token, group and link counts, and the alignment.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``link_codes`` and ``link_times`` hold the document's distinct
    pairs and the number of links per pair, for use by ``count_links``. A encodes the text with a leading space, while
    B adds that prefix space itself. Special token strings are treated as plain text.

    Null or empty texts, and texts that do not round-trip through both tokenizers, get zero counts and empty
    ``groups``. Long texts are not truncated. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored, and empty input gives an empty result.
    """
    return map_slices(
        select_texts(docs),
        lambda batch: tokenizer_pair.align(batch["text"]),
        _ALIGNMENT_SCHEMA,
        _SLICE_BYTES,
    )


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of all linked token id pairs in a corpus.

    ``same`` holds the counts of byte-identical pairs, indexed by A id. ``irregular`` holds ``code`` and ``documents``
    for all other pairs, and ``irregular_pairs`` is its row count. ``aligned`` holds the documents that were counted.
    """

    pair: TokenizerPair
    aligned: DataFrame
    same: np.ndarray
    irregular: DataFrame
    irregular_pairs: int

    def table(self) -> DataFrame:
        """Return one row per linked pair: ``a_id``, ``b_id``, ``same_bytes`` and the number of ``documents``."""
        vocab_size = self.pair.a.size
        a_ids = np.flatnonzero(self.same)
        b_ids = self.pair.vocabularies.value.same_bytes[a_ids]
        identical_pairs = pa.table(
            {
                "a_id": a_ids.astype(np.int32),
                "b_id": b_ids,
                "documents": self.same[a_ids],
            }
        )
        id_exprs = (
            f"int(code % {vocab_size}) AS a_id",
            f"int(code DIV {vocab_size} - 1) AS b_id",
        )
        return self.irregular.selectExpr(
            *id_exprs, "false AS same_bytes", "documents"
        ).unionByName(
            self.aligned.sparkSession.createDataFrame(identical_pairs).withColumn(
                "same_bytes", F.lit(True)
            )
        )

    def translation(self) -> DataFrame:
        """Map each linked ``a_id`` to the ``b_id`` with the highest count, breaking ties by lowest ``b_id``."""
        agg_exprs = named_exprs(
            b_id="max_by(b_id, struct(documents, -b_id))", documents="max(documents)"
        )
        return self.table().groupBy("a_id").agg(*agg_exprs)

    def documents(self, broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return the counted rows with the link columns replaced by ``n_best`` and ``count_sum``.

        ``n_best`` is the number of links whose count is the maximum for their A id, including ties. ``count_sum`` is
        the sum of counts over all links. Up to ``broadcast_pairs`` of the most frequent irregular pairs are broadcast
        and looked up map-side. Only the remaining pairs, which include no hot keys, go through a join.
        """
        vocab_size = self.pair.a.size
        max_counts = self._highest_counts()
        frequent_pairs = self.irregular
        if self.irregular_pairs > broadcast_pairs:
            frequent_pairs = frequent_pairs.filter(
                F.col("documents") > _count_at_rank(frequent_pairs, broadcast_pairs + 1)
            )
        scored = self._looked_up(frequent_pairs.toArrow().sort_by("code"), max_counts)
        if self.irregular_pairs > broadcast_pairs:
            scored = materialize(scored)
            max_counts_df = self.aligned.sparkSession.createDataFrame(
                pa.table({"a_id": np.arange(vocab_size), "highest": max_counts})
            )
            rare_scores = (
                scored.selectExpr("row_no", "inline(arrays_zip(code, times))")
                .join(self.irregular, "code")
                .join(F.broadcast(max_counts_df), F.expr(f"a_id = code % {vocab_size}"))
                .select(
                    "row_no",
                    *named_exprs(
                        n_best="if(documents = highest, times, 0)",
                        count_sum="times * documents",
                    ),
                )
            )
            agg_exprs = named_exprs(n_best="sum(n_best)", count_sum="sum(count_sum)")
            totals = (
                rare_scores.unionByName(scored.select(rare_scores.columns))
                .groupBy("row_no")
                .agg(*agg_exprs)
            )
            scored = scored.select("row_no", "row").join(totals, "row_no")
        return flatten_row_structs(
            scored.selectExpr("row", "struct(n_best, count_sum) AS added")
        )

    def _highest_counts(self) -> np.ndarray:
        irregular_max = (
            self.irregular.groupBy(*named_exprs(a_id=f"code % {self.pair.a.size}"))
            .agg(F.max("documents"))
            .toArrow()
        )
        max_counts = self.same.copy()
        np.maximum.at(
            max_counts, *[column.to_numpy() for column in irregular_max.columns]
        )
        return max_counts

    def _looked_up(self, frequent_pairs: pa.Table, max_counts: np.ndarray) -> DataFrame:
        """Return each row's partial sums over byte-identical and frequent pairs, along with its unmatched links."""
        vocab_size = self.pair.a.size
        code_type = self.pair.code_type
        known_codes = np.append(
            np.arange(vocab_size), frequent_pairs["code"].to_numpy()
        ).astype(code_type)
        known_counts = np.append(self.same, frequent_pairs["documents"].to_numpy())
        broadcast_lookup = self.aligned.sparkSession.sparkContext.broadcast(
            (known_codes, known_counts, max_counts)
        )

        def look_up_counts(batch: pa.RecordBatch) -> Columns:
            lookup_codes, lookup_counts, max_counts = broadcast_lookup.value
            codes = Ragged.of_packed(batch["link_codes"], code_type)
            occurrences = Ragged.of_packed(batch["link_times"], np.int64).values
            encoded = pa.array(codes.values).dictionary_encode()
            unique_codes = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy()
            positions = lookup_codes.searchsorted(unique_codes).clip(
                max=len(lookup_codes) - 1
            )
            counts = np.where(
                lookup_codes[positions] == unique_codes, lookup_counts[positions], 0
            )
            unmatched_indices = np.flatnonzero((counts == 0)[inverse])
            unmatched_codes = Ragged(
                codes.values[unmatched_indices],
                unmatched_indices.searchsorted(codes.offsets),
            )
            return {
                "n_best": codes.holding(
                    occurrences
                    * (counts == max_counts[unique_codes % vocab_size])[inverse]
                ).reduced(np.add),
                "count_sum": codes.holding(occurrences * counts[inverse]).reduced(
                    np.add
                ),
                "code": unmatched_codes.to_arrow(),
                "times": unmatched_codes.holding(
                    occurrences[unmatched_indices]
                ).to_arrow(),
            }

        added_fields = StructType.fromDDL(
            "n_best bigint, count_sum bigint, code array<bigint>, times array<bigint>"
        )
        return map_slices(
            self.aligned,
            look_up_counts,
            StructType([*self.aligned.drop(*_LINK_COLUMNS).schema, *added_fields]),
        )


def count_links(aligned: DataFrame, tokenizer_pair: TokenizerPair) -> LinkCounts:
    """Count the pairs in the output of ``align_tokens``. The input is materialized, so drop unneeded columns first."""
    row_struct = F.struct(
        *[quoted(name) for name in aligned.columns if name not in _LINK_COLUMNS]
    ).alias("row")
    numbered = aligned.select(
        row_struct, *named_exprs(row_no="monotonically_increasing_id()"), *_LINK_COLUMNS
    )
    materialized = materialize(numbered, compression="zstd")
    vocab_size = tokenizer_pair.a.size
    code_type = tokenizer_pair.code_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        identical_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            codes = Ragged.of_packed(batch["link_codes"], code_type).values
            identical_counts += np.bincount(
                codes[codes < vocab_size], minlength=vocab_size
            )
            irregular_codes, doc_counts = np.unique(
                codes[codes >= vocab_size], return_counts=True
            )
            yield {
                "code": irregular_codes,
                "documents": doc_counts,
                "vector": pa.nulls(len(irregular_codes)),
            }
        yield {
            "code": [None],
            "documents": [None],
            "vector": [identical_counts.tobytes()],
        }

    counts = map_partitions(
        materialized.select("link_codes"),
        count_partition,
        "code bigint, documents bigint, vector binary",
        16 * 2**20,
    )
    partial_counts = materialize(counts)
    irregular_counts = (
        partial_counts.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(*named_exprs(documents="sum(documents)"))
    )
    identical_counts = tree_sum_vectors(
        partial_counts.select("vector").dropna(),
        len(partial_counts.inputFiles()),
        np.zeros(vocab_size, np.int64),
    )
    return LinkCounts(
        tokenizer_pair,
        materialized,
        identical_counts,
        *materialize_with_count(irregular_counts),
    )


def _count_at_rank(counts: DataFrame, rank: int) -> int:
    """Return the count of the pair at ``rank``, where 1 is the most frequent. Only distinct counts are sorted."""
    histogram = counts.groupBy("documents").agg(*named_exprs(pairs="count(*)"))
    candidates = with_cumulative_sums(
        histogram, ["pairs"], [F.desc("documents")]
    ).filter(F.col("pairs_so_far") >= rank)
    return candidates.agg(F.max("documents")).first()[0]
