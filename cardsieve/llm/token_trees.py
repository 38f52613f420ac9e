"""Incrementally maintain exact token counts under edits, without re-encoding whole documents.

A document is split at pre-token boundaries into leaves of a few hundred bytes, and a segment tree sums
their character and token counts. An edit uses the character sums to locate the affected leaves. Only those
leaves are re-encoded, and only their ancestors are updated. The root holds the document's token count.

Whether a position is a valid split point depends on the character on either side of it, so the leaves
containing the characters immediately before and after an edit are also invalidated.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.arrays import Ragged
from cardsieve.llm.corpus import select_texts, with_struct_fields
from cardsieve.llm.tokenizing import Encoder, SharedTokenizer, split_segments
from cardsieve.llm.workers import Columns, apply_arrow_udf, map_slices
from cardsieve.operators.ordering import RunningColumns, with_row_number
from cardsieve.operators.skew import HotKeys, size_aware_join
from cardsieve.sources.scratch import materialize

LEAF_BYTES = 256
EDITS_PER_PASS = 10_000

_TREE_SCHEMA = "text string, n_tokens bigint, encoded_chars bigint, char_sums array<int>, token_sums array<int>"


def build_token_trees(
    docs: DataFrame, tokenizer: SharedTokenizer, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and segment tree (``char_sums`` and ``token_sums``).

    ``encoded_chars`` is the number of characters encoded by the most recent operation. Null text is treated
    as empty and has no tokens. Null ids and duplicate rows are preserved, other columns are ignored, and the
    input may be empty. Long texts are not truncated; they just produce deeper trees.
    """

    def build_trees(batch: pa.RecordBatch) -> Columns:
        chars, tokens = _compute_leaf_counts(
            tokenizer.encoder(), batch["text"], leaf_bytes
        )
        trees = [
            TokenTree.of_leaves(chars[row].tolist(), tokens[row].tolist())
            for row in range(batch.num_rows)
        ]
        return _tree_columns(trees) | {"encoded_chars": chars.reduced(np.add)}

    return map_slices(select_texts(docs), build_trees, f"doc_id bigint, {_TREE_SCHEMA}")


def apply_edits(
    trees: DataFrame, tokenizer: SharedTokenizer, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Apply the ``edits`` column, an array of ``start, length, replacement``, to rows from ``build_token_trees``.

    Edits are applied in order. Positions are zero-based code point offsets into the result of the preceding
    edits, and ranges are clamped to the text. A null start appends, a null length deletes nothing, and a null
    replacement inserts nothing. Null edits and null arrays are no-ops. Other columns are preserved.
    """

    def update_trees(batch: pa.RecordBatch) -> Columns:
        chars, tokens = Ragged.of_arrow(batch["char_sums"]), Ragged.of_arrow(
            batch["token_sums"]
        )
        trees = [
            TokenTree(chars[row].tolist(), tokens[row].tolist())
            for row in range(batch.num_rows)
        ]
        edited_texts = [
            _apply_tree_edits(*row)
            for row in zip(trees, batch["text"].to_pylist(), batch["edits"].to_pylist())
        ]

        stale_leaves = [
            (row, leaf) for row, tree in enumerate(trees) for leaf in sorted(tree.stale)
        ]
        regions = pa.array(
            [edited_texts[row][trees[row].span(leaf)] for row, leaf in stale_leaves],
            pa.large_string(),
        )
        chars, tokens = _compute_leaf_counts(tokenizer.encoder(), regions, leaf_bytes)
        leaf_updates = [{} for _ in trees]
        for region, (row, leaf) in enumerate(stale_leaves):
            leaf_updates[row][leaf] = list(
                zip(chars[region].tolist(), tokens[region].tolist())
            )
        encoded_chars = [sum(tree.chars[leaf] for leaf in tree.stale) for tree in trees]
        updated_trees = [
            tree.refreshed(updates) for tree, updates in zip(trees, leaf_updates)
        ]
        return _tree_columns(updated_trees) | {
            "text": edited_texts,
            "encoded_chars": encoded_chars,
        }

    inputs = F.struct("text", "char_sums", "token_sums", "edits")
    return with_struct_fields(
        trees, apply_arrow_udf(trees.sparkSession, inputs, update_trees, _TREE_SCHEMA)
    ).drop("edits")


def apply_edit_log(
    trees: DataFrame,
    edit_log: DataFrame,
    tokenizer: SharedTokenizer,
    leaf_bytes: int = LEAF_BYTES,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Like ``apply_edits``, but for a table with one row per edit: ``doc_id, revision, start, length, replacement``.

    Each document's edits are deduplicated and applied in the sort order of these columns, nulls first.
    Edits with a null or unknown id are ignored. A task holds at most ``edits_per_pass`` edits per
    document; documents with more edits are processed in multiple passes.
    """
    order_by = ["revision", "start", "length", "replacement"]
    edits = materialize(
        edit_log.filter("doc_id IS NOT NULL").select("doc_id", *order_by).distinct()
    )
    numbered_edits = HotKeys.of(edits, "doc_id").route(
        edits,
        lambda df: RunningColumns(position="place").in_windows(
            df, ["doc_id"], order_by
        ),
        lambda df: with_row_number(df, "place", order_by, ["doc_id"]),
    )
    edit_batches = materialize(
        numbered_edits.groupBy(
            "doc_id", F.expr(f"(place - 1) DIV {edits_per_pass} AS pass")
        ).agg(
            *named_exprs(
                edits="array_sort(collect_list(struct(place, start, length, replacement)))"
            )
        )
    )
    finished = []
    current = trees.drop("edits").withColumn("encoded_chars", F.lit(0).cast("bigint"))
    for pass_index in range(
        edit_batches.selectExpr("coalesce(max(pass) + 1, 0)").first()[0]
    ):
        pass_edits = edit_batches.filter(f"pass = {pass_index}").drop("pass")
        finished.append(
            size_aware_join(
                current,
                pass_edits.select("doc_id"),
                "doc_id",
                "left_anti",
                spread="text",
            )
        )
        current = materialize(
            apply_edits(
                size_aware_join(current, pass_edits, "doc_id", spread="text"),
                tokenizer,
                leaf_bytes,
            )
        )
    for df in finished:
        current = df.unionByName(current)
    return current


class TokenTree:
    """Segment tree of character and token counts in heap order.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. Leaves occupy the second half of
    each list, interleaved with empty slots that leave room for insertions.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.stale: set[int] = set()
        self._first_leaf = len(chars) // 2

    @classmethod
    def of_leaves(cls, chars: Sequence[int], tokens: Sequence[int]) -> "TokenTree":
        capacity = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        for sums, leaves in ((tree.chars, chars), (tree.tokens, tokens)):
            for i, value in enumerate(leaves):
                sums[capacity + i * capacity // len(leaves)] = value
            for node in range(capacity - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    def span(self, leaf: int) -> slice:
        """Return the character range covered by a leaf."""
        start, node = 0, leaf
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return slice(start, start + self.chars[leaf])

    def splice(self, start: int, stop: int, inserted_chars: int) -> None:
        """Merge the leaves affected by an edit into a single stale leaf with the updated length."""
        first = self._leaf_at(max(start - 1, 0))
        last = self._leaf_at(min(stop, self.chars[1] - 1))
        length = sum(self.chars[first : last + 1]) - (stop - start) + inserted_chars
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
            self.stale.discard(leaf)
        self._set(first, length, 0)
        self.stale.add(first)

    def refreshed(self, leaf_updates: dict[int, list[tuple[int, int]]]) -> "TokenTree":
        """Return the tree with each stale leaf replaced by its re-encoded chunks, given as (chars, tokens) counts.

        Chunks spill into the following empty leaves if there is room. Otherwise two chunks are merged into one
        leaf, and three or more trigger a rebuild, which reuses the known counts without re-encoding any text.
        """
        overflow = {}
        for leaf, chunks in leaf_updates.items():
            if self.chars[leaf + 1 : leaf + len(chunks)] == [0] * (len(chunks) - 1):
                for i, chunk in enumerate(chunks):
                    self._set(leaf + i, *chunk)
            elif len(chunks) == 2:
                self._set(leaf, *map(sum, zip(*chunks)))
            else:
                overflow[leaf] = chunks
        if not overflow:
            return TokenTree(self.chars, self.tokens)
        non_empty_leaves = (
            leaf
            for leaf in range(self._first_leaf, len(self.chars))
            if self.chars[leaf]
        )
        chunks = [
            chunk
            for leaf in non_empty_leaves
            for chunk in overflow.get(leaf, [(self.chars[leaf], self.tokens[leaf])])
        ]
        return TokenTree.of_leaves(*zip(*chunks))

    def _leaf_at(self, position: int) -> int:
        node = 1
        while node < self._first_leaf:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position = position - self.chars[node]
                node = node + 1
        return node

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _apply_tree_edits(
    tree: TokenTree, text: str, edits: list[dict | None] | None
) -> str:
    for edit in filter(None, edits or []):
        start = len(text) if edit["start"] is None else edit["start"]
        start, stop = (
            min(max(position, 0), len(text))
            for position in (start, start + max(edit["length"] or 0, 0))
        )
        replacement = edit["replacement"] or ""
        tree.splice(start, stop, len(replacement))
        text = text[:start] + replacement + text[stop:]
    return text


def _compute_leaf_counts(
    encoder: Encoder, regions: pa.Array, leaf_bytes: int
) -> tuple[Ragged, Ragged]:
    """Split each text region into leaves and return the character and token counts per leaf."""
    segments, first_segments = split_segments(regions)
    relative_offsets = segments.offsets[:-1] - np.repeat(
        segments.offsets[first_segments[:-1]], np.diff(first_segments)
    )
    is_leaf_start = (relative_offsets == 0) | (
        np.diff(relative_offsets // leaf_bytes, prepend=0) != 0
    )
    leaf_bounds = np.append(np.flatnonzero(is_leaf_start), len(segments))
    tokens = Ragged(encoder.count_segments(segments.to_binary()), leaf_bounds).reduced(
        np.add
    )
    chars = (
        segments.joined(leaf_bounds)
        .holding(segments.values & 0xC0 != 0x80)
        .reduced(np.add, dtype=np.int32)
    )
    first_leaves = np.searchsorted(leaf_bounds, first_segments)
    return Ragged(chars, first_leaves), Ragged(tokens, first_leaves)


def _tree_columns(trees: list[TokenTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }
