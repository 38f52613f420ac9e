"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each side
form a completion with a token-level loss mask. Turns are tokenized independently, so the prompt has the
same token ids before either completion and no token crosses a mask boundary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.arrays import Ragged, lengths_to_offsets
from cardsieve.llm.corpus import TEXT_SQL
from cardsieve.llm.tokenizing import SharedTokenizer
from cardsieve.llm.workers import Columns, map_slices
from cardsieve.operators.ordering import RunningColumns, with_row_number
from cardsieve.operators.skew import HotKeys
from cardsieve.sources.scratch import materialize

TURNS_PER_ROW = 512

_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn. The loss covers the text and end marker of turns in ``trained_roles``."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        prefix, separator, suffix = map(
            F.lit,
            (self.before_role, self.after_role, self.end_of_turn + self.after_turn),
        )
        rendered = F.transform(
            turns,
            lambda turn: F.concat(prefix, turn.role, separator, turn.text, suffix),
        )
        return F.array_join(rendered, "")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id, turn, role, text``, matched on ``conv_id``.

    The result has the text columns ``prompt``, ``chosen`` and ``rejected``, each with ``<name>_turns`` and
    ``<name>_ids``, plus ``chosen_mask`` and ``rejected_mask``. Load the tokenizer with ``special_as_text`` so
    that a turn's text cannot inject an end marker.

    Each pair is normally a single row with ``part`` 0. Conversations longer than ``turns_per_row`` turns are
    split into multiple parts; concatenate a column in ``part`` order to get its full value. This way no row
    or task has to hold a conversation of unbounded length.

    Turns are compared by position, role and text; turn numbers are only used for ordering. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are removed. A null role becomes ``unknown``
    and a null text becomes empty. Turns with a null ``conv_id`` are dropped. Identical conversations have empty
    completions, and an unmatched conversation has an empty prompt. Other columns are ignored, and either
    table may be empty.
    """
    chosen_turns, rejected_turns = (
        df.select("conv_id", "turn", "role", "text", F.lit(side).alias("side"))
        for df, side in zip((chosen, rejected), _SIDES)
    )
    return format_marked_turns(
        chosen_turns.unionByName(rejected_turns), tokenizer, template, turns_per_row
    )


def format_marked_turns(
    turns: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Like ``format_preferences``, but for a single table whose ``side`` is ``chosen``, ``rejected`` or ``both``.

    Shared turns are stored and shuffled only once. Any other ``side``, including null, is treated as ``both``.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    cleaned = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "side",
        "turn",
        "make_valid_utf8(coalesce(role, 'unknown')) AS role",
        f"{TEXT_SQL} AS text",
    )
    parts = _align_parts(cleaned, turns_per_row)
    prefix_length_sql = (
        f"int(greatest(least(fork - part * {turns_per_row}, size(chosen)), 0))"
    )
    sections = parts.withColumn("shared", F.expr(prefix_length_sql)).selectExpr(
        "conv_id",
        "part",
        "slice(chosen, 1, shared) AS prompt",
        *[f"slice({side}, shared + 1, {turns_per_row}) AS {side}" for side in _SIDES],
    )
    encoded = _with_token_ids(sections, tokenizer, template).withColumns(
        {f"{name}_turns": F.size(name) for name in _SECTIONS}
    )
    return encoded.withColumns(
        {name: template.render(F.col(name)) for name in _SECTIONS}
    )


def _explode_sides(turns: DataFrame) -> DataFrame:
    return turns.withColumn(
        "side", F.expr(f"explode(if(side IN {_SIDES}, array(side), array{_SIDES}))")
    ).distinct()


def _align_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Return both sides of each ``part`` with ``fork``, the index of the pair's first differing turn, if any."""
    keys = ["conv_id", "side"]
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    hot_keys = HotKeys.of(turns, "conv_id")

    def align_regular(df: DataFrame) -> DataFrame:
        numbered = RunningColumns(position="place").in_windows(
            _explode_sides(df.repartition("conv_id")), keys, order_by
        )
        return _group_into_parts(numbered, turns_per_row).withColumn(
            "fork", F.min("difference").over(Window.partitionBy("conv_id"))
        )

    def align_skewed(df: DataFrame) -> DataFrame:
        parts = materialize(
            _group_into_parts(
                with_row_number(_explode_sides(df), "place", order_by, keys),
                turns_per_row,
            )
        )
        return hot_keys.join_in_place(
            parts, parts.groupBy("conv_id").agg(*named_exprs(fork="min(difference)"))
        )

    return hot_keys.route(turns, align_regular, align_skewed)


def _group_into_parts(numbered_turns: DataFrame, turns_per_row: int) -> DataFrame:
    side_aggs = {
        side: f"array_sort(collect_list(struct(place, struct(role, text) AS said)) FILTER (WHERE side = '{side}')).said"
        for side in _SIDES
    }
    parts = numbered_turns.groupBy(
        "conv_id", F.expr(f"(place - 1) DIV {turns_per_row} AS part")
    ).agg(*named_exprs(**side_aggs))
    first_mismatch_sql = "nullif(array_position(zip_with(chosen, rejected, (one, other) -> one <=> other), false), 0)"
    return parts.withColumn(
        "difference", F.expr(f"part * {turns_per_row} + {first_mismatch_sql} - 1")
    )


def _with_token_ids(
    sections: DataFrame, tokenizer: SharedTokenizer, template: ChatTemplate
) -> DataFrame:
    markup = tokenizer.markup_ids(
        template.before_role,
        template.after_role,
        template.end_of_turn,
        template.after_turn,
    )
    before_role, after_role, end_of_turn, after_turn = range(len(markup))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        columns = {}
        for name in _SECTIONS:
            roles, contents = batch[name].flatten().flatten()
            segments = Ragged.stacked(
                [
                    markup,
                    tokenizer.encoder().encode(pa.concat_arrays([roles, contents])),
                ]
            )
            role_indices = len(markup) + np.arange(len(roles))
            layout = np.broadcast_arrays(
                before_role,
                role_indices,
                after_role,
                role_indices + len(roles),
                end_of_turn,
                after_turn,
            )
            ids = segments.take(np.column_stack(layout).ravel())
            is_trained_role = np.asarray(
                pc.is_in(roles, pa.array(template.trained_roles, roles.type))
            )
            mask = np.repeat(
                np.outer(is_trained_role, np.int8([0, 0, 0, 1, 1, 0])).ravel(),
                ids.lengths,
            )
            section_ids = ids.joined(
                len(layout)
                * lengths_to_offsets(np.asarray(batch[name].value_lengths()))
            )
            columns |= {
                f"{name}_ids": section_ids.to_arrow(),
                f"{name}_mask": section_ids.holding(mask).to_arrow(),
            }
        return columns

    new_columns = [f"CAST(NULL AS ARRAY<INT>) AS {name}_ids" for name in _SECTIONS]
    new_columns += [f"CAST(NULL AS ARRAY<TINYINT>) AS {side}_mask" for side in _SIDES]
    return map_slices(
        sections, encode_batch, sections.selectExpr("*", *new_columns).schema
    )
