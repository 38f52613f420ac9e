"""Read CSV files with headers as string columns, splitting large files across tasks even with multiline fields.

Parsing follows the lenient dialect of Python's ``csv`` module. A quote is special only at the start of a field and
literal elsewhere, text after a closing quote is part of the field, and LF, CRLF and CR all terminate a record.

Files in which every line is a well-formed record use Spark's built-in reader. Spark would read any other file in a
single task, because a task cannot tell whether its split starts inside quotes. For those files, a first pass records
how each split changes the quote state, which determines the state at the start of every split. Only the lines of
multiline records are then shuffled and reassembled, and all records are parsed into fields.
"""

import csv
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardsieve.functions.sql import named_exprs, quoted
from cardsieve.operators.skew import size_aware_join
from cardsieve.sources.filesystem import to_glob_escaped_path
from cardsieve.sources.layouts import (
    CSV_DIALECT,
    Layout,
    MalformedInputError,
    MissingColumnError,
    union_by_name,
)
from cardsieve.sources.scratch import materialize

# A record's source location: its file and input split, and its position within that split.
ORIGIN_COLUMNS = ("_split", "_record")

MAX_HEADER_CHARS = 65_536

_ORIGIN_SQL = (
    "struct(_metadata.file_path, _metadata.file_block_start) AS _split",
    "monotonically_increasing_id() AS _record",
)

# Set nullValue to a sentinel that real text does not match, so only empty, unquoted fields are read as null.
_RAW_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\U0010ffff"}

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = rf'(?<![^,])"{_QUOTED_CONTENT_PATTERN}"'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_WELL_FORMED_RECORD_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)(?:,|\z))*+\z'
)
_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+)'

# Lines containing only these characters are blank and do not count as records.
_WHITESPACE_CHARS = " \t\r\n"

# Per line: the running count of records started in its split, and whether it begins and ends inside quotes.
_QUOTE_STATE_SCHEMA = (
    "struct<number: bigint, begins_inside: boolean, ends_inside: boolean>"
)

# Each line has two candidate states: one if its split starts outside quotes and one if it starts inside.
_QUOTE_STATE_COLUMNS = ("if_outside", "if_inside")


class _CsvFormat(NamedTuple):
    """Grouping key for files that can be read in a single scan, since Spark maps fields by position."""

    header: tuple[str, ...]
    is_plain: bool


def read_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read all records into a DataFrame with one column per header field, plus ``ORIGIN_COLUMNS``.

    Raises an error naming the file if it lacks a required column, has a record with more fields than its header,
    or contains an unclosed quote. Short records are padded with nulls and blank lines are skipped. Duplicate
    header names get the suffixes ``.1``, ``.2`` and so on.
    """
    dfs = []
    for csv_format, files in _group_files_by_format(spark, path, layout).items():
        if csv_format.is_plain:
            schema = StructType(
                [StructField(name, StringType()) for name in csv_format.header]
            )
            records_df = spark.read.csv(files, schema, **_RAW_READ_OPTIONS).selectExpr(
                "*", *_ORIGIN_SQL
            )
        else:
            records_df = _parse_records(
                _read_multiline_records(spark, files), csv_format.header
            )
        dfs.append(
            records_df.select(
                *[quoted(name) for name in csv_format.header if name], *ORIGIN_COLUMNS
            )
        )
    return union_by_name(dfs)


def _group_files_by_format(
    spark: SparkSession, path: str, layout: Layout
) -> dict[_CsvFormat, list[str]]:
    """Scan the files as text and group them by format. Collects one small row per file, like Spark's file listing."""
    line = F.col("value")
    # Spark's CSV reader would treat a line of only control characters as blank and skip it.
    is_plain_line = (
        ~line.contains('"') | line.rlike(_WELL_FORMED_RECORD_PATTERN)
    ) & line.rlike(r"[^\x00-\x20]")
    first_line = f"min_by(left(value, {MAX_HEADER_CHARS + 1}), struct(_split.file_block_start, _record))"
    file_stats_df = (
        spark.read.text(path)
        .selectExpr("value", *_ORIGIN_SQL)
        .filter(_is_non_blank(line))
        .groupBy("_split.file_path")
        .agg(
            F.expr(first_line),
            F.bool_and(is_plain_line) & (F.min("_split.file_block_start") == 0),
            F.max(_count_fields(line)),
        )
    )
    file_formats = []
    for file, first_line, is_plain, max_fields in sorted(file_stats_df.collect()):
        header = _parse_header(first_line, file)
        if is_plain and max_fields > len(header):
            raise MalformedInputError(
                f"{file} has a record with more fields than its header"
            )
        file_formats.append((file, _CsvFormat(header, is_plain)))
    if not file_formats:
        raise MissingColumnError(f"{path} holds no CSV file with a header line")

    layout = layout.as_found_in(
        [name for _, csv_format in file_formats for name in csv_format.header]
    )
    files_by_format = defaultdict(list)
    for file, csv_format in file_formats:
        layout.check(csv_format.header, file)
        files_by_format[csv_format].append(to_glob_escaped_path(file))
    return files_by_format


def _parse_header(line: str, file: str) -> tuple[str, ...]:
    names = next(csv.reader([line + "\n"]))
    if len(line) > MAX_HEADER_CHARS or "\n" in names[-1]:
        raise MalformedInputError(
            f"{file} does not begin with a header of one short line"
        )
    name_counters = defaultdict(count)
    suffixes = [next(name_counters[name.lower()]) for name in names]
    return tuple(
        f"{name}.{suffix}" if suffix else name for name, suffix in zip(names, suffixes)
    )


def _read_lines_with_terminators(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read lines with their terminators preserved, since a terminator inside quotes is part of the field value."""
    line = F.concat("value", F.lit("\n"))
    has_bare_cr = F.instr("value", "\r").between(1, F.length("value") - 1)
    line_array = F.when(has_bare_cr, F.split(line, r"(?<=\r)(?!\n)")).otherwise(
        F.array(line)
    )
    lines_df = spark.read.text(files, lineSep="\n").select(
        F.explode(line_array).alias("value"), F.expr(_ORIGIN_SQL[0])
    )
    return lines_df.selectExpr("*", _ORIGIN_SQL[1])


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE_CHARS)) != ""


def _count_fields(record: Column) -> Column:
    unquoted = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(record)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def _read_multiline_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """Return the raw ``value`` and origin columns of every record, excluding headers.

    ``opens`` flags lines that end inside quotes if they start outside, and ``closes`` flags lines that end
    outside quotes if they start inside. The lines are materialized so that both passes see the same splits.
    """
    line = F.col("value")
    line_flags = {
        "opens": line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN),
        "closes": line.contains('"')
        & ~F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
        "filled": _is_non_blank(line),
    }
    lines_df = materialize(
        _with_quote_states(
            _read_lines_with_terminators(spark, files).withColumns(line_flags)
        ),
        compression="zstd",
    )
    joined_df = size_aware_join(
        lines_df, _resolve_split_start_states(lines_df), "_split", spread="_record"
    )
    # Assign continuation lines to the split in which their record started.
    owner_split_sql = "if(state.number = 0, owner, _split.file_block_start)"
    keyed_lines_df = (
        joined_df.selectExpr("*", "if(inside, if_inside, if_outside) AS state")
        .filter("state.begins_inside OR filled")
        .selectExpr(
            "value",
            f"struct(_split.file_path, {owner_split_sql} AS file_block_start) AS _split",
            "if(state.number = 0, owner_record, state.number - headers) AS _record",
            "struct(_split.file_block_start, _record) AS place",
            "state.begins_inside OR state.ends_inside AS is_part",
        )
        .filter("_record > 0")
    )
    concat_exprs = named_exprs(
        value="array_join(sort_array(collect_list(struct(place, value))).value, '')"
    )
    multiline_df = (
        keyed_lines_df.filter("is_part").groupBy(*ORIGIN_COLUMNS).agg(*concat_exprs)
    )
    records_df = (
        keyed_lines_df.filter("NOT is_part")
        .select(multiline_df.columns)
        .union(multiline_df)
    )
    return records_df.selectExpr(
        r"trim(TRAILING '\r\n' FROM value) AS value", *ORIGIN_COLUMNS
    )


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Replace ``opens`` and ``closes`` with ``_QUOTE_STATE_COLUMNS``. The lines must still be in file order."""
    passthrough_columns = ["value", *ORIGIN_COLUMNS, "filled"]

    def track_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split = None
        for batch in filter(len, batches):
            split_changed = pc.or_(
                *[
                    pc.not_equal(field[1:], field[:-1])
                    for field in batch["_split"].flatten()
                ]
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(split_changed) + 1).tolist(), len(batch)]
            ):
                chunk = batch[start:stop]
                if (chunk_split := chunk["_split"][0].as_py()) != current_split:
                    current_split = chunk_split
                    last_states = dict(
                        zip(_QUOTE_STATE_COLUMNS, [(0, False), (0, True)])
                    )
                opens, closes, non_blank = (
                    np.array(chunk[name]) for name in ("opens", "closes", "filled")
                )
                # A line that only opens or only closes a quote resets the state. A line that does both toggles it.
                toggled = np.logical_xor.accumulate(opens & closes)
                last_reset_index = np.maximum.accumulate(
                    np.where(opens != closes, np.arange(len(chunk)), -1)
                )
                output_batch = chunk.select(passthrough_columns)
                for state_column in _QUOTE_STATE_COLUMNS:
                    record_count, in_quotes = last_states[state_column]
                    ends_inside = (
                        np.append(opens != toggled, in_quotes)[last_reset_index]
                        != toggled
                    )
                    begins_inside = np.append(in_quotes, ends_inside[:-1])
                    record_numbers = record_count + np.cumsum(
                        non_blank & ~begins_inside
                    )
                    last_states[state_column] = record_numbers[-1], ends_inside[-1]
                    state = pa.record_batch(
                        {
                            "number": record_numbers,
                            "begins_inside": begins_inside,
                            "ends_inside": ends_inside,
                        }
                    )
                    output_batch = output_batch.append_column(
                        state_column, state.to_struct_array()
                    )
                yield output_batch

    state_exprs = [
        f"CAST(NULL AS {_QUOTE_STATE_SCHEMA}) AS {state_column}"
        for state_column in _QUOTE_STATE_COLUMNS
    ]
    return lines_df.mapInArrow(
        track_quote_states,
        lines_df.selectExpr(*passthrough_columns, *state_exprs).schema,
    )


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return, per split, whether it starts ``inside`` quotes, the origin of any continued record, and its header count.

    Collects one small row per split to the driver, comparable to Spark's own task list.
    """
    summary_sql = "struct(max({0}.number) AS records, max_by({0}.ends_inside, _record) AS ends_inside) AS {0}"
    splits = sorted(
        lines_df.groupBy("_split")
        .agg(*[F.expr(summary_sql.format(name)) for name in _QUOTE_STATE_COLUMNS])
        .collect()
    )
    start_states = []
    for file, file_splits in groupby(splits, lambda split: split["_split"].file_path):
        in_quotes = False
        last_record_origin = {"owner": 0, "owner_record": 0}
        header_seen = False
        for split in file_splits:
            record_count, ends_inside = split[_QUOTE_STATE_COLUMNS[in_quotes]]
            header_count = int(record_count > 0 and not header_seen)
            start_states.append(
                {
                    **split["_split"].asDict(),
                    "inside": in_quotes,
                    "headers": header_count,
                    **last_record_origin,
                }
            )
            if record_count:
                last_record_origin = {
                    "owner": split["_split"].file_block_start,
                    "owner_record": record_count - header_count,
                }
            in_quotes = ends_inside
            header_seen = header_seen or record_count > 0
        if in_quotes:
            raise MalformedInputError(f"{file} has a quote that is never closed")
    start_states_df = lines_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(start_states)
    )
    start_state_columns = ["inside", "headers", "owner", "owner_record"]
    return start_states_df.selectExpr(
        "struct(file_path, file_block_start) AS _split", *start_state_columns
    )


def _parse_records(records_df: DataFrame, header: tuple[str, ...]) -> DataFrame:
    record = F.col("value")
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    fields_df = records_df.withColumn(
        "fields",
        F.when(record.contains('"'), quote_aware_fields).otherwise(
            F.split(record, ",")
        ),
    )
    error_message = F.concat(
        "_split.file_path", F.lit(" has a record with more fields than its header")
    )
    validated_fields = F.when(
        F.size("fields") <= len(header), F.col("fields")
    ).otherwise(F.raise_error(error_message))
    return fields_df.select(
        *[
            _unquote_field(F.get(validated_fields, i)).alias(name)
            for i, name in enumerate(header)
        ],
        *ORIGIN_COLUMNS,
    )


def _unquote_field(field: Column) -> Column:
    quoted_text, trailing_text = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(field.startswith('"'), unescaped).when(field != "", field)
