"""Row numbers, cumulative sums and lagged values over groups of any size.

A window function processes each group in a single task. Potentially large groups are instead
range-partitioned and each partition is scanned independently. One summary row per partition then
carries the totals and last values over to the next.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.sources.scratch import materialize

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningColumns:
    """The window columns to compute over each ordered group. Mappings go from output column name to source."""

    position: str | None = None
    size: str | None = None
    sums: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)

    def in_windows(
        self, df: DataFrame, keys: Sequence[str], order_by: SortOrder
    ) -> DataFrame:
        """Add the columns with window functions. Each group must be small enough for one task."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_cols = {
            **{
                name: F.sum(F.expr(source)).over(running_window)
                for name, source in self.sums.items()
            },
            **{
                name: F.sum(F.expr(source)).over(full_window)
                for name, source in self.totals.items()
            },
            **{
                name: F.lag(source).over(window)
                for name, source in self.previous.items()
            },
        }
        if self.position:
            new_cols[self.position] = F.count("*").over(running_window)
        if self.size:
            new_cols[self.size] = F.count("*").over(full_window)
        return df.withColumns(new_cols)

    def across_slices(
        self, partitioned_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add the columns to the output of ``range_partition``.

        The broadcast summary has fewer rows than the number of groups plus shuffle partitions,
        so use this for a bounded number of large groups, such as hot keys, features or cohorts.
        """
        local_df = partitioned_df
        if self.sums or self.previous:
            # One task per range partition; hash partitioning would give some tasks several and others none.
            repartitioned_df = partitioned_df.repartitionById(
                max(len(partitioned_df.inputFiles()), 1), "_slice"
            )
            local_df = RunningColumns(
                sums=self.sums, previous=self.previous
            ).in_windows(repartitioned_df, [*keys, "_slice"], ["_place"])
        global_exprs = {
            **{name: f"{name} + coalesce(_carry.{name}, 0)" for name in self.sums},
            **{name: f"_carry.{name}" for name in self.totals},
            **{
                name: f"if(_place = _carry.start, _carry.{name}, {name})"
                for name in self.previous
            },
        }
        if self.position:
            global_exprs[self.position] = (
                "coalesce(_carry.rows_before, 0) + _place - _carry.start + 1"
            )
        if self.size:
            global_exprs[self.size] = "_carry.rows_in_all"
        return (
            local_df.join(
                F.broadcast(self._carry(partitioned_df, keys)), [*keys, "_slice"]
            )
            .withColumns({name: F.expr(sql) for name, sql in global_exprs.items()})
            .drop("_slice", "_place", "_carry")
        )

    def _carry(self, partitioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per group and partition with its offsets, group totals and the previous partition's last values."""
        summary_df = partitioned_df.groupBy(*keys, "_slice").agg(
            F.count("*").alias("_rows"),
            F.min("_place").alias("start"),
            *[
                F.sum(F.expr(source)).alias(name)
                for name, source in {**self.sums, **self.totals}.items()
            ],
            *[
                F.max_by(source, "_place").alias(name)
                for name, source in self.previous.items()
            ],
        )
        window = Window.partitionBy(*keys).orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry = F.struct(
            "start",
            F.sum("_rows").over(preceding_window).alias("rows_before"),
            F.sum("_rows").over(full_window).alias("rows_in_all"),
            *[F.sum(name).over(preceding_window).alias(name) for name in self.sums],
            *[F.sum(name).over(full_window).alias(name) for name in self.totals],
            *[F.lag(name).over(window).alias(name) for name in self.previous],
        )
        return summary_df.select(*keys, "_slice", carry.alias("_carry"))


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Split rows into balanced, sorted range partitions, adding ``_slice`` (partition ID) and ``_place`` (row ID).

    The keys must be non-null and the sort order must have no ties. Range bounds are resampled on every
    evaluation, so the result is materialized to give downstream steps and retries the same partitions.
    Sampling evaluates the input a second time, so materialize expensive inputs first.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = named_exprs(
        _slice="spark_partition_id()", _place="monotonically_increasing_id()"
    )
    return materialize(sorted_df.select("*", *id_cols))


def with_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within a few large groups."""
    return RunningColumns(position=output_col).across_slices(
        range_partition(df, keys, order_by), keys
    )


def with_cumulative_sums(
    df: DataFrame, columns: Sequence[str], order_by: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative sums (``<column>_so_far``) and totals (``<column>_in_all``), globally or within a few large groups."""
    running_cols = RunningColumns(
        sums={f"{name}_so_far": name for name in columns},
        totals={f"{name}_in_all": name for name in columns},
    )
    return running_cols.across_slices(range_partition(df, keys, order_by), keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark also applies the limit map-side, so even a very large group shuffles only ``n`` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows, with their row number in ``rank_col``. The global window sees only those rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
