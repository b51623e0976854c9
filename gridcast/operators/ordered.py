"""Cumulative aggregates and lag/lead over groups that may be too large for a single task.

A window partitioned only by the group keys would sort a skewed group in one task. Instead, rows are range
partitioned on the group keys and sort columns together, which splits large groups into consecutive, evenly
sized slices regardless of the value distribution. Window functions then run within each slice, and values
from other slices are joined in from a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.joins import lookup_join
from gridcast.operators.sizing import get_shuffle_partitions
from gridcast.scratch import materialize

SLICE_COLUMN = "_slice"

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool = False
) -> str:
    """Build the PARTITION BY and ORDER BY clauses of a SQL window. A frame clause can be appended."""
    partition_clause = (
        "PARTITION BY " + ", ".join(f"`{name}`" for name in keys) if keys else ""
    )
    direction = "DESC" if descending else "ASC"
    return f"{partition_clause} ORDER BY " + ", ".join(
        f"`{name}` {direction}" for name in order_by
    )


def with_slice_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range partition the rows and add a slice ID that is non-decreasing in each group's sort order.

    Spark resamples the range boundaries on every execution, so a plan must read the result only once.
    `OrderedGroups` materializes it for reuse.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID for per-slice windows. Hash partitioning would put several slices in one task."""
    return sliced_df.repartitionById(get_shuffle_partitions(sliced_df), SLICE_COLUMN)


@dataclass(frozen=True)
class OrderedGroups:
    """A sliced DataFrame with chainable methods that add columns. The result is available as `rows`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool
    partitioned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
    ) -> OrderedGroups:
        """Slice and materialize `df`. Rows in a group that tie on all `order_by` columns have no defined order."""
        sliced_df = with_slice_ids(
            df, keys, [F.desc(name) if descending else F.asc(name) for name in order_by]
        )
        return cls(materialize(sliced_df), keys, order_by, descending)

    def with_columns(self, columns: Mapping[str, Column]) -> OrderedGroups:
        """Add row-level expressions for a later step to aggregate."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def with_sums(self, *names: str) -> OrderedGroups:
        """For non-null columns, add the inclusive running sum `<name>_so_far` and the group sum `<name>_total`."""
        summary_exprs = {}
        cross_slice_exprs = {}
        output_exprs = {}
        for name in names:
            sum_sql = f"sum({name})"
            offset_col = f"_{name}_before"
            total_col = f"_{name}_overall"
            summary_exprs[name] = sum_sql
            cross_slice_exprs[offset_col] = (
                f"{sum_sql} OVER ({self._slices} {PRECEDING_ROWS_FRAME})"
            )
            cross_slice_exprs[total_col] = (
                f"{sum_sql} OVER ({self._slices} {UNBOUNDED_FRAME})"
            )
            output_exprs[f"{name}_so_far"] = (
                f"coalesce({offset_col}, 0) + {sum_sql} OVER ({self._inside} {CUMULATIVE_FRAME})"
            )
            output_exprs[f"{name}_total"] = (
                f"coalesce({total_col}, {sum_sql} OVER ({self._inside} {UNBOUNDED_FRAME}))"
            )
        return self._across_slices(summary_exprs, cross_slice_exprs, output_exprs)

    def with_neighbours(self, *names: str) -> OrderedGroups:
        """For non-null columns, add `previous_<name>` (lag) and `next_<name>` (lead), null at group boundaries."""
        sort_key = f"({', '.join(self.order)})"
        first_by, last_by = (
            ("max_by", "min_by") if self.descending else ("min_by", "max_by")
        )
        summary_exprs = {}
        cross_slice_exprs = {}
        output_exprs = {}
        for name in names:
            prev_slice_col = f"_{name}_before"
            next_slice_col = f"_{name}_after"
            summary_exprs[f"_{name}_first"] = f"{first_by}({name}, {sort_key})"
            summary_exprs[f"_{name}_last"] = f"{last_by}({name}, {sort_key})"
            cross_slice_exprs[prev_slice_col] = (
                f"lag(_{name}_last) OVER ({self._slices})"
            )
            cross_slice_exprs[next_slice_col] = (
                f"lead(_{name}_first) OVER ({self._slices})"
            )
            output_exprs[f"previous_{name}"] = (
                f"coalesce(lag({name}) OVER ({self._inside}), {prev_slice_col})"
            )
            output_exprs[f"next_{name}"] = (
                f"coalesce(lead({name}) OVER ({self._inside}), {next_slice_col})"
            )
        return self._across_slices(summary_exprs, cross_slice_exprs, output_exprs)

    def with_earlier_max(self, name: str, output_col: str) -> OrderedGroups:
        """Add the maximum over the group's preceding rows, which is null for its first row."""
        return self._across_slices(
            {name: f"max({name})"},
            {
                "_max_before": f"max({name}) OVER ({self._slices} {PRECEDING_ROWS_FRAME})"
            },
            {
                output_col: f"greatest(_max_before, max({name}) OVER ({self._inside} {PRECEDING_ROWS_FRAME}))"
            },
        )

    @property
    def _inside(self) -> str:
        return window([*self.keys, SLICE_COLUMN], self.order, self.descending)

    @property
    def _slices(self) -> str:
        return window(self.keys, [SLICE_COLUMN])

    def _across_slices(
        self,
        summary_exprs: Mapping[str, str],
        cross_slice_exprs: Mapping[str, str],
        output_exprs: Mapping[str, str],
    ) -> OrderedGroups:
        """Aggregate each slice, apply windows across a group's slices, and join back to compute the outputs.

        The cross-slice values are null for a group contained in a single slice.
        """
        slice_keys = [*self.keys, SLICE_COLUMN]
        spans_slices_sql = (
            f"count(*) OVER ({self._slices} {UNBOUNDED_FRAME}) > 1 AS _is_cut"
        )
        cross_slice_df = (
            self.rows.groupBy(*slice_keys)
            .agg(*map(F.expr, _alias_expressions(summary_exprs)))
            .selectExpr(
                *slice_keys, *_alias_expressions(cross_slice_exprs), spans_slices_sql
            )
            .filter("_is_cut")
            .drop("_is_cut")
        )
        partitioned_df = (
            self.rows if self.partitioned else repartition_by_slice(self.rows)
        )
        # Each boundary splits at most one group, so the broadcast has fewer than two rows per shuffle partition.
        joined_df = lookup_join(
            partitioned_df, F.broadcast(cross_slice_df), slice_keys, match_nulls=True
        )
        return replace(
            self,
            rows=joined_df.selectExpr("*", *_alias_expressions(output_exprs)).drop(
                *cross_slice_exprs
            ),
            partitioned=True,
        )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
