"""Dictionary encoding of categorical string columns as integer codes."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridcast.functions.numbers import to_indicator
from gridcast.operators.joins import lookup_join
from gridcast.operators.ordered import OrderedGroups
from gridcast.operators.reshape import explode_records
from gridcast.sources.literals import create_literal_df

UNKNOWN_CODE = -1
CODES_SCHEMA = "kind string, code int, category string, entries bigint"
MAX_INLINE_DICTIONARY_SIZE = 1_000


def fit_category_codes(
    df: DataFrame,
    columns_by_kind: Mapping[str, str],
    max_inline_size: int = MAX_INLINE_DICTIONARY_SIZE,
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in code point order, using a single scan.

    `columns_by_kind` maps each dictionary name (`kind`) to its source column. Null gets `UNKNOWN_CODE`, and
    `entries` is the row count per value. The result is computed eagerly, so later changes to the input cannot
    change a code. Up to `max_inline_size` values are returned as a literal DataFrame; larger dictionaries
    are built on the executors.
    """
    unpivot_expr = explode_records(
        [
            {"kind": kind, "category": F.col(name)}
            for kind, name in columns_by_kind.items()
        ]
    )
    counts_df = (
        df.select(unpivot_expr)
        .groupBy("kind", "category")
        .agg(F.count("*").alias("entries"))
    )
    head_rows = counts_df.take(max_inline_size + 1)
    if len(head_rows) > max_inline_size:
        return _assign_codes_distributed(counts_df)
    code_rows = [
        (row.kind, UNKNOWN_CODE, None, row.entries)
        for row in head_rows
        if row.category is None
    ]
    for kind in columns_by_kind:
        non_null_rows = sorted(
            row for row in head_rows if row.kind == kind and row.category is not None
        )
        code_rows += [
            (kind, code, row.category, row.entries)
            for code, row in enumerate(non_null_rows)
        ]
    return create_literal_df(df.sparkSession, code_rows, CODES_SCHEMA)


def apply_category_codes(
    df: DataFrame,
    codes_df: DataFrame,
    kind: str,
    input_col: str,
    output_col: str,
    max_inline_size: int = MAX_INLINE_DICTIONARY_SIZE,
) -> DataFrame:
    """Encode `input_col` with the `kind` dictionary. Null and unseen values get `UNKNOWN_CODE`.

    Up to `max_inline_size` values are inlined in the plan as a map literal; a larger dictionary is joined.
    """
    dictionary_df = (
        codes_df.filter(F.col("kind") == kind).select("category", "code").dropna()
    )
    head_rows = dictionary_df.take(max_inline_size + 1)
    if len(head_rows) > max_inline_size:
        joined_df = lookup_join(
            df, dictionary_df.toDF(input_col, "_code"), [input_col]
        ).select(*df.columns, "_code")
        return joined_df.withColumn(
            output_col, F.coalesce("_code", F.lit(UNKNOWN_CODE))
        ).drop("_code")
    return df.withColumn(
        output_col,
        F.coalesce(
            F.try_element_at(_map_literal(head_rows), input_col), F.lit(UNKNOWN_CODE)
        ),
    )


def _map_literal(entries: Sequence[Row]) -> Column:
    """Build a category-to-code map from JSON, which reaches the JVM in one call and is constant-folded."""
    entries_json = F.lit(json.dumps([entry.asDict() for entry in entries]))
    parsed_entries = F.from_json(
        entries_json, "array<struct<category: string, code: int>>", {"mode": "FAILFAST"}
    )
    return F.map_from_entries(parsed_entries)


def _assign_codes_distributed(counts_df: DataFrame) -> DataFrame:
    has_category = F.col("category").isNotNull()
    ordered_groups = OrderedGroups.of(
        counts_df.withColumn("known", to_indicator(has_category)),
        ["kind"],
        ["category"],
    )
    code = (
        F.when(has_category, F.col("known_so_far") - 1)
        .otherwise(UNKNOWN_CODE)
        .cast("int")
    )
    return ordered_groups.with_sums("known").rows.select(
        "kind", code.alias("code"), "category", "entries"
    )
