"""Helpers for reshaping DataFrames: casting to a schema, unioning and unpivoting."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, reorder and cast columns to match a schema. In ANSI mode, an invalid cast raises an error."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cast_exprs = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return df.selectExpr(*cast_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def explode_records(records: Sequence[Mapping[str, object]]) -> Column:
    """Build a generator expression for `select` or `agg` that emits one row per record of columns or literals."""
    names = list(records[0])
    values = [F.lit(record[name]) for record in records for name in names]
    return F.stack(F.lit(len(records)), *values).alias(*names)
