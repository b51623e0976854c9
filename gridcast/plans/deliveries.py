"""Parse and validate the raw CSV lines that deliver new and corrected results."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.functions import csv_text
from gridcast.operators.sizing import spread
from gridcast.plans.entries import RESULT_SCHEMA
from gridcast.scratch import cached, new_scratch_dir
from gridcast.sources.tables import SCHEMAS, read_table
from gridcast.sources.upserts import UpsertTable

ACCEPTED = "accepted"

_LINE_SCHEMA = f"{RESULT_SCHEMA}, remark string"
_FIELD_TYPES = dict(field.split() for field in _LINE_SCHEMA.split(", "))
_TYPES_BY_WIDTH = ["integer", "double", "string"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed columns and a `verdict`. The values are only valid for accepted lines.

    "bad_shape" means the line does not have nine well-formed fields, "bad_value" means a number is malformed
    or out of range, and "no_key" means `result_id` is missing.
    """
    text_columns = {
        f"{name}_text": csv_text.null_if_missing(
            csv_text.unquote(F.get("fields", index))
        )
        for index, name in enumerate(_FIELD_TYPES)
    }
    typed_columns = {
        name: csv_text.parse_value(F.col(f"{name}_text"), dtype)
        for name, dtype in _FIELD_TYPES.items()
    }
    has_parse_error = F.greatest(
        *(F.isnotnull(f"{name}_text") & F.isnull(name) for name in typed_columns)
    )
    verdict = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(has_parse_error, "bad_value")
        .when(F.isnull("result_id"), "no_key")
        .otherwise(ACCEPTED)
    )
    parsed = (
        _with_parsed_fields(lines).withColumns(text_columns).withColumns(typed_columns)
    )
    # The explode blocks predicate pushdown, which would inline the parsing many times into a filter on the verdict.
    return parsed.select(
        *lines.columns, F.explode(F.array(verdict)).alias("verdict"), *typed_columns
    )


class DeliveryStore:
    """Store delivered lines as typed rows in `accepted` or raw text in `quarantine`, upserting on `line_id`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        typed_schema = f"line_id bigint, issued_at timestamp_ntz, {_LINE_SCHEMA}"
        raw_schema = SCHEMAS["result_lines"]
        self.accepted = UpsertTable(
            spark, f"{root}/accepted", typed_schema, ["line_id"]
        )
        self.quarantine = UpsertTable(
            spark, f"{root}/quarantine", f"{raw_schema}, verdict string", ["line_id"]
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Parse and upsert the lines, and return the accepted rows as stored. `line_id` must be unique."""
        is_accepted = F.col("verdict") == ACCEPTED
        with cached(parse_lines(lines)) as parsed:
            writes = [
                partial(
                    self.accepted.upsert, parsed.filter(is_accepted), unique_keys=True
                ),
                partial(
                    self.quarantine.upsert,
                    parsed.filter(~is_accepted),
                    unique_keys=True,
                ),
            ]
            accepted, _ = run_concurrently(lines.sparkSession, writes)
        return accepted


def load_result_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid lines as typed rows, quarantine invalid ones, and return each line's verdict."""
    store = DeliveryStore(spark, output_dir or new_scratch_dir(spark, "deliveries"))
    store.load(read_table(spark, data_dir, "result_lines"))
    accepted = store.accepted.read().select(
        "line_id", F.lit(ACCEPTED).alias("verdict"), *_FIELD_TYPES
    )
    rejected = store.quarantine.read().select("line_id", "verdict")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def infer_delivery_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types with and without the null marker, to find numeric columns read as strings."""
    split_lines = _with_parsed_fields(read_table(spark, data_dir, "result_lines"))
    # A non-outer explode would make Spark split every line two more times to filter out malformed lines first.
    cells = split_lines.select(
        "file_name", F.posexplode_outer("fields").alias("index", "field")
    ).dropna()
    unquoted_cells = cells.select(
        "file_name",
        (F.col("index") + 1).alias("field_no"),
        csv_text.unquote(F.col("field")).alias("text"),
    )
    text = F.col("text")
    is_null_marker = text == csv_text.NULL_MARKER
    type_index = (
        F.when(csv_text.is_integer(text), 0)
        .when(csv_text.is_decimal(text), 1)
        .when(text != "", 2)
    )

    def infer_widest_type(type_indices: Column) -> Column:
        return F.coalesce(
            F.get(F.lit(_TYPES_BY_WIDTH), F.max(type_indices)), F.lit("string")
        )

    return unquoted_cells.groupBy("file_name", "field_no").agg(
        infer_widest_type(type_index).alias("plain_type"),
        infer_widest_type(F.when(~is_null_marker, type_index)).alias("marker_type"),
        F.count_if(is_null_marker).alias("marker_count"),
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    fields = csv_text.split_fields(F.col("line_text"), len(_FIELD_TYPES))
    return spread(lines.filter(F.col("line_no") != 1)).withColumn("fields", fields)
