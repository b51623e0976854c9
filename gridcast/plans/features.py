"""Feature table for model training: clean entries encoded as nine numeric pre-race features."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.models.examples import feature_array
from gridcast.operators.encoding import (
    CODES_SCHEMA,
    UNKNOWN_CODE,
    apply_category_codes,
    fit_category_codes,
)
from gridcast.operators.joins import prefilter_lookup_table
from gridcast.operators.sizing import coalesce_if_small, is_small_input, spread
from gridcast.plans.entries import (
    ENTRY_KEY,
    build_clean_entries,
    build_enriched_entries,
    has_all_features,
    is_clean,
    get_latest_season,
    with_constructor,
    with_qualifying,
)
from gridcast.scratch import materialize, new_scratch_dir
from gridcast.sources.tables import RacingTables
from gridcast.sources.upserts import UpsertTable

# Model inputs in vector order. Points, laps and finishing order are excluded to avoid target leakage.
FEATURES = (
    "grid",
    "qual_position",
    "constructor_id",
    "circuit_id",
    "race_year",
    "race_round",
    "driver_age",
    "driver_nat_code",
    "constructor_nat_code",
)
FEATURE_SCHEMA = (
    "result_id bigint, race_id bigint, driver_id bigint, grid int, qual_position int, constructor_id bigint, "
    "circuit_id bigint, race_year int, race_round int, driver_age int, driver_nat_code int, "
    "constructor_nat_code int, winner int"
)
# Sentinel position for entries with no qualifying record.
MISSING_QUAL_POSITION = 99

_OUTPUT_COLUMNS = ("result_id", *ENTRY_KEY, *FEATURES, "winner")
_ENTITY_TYPES = ("driver", "constructor")


def build_entries_with_nationalities(tables: RacingTables) -> DataFrame:
    """Return the clean entries with nationalities from `tables.drivers` and `tables.constructors`."""
    return with_constructor(build_clean_entries(tables), tables.constructors)


def fit_nationality_codes(entries: DataFrame) -> DataFrame:
    """Fit category codes for the driver and constructor nationalities present in the entries."""
    return fit_category_codes(
        entries, {entity: f"{entity}_nationality" for entity in _ENTITY_TYPES}
    )


def with_nationality_codes(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `driver_nat_code` and `constructor_nat_code`."""
    for entity in _ENTITY_TYPES:
        entries = apply_category_codes(
            entries, codes, entity, f"{entity}_nationality", f"{entity}_nat_code"
        )
    return entries


def fill_missing_qual_position(entries: DataFrame) -> DataFrame:
    """Fill null `qual_position` values with `MISSING_QUAL_POSITION`."""
    return entries.fillna({"qual_position": MISSING_QUAL_POSITION})


def load_or_fit_codes(spark: SparkSession, path: str, entries: DataFrame) -> DataFrame:
    """Load the category codes at `path`, first fitting them on `entries` and saving them if none exist."""
    table = UpsertTable(spark, path, CODES_SCHEMA, ["kind", "code"])
    if not table.exists():
        table.seed(coalesce_if_small(fit_nationality_codes(entries)))
    return table.read()


def build_features(tables: RacingTables, codes: DataFrame) -> DataFrame:
    """Return the IDs, features and label of each clean entry, encoded with the given codes.

    Each result is processed independently, so `tables.results` may be a streaming DataFrame.
    """
    # Encode the dimension tables first to keep strings out of the joins and look up each value only once.
    encoded_tables = tables._replace(
        drivers=apply_category_codes(
            tables.drivers, codes, "driver", "nationality", "nationality"
        ),
        constructors=apply_category_codes(
            tables.constructors, codes, "constructor", "nationality", "nationality"
        ),
    )
    entries = build_entries_with_nationalities(encoded_tables).withColumns(
        {
            f"{entity}_nat_code": F.coalesce(
                f"{entity}_nationality", F.lit(UNKNOWN_CODE)
            )
            for entity in _ENTITY_TYPES
        }
    )
    qualifying = prefilter_lookup_table(tables.qualifying, tables.results, ENTRY_KEY)
    return fill_missing_qual_position(with_qualifying(entries, qualifying)).select(
        *_OUTPUT_COLUMNS
    )


def drop_null_features(features: DataFrame) -> DataFrame:
    """Drop rows with any null feature, which the models cannot accept."""
    return features.filter(has_all_features())


class MaterializedFeatures(NamedTuple):
    """Feature rows that are cheap to read repeatedly, and the category codes fitted on them."""

    features: DataFrame
    codes: DataFrame

    @classmethod
    def of(cls, tables: RacingTables) -> MaterializedFeatures:
        """Join the tables and fit the codes on the materialized result, so the joins run only once."""
        raw_columns = [
            name.replace("_nat_code", "_nationality") for name in _OUTPUT_COLUMNS
        ]
        entries = build_enriched_entries(tables).filter(is_clean()).select(*raw_columns)
        return cls.of_clean(materialize(spread(entries)))

    @classmethod
    def of_clean(cls, entries: DataFrame) -> MaterializedFeatures:
        """Encode clean entries that are already joined and materialized."""
        codes = fit_nationality_codes(entries)
        return cls(
            with_nationality_codes(fill_missing_qual_position(entries), codes).select(
                *_OUTPUT_COLUMNS
            ),
            codes,
        )


def materialize_model_rows(tables: RacingTables) -> DataFrame:
    """Return feature rows without nulls, for jobs that read them repeatedly and do not need the codes."""
    return drop_null_features(MaterializedFeatures.of(tables).features)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join, label, clean and encode the results into the feature table used to train both models."""
    tables = RacingTables.read(spark, data_dir)
    if _joins_require_shuffle(tables):
        return MaterializedFeatures.of(tables).features
    return build_features(
        tables, fit_nationality_codes(build_entries_with_nationalities(tables))
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's IDs and label, with its nine features assembled into an array of doubles."""
    features_col = feature_array(FEATURES).alias("features")
    model_rows = drop_null_features(feature_table(spark, data_dir))
    return model_rows.select(
        "result_id", *ENTRY_KEY, "constructor_id", features_col, "winner"
    )


def nationality_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the driver and constructor nationality codes, with the entry count for each value."""
    entries = build_entries_with_nationalities(RacingTables.read(spark, data_dir))
    codes = load_or_fit_codes(
        spark, output_dir or new_scratch_dir(spark, "codes"), entries
    )
    return codes.withColumnRenamed("category", "nationality")


def encode_with_saved_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the latest season with codes saved from earlier seasons, flagging unseen categories."""
    tables = RacingTables.read(spark, data_dir)
    nationality_cols = [f"{entity}_nationality" for entity in _ENTITY_TYPES]
    entries = build_entries_with_nationalities(tables).select(
        "result_id", "race_year", *nationality_cols
    )
    if _joins_require_shuffle(tables):
        entries = materialize(entries)
    latest_season = F.lit(get_latest_season(entries))
    prior_entries = entries.filter(F.col("race_year") < latest_season)
    codes = load_or_fit_codes(
        spark, output_dir or new_scratch_dir(spark, "codes"), prior_entries
    )
    unseen_driver, unseen_team = (
        F.isnotnull(f"{entity}_nationality")
        & (F.col(f"{entity}_nat_code") == UNKNOWN_CODE)
        for entity in _ENTITY_TYPES
    )
    has_unseen = (unseen_driver | unseen_team).alias("has_unseen")
    encoded = with_nationality_codes(
        entries.filter(F.col("race_year") == latest_season), codes
    )
    return encoded.select(
        "result_id", "driver_nat_code", "constructor_nat_code", has_unseen
    )


def _joins_require_shuffle(tables: RacingTables) -> bool:
    """Return whether the joins shuffle the results, in which case materializing is cheaper than recomputing."""
    return not (is_small_input(tables.races) and is_small_input(tables.drivers))
