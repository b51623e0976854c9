"""Build race entries by joining results to race, driver, constructor and qualifying data.

Null or unknown join keys match nothing, and duplicate (race, driver) pairs are preserved. With `match_nulls`,
the race, driver and constructor joins are null-safe. The qualifying join never is, because records with a
null race or driver id have no best qualifying position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.dates import age_in_year, parse_date
from gridcast.operators.joins import lookup_join, lookup_join_aggregated
from gridcast.operators.ranking import min_per_key
from gridcast.sources.tables import RacingTables, read_table

ENTRY_KEY = ["race_id", "driver_id"]
RESULT_SCHEMA = (
    "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, "
    "grid int, position_order int, points double, laps int"
)
RESULT_COLUMNS = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
MERGED_COLUMNS = [
    *RESULT_COLUMNS,
    "race_year",
    "race_round",
    "circuit_id",
    "birth_date",
    "driver_nationality",
    "driver_age",
    "constructor_nationality",
    "qual_position",
]


def with_race(
    entries: DataFrame, races: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Add `race_year`, `race_round`, `circuit_id` and a `race_known` flag that is null for unmatched rows."""
    details = races.selectExpr(
        "race_id", "race_year", "race_round", "circuit_id", "true AS race_known"
    )
    return lookup_join(entries, details, ["race_id"], match_nulls=match_nulls)


def select_driver_details(drivers: DataFrame) -> DataFrame:
    """Select `driver_id`, the parsed `birth_date` and `driver_nationality`, aliased to avoid a name collision."""
    birth_date = parse_date(F.col("dob")).alias("birth_date")
    return drivers.select(
        "driver_id", birth_date, F.col("nationality").alias("driver_nationality")
    )


def with_driver(
    entries: DataFrame, drivers: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Add `birth_date`, `driver_nationality` and a `driver_known` flag that is null for unmatched rows."""
    details = select_driver_details(drivers).withColumn("driver_known", F.lit(True))
    return lookup_join(entries, details, ["driver_id"], match_nulls=match_nulls)


def with_constructor(
    entries: DataFrame, constructors: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Add `constructor_nationality`."""
    details = constructors.selectExpr(
        "constructor_id", "nationality AS constructor_nationality"
    )
    return lookup_join(entries, details, ["constructor_id"], match_nulls=match_nulls)


def get_best_qualifying_positions(qualifying: DataFrame) -> DataFrame:
    """Return the minimum position per race and driver as `qual_position`, or null if none was recorded."""
    return min_per_key(qualifying, ENTRY_KEY, "qualifying_position", "qual_position")


def with_qualifying(entries: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Add `qual_position`. Qualifying is aggregated first, so duplicate records cannot fan out the join."""
    return lookup_join_aggregated(
        entries, get_best_qualifying_positions(qualifying), ENTRY_KEY
    )


def winner_label() -> Column:
    """Return 1 for a first-place finish and 0 otherwise, including when the position is null."""
    return F.expr("if(position_order = 1, 1, 0)")


def started_from_grid() -> Column:
    """Check whether an entry started from the grid. Position 0 means a pit lane start or no start."""
    return F.expr("grid > 0")


def has_known_age() -> Column:
    """Check that `driver_age` is not null. Also checking its inputs lets Spark push the filters below the joins."""
    return F.expr(
        "race_year IS NOT NULL AND birth_date IS NOT NULL AND driver_age IS NOT NULL"
    )


def has_all_features() -> Column:
    """Check that a clean entry has non-null values for the three features that have no sentinel default."""
    return F.expr(
        "constructor_id IS NOT NULL AND circuit_id IS NOT NULL AND race_round IS NOT NULL"
    )


def build_labelled_entries(
    tables: RacingTables, match_nulls: bool = False
) -> DataFrame:
    """Join every result to its race and driver, and add `driver_age` and the `winner` label."""
    entries = with_race(
        tables.results.select(*RESULT_COLUMNS), tables.races, match_nulls
    )
    entries = with_driver(entries, tables.drivers, match_nulls)
    driver_age = age_in_year(F.col("race_year"), F.col("birth_date"))
    return entries.withColumns({"driver_age": driver_age, "winner": winner_label()})


def build_enriched_entries(
    tables: RacingTables, match_nulls: bool = False
) -> DataFrame:
    """Join every result to its race, driver, constructor and qualifying data, and add the `winner` label."""
    entries = with_constructor(
        build_labelled_entries(tables, match_nulls), tables.constructors, match_nulls
    )
    return with_qualifying(entries, tables.qualifying).select(*MERGED_COLUMNS, "winner")


def is_clean() -> Column:
    """Check whether an entry started from the grid and has a known driver age."""
    return started_from_grid() & has_known_age()


def build_clean_entries(tables: RacingTables) -> DataFrame:
    """Return the labelled entries that started from the grid and have a known driver age."""
    return build_labelled_entries(tables).filter(is_clean())


def get_latest_season(entries: DataFrame) -> int | None:
    """Return the maximum `race_year`, or None if there are no entries."""
    return entries.agg(F.max("race_year")).first()[0]


def best_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the qualifying records to the best position per race and driver."""
    return get_best_qualifying_positions(read_table(spark, data_dir, "qualifying"))


def merged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every result with its race, driver, constructor and best qualifying position, keeping all rows."""
    return build_enriched_entries(RacingTables.read(spark, data_dir)).select(
        *MERGED_COLUMNS
    )


def rejected_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results excluded from the model input, each with the first matching rejection reason."""
    reason = (
        F.when(F.isnull("grid") | ~started_from_grid(), "no_grid")
        .when(F.isnull("race_known"), "unknown_race")
        .when(F.isnull("race_year"), "no_year")
        .when(F.isnull("driver_known"), "unknown_driver")
        .when(F.isnull("driver_age"), "bad_dob")
        .when(~has_all_features(), "null_feature")
    )
    entries = build_labelled_entries(RacingTables.read(spark, data_dir))
    return entries.select("result_id", *ENTRY_KEY, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )
