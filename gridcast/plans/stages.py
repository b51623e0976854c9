"""Individual feature pipeline stages, for debugging how an entry was transformed or filtered."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans import entries, features
from gridcast.plans.entries import ENTRY_KEY
from gridcast.sources.tables import RacingTables, read_table


def result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight `results` columns used as input to the feature pipeline."""
    return read_table(spark, data_dir, "results").select(*entries.RESULT_COLUMNS)


def results_with_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's season, round and circuit."""
    joined = entries.with_race(
        result_columns(spark, data_dir), read_table(spark, data_dir, "races")
    )
    return joined.select(
        "result_id", "race_id", "race_year", "race_round", "circuit_id"
    )


def results_with_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the birth date and nationality of each result's driver."""
    joined = entries.with_driver(
        result_columns(spark, data_dir), read_table(spark, data_dir, "drivers")
    )
    return joined.select("result_id", "driver_id", "birth_date", "driver_nationality")


def results_with_constructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nationality of each result's constructor."""
    constructors = read_table(spark, data_dir, "constructors")
    joined = entries.with_constructor(result_columns(spark, data_dir), constructors)
    return joined.select("result_id", "constructor_id", "constructor_nationality")


def results_with_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's best qualifying position, or null if there is none."""
    qualifying = read_table(spark, data_dir, "qualifying")
    joined = entries.with_qualifying(result_columns(spark, data_dir), qualifying)
    return joined.select("result_id", *ENTRY_KEY, "qual_position")


def marked_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's qualifying position as a model input, with nulls set to `MISSING_QUAL_POSITION`."""
    return features.fill_missing_qual_position(results_with_qualifying(spark, data_dir))


def birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's parsed birth date, or null if it cannot be parsed."""
    return entries.select_driver_details(read_table(spark, data_dir, "drivers")).select(
        "driver_id", "birth_date"
    )


def driver_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's age for each result, with the season and birth date it is derived from."""
    labelled_entries = entries.build_labelled_entries(
        RacingTables.read(spark, data_dir)
    )
    return labelled_entries.select("result_id", "race_year", "birth_date", "driver_age")


def results_with_known_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results with a known driver age."""
    return driver_ages(spark, data_dir).filter(entries.has_known_age())


def grid_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results where the driver started from the grid."""
    return result_columns(spark, data_dir).filter(entries.started_from_grid())


def winner_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's finishing position and label."""
    winner = entries.winner_label().alias("winner")
    return result_columns(spark, data_dir).select("result_id", "position_order", winner)


def entry_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean entry's driver and constructor nationalities under distinct column names."""
    clean_entries = features.build_entries_with_nationalities(
        RacingTables.read(spark, data_dir)
    )
    return clean_entries.select(
        "result_id", "driver_nationality", "constructor_nationality"
    )


def entry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean entry's driver and constructor nationalities with their category codes."""
    nationalities = entry_nationalities(spark, data_dir)
    return features.with_nationality_codes(
        nationalities, features.fit_nationality_codes(nationalities)
    )
