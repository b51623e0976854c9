"""Streaming jobs that join race entries with qualifying positions and score them with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.operators.joins import make_batch_key_filter, lookup_join_aggregated
from gridcast.plans.entries import (
    ENTRY_KEY,
    RESULT_COLUMNS,
    get_best_qualifying_positions,
    started_from_grid,
)
from gridcast.plans.features import fill_missing_qual_position
from gridcast.plans.training import score_entries, train_before_newest_season
from gridcast.scratch import materialize, new_scratch_dir
from gridcast.sources.tables import RacingTables, stream_table
from gridcast.sources.upserts import UpsertTable
from gridcast.streaming.running import await_all, start_foreach_batch
from gridcast.tracking.saved_models import DeployableModel, load_model
from gridcast.tracking.store import RunStore

_ENTRY_COLUMNS = ["result_id", *ENTRY_KEY, "grid"]
_SCORES_SCHEMA = "result_id bigint, race_id bigint, driver_id bigint, predicted_winner int, predicted_proba double"


class QualifiedEntries:
    """Stored entries, each with the best qualifying position seen so far.

    A stream-stream join would require a watermark, which drops late rows, and could not retract a position
    when a better one arrives. Both sides are therefore stored as upsert tables that keep the best position,
    which also makes applying a batch idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        version = [-F.col("qual_position").cast("bigint")]
        positions_schema = "race_id bigint, driver_id bigint, qual_position int"
        entries_schema = "result_id bigint, race_id bigint, driver_id bigint, grid int, qual_position int"
        self._positions = UpsertTable(
            spark, f"{root}/positions", positions_schema, ENTRY_KEY, version
        )
        self._entries = UpsertTable(
            spark, f"{root}/entries", entries_schema, ["result_id"], version
        )

    def apply(self, entries: DataFrame, qualifying: DataFrame) -> None:
        """Upsert a batch of entries and qualifying records. Entries must have unique IDs."""
        new_positions = self._positions.upsert(
            get_best_qualifying_positions(qualifying).dropna(), unique_keys=True
        )
        if self._entries.exists():
            self._entries.upsert(self.improved_by(new_positions), unique_keys=True)
        self._entries.upsert(self.with_best_position(entries), unique_keys=True)

    def improved_by(self, positions: DataFrame) -> DataFrame:
        """Return stored entries for which `positions` has a better position. Other entries are not shuffled."""
        stored_df = self._entries.read_part(make_batch_key_filter(positions, ENTRY_KEY))
        current_df = stored_df.withColumnRenamed("qual_position", "held")
        matched_df = lookup_join_aggregated(current_df, positions, ENTRY_KEY, "inner")
        return matched_df.filter("held IS NULL OR qual_position < held")

    def with_best_position(self, entries: DataFrame) -> DataFrame:
        """Join entries with their best stored position. Positions of other entries are not shuffled."""
        positions = self._positions.read_part(make_batch_key_filter(entries, ENTRY_KEY))
        return lookup_join_aggregated(
            entries.select(*_ENTRY_COLUMNS), positions, ENTRY_KEY
        )

    def read(self) -> DataFrame:
        """Return the entries, filling missing qualifying positions with the sentinel value."""
        return fill_missing_qual_position(self._entries.read())


def start_entry_qualifying(
    results: DataFrame, qualifying: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert both streams into the `QualifiedEntries` under `root`, using a single query and checkpoint."""
    table = QualifiedEntries(results.sparkSession, root)
    entries = results.filter(started_from_grid()).select(*_ENTRY_COLUMNS)
    union_df = entries.unionByName(
        qualifying.select(*ENTRY_KEY, "qualifying_position"), allowMissingColumns=True
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        table.apply(
            batch_df.filter(F.isnotnull("result_id")),
            batch_df.filter(F.isnull("result_id")),
        )

    return start_foreach_batch(union_df, upsert_batch, f"{root}/checkpoint", interval)


def start_entry_scoring(
    model: DeployableModel, tables: RacingTables, root: str, interval: str | None = None
) -> StreamingQuery:
    """Score the `tables.results` stream using the four static tables and write to `<root>/scores`.

    The best qualifying positions are computed once at startup rather than for every micro-batch.
    """
    best_df = get_best_qualifying_positions(tables.qualifying).withColumnRenamed(
        "qual_position", "qualifying_position"
    )
    lookups = tables._replace(qualifying=materialize(best_df))
    sink = _get_entry_scores_table(best_df.sparkSession, root)

    def score_batch(batch_df: DataFrame) -> None:
        sink.upsert(
            score_entries(model, filter_tables_for_batch(lookups, batch_df)),
            unique_keys=True,
        )

    return start_foreach_batch(
        tables.results.select(*RESULT_COLUMNS),
        score_batch,
        f"{root}/checkpoint",
        interval,
    )


def filter_tables_for_batch(tables: RacingTables, results: DataFrame) -> RacingTables:
    """Return the tables for a batch of results, with races, drivers and qualifying filtered to its join keys."""
    join_keys = {
        "races": ["race_id"],
        "drivers": ["driver_id"],
        "qualifying": ENTRY_KEY,
    }
    filtered = {
        name: make_batch_key_filter(results, join_keys[name])(getattr(tables, name))
        for name in join_keys
    }
    return tables._replace(results=results, **filtered)


def read_entry_scores(spark: SparkSession, root: str) -> DataFrame:
    """Read the scores from all committed batches."""
    return _get_entry_scores_table(spark, root).read()


def stream_entry_qualifying(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each streamed entry with its best streamed qualifying position, regardless of arrival order."""
    root = output_dir or new_scratch_dir(spark, "entries")
    results, qualifying = (
        stream_table(spark, data_dir, name) for name in ("results", "qualifying")
    )
    await_all(start_entry_qualifying(results, qualifying, root))
    return QualifiedEntries(spark, root).read()


def stream_entry_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score streamed results with a saved model. The first run trains it on all but the latest season."""
    root = output_dir or new_scratch_dir(spark, "entry-scores")
    store = RunStore(spark, f"{root}/runs")
    tables = RacingTables.read(spark, data_dir)
    run_id = store.newest_finished_run() or train_before_newest_season(store, tables)[0]
    streaming_tables = tables._replace(results=stream_table(spark, data_dir, "results"))
    await_all(start_entry_scoring(load_model(store, run_id), streaming_tables, root))
    return read_entry_scores(spark, root)


def _get_entry_scores_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/scores", _SCORES_SCHEMA, ["result_id"])
