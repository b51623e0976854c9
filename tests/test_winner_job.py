"""End-to-end tests for listing and running jobs from the CLI."""

from dataclasses import replace

import pytest

from gridcast import cli
from gridcast.plans import evaluation_sql
from tests.support import assert_matches_sql, run_sql, to_pandas

# SELECT lists that export the five tables with the CSV headers used by public racing datasets.
EXPORTS = {
    "results": """raceId: race_id, resultId: result_id, driverId: driver_id, constructorId: constructor_id,
                  grid, position: 'R', positionOrder: position_order, points, laps, remark""",
    "races": "raceId: race_id, year: race_year, round: race_round, circuitId: circuit_id, date: race_date",
    "drivers": "driverId: driver_id, dob, nationality",
    "constructors": "constructorId: constructor_id, name: constructor_name, nationality",
    "qualifying": "raceId: race_id, driverId: driver_id, position: qualifying_position, q1",
}


@pytest.fixture(scope="module")
def csv_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("csv")
    for table_name, columns in EXPORTS.items():
        run_sql(
            sample_dir,
            rf"COPY (SELECT {columns} FROM {table_name}) TO '{output_dir}/{table_name}.csv' (NULLSTR '\N')",
        )
    return str(output_dir)


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert {"roc_auc", "feature_table", "stream_daily_metrics"} <= set(
        job_names
    ) and "read_table" not in job_names
    cli.main(
        ["run", "roc_auc", "--data", sample_dir, "--save", str(tmp_path / "areas")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "areas")), sample_dir, evaluation_sql.ROC_AUC
    )


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["roc_auc", "--schema", "racing"]]
)
def test_cli_rejects_unknown_job_or_unsupported_option(arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        cli.main(["run", *arguments, "--data", "unused"])
