"""Small tables sampled from pools of edge-case values. All data, including the malformed lines, is synthetic."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridcast.sources.tables import SCHEMAS

LARGE_ID = 2**53 + 1
NAN, INFINITY = float("nan"), float("inf")
CSV_HEADER = (
    "result_id,race_id,driver_id,constructor_id,grid,position_order,points,laps,remark"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_RACE_IDS = [*range(1, 16), LARGE_ID]
_DRIVER_IDS = [*range(1, 25), LARGE_ID]
_CONSTRUCTOR_IDS = [1, 2, 3, 4, 5, 2**33]
_RUN_IDS = [f"run{i:02d}" for i in range(60)]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Avel",
    "avel",
    "Avel ",
    'a, "b"',
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f3c1",
]
_VALID_DATES = ["1985-12-31", "1990-01-01", "2000-02-29"]
_INVALID_DATES = [
    None,
    "",
    "1985-1-7",
    "1985",
    " 1990-01-01",
    "1990-01-01\n",
    "1999-02-29",
    "1990-01-01 00:00",
]
_TIMESTAMPS = [
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 23, 59, 59, 999_999),
    datetime(2025, 3, 10),
    datetime(2025, 11, 2, 1, 30, 0, 1),
]
_METRIC_KEYS = [
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "roc_auc",
    "ROC_AUC",
    "model",
]
_METRIC_VALUES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    0.5,
    0.50004,
    0.50001,
    0.8125,
    0.00015,
    0.1875,
    1.0,
]
_INVALID_NUMBERS = [
    "ten",
    " 1",
    "+1",
    "1e3",
    "1.",
    ".5",
    "2147483648",
    "9" * 20,
    "9" * 400,
    "\u0661",
    "1.5",
    "-",
]
_VALID_NUMBERS = ["1", "2", "3", "-1", "0", "007", '"2"', r"\N", r'"\N"', "", '""']
_VALID_REMARKS = [
    r"\N",
    "",
    " plain ",
    '"a, b"',
    '"say ""hi"""',
    '""""',
    '"' + 'x"",' * 5_000 + '"',
]
_INVALID_REMARKS = ['"open', 'a"b', '"a"b', "a,b", '"a" ']


def build_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named table's declared schema."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write edge-case tables that satisfy only the unique and non-null key constraints."""
    choice = random.Random(seed).choice

    def sample_rows(count: int, *pools: list) -> list[tuple]:
        return [tuple(choice(pool) for pool in pools) for _ in range(count)]

    def sample_keyed_rows(keys, *pools: list) -> list[tuple]:
        return [
            (key, *row)
            for key, row in zip(keys, sample_rows(len(keys), *pools), strict=True)
        ]

    def generate_csv_line() -> str:
        numbers = [
            choice(_VALID_NUMBERS[:3] * 40 + _VALID_NUMBERS * 6 + _INVALID_NUMBERS)
            for _ in range(7)
        ]
        key = choice([*map(str, range(570, 620)), str(LARGE_ID), "", r"\N", "x"])
        return choice(
            [",".join([key, *numbers, choice(_VALID_REMARKS * 4 + _INVALID_REMARKS)])]
            * 20
            + ["", "1,2", CSV_HEADER]
        )

    race_ids, driver_ids, constructor_ids = (
        [*ids, None, 99] for ids in (_RACE_IDS[1:], _DRIVER_IDS, _CONSTRUCTOR_IDS)
    )
    run_ids = [*_RUN_IDS, "unknown"]
    positions = [None, -1, 0, 1, 1, 1, 2, 3, 4, 5, 120]
    run_names = ["Model_1_LogisticRegression", "Model_2_RandomForest"] * 4 + [
        "Model_3_BoostedTrees",
        None,
    ]
    models = ["LogisticRegression", "RandomForest"] * 3 + [
        "randomforest",
        "BoostedTrees",
    ]
    scores = [
        None,
        NAN,
        1.5,
        -0.1,
        -0.0,
        0.5,
        0.5,
        1e-300,
        *(step / 20 for step in range(21)),
    ]
    labels = [None, -1, 0, 0, 0, 1]
    statuses = ["FINISHED"] * 6 + ["FAILED", "RUNNING", "finished"]
    return write_tables(
        data_dir,
        results=sample_keyed_rows(
            [*range(1, 600), LARGE_ID],
            *(
                race_ids,
                driver_ids,
                constructor_ids,
                positions,
                positions,
                [None, 0.0, 1.5, NAN, INFINITY],
                [None, 1, 50],
            ),
            *(
                [None, LARGE_ID],
                [None, r"\N", "1:08.843"],
                [*_EDGE_CASE_STRINGS, "two\nlines", "back\\", "cr\rlf\r\n"],
            ),
        ),
        races=sample_keyed_rows(
            _RACE_IDS,
            *(
                [None, *[2019, 2020, 2022, 2023] * 3],
                [None, *range(1, 9)],
                [None, *range(1, 9)],
            ),
            *(_EDGE_CASE_STRINGS, [None, date(2020, 5, 1)]),
        ),
        drivers=[
            (key, dob, choice(_EDGE_CASE_STRINGS), choice(_EDGE_CASE_STRINGS))
            for key, dob in zip(_DRIVER_IDS, _INVALID_DATES + _VALID_DATES * 6)
        ],
        constructors=sample_keyed_rows(
            _CONSTRUCTOR_IDS, _EDGE_CASE_STRINGS, _EDGE_CASE_STRINGS
        ),
        qualifying=sample_rows(
            500, race_ids, driver_ids, positions, *[[None, r"\N", "1:09.076"]] * 3
        ),
        result_lines=[
            (i, f"file{i // 12}.csv", i % 12 + 1, _TIMESTAMPS[i // 12 % 5], text)
            for i, text in enumerate(
                generate_csv_line() if i % 12 else CSV_HEADER for i in range(361)
            )
        ],
        scored_entries=[
            *sample_rows(
                900,
                _RUN_IDS[:2] * 30 + run_ids,
                models,
                race_ids,
                driver_ids,
                constructor_ids,
                labels,
                scores,
                _TIMESTAMPS,
            ),
            *sample_rows(
                30,
                ["flat"],
                models,
                race_ids,
                driver_ids,
                constructor_ids,
                [0, 1],
                [0.0],
                _TIMESTAMPS,
            ),
            *sample_rows(
                5,
                ["winners only"],
                models,
                [1],
                [1],
                constructor_ids,
                [1],
                [0.25],
                _TIMESTAMPS[:1],
            ),
        ],
        experiments=list(
            zip(
                "abc",
                ["/shared/winner/2019", "/Shared/Winner/2020", "/shared/winner/2022 "],
            )
        ),
        runs=sample_keyed_rows(
            _RUN_IDS,
            *(["a", "a", "a", "b", "c", "gone"], run_names, statuses),
            *(_TIMESTAMPS, [None, *_TIMESTAMPS]),
        ),
        run_params=sample_rows(
            200,
            run_ids,
            ["C", "c", "notes"],
            [None, "1", "1", "1", "1.0", "", "x" * 5_000],
        ),
        run_metrics=sample_rows(
            900, run_ids, _METRIC_KEYS, _METRIC_VALUES, _TIMESTAMPS[:2]
        ),
        run_artifacts=sample_rows(
            250,
            run_ids,
            ["model", "Model", "confusion_matrix", "roc_curve", "f1"],
            _EDGE_CASE_STRINGS,
        ),
    )
