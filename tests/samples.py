"""Test input tables. All borrowers, error messages and malformed lines are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendrisk import schemas

Record = dict[str, Any]

SCHEMAS = {
    "credit_train": schemas.RAW,
    "credit_test": schemas.RAW,
    "intake_lines": schemas.INTAKE_LINES,
    "borrower_updates": schemas.BORROWER_UPDATES,
    "scored_book": schemas.SCORED_PORTFOLIO,
    "score_log": schemas.SCORE_LOG,
    "outreach_options": schemas.OUTREACH_OPTIONS,
}
START_TIME = datetime(2024, 1, 30, tzinfo=UTC)
SUPPLIER_HEADERS = {name: raw for raw, name in schemas.RAW_HEADERS.items()} | {
    "id": "",
    "age": "age",
}


def write_parquet(path: Path, table: str, records: Sequence[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    for name, records in tables.items():
        write_parquet(data_dir / f"{name}.parquet", name, records)
    return str(data_dir)


def make_borrower(id: int | None, **overrides: Any) -> Record:
    """Build a borrower record from default values and ``overrides``."""
    defaults = dict(
        revolving_utilization=0.1,
        age=40,
        debt_ratio=0.25,
        monthly_income=4000.0,
        num_dependents=0.0,
    )
    return {**dict.fromkeys(schemas.RECORD.names, 0), **defaults, "id": id, **overrides}


def to_csv_lines(
    records: Iterable[Record],
    columns: Sequence[str] = schemas.RAW.names,
    null_value: str = "NA",
) -> list[str]:
    """Serialize records as CSV lines, with a header row that uses the supplier's column names."""

    def format_field(value: Any) -> str:
        return null_value if value is None or value != value else str(value)

    rows = (
        ",".join(format_field(record.get(name)) for name in columns)
        for record in records
    )
    return [",".join(SUPPLIER_HEADERS.get(name, name) for name in columns), *rows]


def _make_edge_case_record(rng: random.Random, dirty: bool) -> Record:
    late_counts = [0, 0, 0, 1, 2, 7, None, *([96, 97, 98] if dirty else [])]
    missing_values = [None, math.nan] if dirty else [None]
    age = rng.choice([0, 21, 29, 30, 44, 45, 59, 60, 85, None])
    record = {
        "revolving_utilization": rng.choice(
            [0.0, 0.3, 0.7, 1.0, rng.random(), 900 * rng.random(), *missing_values]
        ),
        "age": age,
        **{name: rng.choice(late_counts) for name in schemas.LATE_COUNTS},
        "debt_ratio": rng.choice(
            [
                0.0,
                -0.5,
                5.0,
                rng.random(),
                rng.random(),
                3000 * rng.random(),
                *missing_values,
            ]
        ),
        # Income is null for all young borrowers, so their age bucket has no median.
        "monthly_income": (
            None
            if age in (21, 29)
            else rng.choice([0.0, 1.0, 9e3 * rng.random(), 4e6, *missing_values])
        ),
        "num_open_credit_lines": rng.choice([0, 3, 11, None]),
        "num_real_estate_loans": rng.choice([1, None]),
        "num_dependents": rng.choice([0.0, 1.0, 2.0, *missing_values]),
    }
    default_proba = 0.6 if record["times_90_days_late"] else 0.2
    return {
        "serious_dlq_2yrs": (
            None if rng.random() < 0.1 else int(rng.random() < default_proba)
        ),
        **record,
    }


def _make_edge_case_lines(rng: random.Random) -> list[Record]:
    names = schemas.RECORD.names
    layouts = [
        names,
        names[::-1],
        names[1:],
        ["Branch-Code", "ÂGE", *names, "age", "Id"],
        names,
    ]
    edge_values = [
        "x",
        "1.",
        "+3",
        "٣",
        "1e400",
        " NA ",
        "na",
        "1.5",
        "-7",
        "2e-3",
        " 4 ",
        "\t4",
        "5\r",
        "9" * 19,
        "9" * 10,
    ]
    lines = []
    for file_id, layout in enumerate(layouts):
        records = (
            {"id": rng.randrange(50), **_make_edge_case_record(rng, True)}
            for _ in range(40)
        )
        header, *rows = to_csv_lines(records, ["id", *layout], rng.choice(["NA", ""]))
        for i in range(0, len(rows), 2):
            fields = rows[i].split(",")
            for _ in range(rng.choice([1, 2])):
                fields[rng.randrange(len(fields))] = rng.choice(edge_values)
            rows[i] = ",".join(fields)
        texts = [
            header,
            *rows,
            "",
            " ",
            header,
            rows[1],
            rows[1],
            rows[1][:9],
            rows[1] + rows[3],
            "," * len(layout),
        ]
        lines += [
            dict(
                file_id=file_id,
                line_no=line_no,
                source_flag="train",
                line_text=text + "\r" * (file_id % 2),
            )
            for line_no, text in enumerate(texts, 1)
            if (file_id, line_no) != (len(layouts) - 1, 1)
        ]
    return lines


def _add_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    """Add duplicates and randomize the order. Copies of one record make up about a third of the result."""
    with_duplicates = (
        records
        + rng.sample(records, len(records) // 10)
        + [records[3]] * (len(records) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def awkward_tables(seed: int) -> dict[str, list[Record]]:
    """Build small tables with many nulls, NaNs, sentinel codes, bucket boundary values, ties, duplicates and a hot key."""
    rng = random.Random(seed)

    def sample_timestamp() -> datetime:
        return START_TIME + timedelta(
            hours=12 * rng.randrange(9), microseconds=rng.choice([0, 0, -1])
        )

    def sample_skewed_id() -> int:
        return rng.choice([1, rng.randrange(70), rng.randrange(150)])

    def sample_score() -> float:
        return rng.choice(
            [
                0.0,
                0.07,
                0.29,
                0.57,
                0.9,
                0.9,
                1.0,
                *(rng.random() ** 2 for _ in range(9)),
            ]
        )

    updates = []
    for update_id in range(150):
        updated_at = sample_timestamp()
        updates.append(
            dict(
                update_id=update_id,
                source_flag=rng.choice(
                    ["train"] * 8 + ["test"] * 3 + ["Train", " test", "", None]
                ),
                id=None if rng.random() < 0.05 else sample_skewed_id(),
                updated_at=updated_at,
                received_at=updated_at
                + timedelta(
                    days=rng.choice([0, 1, 30]), microseconds=rng.choice([0, 1])
                ),
                **_make_edge_case_record(rng, True),
            )
        )
    score_log = []
    for score_id in range(900):
        failed = rng.random() < 0.1
        score_log.append(
            dict(
                score_id=score_id,
                source_flag=rng.choice(["train", "train", "train", "test"]),
                id=sample_skewed_id(),
                model_name=rng.choice(
                    ["main"] * 4 + ["baseline"] * 3 + ["Main", "main ", "challenger"]
                ),
                default_proba=None if failed else sample_score(),
                scored_at=sample_timestamp(),
                received_at=START_TIME + timedelta(days=40),
                error_text="délai dépassé" if failed else None,
            )
        )
    portfolio = [
        {
            "id": id,
            "source_flag": source,
            "default_proba": sample_score(),
            **_make_edge_case_record(rng, False),
        }
        for source, size in (("train", 113), ("test", 40), ("Train", 4))
        for id in rng.sample(range(size), size)
    ]
    options = [
        dict(
            intervention_type=rng.choice(["reminder", "settlement", None]),
            cost_per_attempt=rng.choice([0.0, 2.5, 90.0, 90.0, None]),
            attempts=rng.choice([1, 3, 3, None]),
            contact_fraction=rng.choice([0.0, 0.6, 1.0]),
            success_rate=rng.choice([0.02, 0.3, 0.3, None]),
        )
        for _ in range(15)
    ]
    return {
        "credit_train": [
            {"id": id, **_make_edge_case_record(rng, True)} for id in range(131)
        ],
        "credit_test": [
            {"id": id, **_make_edge_case_record(rng, True)} for id in range(57)
        ],
        "intake_lines": _make_edge_case_lines(rng),
        "borrower_updates": _add_duplicates(rng, updates),
        "scored_book": portfolio,
        "score_log": _add_duplicates(rng, score_log),
        "outreach_options": [
            {"option_id": option_id, **option}
            for option_id, option in enumerate(options * 2)
        ],
    }
