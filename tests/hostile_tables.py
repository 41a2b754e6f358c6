"""Generate a small edge-case dataset within the table schemas. All data, including the corruption, is synthetic."""

import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from platterwatch.schema import (
    COLUMNS,
    DRIVE_STATS,
    KEY,
    LEADING_COLUMNS,
    REQUIRED_COLUMNS,
    SMART_COLUMNS,
)
from platterwatch.sources.tables import FEED_VALUE_COLUMNS
from tests.support import zip_bytes

LONG_MAX = 2**63 - 1
FIRST_DAY = date(2023, 12, 20)
MODELS = [
    "A",
    "A",
    "A",
    "a",
    "A B",
    "AB",
    "NULL",
    'Q,"x"\ny',
    "\xe9",
    "e\u0301",
    "\U0001f4be",
    "\uffee",
    "M" * 300,
]
EDGE_CASE_DATES = [
    *(
        "1/17/24",
        "01/7/24",
        "13/1/24",
        "2024-1-3",
        "2024-01-3",
        "2024-02-30",
        "2024-01-05\n",
        "2024-01-5T",
    ),
    *(
        "0000-01-01",
        "unknown",
        "2024-01-05 00:00:00",
        "\u0662\u0660\u0662\u0664-01-05",
        "it's a \\ date",
        "x/" * 200,
    ),
]
NUMERIC_STRINGS = [
    *(
        "01",
        "+1",
        "-0",
        "1.",
        "1.0",
        ".5e1",
        "4e3",
        "10e-1",
        "4.00079E+12",
        "0e99999999999",
    ),
    *(
        "1e19",
        "1.5",
        "0x10",
        "7d",
        "NaN",
        "1 2",
        "\x1f1",
        "\u200b1",
        "\uff11",
        "-",
        ".",
    ),
    *map(str, (32768, LONG_MAX, LONG_MAX + 1, -LONG_MAX - 1)),
]
PADDING = [" ", "\t", "\n", "\x85", "\xa0", "\u3000", "\u2028"]
COUNTER_COLUMNS = [f"smart_{number}_raw" for number in (5, 12, 187, 188, 197, 198)]

_DRIVE_STATS_SCHEMA = to_arrow_schema(DRIVE_STATS)
_STRING_LIST = pa.list_(pa.string())
_SCHEMAS = {
    "drive_stats": _DRIVE_STATS_SCHEMA,
    "incoming_stats": pa.schema(
        [
            ("load_seq", pa.int64()),
            ("arrived_at", pa.timestamp("us")),
            *map(_DRIVE_STATS_SCHEMA.field, FEED_VALUE_COLUMNS),
        ]
    ),
    "source_files": pa.schema(
        {
            "file_path": pa.string(),
            "root_no": pa.int32(),
            "modified_at": pa.timestamp("us"),
            "file_bytes": pa.binary(),
        }
    ),
    "unit_headers": pa.schema(
        {
            "unit_id": pa.int64(),
            "source_name": pa.string(),
            "header_names": _STRING_LIST,
        }
    ),
    "unit_records": pa.schema(
        {"unit_id": pa.int64(), "row_no": pa.int64(), "cells": _STRING_LIST}
    ),
    "brand_prefixes": pa.schema({"model_prefix": pa.string(), "brand": pa.string()}),
}


def write(folder: Path, empty: bool = False, seed: int = 7) -> None:
    """Write all six tables to a directory as Parquet. If ``empty`` is true, write only their schemas."""
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    stored_reports = [report for report in reports if rng.random() < 0.85]
    units = {rng.randrange(-50, 10**12): unit for unit in _generate_units(rng, reports)}
    prefixes = [
        ("A", "Zed"),
        ("A", "Acme"),
        ("A B", "Bee"),
        ("AB", None),
        (None, "None"),
        ("e", "Eh"),
        ("_", "Wild"),
        ("A", "Acme"),
    ]
    tables = {
        "drive_stats": stored_reports,
        "incoming_stats": _generate_feed(rng, reports),
        "source_files": _generate_files(rng, reports),
        "unit_headers": [
            {
                "unit_id": unit_id,
                "source_name": "x.csv",
                "header_names": lines[0] if lines else None,
            }
            for unit_id, lines in units.items()
        ],
        "unit_records": [
            {
                "unit_id": unit_id,
                "row_no": 7000 * row_no,
                "cells": [cell or rng.choice(["", None]) for cell in cells],
            }
            for unit_id, lines in (units | {-99: [[], ["orphan"]]}).items()
            for row_no, cells in enumerate(lines[1:], start=1)
        ],
        "brand_prefixes": [
            {"model_prefix": prefix, "brand": brand} for prefix, brand in prefixes
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, _SCHEMAS[name]),
            folder / f"{name}.parquet",
        )


def _generate_reports(rng: random.Random) -> list[dict]:
    """Generate reports with unique keys, covering shared slots and serials, moves, gaps and post-failure reports."""

    def maybe_outlier(default: object, *outliers: object) -> object:
        return rng.choice(outliers) if rng.random() < 0.06 else default

    reports = {}
    for _ in range(90):
        drive = {"model": rng.choice(MODELS), "serial_number": f"S{rng.randrange(60)}"}
        start_day = rng.randrange(150)
        num_days = rng.choice([1, 2, 5, 20, 45, 80])
        initial_hours = rng.choice([0, 100, 4370, 30000])
        slot, wear_rate, will_fail = (
            rng.randrange(8),
            rng.choice([0, 0, 0.1, 0.5]),
            rng.random() < 0.6,
        )
        counters = dict.fromkeys(COUNTER_COLUMNS, rng.choice([0, 0, 0, 1]))
        for age in range(num_days):
            slot = maybe_outlier(slot, 0, slot, rng.randrange(8))
            counters = {
                name: value + (rng.random() < wear_rate) * rng.randrange(9)
                for name, value in counters.items()
            }
            report = drive | {
                "date": maybe_outlier(
                    str(FIRST_DAY + timedelta(start_day + age)), *EDGE_CASE_DATES
                ),
                "capacity_bytes": maybe_outlier(
                    3_500_000_000_000 + len(drive["model"]) - 2, -1, 0, None, LONG_MAX
                ),
                "failure": maybe_outlier(
                    int(will_fail and age == num_days - 1), 0, 0, 0, 1, 2, -1, None
                ),
                "datacenter": rng.choice(["dc", "unknown", None]),
                "cluster_id": rng.choice(["007", "7", None]),
                "vault_id": maybe_outlier(f"v{slot % 3}", None),
                "pod_id": maybe_outlier(f"0{slot % 2}", None),
                "pod_slot_num": maybe_outlier(str(slot), None),
                "is_legacy_format": rng.choice([0, 1, None]),
                "smart_9_raw": maybe_outlier(
                    initial_hours + 24 * age, None, -1, 3, LONG_MAX
                ),
                "smart_194_raw": maybe_outlier(
                    rng.randrange(20, 50), None, 0, 99, 100, -5
                ),
                "smart_7_normalized": maybe_outlier(None, 100),
                "smart_255_raw": maybe_outlier(
                    LONG_MAX - rng.randrange(3000), 1, -1, None
                ),
                **{
                    name: maybe_outlier(value, None, None, -1, 0, LONG_MAX - 1)
                    for name, value in counters.items()
                },
            }
            if start_day + age not in (40, 41, 90):
                reports[tuple(report[name] for name in KEY)] = report
    return list(reports.values())


def _generate_feed(rng: random.Random, reports: list[dict]) -> list[dict]:
    """Generate a skewed feed where a third of the rows share one key and arrival order is independent of load_seq."""
    rows = rng.sample(reports, 900)
    rows += [
        rng.choice(reports) | {name: original[name] for name in KEY}
        for original in rows[:300] + rows[:1] * 600
    ] + rows[:50]
    load_seqs = rng.sample(range(-(10**7), 10**7), len(rows))
    # 12-hour steps produce gaps of exactly 72 hours and include an hour skipped by daylight saving time.
    arrival_times = (
        datetime(2024, 3, 1, 2, 30)
        + timedelta(hours=12 * rng.randrange(120), microseconds=rng.randrange(2))
        for _ in rows
    )
    return [
        row | {"load_seq": load_seq, "arrived_at": arrived_at}
        for row, load_seq, arrived_at in zip(rows, load_seqs, arrival_times)
    ]


def _generate_unit(
    rng: random.Random,
    reports: list[dict],
    columns: list[str] | None = None,
    num_rows: int = 40,
) -> list[list[str]]:
    """Generate a header and records with dirty column names and values, using random columns by default."""

    def maybe_pad(text: str) -> str:
        return (
            rng.choice(PADDING) + text + rng.choice(PADDING)
            if rng.random() < 0.1
            else text
        )

    def generate_cell(report: dict, name: str) -> str:
        if name not in KEY and rng.random() < 0.15:
            return rng.choice(NUMERIC_STRINGS)
        value = report.get(name, rng.randrange(100))
        return "" if value is None or rng.random() < 0.02 else str(value)

    if columns is None:
        columns = REQUIRED_COLUMNS + rng.sample(
            LEADING_COLUMNS[5:] + COUNTER_COLUMNS + SMART_COLUMNS[-3:],
            rng.randrange(15),
        )
        rng.shuffle(columns)
    header = [maybe_pad(rng.choice([name, name.upper()])) for name in columns]
    return [
        header,
        *(
            [maybe_pad(generate_cell(report, name)) for name in columns]
            for report in rng.choices(reports[:700], k=num_rows)
        ),
    ]


def _generate_units(rng: random.Random, reports: list[dict]) -> list[list[list[str]]]:
    invalid_columns = [
        "smart_256_raw",
        "smart_05_raw",
        "smart_0_raw",
        "date",
        "",
        "ser\u0130al_number",
        "\u212a",
    ]
    return [
        *(_generate_unit(rng, reports) for _ in range(14)),
        *(
            _generate_unit(rng, reports, [*REQUIRED_COLUMNS, name], 2)
            for name in invalid_columns
        ),
        _generate_unit(rng, reports, COLUMNS[::-1], 1),
        _generate_unit(rng, reports, REQUIRED_COLUMNS[:4], 3),
        _generate_unit(rng, reports, REQUIRED_COLUMNS, 0),
        _generate_unit(rng, reports, ["unknown"], 0),
        [*_generate_unit(rng, reports), ["short"]],
        [*_generate_unit(rng, reports, ["unknown"], 1), ["too", "long"]],
        [],
    ]


def _generate_files(rng: random.Random, reports: list[dict]) -> list[dict]:
    def make_csv(lines: list[list[str]] | None = None) -> bytes:
        def maybe_quote(cell: str) -> str:
            return (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set(',"\n') or rng.random() < 0.05
                else cell
            )

        records = (
            ",".join(map(maybe_quote, cells))
            for cells in (_generate_unit(rng, reports) if lines is None else lines)
        )
        text = rng.choice(["", "\ufeff", "\n\r\n"]) + rng.choice(
            ["\n", "\r\n", "\n\n"]
        ).join(records)
        return (text + rng.choice(["", "\n"])).encode()

    header = ",".join(REQUIRED_COLUMNS).encode()
    uncompressed_zip = zip_bytes(
        ("good.csv", make_csv()),
        ("bad.csv", header + b"\nd,INTACT,m,1,0"),
        ("b.CSV", make_csv()),
        method=zipfile.ZIP_STORED,
    )
    duplicated_unit = _generate_unit(rng, reports)
    contents = {
        "z/sent.csv": make_csv(duplicated_unit),
        "b/resent.zip": zip_bytes(
            (
                "mirrored.csv",
                make_csv(
                    [
                        cells[::-1]
                        for cells in duplicated_unit[:1] + duplicated_unit[:0:-1]
                    ]
                ),
            )
        ),
        "z/a/x.csv": make_csv(),
        "z/a.csv": make_csv(),
        "z/a b.csv": make_csv(),
        "z/.hidden/_under.Csv": make_csv(),
        "z/100% [ü]:*.csv/.csv": make_csv(),
        "z/__MACOSX/deep/skipped.csv": make_csv(),
        "z/__macosx/read.csv": make_csv(),
        "z/notes.csv.bak": make_csv(),
        "z/bytes.csv": header + b"\n2024-01-01,S\xff\xe2\x82,lone\rreturn\x00,1,1\n",
        "z/stray.csv": header + b'\n2024-01-01,S,a"b,1,1\n2024-01-02,S,a"b,1,1\n',
        "z/trailing.csv": header + b'\n2024-01-01,S,"a" ,1,1\n',
        "z/unclosed.csv": header + b'\n2024-01-01,S,a,1,"1\n',
        "z/quote_in_header.csv": b'da"te',
        "z/blank_line.csv": header + b"\n \n",
        "b/pack.ZIP": zip_bytes(
            ("z.csv", make_csv()),
            ("old.csv/", b""),
            ("same.csv", make_csv()),
            ("same.csv", make_csv()),
            ("__MACOSX_x.csv", make_csv()),
            ("x/__MACOSX/größe.csv", make_csv()),
            ("inner.zip", zip_bytes(("x.csv", make_csv()))),
            ("nothing.csv", b""),
            ("a.csv", make_csv()),
        ),
        "b/checksum.zip": uncompressed_zip.replace(b"INTACT", b"BROKEN"),
        "b/cut.zip": uncompressed_zip[:-30],
        "b/tiny.zip": b"PK",
        "b/zero.zip": b"",
        "b/none.zip": zip_bytes(),
        "root.csv": make_csv(),
        **{
            f"m/{i:02}.csv": make_csv(lines)
            for i, lines in enumerate(_generate_units(rng, reports))
        },
    }
    root_nos = {"z": 0, "b": 1, "m": 3, "root.csv": 4}
    modified_times = [
        datetime(2024, 3, 10, 2, 30) + timedelta(seconds=offset)
        for offset in (0, 0, 0.25, 0.5, 10, 86400)
    ]
    return [
        {
            "file_path": path,
            "root_no": root_nos[path.split("/")[0]],
            "modified_at": rng.choice(modified_times),
            "file_bytes": content,
        }
        for path, content in contents.items()
    ]
