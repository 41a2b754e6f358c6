"""The load done the slow and obvious way, one character and one record at a time, to hold the jobs to."""

import io
import re
import string
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow.parquet as pq

from platterwatch.schema import COLUMNS, KEY, REQUIRED_COLUMNS, SMART_COLUMNS, SQL_TYPES

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001)))).replace(
    "\x1c\x1d\x1e\x1f", ""
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def clean(cell: str | None) -> str | None:
    return (cell or "").strip(_WHITESPACE) or None


def cast_cell(cell: str | None, sql_type: str) -> int | str | None:
    if cell is None or sql_type == "string":
        return cell
    number = re.fullmatch(
        r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?", cell
    )
    if not number:
        return None
    value = Fraction(number[1]) * Fraction(10) ** max(
        min(int(number[2] or 0), 5000), -5000
    )
    limit = 2**15 if sql_type == "smallint" else 2**63
    return int(value) if value.denominator == 1 and -limit <= value < limit else None


def parse_csv(content: bytes) -> list[list[str]] | None:
    """The records of a file; None if it has a stray quote."""
    text = content.decode("utf-8-sig", errors="replace").replace("\r\n", "\n")
    records, cells, cell, state = [], [], "", "start"
    for char in text + "\n":
        if state == "quoted":
            cell, state = (cell, "closed") if char == '"' else (cell + char, state)
        elif char == '"':
            if state == "plain":
                return None
            cell = cell + ('"' if state == "closed" else "")
            state = "quoted"
        elif char in ",\n":
            if char == "," or cells or state != "start":
                cells.append(cell)
            if char == "\n" and cells:
                records.append(cells)
                cells = []
            cell, state = "", "start"
        elif state == "closed":
            return None
        else:
            cell, state = cell + char, "plain"
    return None if state == "quoted" else records


@dataclass
class Unit:
    origin: tuple
    header: list[str | None] = field(default_factory=list)
    records: dict[int, list[str | None]] = field(default_factory=dict)
    fault: str | None = None

    @classmethod
    def parse(cls, origin: tuple, content: bytes) -> "Unit":
        records = parse_csv(content)
        if not records:
            return cls(origin, fault="malformed" if records is None else None)
        return cls(origin, records[0], dict(enumerate(records[1:], start=1)))

    @property
    def names(self) -> list[str]:
        return [(clean(name) or "").translate(_ASCII_LOWER) for name in self.header]

    @property
    def status(self) -> str:
        if self.fault or any(
            len(cells) != len(self.header) for cells in self.records.values()
        ):
            return self.fault or "malformed"
        if not self.records:
            return "empty"
        return (
            "sound"
            if len(set(self.names) & set(COLUMNS)) == len(self.header)
            else "bad_header"
        )

    def cleaned_records(self) -> dict[int, dict[str, str]]:
        """The filled cells of each record by column, if the unit is sound."""
        names = self.names
        records = self.records.items() if self.status == "sound" else ()
        return {
            row_no: {
                name: clean(cell) for name, cell in zip(names, cells) if clean(cell)
            }
            for row_no, cells in records
        }


def cast_record(cleaned: dict[str, str]) -> dict:
    """The cells that are left after typing."""
    values = {name: cast_cell(cell, SQL_TYPES[name]) for name, cell in cleaned.items()}
    return {name: value for name, value in values.items() if value is not None}


def read_table(data_dir: str, name: str) -> list[dict]:
    """A table's rows, without the columns that are null throughout."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.select(
        [name for name in table.column_names if table[name].null_count < len(table)]
    ).to_pylist()


def load_order(file: dict) -> tuple:
    return file["root_no"], file["file_path"].encode().split(b"/")


def sources(data_dir: str, order: Callable[[dict], tuple] = load_order) -> list[dict]:
    found = [
        file
        for file in read_table(data_dir, "source_files")
        if file["file_path"].lower().endswith((".csv", ".zip"))
    ]
    return sorted(
        (file for file in found if "__MACOSX" not in file["file_path"].split("/")[:-1]),
        key=order,
    )


def read_file_units(files: Iterable[dict]) -> list[Unit]:
    units = []
    for file in files:
        path = file["file_path"]
        if path.lower().endswith(".csv"):
            units.append(Unit.parse((path, 0, None), file["file_bytes"]))
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
        except zipfile.BadZipFile:
            units.append(Unit((path, 0, None), fault="unreadable"))
            continue
        for number, entry in enumerate(archive.infolist(), start=1):
            if entry.filename.lower().endswith(
                ".csv"
            ) and not entry.filename.startswith("__MACOSX"):
                try:
                    units.append(
                        Unit.parse((path, number, entry.filename), archive.read(entry))
                    )
                except (zipfile.BadZipFile, zlib.error):
                    units.append(
                        Unit((path, number, entry.filename), fault="unreadable")
                    )
    return units


def read_table_units(data_dir: str) -> list[Unit]:
    records = defaultdict(dict)
    for record in sorted(
        read_table(data_dir, "unit_records"), key=lambda record: record["row_no"]
    ):
        records[record["unit_id"]][record["row_no"]] = record["cells"]
    headers = sorted(
        read_table(data_dir, "unit_headers"), key=lambda header: header["unit_id"]
    )
    return [
        Unit(
            (header["unit_id"],),
            header.get("header_names") or [],
            records[header["unit_id"]],
        )
        for header in headers
    ]


def read_history(data_dir: str) -> dict[tuple, dict]:
    rows = (
        {name: value for name, value in row.items() if value is not None}
        for row in read_table(data_dir, "drive_stats")
    )
    return {tuple(row[name] for name in KEY): row for row in rows}


def insert(unit: Unit, store: dict[tuple, dict]) -> tuple[int, int, int, int, int]:
    """Add a unit's rows; return the records read, incomplete, duplicate and inserted, and the uncastable cells."""
    records = unit.cleaned_records().values()
    complete = [
        record for record in records if all(name in record for name in REQUIRED_COLUMNS)
    ]
    size_before, uncastable = len(store), 0
    for record in complete:
        row = cast_record(record)
        uncastable += len(record) - len(row)
        store.setdefault(tuple(row[name] for name in KEY), row)
    inserted = len(store) - size_before
    return (
        len(records),
        len(records) - len(complete),
        len(complete) - inserted,
        inserted,
        uncastable,
    )


def loaded(
    units: Iterable[Unit], store: dict[tuple, dict] | None = None
) -> dict[tuple, dict]:
    """A copy of the store with the units added."""
    store = dict(store or {})
    for unit in units:
        insert(unit, store)
    return store


def smart_cells(row: dict) -> dict:
    return {name: row[name] for name in SMART_COLUMNS if name in row}


def format_smart_cells(row: dict) -> str:
    return ";".join(f"{name}={value}" for name, value in smart_cells(row).items())


def control_totals(store: dict[tuple, dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in store.values():
        cells = smart_cells(row).values()
        groups[row["date"], row["model"]].append(
            (1, row.get("failure") == 1, len(cells), sum(cells))
        )
    return [(*group, *map(sum, zip(*rows))) for group, rows in groups.items()]
