"""Compare the jobs that read files or load units with a record-by-record reference implementation."""

from collections import Counter, defaultdict

from platterwatch.schema import LEADING_COLUMNS
from tests import plain_load as plain
from tests.support import assert_same_rows


def expected_units(data_dir):
    return plain.read_file_units(plain.sources(data_dir))


def expected_text_records(data_dir):
    for unit in expected_units(data_dir):
        for row_no, cells in unit.records.items() if unit.status == "sound" else ():
            cells_by_column = dict(zip(unit.names, cells))
            yield unit.origin, (
                row_no,
                *map(cells_by_column.get, ("date", "serial_number", "model")),
                cells,
            )


def test_discover_files(data_dir, result_of):
    expected = [
        (
            file["file_path"],
            file["root_no"],
            file["file_path"][-3:].lower(),
            len(file["file_bytes"]),
            rank,
        )
        for rank, file in enumerate(plain.sources(data_dir), start=1)
    ]
    assert_same_rows(result_of("discover_files"), expected)


def test_scan_csv(data_dir, result_of):
    expected = [
        (path, *record)
        for (path, member_no, _), record in expected_text_records(data_dir)
        if not member_no
    ]
    assert_same_rows(result_of("scan_csv"), expected)


def test_scan_zip_csv(data_dir, result_of):
    expected = [
        (*origin, *record)
        for origin, record in expected_text_records(data_dir)
        if origin[1]
    ]
    assert_same_rows(result_of("scan_zip_csv"), expected)


def test_union_sources(data_dir, result_of):
    selected_columns = [
        "date",
        "serial_number",
        "model",
        "failure",
        "datacenter",
        "smart_9_raw",
    ]
    records = [
        (unit, *record)
        for unit in expected_units(data_dir)
        for record in unit.cleaned_records().items()
    ]
    expected = [
        (*unit.origin[:2], row_no, rank, *map(cells.get, selected_columns), len(cells))
        for rank, (unit, row_no, cells) in enumerate(records, start=1)
    ]
    assert_same_rows(result_of("union_sources"), expected)


def test_coerce_types(data_dir, result_of):
    expected = []
    for unit in plain.read_table_units(data_dir):
        for row_no, cells in unit.cleaned_records().items():
            row = plain.cast_record(cells)
            integers = map(row.get, ("capacity_bytes", "failure", "is_legacy_format"))
            smart = plain.smart_cells(row)
            expected.append(
                (
                    *unit.origin,
                    row_no,
                    *integers,
                    len(smart),
                    sum(smart.values()),
                    len(cells) - len(row),
                )
            )
    assert_same_rows(result_of("coerce_types"), expected)


def test_initial_load(data_dir, result_of):
    rows = plain.loaded(expected_units(data_dir)).values()
    assert_same_rows(
        result_of("initial_load"),
        [
            (*map(row.get, LEADING_COLUMNS), plain.format_smart_cells(row))
            for row in rows
        ],
    )


def test_files_to_failure_rates(data_dir, result_of):
    rows = plain.loaded(expected_units(data_dir)).values()
    days = Counter(row["model"] for row in rows)
    failures = Counter(row["model"] for row in rows if row.get("failure") == 1)
    expected = [
        (
            model,
            days[model],
            failures[model],
            100 * failures[model] / (days[model] / 365),
        )
        for model in sorted(failures)
    ]
    assert list(map(tuple, result_of("files_to_failure_rates"))) == expected


def test_halt_on_bad_header(data_dir, result_of):
    store, expected, halted = {}, [], False
    for unit in expected_units(data_dir):
        outcome = (
            "not_reached"
            if halted
            else {"sound": "loaded", "bad_header": "halted"}.get(unit.status, "skipped")
        )
        expected.append(
            (
                *unit.origin[:2],
                outcome,
                plain.insert(unit, store)[3] if outcome == "loaded" else 0,
            )
        )
        halted = halted or outcome == "halted"
    assert_same_rows(result_of("halt_on_bad_header"), expected)


def test_load_report(data_dir, result_of):
    store = plain.read_history(data_dir)
    expected = [
        (
            *unit.origin,
            unit.status.replace("sound", "loaded"),
            *plain.insert(unit, store),
        )
        for unit in expected_units(data_dir)
    ]
    assert_same_rows(result_of("load_report"), expected)


def test_repeated_deliveries(data_dir, result_of):
    units_by_content = defaultdict(list)
    for unit in expected_units(data_dir):
        if records := sorted(
            sorted(cells.items()) for cells in unit.cleaned_records().values()
        ):
            units_by_content[repr(records)].append(unit)
    expected = [
        (*unit.origin, len(unit.records), *original.origin[:2], 1 + len(duplicates))
        for original, *duplicates in units_by_content.values()
        for unit in duplicates
    ]
    assert_same_rows(result_of("repeated_deliveries"), expected)


def test_reconcile_store(data_dir, result_of):
    source_rows = plain.loaded(expected_units(data_dir))
    stored_rows = plain.read_history(data_dir)
    diffs = defaultdict(list)
    for key in source_rows.keys() | stored_rows.keys():
        new, old = source_rows.get(key), stored_rows.get(key)
        mismatch_count = (
            sum(new.get(name) != old.get(name) for name in new | old)
            if new and old
            else 0
        )
        diffs[key[0]].append(
            (old is None, new is None, new == old, mismatch_count > 0, mismatch_count)
        )
    assert_same_rows(
        result_of("reconcile_store"),
        [(date, *map(sum, zip(*rows))) for date, rows in diffs.items()],
    )
