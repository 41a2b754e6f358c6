"""Scan delivered files without loading them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, size

from platterwatch.operators.conform import bind_cells
from platterwatch.operators.headers import LAYOUT_COLUMNS
from platterwatch.operators.packing import smart_cell_sql
from platterwatch.operators.validation import write_rejects
from platterwatch.schema import COLUMNS, KEY, LEADING_COLUMNS
from platterwatch.sources.archives import list_units
from platterwatch.sources.delivery import read_delivery
from platterwatch.sources.discovery import path_sort_key
from platterwatch.workspace import Workspace


def scan_text(
    sources: DataFrame, workspace: Workspace, rejects_location: str
) -> DataFrame:
    """Return the raw data records of all valid units: unquoted, but not trimmed or cast.

    Each record has lineage columns, its ``cells`` in file order, and the three key columns resolved from
    its unit's header. Rejected units are written to ``rejects_location`` with their rejection reasons.
    """

    def with_key_cells(records: DataFrame) -> DataFrame:
        key_exprs = (
            f"get(cells, leading_at[{LEADING_COLUMNS.index(name)}]) AS {name}"
            for name in KEY
        )
        return records.selectExpr("*", *key_exprs).drop(*LAYOUT_COLUMNS)

    delivery = read_delivery(
        list_units(sources, path_sort_key()), workspace, with_key_cells
    )
    write_rejects(delivery.units, rejects_location)
    return delivery.numbered_records()


def union_layouts(sources: DataFrame, workspace: Workspace) -> DataFrame:
    """Union the records of all valid units, with every column that appears in any of their headers.

    Cells are cleaned strings. Each record also has lineage columns, a ``load_rank`` and a ``filled_cells``
    count. The query plan does not depend on the number of layouts.
    """

    def pack_records(records: DataFrame) -> DataFrame:
        return bind_cells(
            records.selectExpr("*", "if(record_no = 0, column_nos, NULL) AS named")
        )

    delivery = read_delivery(
        list_units(sources, path_sort_key()), workspace, pack_records
    )
    header_column_nos = sorted(
        column_no
        for column_no, in delivery.records.select(explode("named")).distinct().collect()
    )
    smart_names = [
        COLUMNS[column_no - 1]
        for column_no in header_column_nos
        if column_no > len(LEADING_COLUMNS)
    ]
    filled_cells = size("smart_nos") + size(array_compact(array(*LEADING_COLUMNS)))
    records = delivery.numbered_records(load_rank=True).withColumn(
        "filled_cells", filled_cells
    )
    smart_exprs = (f"{smart_cell_sql(name)} AS {name}" for name in smart_names)
    return records.selectExpr("* EXCEPT (named, smart_nos, smart_values)", *smart_exprs)
