"""Pre-load data quality checks: schema drift in delivered files and mismatches with the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from platterwatch.functions.cells import is_not_blank
from platterwatch.functions.smart import get_smart_columns
from platterwatch.operators.conform import bind_cells
from platterwatch.operators.dedup import find_candidate_matches
from platterwatch.operators.headers import TABLE_COLUMNS_EXPR, with_column_names
from platterwatch.operators.joins import checkpoint_with_join_hint, salt
from platterwatch.operators.packing import PACKED_COLUMNS, pack
from platterwatch.operators.validation import VALID
from platterwatch.schema import COLUMNS, KEY, LEADING_COLUMNS
from platterwatch.sources.archives import list_units
from platterwatch.sources.blocks import ORIGIN_COLUMNS
from platterwatch.sources.delivery import read_delivery
from platterwatch.sources.discovery import path_sort_key
from platterwatch.workspace import Workspace, spread


def detect_header_drift(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Report each header column's unit range, non-blank count, and whether it is in the table schema.

    Only records with as many fields as their header are counted; a duplicate column name uses its first position.
    Cells are pre-aggregated by unit and position, so only the counts are joined to the headers.
    """
    unique_names_expr = "transform(column_names, (name, i) -> if(array_position(column_names, name) = i + 1, name, ''))"
    columns_df = with_column_names(spread(headers_df)).selectExpr(
        "unit_id",
        "size(column_names) AS width",
        f"posexplode({unique_names_expr}) AS (position, column_name)",
    )
    cells_df = records_df.selectExpr(
        "unit_id", "size(cells) AS width", "posexplode(cells) AS (position, cell)"
    )
    join_keys = ["unit_id", "width", "position"]
    counts_df = cells_df.groupBy(*join_keys).agg(
        count("*").alias("records"),
        count_if(expr(is_not_blank("cell"))).alias("filled"),
    )
    return (
        columns_df.filter("column_name != ''")
        .join(counts_df, join_keys, "left")
        .groupBy("column_name")
        .agg(
            expr(f"array_contains({TABLE_COLUMNS_EXPR}, column_name) AS is_known"),
            count("*").alias("units"),
            F.min("unit_id").alias("first_unit_id"),
            F.max("unit_id").alias("last_unit_id"),
            expr("coalesce(sum(records), 0) AS records"),
            expr("coalesce(sum(filled), 0) AS filled"),
        )
    )


def find_duplicate_units(sources_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Find valid units with the same records as an earlier unit: files sent twice, even if renamed or zipped.

    Records are cleaned and mapped to their columns before comparison, so column layout, padding and record
    order do not matter. Each record is hashed to 128 bits in the task that reads it, and hashes are summed per unit.
    """

    def hash_records(records_df: DataFrame) -> DataFrame:
        json_expr = f"to_json(struct({', '.join(PACKED_COLUMNS)}))"
        return bind_cells(records_df).selectExpr(
            f"* EXCEPT ({', '.join(PACKED_COLUMNS)})", f"md5({json_expr}) AS digest"
        )

    digest_halves = {
        f"sum_{start}": expr(
            f"CAST(conv(substr(digest, {start}, 16), 16, 10) AS DECIMAL(28, 0))"
        )
        for start in (1, 17)
    }
    units_df = read_delivery(
        list_units(sources_df, path_sort_key()),
        workspace,
        hash_records,
        **digest_halves,
    ).units
    valid_df = units_df.filter(col("status") == VALID)
    fingerprint_cols = ["records", *digest_halves]
    fingerprints_df = valid_df.groupBy(*fingerprint_cols).agg(
        expr("min(struct(unit_id, file_path, member_no)) AS first"),
        count("*").alias("copies"),
    )
    duplicates_df = valid_df.join(
        checkpoint_with_join_hint(fingerprints_df.filter("copies > 1")),
        fingerprint_cols,
    ).filter("unit_id != first.unit_id")
    return duplicates_df.selectExpr(
        *ORIGIN_COLUMNS,
        "records",
        "first.file_path AS first_file_path",
        "first.member_no AS first_member_no",
        "copies",
    )


def find_ignored_corrections(feed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find feed rows that a load drops as duplicates but that differ from the retained row, with the changed columns.

    The retained row is found by aggregation and replicated to each salt value of its key's feed rows, so
    no single task receives all duplicates of a hot key.
    """
    value_cols = [
        name for name in feed_df.columns if name in COLUMNS and name not in KEY
    ]
    content_expr = f"struct({', '.join(value_cols)})"
    salted_df = feed_df.select(
        "load_seq", *KEY, expr(f"{content_expr} AS content"), salt("load_seq")
    )
    keys_df = salted_df.groupBy(*KEY).agg(
        expr("min_by(content, load_seq) AS first_fed"),
        expr("collect_set(salt) AS salts"),
        expr("count(*) AS copies"),
    )
    existing_df = find_candidate_matches(
        stored_df.selectExpr(*KEY, f"{content_expr} AS held"), feed_df
    )
    retained_df = (
        keys_df.join(existing_df, KEY, "left")
        .filter("copies > 1 OR held IS NOT NULL")
        .selectExpr(
            *KEY,
            "coalesce(held, first_fed) AS kept",
            "if(held IS NULL, 'feed', 'store') AS kept_from",
            "explode(salts) AS salt",
        )
    )
    changed_cols_expr = ", ".join(
        f"if(content.{name} <=> kept.{name}, NULL, '{name}')" for name in value_cols
    )
    compared_df = salted_df.join(retained_df.hint("merge"), [*KEY, "salt"]).selectExpr(
        "load_seq",
        *KEY,
        "kept_from",
        f"concat_ws(',', {changed_cols_expr}) AS changed_columns",
    )
    return compared_df.filter("changed_columns != ''")


def reconcile(delivered_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare packed, deduplicated rows with the stored rows across all 521 columns, summarized by date string.

    Stored rows that cannot match are only counted, which reads just their date column.
    """
    value_cols = [name for name in LEADING_COLUMNS if name not in KEY]
    existing_df = pack(
        find_candidate_matches(stored_df, delivered_df).selectExpr(
            *LEADING_COLUMNS, *get_smart_columns(stored_df)
        )
    )
    joined_df = delivered_df.alias("new").join(existing_df.alias("old"), KEY, "left")
    smart_maps_expr = ", ".join(
        f"map_from_arrays({side}.smart_nos, {side}.smart_values)"
        for side in ("new", "old")
    )
    smart_mismatch_expr = f"""
        if(new.smart_nos = old.smart_nos AND new.smart_values = old.smart_values, 0,
           size(array_remove(map_values(map_zip_with({smart_maps_expr}, (n, a, b) -> a <=> b)), true)))"""
    mismatch_count = expr(
        " + ".join(
            [
                smart_mismatch_expr,
                *(f"int(NOT new.{name} <=> old.{name})" for name in value_cols),
            ]
        )
    )
    diff_df = joined_df.select(
        "date", when(col("old.smart_nos").isNotNull(), mismatch_count).alias("unequal")
    )
    summary_df = diff_df.groupBy("date").agg(
        expr("count_if(unequal IS NULL) AS only_delivered"),
        expr("count_if(unequal = 0) AS same_rows"),
        expr("count_if(unequal > 0) AS different_rows"),
        F.sum("unequal").alias("different_cells"),
    )
    stored_counts_df = stored_df.groupBy("date").agg(count("*").alias("stored_rows"))
    return (
        summary_df.join(stored_counts_df, "date", "full")
        .fillna(0)
        .selectExpr(
            "date",
            "only_delivered",
            "stored_rows - same_rows - different_rows AS only_stored",
            "same_rows",
            "different_rows",
            "different_cells",
        )
    )
