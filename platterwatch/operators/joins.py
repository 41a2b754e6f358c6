"""Join strategy selection based on the measured size of the smaller side.

Spark's size estimate is unsafe here. It scales a table's size by the fraction of columns a query
reads, so it badly underestimates a projection of a few of the 521 columns, as most of the others are null.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from platterwatch.workspace import checkpoint_and_measure

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20

# Salting distributes the rows of one key across at most this many tasks.
NUM_SALTS = 4096


class SizeBound(NamedTuple):
    """Upper bounds on the row count and in-memory size of one side of a join."""

    rows: float
    bytes: float


UNKNOWN_SIZE = SizeBound(math.inf, math.inf)


def salt(*columns: str) -> Column:
    """Return a ``salt`` column to add to the join key, hashed from columns that vary within a key."""
    return expr(f"pmod(hash({', '.join(columns)}), {NUM_SALTS}) AS salt")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return expr(
        " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(quoted(field.name), field.dataType)
                    for field in rows.schema
                ),
            ]
        )
    )


def size_aggregates(rows: DataFrame) -> dict[str, Column]:
    """Return the aggregate expressions for the fields of a ``SizeBound``."""
    return {"rows": count("*"), "bytes": coalesce(F.sum(row_bytes(rows)), lit(0))}


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, SizeBound]:
    """Checkpoint a DataFrame and return it with its measured size."""
    checkpointed_df, metrics = checkpoint_and_measure(df, **size_aggregates(df))
    return checkpointed_df, SizeBound(**metrics)


def fits_broadcast(size: SizeBound) -> bool:
    return size.rows <= MAX_BROADCAST_ROWS and size.bytes <= MAX_BROADCAST_BYTES


def with_join_hint(df: DataFrame, size: SizeBound) -> DataFrame:
    """Add a broadcast hint if ``size`` is within the broadcast limits, or a sort-merge hint otherwise."""
    return df.hint("broadcast" if fits_broadcast(size) else "merge")


def checkpoint_with_join_hint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a join hint based on its measured size.

    If it is small, it is broadcast and the other side is never shuffled. Otherwise both sides use plain
    shuffles, the plan shape that adaptive query execution needs to split a skewed key on the other side.
    """
    return with_join_hint(*checkpoint_with_size(df))


def join_skewed(
    rows: DataFrame,
    right_df: DataFrame,
    size: SizeBound,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed on the join key, to ``right_df``.

    ``right_df`` is broadcast if its ``size`` allows. Otherwise ``rows`` is salted on ``salt_columns``, which
    should vary within a key, and each right row is replicated to the salt values that occur for its key.
    """
    if fits_broadcast(size):
        return rows.join(broadcast(right_df), list(on), how)
    salted_df = rows.select("*", salt(*salt_columns))
    replicated_df = (
        salted_df.select(*on, "salt").distinct().join(right_df.hint("merge"), list(on))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], how).drop("salt")


def _byte_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("element", data_type.elementType)
        if element_size_sql == "8":
            return f"24 + coalesce(8L * array_size({value}), 0)"
        return f"24 + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size_sql}), 0)"
    return "8"
