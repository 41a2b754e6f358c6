"""Schema of the drive stats table: 521 columns, with one row per drive and date."""

from collections.abc import Iterable

from pyspark.sql.types import LongType, ShortType, StringType, StructField, StructType

SCHEMA_VERSION = 1

KEY = ["date", "model", "serial_number"]
DRIVE_KEY = ["model", "serial_number"]
SLOT_KEY = ["vault_id", "pod_id", "pod_slot_num"]

# Records missing any of these columns are not loaded.
REQUIRED_COLUMNS = ["date", "serial_number", "model", "capacity_bytes", "failure"]

# Columns that precede the SMART columns. `date` stays a string because its raw value is part of the key.
_LEADING_TYPES = {
    "date": StringType(),
    "serial_number": StringType(),
    "model": StringType(),
    "capacity_bytes": LongType(),
    "failure": ShortType(),
    "datacenter": StringType(),
    "cluster_id": StringType(),
    "vault_id": StringType(),
    "pod_id": StringType(),
    "pod_slot_num": StringType(),
    "is_legacy_format": ShortType(),
}

# Define both columns for every possible SMART attribute up front, so new source layouts need no schema migration.
ATTRIBUTES = range(1, 256)

LEADING_COLUMNS = list(_LEADING_TYPES)
SMART_COLUMNS = [
    f"smart_{attribute_id}_{kind}"
    for attribute_id in ATTRIBUTES
    for kind in ("raw", "normalized")
]
COLUMNS = LEADING_COLUMNS + SMART_COLUMNS

DRIVE_STATS = StructType(
    [StructField(name, _LEADING_TYPES.get(name, LongType())) for name in COLUMNS]
)
SQL_TYPES = {field.name: field.dataType.simpleString() for field in DRIVE_STATS}


def subschema(columns: Iterable[str]) -> StructType:
    """Return the drive stats schema restricted to the given columns, in table order."""
    selected = set(columns)
    return StructType([field for field in DRIVE_STATS if field.name in selected])


class SchemaTooNew(Exception):
    """Raised when a table's schema version is newer than this library supports."""


def resolve_schema_version(stored_version: int | None, table: str) -> int:
    """Return the stored schema version, or the current one if unset. Raise ``SchemaTooNew`` if it is too new."""
    if stored_version is not None and stored_version > SCHEMA_VERSION:
        raise SchemaTooNew(
            f"The schema of {table} is too new: it has version {stored_version}, and this library knows up to {SCHEMA_VERSION}."
        )
    return SCHEMA_VERSION if stored_version is None else stored_version
