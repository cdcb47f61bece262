"""Schemas for the published ledger and the tables derived from it."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

# The fields of a published file, in file order.
LEDGER_COLUMNS = (
    "agencynbr",
    "agencyname",
    "ledger",
    "fiscal_year",
    "accounting_period",
    "fund_code",
    "funddescr",
    "class_fld",
    "classdescr",
    "deptid",
    "deptdescr",
    "account",
    "acctdescr",
    "operating_unit",
    "operunitdescr",
    "product",
    "productdescr",
    "program_code",
    "pgmdescr",
    "budget_ref",
    "chartfield1",
    "cf1descr",
    "chartfield2",
    "cf2descr",
    "project_id",
    "projdescr",
    "posted_total_amt",
    "activity",
    "actvdescr",
    "restype",
    "resdescr",
    "rcat",
    "rcatdescr",
    "rsubcat",
    "rsubcatdescr",
    "rowid",
)

# Historically empty columns that are dropped from the silver table, in manifest order.
DROPPED_COLUMNS = (
    "pgmdescr",
    "operunitdescr",
    "rsubcatdescr",
    "rsubcat",
    "rcatdescr",
    "rcat",
    "resdescr",
    "restype",
    "actvdescr",
    "cf1descr",
    "cf2descr",
    "projdescr",
    "productdescr",
)

# (code column, description column) pairs.
DIMENSION_PAIRS = (
    ("agencynbr", "agencyname"),
    ("fund_code", "funddescr"),
    ("class_fld", "classdescr"),
    ("deptid", "deptdescr"),
    ("account", "acctdescr"),
)
AUDITED_PAIRS = (
    *DIMENSION_PAIRS,
    ("operating_unit", "operunitdescr"),
    ("activity", "actvdescr"),
)

# Code columns that are expected to hold integers.
NUMERIC_CODE_COLUMNS = ("class_fld", "deptid", "account")

# Fiscal years exposed to queries. Rows from other years are stored but not served.
SERVED_YEARS = range(2020, 2050 + 1)

POSTED_AMOUNT = "posted_total_amt"
TEXT_COLUMNS = tuple(name for name in LEDGER_COLUMNS if name != POSTED_AMOUNT)


def columns(*base_schemas: StructType, **column_types: str) -> StructType:
    """Build a schema from `base_schemas`, followed by nullable columns given as `name=type`."""
    schema = StructType(
        [field for base_schema in base_schemas for field in base_schema]
    )
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Return the names, suffixing each case-insensitive duplicate with its 1-based position."""
    unique_names = {}
    for position, name in enumerate(names, 1):
        while name.lower() in unique_names:
            name = f"{name}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


_LEDGER_TYPES = dict.fromkeys(LEDGER_COLUMNS, "string") | {POSTED_AMOUNT: "double"}
_RETAINED_COLUMN_TYPES = {
    name: "integer" if name == "accounting_period" else data_type
    for name, data_type in _LEDGER_TYPES.items()
    if name not in (*DROPPED_COLUMNS, "fiscal_year")
}

# A raw row: ingestion metadata, followed by the fields before any cleaning.
LOADED_SCHEMA = columns(
    source_file="string", retrieved_at="timestamp_ntz", line_no="long", **_LEDGER_TYPES
)

# A cleaned row, with the partition column last.
SILVER_SCHEMA = columns(
    **_RETAINED_COLUMN_TYPES,
    source_file="string",
    extracted_quarter="string",
    fiscal_year="integer",
)

# The catalog response for one dataset.
RESPONSE_SCHEMA = columns(
    dataset_id="long", fetched_at="timestamp_ntz", http_status="integer", body="string"
)

# Ingestion state of a landed resource: its catalog entry at the time, and when it was retrieved.
STATE_SCHEMA = columns(
    resource_id="string",
    resource_name="string",
    url="string",
    last_modified="string",
    attributes="string",
    retrieved_at="string",
)
