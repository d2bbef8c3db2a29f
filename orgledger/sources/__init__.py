"""Reading extracts and dimensions, staging, versioned stores and published tables."""

from orgledger.sources.tables import (
    current_extract,
    distinct_rows,
    read_table,
)
from orgledger.sources.roles import load_role_codes, load_seed_csv, role_codes_checked
from orgledger.sources.staging import stage_with_timestamp

__all__ = [
    "current_extract",
    "distinct_rows",
    "load_role_codes",
    "load_seed_csv",
    "read_table",
    "role_codes_checked",
    "stage_with_timestamp",
]
