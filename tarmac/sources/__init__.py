"""Sources and sinks: delivered files in, warehouse tables out."""

from tarmac.sources.readers import (
    NA_TOKENS,
    NUMBER_PATTERN,
    is_token,
    load_seed,
    normalize_raw,
    null_tokens,
    read_csv_columns,
    read_table_columns,
    select_named,
    to_number,
)
from tarmac.sources.sinks import (
    CommittedLoads,
    Warehouse,
    load_id_for,
    new_rows,
    read_csv_seed,
    reuse_or_build,
    write_csv,
    write_jdbc,
)

__all__ = [
    "NA_TOKENS",
    "NUMBER_PATTERN",
    "CommittedLoads",
    "Warehouse",
    "is_token",
    "load_id_for",
    "load_seed",
    "new_rows",
    "normalize_raw",
    "null_tokens",
    "read_csv_columns",
    "read_csv_seed",
    "read_table_columns",
    "reuse_or_build",
    "select_named",
    "to_number",
    "write_csv",
    "write_jdbc",
]
