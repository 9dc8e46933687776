"""Table schemas, loaders and sinks."""

from ledgerflow.sources.tables import (
    ORACLE_SIDE, SUBLEDGER, Tables, read_raw, read_table,
)
