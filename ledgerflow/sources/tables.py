"""Loading the finance tables with their declared schemas.

Two normalisations happen once, at the boundary, so that every job compares
values the way the source databases do:

* Oracle-side tables (journal, GL rules and priorities, charge elements, billing
  accounts, invoice lines, obligations, the sales feeds and the pricing tables) store ``''`` where
  the source meant NULL; Oracle treats the empty string as NULL, so it becomes
  NULL here.  Other text, blanks included, is kept exactly.
* Subledger tables (revenue items, schedule lines, ledger entries, allocation
  lines) come from a database that compares codes case-insensitively and
  ignores trailing blanks; their status, source, type, flag and soft-delete
  codes are upper-cased and right-trimmed.

Both are plain projections, so column pruning and filter pushdown still reach
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.sources.schemas import SCHEMAS, SUBLEDGER_CODES

ORACLE_SIDE = ("journal", "gl_rules", "gl_priorities", "charge_elements",
               "billing_accounts", "invoice_lines", "obligations", "sales_txns",
               "customer_items", "tier_prices", "product_schedules")
SUBLEDGER = ("revenue_items", "schedule_lines", "subledger_entries", "allocation_lines")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table as stored, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def blank_as_null(df: DataFrame) -> DataFrame:
    """Turn ``''`` into NULL in every string column; other text is untouched."""
    cols = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def normalise_code(col: Column) -> Column:
    """Upper-case and right-trim a code; NULL stays NULL."""
    return F.upper(F.rtrim(col))


def normalise_codes(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    wanted = set(columns)
    return df.select(*[
        normalise_code(F.col(c)).alias(c) if c in wanted else F.col(c)
        for c in df.columns
    ])


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Apply the load-time normalisation that belongs to table ``name``."""
    if name in ORACLE_SIDE:
        return blank_as_null(df)
    if name in SUBLEDGER_CODES:
        return normalise_codes(df, SUBLEDGER_CODES[name])
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with its declared schema and load-time normalisation."""
    return normalise(read_raw(spark, base, name), name)


def rows_where(t: Mapping[str, DataFrame], name: str, condition: Column) -> DataFrame:
    """The normalised rows of a table for which ``condition`` holds on the stored values.

    For conditions that blank text fails before and after it becomes NULL,
    such as equality with a code.  On the stored column they reach the
    Parquet scan, which the normalising projection would keep them from.
    """
    stored = t.raw(name) if hasattr(t, "raw") else t[name]
    return normalise(stored.filter(condition), name)


class Tables(Mapping):
    """Lazy name -> DataFrame mapping over one folder of tables.

    ``Tables(spark, base)["journal"]`` reads ``<base>/journal.parquet`` with the
    declared schema and normalisation.  ``overrides`` replaces individual
    tables with DataFrames built elsewhere (a JDBC read, a stream batch, a
    test fixture).

    ``normalised=True`` declares that the folder already holds normalised
    tables -- the journal written by the ingest job, or the snapshot written
    by :func:`ledgerflow.sources.sinks.write_subledger_snapshot` -- so they
    are read as stored.  Equality filters on code columns then reach the
    Parquet scan as pushed filters, which the load-time projection would
    otherwise block; at scale, normalise once on load and report from the
    normalised snapshot.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None, normalised: bool = False):
        self.spark = spark
        self.base = base
        self.normalised = normalised
        self._overrides: dict[str, DataFrame] = dict(overrides or {})
        self._cache: dict[str, DataFrame] = dict(self._overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.base is None:
                raise KeyError(name)
            self._cache[name] = read_raw(self.spark, self.base, name) if self.normalised \
                else read_table(self.spark, self.base, name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        """The table as stored (no normalisation); an override is returned as given."""
        if name in self._overrides or self.base is None:
            return self[name]
        return read_raw(self.spark, self.base, name)

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
