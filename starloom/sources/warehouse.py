"""The warehouse: named tables stored as Parquet folders or database tables.

Tables are append-only. Every read opens the table afresh, so it sees every
append made before it started rather than a file list cached by an earlier read.
A missing table reads as ``None``; any other read failure raises.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MISSING_TABLE_TEXT = ("does not exist", "doesn't exist", "not found")


def align_schema(stored: DataFrame, incoming_columns: list[str] | DataFrame) -> DataFrame:
    """Put ``stored`` columns into the order (and types) of the incoming rows.

    Rows can then be compared or appended by position. A column the incoming
    rows have but storage lacks is an error, never a silent null.
    """
    if isinstance(incoming_columns, DataFrame):
        fields = [(f.name, f.dataType) for f in incoming_columns.schema.fields]
    else:
        fields = [(c, None) for c in incoming_columns]
    have = {c.lower(): c for c in stored.columns}
    missing = [name for name, _ in fields if name.lower() not in have]
    if missing:
        raise ValueError(f"stored table lacks incoming columns {missing}")
    cols = []
    for name, dtype in fields:
        col = F.col(f"`{have[name.lower()]}`")
        cols.append((col.cast(dtype) if dtype is not None else col).alias(name))
    return stored.select(*cols)


@dataclass(frozen=True)
class Warehouse:
    """A set of append-only tables.

    ``kind="parquet"``: ``location`` is a folder (local, HDFS, object store) and
    each table is the sub-folder named after it. ``kind="jdbc"``: ``location`` is a
    JDBC URL and ``options`` carries driver and credentials; writes run with
    transactions off (``isolationLevel=NONE``), as a bulk warehouse sink does.
    ``schemas`` optionally gives the known layout of Parquet tables, which are
    then opened without reading file footers. Database tables with more than
    ``rows_per_read`` rows are read by several tasks, each a range of the first
    column if that holds whole numbers, as row ids do.
    """

    location: str
    kind: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    rows_per_read: int = 1_000_000

    def table_path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    # -- reads --------------------------------------------------------------
    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """Open ``table`` fresh, or return ``None`` when it does not exist."""
        df = self._open(spark, table)
        return df if df is None or self.kind == "parquet" else self._in_ranges(df, table)

    def _open(self, spark: SparkSession, table: str) -> DataFrame | None:
        try:
            if self.kind == "parquet":
                reader = spark.read
                if table in self.schemas:
                    reader = reader.schema(self.schemas[table])
                return reader.parquet(self.table_path(table))
            df = self._database_rows(spark, table)
            df.schema  # resolve now, so a missing table shows here
            return df
        except AnalysisException as exc:
            if self._is_missing(exc):
                return None
            raise
        except Exception as exc:  # the JDBC driver's own error for a missing table
            if self.kind != "parquet" and self._is_missing(exc):
                return None
            raise

    def _database_rows(self, spark: SparkSession, table: str, **ranges: str) -> DataFrame:
        return (spark.read.format("jdbc").option("url", self.location)
                .option("dbtable", table).options(**self.options, **ranges).load())

    def _in_ranges(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` read in ranges of its first column, if the table is large enough and that column allows it."""
        first = df.schema[0]
        if "partitionColumn" in self.options or not isinstance(first.dataType, (T.IntegerType, T.LongType)):
            return df
        spark = df.sparkSession
        name = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.location).quoteIdentifier(first.name)
        # The database finds the bounds; one row comes back.
        bounds = f"(select min({name}) as low_id, max({name}) as high_id, count(*) as n_rows from {table}) bounds"
        low, high, rows = self._database_rows(spark, bounds).first()
        if rows <= self.rows_per_read or low is None or low == high:
            return df
        ranges = {"lowerBound": str(low), "upperBound": str(high + 1), "numPartitions": str(-(-rows // self.rows_per_read))}
        return self._database_rows(spark, table, partitionColumn=first.name, **ranges)

    def _is_missing(self, exc: Exception) -> bool:
        condition = getattr(exc, "getCondition", lambda: None)()
        if condition == "PATH_NOT_FOUND":
            return True
        text = str(exc).lower()
        return self.kind != "parquet" and any(t in text for t in _MISSING_TABLE_TEXT)

    def exists(self, spark: SparkSession, table: str) -> bool:
        return self._open(spark, table) is not None

    # -- writes -------------------------------------------------------------
    def append(self, df: DataFrame, table: str, stored: DataFrame | None | object = ...) -> None:
        """Append rows without deduplication; the first append creates the table.

        Rows are cast to the stored column order and types so appends never
        change a table's schema. ``stored`` passes the table as the caller just
        opened it (``None`` when missing) to save opening it again.
        """
        if stored is ...:
            stored = self._open(df.sparkSession, table)
        if stored is not None:
            df = align_schema(df, stored)
        self._save(df, table, "append")

    def write_if_absent(self, df: DataFrame, table: str) -> bool:
        """Write only when ``table`` is missing; an existing table, even empty, is left as it is.

        Returns whether rows were written.
        """
        if self.exists(df.sparkSession, table):
            return False
        self._save(df, table, "ignore")
        return True

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        if self.kind == "parquet":
            df.write.mode(mode).parquet(self.table_path(table))
        else:
            (df.write.mode(mode).format("jdbc").option("url", self.location)
             .option("dbtable", table).option("isolationLevel", "NONE")
             .options(**self.options).save())
