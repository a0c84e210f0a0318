"""SQL tables over JDBC: parallel reads, replay-safe appends, keyed replace.

Connection settings are passed in by the caller (URL, user, password and
driver class in ``properties``); a missing required setting raises an error
that names it.

* ``read`` splits the table into ranges of an integer key, one query per
  range, so the read is spread over the executors.
* ``append`` records every appended batch in a ledger table in the same
  transaction as the rows, so a batch replayed after a restart adds nothing.
* ``replace_by_key`` stages the incoming rows, then deletes every target row
  whose key is staged and inserts the staged rows in one transaction, so
  readers see either the old or the new rows of a key. Keys are never
  collected to the driver or pasted into SQL text.

Statements on the database run through ``java.sql.DriverManager`` in the
driver's JVM (classic Spark sessions); rows always move through Spark's JDBC
data source on the executors.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


@dataclass
class JdbcStore:
    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)

    def __post_init__(self):
        if not self.url:
            raise ValueError("JDBC setting 'url' is missing")

    # --- statements -------------------------------------------------------------

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _run_in_transaction(self, statements: list[str]) -> list[int]:
        conn = self._connection()
        try:
            conn.setAutoCommit(False)
            counts = []
            stmt = conn.createStatement()
            for sql in statements:
                counts.append(stmt.executeUpdate(sql))
            conn.commit()
            return counts
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def table_exists(self, table: str) -> bool:
        conn = self._connection()
        try:
            meta = conn.getMetaData()
            for name in (table, table.upper(), table.lower()):
                rs = meta.getTables(None, None, name, None)
                if rs.next():
                    return True
            return False
        finally:
            conn.close()

    # --- reads ----------------------------------------------------------------------

    def read(self, table: str, partition_column: str | None = None, num_partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
        """Read a whole table; with ``partition_column`` in ``num_partitions``
        parallel ranges between the column's smallest and largest value."""
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        reader = reader.options(**self.properties).option("fetchsize", fetch_size)
        if partition_column and num_partitions > 1:
            col = _quote(partition_column)
            bounds = (
                self.spark.read.format("jdbc")
                .option("url", self.url)
                .options(**self.properties)
                .option("query", f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}")
                .load()
                .first()
            )
            if bounds is not None and bounds["lo"] is not None:
                reader = (
                    reader.option("partitionColumn", partition_column)
                    .option("lowerBound", int(bounds["lo"]))
                    .option("upperBound", int(bounds["hi"]) + 1)
                    .option("numPartitions", num_partitions)
                )
        return reader.load()

    # --- writes ---------------------------------------------------------------------

    def _write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        df.write.format("jdbc").option("url", self.url).option("dbtable", table).options(**self.properties).mode(
            mode
        ).save()

    def append(self, df: DataFrame, table: str, batch: str | None = None, ledger: str = "appended_batches") -> bool:
        """Append rows, creating the table if missing. With a ``batch`` name
        the append happens at most once: the rows are staged, then copied and
        the batch recorded in one transaction; a recorded batch is skipped."""
        if batch is None:
            self._write(df, table)
            return True
        if not self.table_exists(ledger):
            self._run_in_transaction([f"CREATE TABLE {ledger} (target VARCHAR(256), batch VARCHAR(256))"])
        if not self.table_exists(table):
            self._write(df.limit(0), table)
        staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
        self._write(df, staging, mode="errorifexists")
        cols = ", ".join(_quote(c) for c in df.columns)
        target = table.replace("'", "''")
        tag = batch.replace("'", "''")
        not_done = f"NOT EXISTS (SELECT 1 FROM {ledger} WHERE target = '{target}' AND batch = '{tag}')"
        counts = self._run_in_transaction(
            [
                f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} WHERE {not_done}",
                f"INSERT INTO {ledger} (target, batch) SELECT '{target}', '{tag}' FROM {staging} WHERE {not_done} FETCH FIRST 1 ROWS ONLY",
                f"DROP TABLE {staging}",
            ]
        )
        return counts[0] > 0

    def replace_by_key(self, incoming: DataFrame, table: str, key: str) -> None:
        """Keyed replace in one transaction; NULL keys are rejected first."""
        if incoming.where(F.col(key).isNull()).limit(1).count() > 0:
            raise ValueError(f"incoming rows with NULL {key}")
        if not self.table_exists(table):
            self._write(incoming.limit(0), table)
        staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
        self._write(incoming, staging, mode="errorifexists")
        cols = ", ".join(_quote(c) for c in incoming.columns)
        k = _quote(key)
        self._run_in_transaction(
            [
                f"DELETE FROM {table} WHERE {k} IN (SELECT {k} FROM {staging})",
                f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
                f"DROP TABLE {staging}",
            ]
        )
