"""JDBC sink that upserts into a relational table."""

from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class JdbcTable:
    """A relational table with one row per key, accessed over JDBC.

    Tasks load each batch into ``<table>_staging`` in parallel, and the database then merges it in a
    single transaction. Both tables must exist with the batch's columns and an index on the keys;
    without the index the merge takes quadratic time. String keys need a sufficiently long type and a
    collation that is sensitive to case and trailing spaces.

    Each batch must contain one row per key with its new values, which makes the upsert idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        keys: Sequence[str],
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._table = table
        self._staging = f"{table}_staging"
        self._keys = keys
        self._properties = dict(properties or {})
        self._max_connections = max_connections

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.option("numPartitions", self._max_connections)
        writer.jdbc(self._url, self._staging, "append", self._properties)
        self.execute(
            *self._merge_statements(df.columns), f"DELETE FROM {self._staging}"
        )

    def read(self) -> DataFrame:
        df = self._spark.read.jdbc(self._url, self._table, properties=self._properties)
        return df.toDF(*(name.lower() for name in df.columns))

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        jvm = self._spark.sparkContext._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self._properties, "url": self._url, "dbtable": self._table}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        # Use the same connection factory as Spark's writer, so JDBC drivers passed with --jars are found.
        factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._url
        ).createConnectionFactory(options)
        with closing(factory.apply(-1)) as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _merge_statements(self, columns: Sequence[str]) -> list[str]:
        """Build an UPDATE and an INSERT that upsert without MERGE, deduplicating rows staged by task retries."""
        join_condition = " AND ".join(
            f"s.{key} = {self._table}.{key}" for key in self._keys
        )
        from_staging = f"FROM {self._staging} s WHERE {join_condition}"
        set_clause = ", ".join(
            f"{name} = (SELECT MAX(s.{name}) {from_staging})"
            for name in columns
            if name not in self._keys
        )
        column_list = ", ".join(columns)
        return [
            f"UPDATE {self._table} SET {set_clause} WHERE EXISTS (SELECT 1 {from_staging})",
            f"INSERT INTO {self._table} ({column_list}) SELECT DISTINCT {column_list} FROM {self._staging} s"
            f" WHERE NOT EXISTS (SELECT 1 FROM {self._table} WHERE {join_condition})",
        ]
