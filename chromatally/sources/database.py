"""JDBC access to a relational database. The driver JAR must be on Spark's classpath."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.workspace import is_local, new_scratch_path

DATABASE_URL_KEY = "spark.chromatally.database.url"


class Database:
    """A JDBC client. Executors write over at most ``max_connections`` connections; statements run in transactions."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.chromatally.database.url``.

        A local session without that setting gets a new embedded Derby database, which ships with Spark and is
        visible only to this process.
        """
        url = spark.conf.get(DATABASE_URL_KEY, None)
        if url is None:
            if not is_local(spark):
                raise ValueError(
                    f"Set {DATABASE_URL_KEY} to a database that all executors can reach."
                )
            folder = new_scratch_path(spark, "database").removeprefix("file:")
            spark._jvm.java.lang.System.getProperties().putIfAbsent(
                "derby.stream.error.file", f"{folder}.log"
            )
            url = f"jdbc:derby:{folder};create=true"
        return cls(spark, url)

    @contextmanager
    def _transaction(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction, rolling back if any fails."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def number(self, query: str) -> int:
        """Run a scalar ``query`` and return its integer result."""
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def text_type(self) -> str:
        """Return the SQL type for text of unbounded length."""
        return "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"

    def tables(self) -> set[str]:
        """Return the lower-case names of the tables and views in the connection's schema."""
        names = set()
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
        return names

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table. Writes are at-least-once: a rerun task may insert duplicates.

        The connection limit caps the parallelism of the write stage only. A ``delivery`` column, if present, gets new
        random UUIDs on each task attempt.
        """
        df = df.repartition(self.connections)
        if "delivery" in df.columns:
            df = df.withColumn(
                "delivery", F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
            )
        writer = df.write.option("batchsize", 10_000)
        writer.jdbc(self.url, table, mode="append", properties=self.properties)

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table or aliased subquery, with one partition per predicate in ``parts``."""
        reader = self.spark.read.option("fetchsize", 10_000)
        df = reader.jdbc(self.url, table, predicates=parts, properties=self.properties)
        return df.toDF(*(name.lower() for name in df.columns))
