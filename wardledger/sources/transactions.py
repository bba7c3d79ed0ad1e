"""Single-connection transactions for operations that Spark's JDBC reader and writer lack. Not used for report data."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Transaction:
    """Runs prepared statements on one `java.sql.Connection`, binding parameters to `?` placeholders in order."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *params: str | int) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, params) as statement:
            return statement.executeLargeUpdate()

    def texts(self, sql: str, *params: str | int) -> list[str]:
        """Run a query and return its first column as strings. Intended for small result sets."""
        with self._prepared(sql, params) as statement, closing(
            statement.executeQuery()
        ) as result:
            return [result.getString(1) for _ in iter(result.next, False)]

    @contextmanager
    def _prepared(self, sql: str, params: tuple) -> Iterator:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(params, start=1):
                statement.setObject(position, value)
            yield statement


@contextmanager
def transaction(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[Transaction]:
    """Open a transaction that commits if the block succeeds and rolls back otherwise."""
    with closing(connect(spark, url, properties)) as connection:
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


def connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    """Connect the same way as Spark's JDBC reader, so the same drivers and authentication methods work."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    settings = spark._jvm.PythonUtils.toScalaMap(
        {**properties, "url": url, "query": "SELECT 1"}
    )
    options = jvm_sql.execution.datasources.jdbc.JDBCOptions(settings)
    return jvm_sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
