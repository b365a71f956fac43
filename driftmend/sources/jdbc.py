"""Access to MySQL-compatible servers through Spark's JDBC data source.

The server's JDBC driver must be on Spark's classpath, for example via ``--jars``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DataType, NumericType

LOAD_BATCH_SIZE = 1000

# Stream results through a cursor, read DATETIME as a timestamp without time zone, and read
# TINYINT(1) and YEAR as integers.
_DEFAULT_PROPERTIES = {
    "useCursorFetch": "true",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
    "tinyInt1isBit": "false",
    "yearIsDateType": "false",
    "rewriteBatchedStatements": "true",
    "batchsize": str(LOAD_BATCH_SIZE),
}


def quote_name(name: str) -> str:
    """Quote a table or column name as a MySQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Sequence[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote_name, names))


def quote_value(text: str, data_type: DataType) -> str:
    """Format a serialized value as a MySQL literal.

    Numbers are left unquoted, because MySQL would compare quoted numbers as doubles.
    """
    if isinstance(data_type, NumericType):
        return text
    if isinstance(data_type, BinaryType):
        return f"X'{bytes.fromhex(text).hex()}'"
    return "'" + text.replace("\\", "\\\\").replace("'", "''") + "'"


@dataclass(frozen=True)
class Database:
    """JDBC client for a single database schema.

    Attributes:
        url: A JDBC URL that includes the schema name.
        properties: Connection properties, such as ``user`` and ``password``.
        max_connections: Maximum number of tasks that may connect to the server concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def query(self, sql: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Push a query down to the server, running it once per partition predicate if given."""
        df = self.spark.read.jdbc(
            self.url,
            f"({sql}) AS pushed",
            predicates=predicates,
            properties=self._properties(),
        )
        return df.coalesce(self.max_connections)

    def append(self, df: DataFrame, table_name: str) -> None:
        """Insert rows in batches of 1000, with one transaction per partition."""
        writer = df.coalesce(self.max_connections).write
        writer.jdbc(
            self.url,
            quote_name(table_name),
            mode="append",
            properties=self._properties(),
        )

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_PROPERTIES, **self.properties}
