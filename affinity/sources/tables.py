"""Table abstractions backed by the Spark catalog, JDBC, or Parquet directories."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from affinity.runtime import materialize, create_small_dataframe
from affinity.sources.folders import VersionedFolder

log = logging.getLogger(__name__)


class Table(ABC):
    """Interface for reading and writing a table. Write errors always propagate to the caller."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""

    @abstractmethod
    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating it if it does not exist."""

    @abstractmethod
    def load_slice(self, rows: DataFrame, column: str, value: str) -> None:
        """Overwrite the logical partition ``column = value``. All rows must belong to it."""

    def add_to_slice(self, rows: DataFrame, column: str, value: str) -> None:
        """Append to the logical partition ``column = value``. All rows must belong to it.

        The next ``load_slice`` call for that partition replaces these rows.
        """
        self.append(rows)

    def truncate(self) -> None:
        """Delete all rows if the table exists."""
        if self.exists():
            self.overwrite(self.read().limit(0))

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not in the table, so reruns do not add duplicates."""
        if self.exists():
            rows = materialize(rows.join(self.read(), list(keys), "left_anti"))
        self.append(rows)


class CatalogTable(Table):
    """A table in the session catalog, named ``table`` or ``database.table``.

    Tables created by ``load_slice`` or ``add_to_slice`` are partitioned by the given column.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = ".".join(quote_identifier(part) for part in name.split("."))

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if it does not already exist."""
        columns_ddl = ", ".join(
            f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        partition_ddl = (
            f"PARTITIONED BY ({quote_identifier(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {partition_ddl}"
        )

    def drop(self) -> None:
        """Drop the table, logging a message instead of raising if it does not exist."""
        if not self.exists():
            log.info("table %s does not exist; nothing to drop", self.name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=False)

    def overwrite(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=True)

    def truncate(self) -> None:
        if self.exists():
            self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def load_slice(self, rows: DataFrame, column: str, value: str) -> None:
        self.create(rows.schema, partition_by=column)
        # A micro-batch has its own session, so refresh the table in this session after writing.
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({quote_identifier(column)} = :value) "
            "BY NAME SELECT * FROM {rows}",
            args={"value": value},
            rows=rows.drop(column),
        )
        self.spark.catalog.refreshTable(self.name)

    def add_to_slice(self, rows: DataFrame, column: str, value: str) -> None:
        self.create(rows.schema, partition_by=column)
        self.append(rows)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        self.create(rows.schema)
        rows.select(*self.read().columns).write.insertInto(self.name, overwrite)


class JdbcTable(Table):
    """A relational database table accessed over JDBC.

    ``options`` are Spark's JDBC options: ``url``, ``user``, ``password``, ``batchsize`` and, for
    a parallel scan, ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``.
    """

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self.spark = spark
        self.name = name
        self._options = {
            "batchsize": "10000",
            "fetchsize": "10000",
            **options,
            "dbtable": name,
        }

    def exists(self) -> bool:
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        connection = self._connect()
        try:
            return jdbc.JdbcUtils.tableExists(connection, self._jvm_options())
        finally:
            connection.close()

    def read(self) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options).load()

    def append(self, rows: DataFrame) -> None:
        rows.write.format("jdbc").options(**self._options).mode("append").save()

    def overwrite(self, rows: DataFrame) -> None:
        writer = (
            rows.write.format("jdbc")
            .options(**self._options)
            .option("truncate", "true")
        )
        writer.mode("overwrite").save()

    def load_slice(self, rows: DataFrame, column: str, value: str) -> None:
        if self.exists():
            connection = self._connect()
            try:
                predicate = f"{self._dialect().quoteIdentifier(column)} = ?"
                statement = connection.prepareStatement(
                    f"DELETE FROM {self.name} WHERE {predicate}"
                )
                statement.setString(1, value)
                statement.executeUpdate()
            finally:
                connection.close()
        self.append(rows)

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _jvm_options(self) -> JavaObject:
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        return jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(self._options)
        )

    def _connect(self) -> JavaObject:
        """Connect through Spark's connection factory, for statements its writer cannot run."""
        return self._dialect().createConnectionFactory(self._jvm_options()).apply(-1)


class FolderTable(Table):
    """A Parquet table in a versioned directory. Writes are atomic and require no catalog."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.schema = schema
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return bool(self.versions.current())

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not already exist."""
        if not self.exists():
            self.overwrite(create_small_dataframe(self.spark, [], self.schema))

    def read(self) -> DataFrame:
        """Scan the table. With a declared schema, one that does not exist yet is empty."""
        paths = self.versions.current()
        if self.schema:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"there is no table under {self.versions.path}")
        return self.spark.read.parquet(*paths)

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows. Reusing an earlier ``batch`` name replaces that batch."""
        self._write(rows, part=batch or uuid.uuid4().hex)

    def overwrite(self, rows: DataFrame) -> None:
        self._write(rows, part=None)

    def load_slice(self, rows: DataFrame, column: str, value: str) -> None:
        self.append(rows, batch=f"{column}-{value}")

    def add_to_slice(self, rows: DataFrame, column: str, value: str) -> None:
        self.append(rows, batch=f"{column}-{value}+{uuid.uuid4().hex}")

    def fold(self) -> None:
        """Compact the latest batches into one directory. They cannot be replaced afterwards."""
        input_dirs = self.versions.worth_folding()
        with self.versions.publish_fold(input_dirs) as output_dir:
            self.spark.read.parquet(*input_dirs).write.parquet(output_dir)

    def _write(self, rows: DataFrame, part: str | None) -> None:
        if self.schema:
            rows = rows.to(StructType.fromDDL(self.schema))
        with self.versions.publish(part) as output_dir:
            rows.write.parquet(output_dir)


def quote_identifier(identifier: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + identifier.replace("`", "``") + "`"
