"""Resolve the input and output locations of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from affinity.runtime import get_checkpoint_dir
from affinity.sources.folders import VersionedFolder, qualify_path, generate_run_id
from affinity.sources.inputs import SCHEMAS, input_path, read_delimited, read_input
from affinity.sources.tables import CatalogTable, FolderTable, JdbcTable, Table
from affinity.sources.text_files import TextFiles

TABLE_CONF_PREFIX = "spark.affinity.table."
JDBC_CONF_PREFIX = "spark.affinity.jdbc."
JDBC_PREFIX = "jdbc:"
CSV_PREFIX = "csv:"

_fresh_databases: ContextVar[list[str]] = ContextVar("fresh_databases")


@dataclass(frozen=True)
class Workspace:
    """A base directory for models and files, and a mapping from logical to physical tables.

    Jobs look up tables by role, a logical name such as ``talent_demand``. The session setting
    ``spark.affinity.table.<role>`` maps a role to ``database.table``, ``jdbc:table`` or, for
    inputs, ``csv:path``. Connection options come from ``spark.affinity.jdbc.<option>`` and
    per-table overrides from ``spark.affinity.table.<role>.<option>``. Unmapped roles resolve to
    tables in ``database`` if it is set, or to directories under ``base`` otherwise. If ``data_dir``
    is set, unmapped input tables are read from the Parquet files there.
    """

    spark: SparkSession
    base: str
    database: str | None = None
    data_dir: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """Create an empty workspace under the checkpoint directory.

        Parquet inputs are read from ``data_dir``.
        """
        return cls(
            spark,
            f"{get_checkpoint_dir(spark)}/affinity/{generate_run_id()}",
            data_dir=data_dir,
        )

    @classmethod
    def fresh_catalog(
        cls, spark: SparkSession, data_dir: str, *input_tables: str
    ) -> "Workspace":
        """Create an empty workspace and database, registering ``input_tables`` as external tables.

        The database persists unless it is created inside ``dropping_fresh_catalogs``.
        """
        run_id = generate_run_id()
        base_dir = f"{get_checkpoint_dir(spark)}/affinity/{run_id}"
        database = f"affinity_{run_id}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION :folder",
            {"folder": f"{base_dir}/catalog"},
        )
        _fresh_databases.get([]).append(database)
        for name in input_tables:
            schema = StructType.fromDDL(SCHEMAS[name])
            # The catalog would resolve a relative path against the database location.
            location = qualify_path(spark, input_path(data_dir, name))
            spark.catalog.createTable(f"{database}.{name}", location, "parquet", schema)
        return cls(spark, base_dir, database)

    def path(self, *parts: str) -> str:
        """Build a path under the base directory."""
        return "/".join([self.base.rstrip("/"), *parts])

    def model(self, name: str) -> VersionedFolder:
        """Return the versioned directory for a model."""
        return VersionedFolder(self.spark, self.path("models", name))

    def table(self, role: str) -> Table:
        """Resolve ``role`` to a table."""
        name = self._configured_name(role)
        if name and name.startswith(JDBC_PREFIX):
            options = self._settings(JDBC_CONF_PREFIX) | self._settings(
                f"{TABLE_CONF_PREFIX}{role}."
            )
            return JdbcTable(self.spark, name.removeprefix(JDBC_PREFIX), options)
        if name or self.database:
            return CatalogTable(self.spark, name or f"{self.database}.{role}")
        return FolderTable(self.spark, self.path("tables", role))

    def read(self, role: str) -> DataFrame:
        """Read the table that ``role`` resolves to."""
        name = self._configured_name(role)
        if name and name.startswith(CSV_PREFIX):
            return read_delimited(self.spark, name.removeprefix(CSV_PREFIX), role)
        if self.data_dir and role in SCHEMAS and not name:
            return read_input(self.spark, self.data_dir, role)
        return self.table(role).read()

    def store(self, role: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(role)
        table.overwrite(df)
        return table.read().select(*df.columns)

    def quarantine(self, source: str, rejected_df: DataFrame) -> None:
        """Overwrite the ``<source>_quarantine`` table with this run's rejected rows."""
        self.table(f"{source}_quarantine").overwrite(rejected_df)

    def as_text_files(self, role: str) -> TextFiles:
        """Export a table of numbered lines as text files."""
        return TextFiles.write_numbered(
            self.read(role), self.path("text", role, generate_run_id())
        )

    def _configured_name(self, role: str) -> str | None:
        return self.spark.conf.get(TABLE_CONF_PREFIX + role, None)

    def _settings(self, prefix: str) -> dict[str, str]:
        return {
            key.removeprefix(prefix): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(prefix)
        }


@contextmanager
def dropping_fresh_catalogs(spark: SparkSession) -> Iterator[None]:
    """On exit, drop any databases created by ``fresh_catalog`` inside the block.

    DataFrames are lazy, so write or collect results before exiting. Input data is not affected.
    """
    token = _fresh_databases.set(created_databases := [])
    try:
        yield
    finally:
        _fresh_databases.reset(token)
        for database in created_databases:
            spark.sql(f"DROP DATABASE {database} CASCADE")
