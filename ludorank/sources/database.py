"""JDBC tables with parallel reads and transactional writes.

Non-transactional storage engines, such as MyISAM, cannot roll back. On those engines, a failure in
the final insert from the validated staging table can leave the target table partially written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.types import IntegralType, StructType

from ludorank.sources.folders import materialize

MAX_CONNECTIONS = 8
STAGING_ATTEMPTS = 3
TRANSFER_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}

# Alternative column names in existing tables. Matching ignores case and underscores.
COLUMN_ALIASES = {
    "raw_id": ["id"],
    "rating_id": ["item_rating_id", "id"],
    "item_type": ["type"],
    "item_name": ["name"],
}


def is_database(source: str) -> bool:
    """Return whether `source` is a JDBC URL rather than a folder path."""
    return str(source).startswith("jdbc:")


class DatabaseTable:
    """The table `name` in the JDBC database at `url`.

    `properties` holds credentials and any other Spark JDBC options. At most `connections` tasks
    access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self._spark = spark
        self._url = url
        self._name = name
        self._properties = TRANSFER_OPTIONS | dict(properties or {})
        self._connections = connections
        self._sql = spark._jvm.org.apache.spark.sql
        self._dialect = self._sql.jdbc.JdbcDialects.get(url)

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        with self._connect() as connection:
            jdbc_utils = self._sql.execution.datasources.jdbc.JdbcUtils
            return jdbc_utils.tableExists(connection, self._options())

    def beside(self, suffix: str) -> DatabaseTable:
        """Return the table named `<name>_<suffix>` in the same database."""
        name = f"{self._name}_{suffix}"
        return DatabaseTable(
            self._spark, self._url, name, self._properties, self._connections
        )

    def column_names(self) -> list[str]:
        """Return the table's column names in lowercase."""
        return [name.lower() for name in self._load(self._name).columns]

    def snapshot(self, schema: str) -> DataFrame:
        """Select, cast and rename columns to match `schema`, then materialize to scratch storage.

        Jobs can scan this snapshot repeatedly without adding database load or seeing later writes.
        """
        target_schema = StructType.fromDDL(schema)
        source_columns = self._stored_names(target_schema.names)
        cast_columns = (
            col(name).cast(field.dataType)
            for name, field in zip(source_columns, target_schema)
        )
        return materialize(self.read().select(*cast_columns).toDF(*target_schema.names))

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read all rows in similarly sized range partitions on the integer column `split_by`.

        Partition boundaries are quantiles of that column, because equal-width ranges are heavily
        skewed when ids have wide gaps. Filters and projections are pushed down. `split_by`
        defaults to the first integer column; a table without one is read by a single task.
        """
        schema = self._load(self._name).schema
        integer_columns = (
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        )
        split_by = (
            self._stored_names([split_by])[0]
            if split_by
            else next(integer_columns, None)
        )
        if split_by is None:
            return self._load(self._name)
        column = self._dialect.quoteIdentifier(split_by)
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self._name}) extent"
        lower_bound, upper_bound = self._load(bounds_query).first()
        if lower_bound == upper_bound or self._connections == 1:
            return self._load(self._name)
        equal_width_df = self._load(
            self._name,
            column=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self._connections,
        )
        probabilities = [i / self._connections for i in range(1, self._connections)]
        boundaries = sorted(
            set(
                equal_width_df.agg(percentile_approx(split_by, probabilities)).first()[
                    0
                ]
            )
        )
        predicates = [
            f"({column} < {boundaries[0]} OR {column} IS NULL)",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]
        return self._load(self._name, predicates=predicates)

    def append(self, df: DataFrame, **companions: DataFrame) -> None:
        """Append `df` atomically, creating the table if it does not exist.

        Each DataFrame in `companions` is appended to the table `<name>_<keyword>` in the same
        transaction.
        """
        companion_writes = {
            self.beside(suffix): companion_df
            for suffix, companion_df in companions.items()
        }
        self._write({self: df} | companion_writes, clear=False)

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows with `df`, keeping the table definition or creating it if missing."""
        self._write({self: df}, clear=True)

    def _write(self, writes: dict[DatabaseTable, DataFrame], clear: bool) -> None:
        if len(writes) == 1 and not self.exists():
            self._create(writes[self])
            return
        with ExitStack() as cleanup:
            statements = [f"DELETE FROM {self._name}"] if clear else []
            for table, df in writes.items():
                if not table.exists():
                    table._create(df.limit(0))
                staging_table = table._stage(df)
                cleanup.callback(self._execute, f"DROP TABLE {staging_table}")
                statements.append(table._insert_statement(staging_table, df.columns))
            self._execute(*statements)

    def _create(self, df: DataFrame) -> None:
        self._execute(self._rename_statement(self._stage(df)))

    def _insert_statement(self, staging_table: str, columns: list[str]) -> str:
        target_columns, source_columns = (
            ", ".join(map(self._dialect.quoteIdentifier, names))
            for names in (self._stored_names(columns), columns)
        )
        return f"INSERT INTO {self._name} ({target_columns}) SELECT {source_columns} FROM {staging_table}"

    def _stage(self, df: DataFrame) -> str:
        """Write `df` in parallel to a new staging table and return its name.

        If an executor is lost just after a task commits, the retried task inserts duplicates. A
        row count check detects this, and the load is retried.
        """
        df = materialize(df)
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{self._name}_{uuid.uuid4().hex[:8]}"
            writer = df.write.option("numPartitions", self._connections)
            writer.jdbc(self._url, staging_table, properties=self._properties)
            if (
                self._load(
                    f"(SELECT COUNT(*) AS n FROM {staging_table}) staged"
                ).first()[0]
                == expected_count
            ):
                return staging_table
            self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not load exactly {expected_count} rows for {self._name}"
        )

    def _rename_statement(self, staging_table: str) -> str:
        unqualified_name = self._name.rpartition(".")[2]
        if self._url.startswith(("jdbc:derby:", "jdbc:db2:")):
            return f"RENAME TABLE {staging_table} TO {unqualified_name}"
        if self._url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return f"RENAME TABLE {staging_table} TO {self._name}"
        return f"ALTER TABLE {staging_table} RENAME TO {unqualified_name}"

    def _load(self, table: str, **partition_options) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, table, properties=self._properties, **partition_options
        )

    def _stored_names(self, names: list[str]) -> list[str]:
        """Resolve `names` to the table's actual column names."""
        column_lookup = {
            _normalize_name(name): name for name in self._load(self._name).columns
        }

        def resolve_column(name: str) -> str:
            for candidate in map(
                _normalize_name, [name, *COLUMN_ALIASES.get(name, [])]
            ):
                if candidate in column_lookup:
                    return column_lookup[candidate]
            raise ValueError(f"The table {self._name} has no column {name}")

        return [resolve_column(name) for name in names]

    def _execute(self, *statements: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connect(self) -> Iterator:
        driver_partition_id = -1
        factory = self._dialect.createConnectionFactory(self._options())
        with closing(factory.apply(driver_partition_id)) as connection:
            yield connection

    def _options(self):
        properties = self._spark._jvm.PythonUtils.toScalaMap(self._properties)
        jdbc = self._sql.execution.datasources.jdbc
        return jdbc.JdbcOptionsInWrite(self._url, self._name, properties)


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, for trial runs without a server.

    The database is local to this process, so executors on a cluster cannot access it.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "An embedded database works in local mode only; pass a JDBC url"
        )
    properties = spark._jvm.java.lang.System.getProperties()
    properties.setdefault(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:ludorank-{uuid.uuid4().hex};create=true"


def _normalize_name(name: str) -> str:
    return name.lower().replace("_", "")
