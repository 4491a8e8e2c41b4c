"""JDBC sources and atomic JDBC load targets.

Spark commits a JDBC write per task, so a failed job leaves partial data and a retried task can
insert duplicates. Each load is therefore written to a staging table in parallel, validated by row
count, and then published in a single transaction.
"""

import itertools
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, shiftrightunsigned, xxhash64
from pyspark.sql.types import IntegralType

from claimloom.functions import named
from claimloom.operators.ranking import balanced_ranges
from claimloom.session import truncate_lineage, create_small_dataframe

log = logging.getLogger(__name__)

FETCH_SIZE = 10_000
INSERT_BATCH_SIZE = 5_000
NUM_CONNECTIONS = 8
MAX_WRITE_ATTEMPTS = 3
SQL_SERVER_DRIVER_CLASS = "com.microsoft.sqlserver.jdbc.SQLServerDriver"

# Dialect-specific SQL for renaming a table within its schema.
RENAME_TABLE_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{new}'",
}
DEFAULT_RENAME_TABLE_SQL = "ALTER TABLE {old} RENAME TO {new}"

# SQLSTATE codes for a missing table or schema in Derby, SQL Server, PostgreSQL, MySQL and Db2.
MISSING_TABLE_SQLSTATES = (
    "42X05",
    "42Y07",
    "S0002",
    "42P01",
    "3F000",
    "42S02",
    "42704",
)
# Standard SQLSTATE classes for data exceptions and integrity constraint violations.
DATA_ERROR_SQLSTATES = ("22", "23")


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties. Properties such as `user` and `password` are omitted from the repr."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def sql_server(
        cls, host: str, port: int | str, database: str, properties: Mapping[str, str]
    ) -> "Database":
        """Configure an encrypted SQL Server connection. The JDBC driver jar must be on Spark's classpath."""
        if not re.fullmatch(r"[\w.\\-]+", host):
            raise ValueError(f"not a host name: {host!r}")
        escaped_name = "{" + database.replace("}", "}}") + "}"
        url = f"jdbc:sqlserver://{host}:{int(port)};databaseName={escaped_name};encrypt=true;loginTimeout=60"
        return cls(url, {"driver": SQL_SERVER_DRIVER_CLASS, **properties})

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        defaults = {
            "fetchsize": str(FETCH_SIZE),
            "batchsize": str(INSERT_BATCH_SIZE),
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.properties}


@dataclass(frozen=True)
class JdbcPartitioning:
    """Settings for range partitioning on an integer `column` across parallel connections.

    The column defaults to the primary key, then to the first integer column. If there is no integer column, reads
    use a single connection. With `balance`, ranges have equal row counts, at the cost of an extra scan of the column;
    otherwise they have equal strides. Configured `bounds` go stale as a table grows, so they are widened to the
    column's actual min and max. They never filter rows.
    """

    column: str | None = None
    bounds: Sequence[int] = ()
    balance: bool = True
    connections: int = NUM_CONNECTIONS


class DatabaseRows:
    """A table or query result that is read over parallel JDBC connections."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        relation: str,
        split: JdbcPartitioning | None = None,
    ):
        self.spark = spark
        self.database = database
        self.relation = relation
        self.split = split or JdbcPartitioning()

    @staticmethod
    def of_query(
        spark: SparkSession,
        database: Database,
        query: str,
        split: JdbcPartitioning | None = None,
    ) -> "DatabaseRows":
        """Create a source from a pushdown query. Pass values as filters on `read()`, never in the SQL."""
        return DatabaseRows(spark, database, f"({query}) answer", split)

    def read(self) -> DataFrame:
        """Read all rows, in parallel if a partition column is available."""
        split = self.split
        if not (col_name := split.column or self._default_split_column()):
            return self._scan()
        with self._connection() as connection:
            column = connection.quote(col_name)
            min_max = connection.query(
                f"SELECT MIN({column}), MAX({column}) FROM {self.relation}"
            )[0]
        bounds = [
            int(bound) for bound in (*min_max, *split.bounds) if bound is not None
        ] or [0]
        df = self._scan(
            column=col_name,
            lowerBound=min(bounds),
            upperBound=max(bounds),
            numPartitions=split.connections,
        )
        if not split.balance:
            return df
        ranges = balanced_ranges(
            df.select(named(col_name).alias("id")), "id", split.connections
        ).collect()
        if not (boundaries := sorted(row.high_id for row in ranges)[:-1]):
            return df
        inner_predicates = [
            f"{column} > {low} AND {column} <= {high}"
            for low, high in itertools.pairwise(boundaries)
        ]
        return self._scan(
            predicates=[
                f"{column} <= {boundaries[0]} OR {column} IS NULL",
                *inner_predicates,
                f"{column} > {boundaries[-1]}",
            ]
        )

    def matching(self, column: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose string `column` matches a value in the single-column `keys_df`.

        The keys are always written to a staging table, so the filter runs in the database and uses its collation.
        """
        keys_df = truncate_lineage(keys_df.toDF("wanted").dropna().distinct())
        max_key_bytes = keys_df.agg(F.max(octet_length("wanted"))).first()[0] or 1
        keys_table = f"wanted_{uuid.uuid4().hex[:12]}"
        options = {
            **self.database.options(),
            "createTableColumnTypes": f"wanted VARCHAR({max_key_bytes})",
        }
        with self._connection() as connection:
            try:
                keys_df.coalesce(self.split.connections).write.jdbc(
                    self.database.url, keys_table, properties=options
                )
                key_col = connection.quote("wanted")
                connection.execute(
                    f"CREATE INDEX {keys_table}_index ON {keys_table} ({key_col})"
                )
                condition = f"{connection.quote(column)} IN (SELECT {key_col} FROM {keys_table})"
                query = f"SELECT * FROM {self.relation} WHERE {condition}"
                return truncate_lineage(
                    self.of_query(self.spark, self.database, query, self.split).read()
                )
            finally:
                connection.drop_if_there(keys_table)

    def _default_split_column(self) -> str | None:
        candidates = [
            field.name
            for field in self._scan().schema
            if isinstance(field.dataType, IntegralType)
        ]
        return next(
            (
                name
                for name in [*self._primary_key(), *candidates]
                if name in candidates
            ),
            None,
        )

    def _primary_key(self) -> list[str]:
        return []

    def _scan(self, **partitioning: object) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url,
            self.relation,
            properties=self.database.options(),
            **partitioning,
        )

    @contextmanager
    def _connection(self) -> Iterator["_Connection"]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        if driver_class := self.database.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        connection = jvm.java.sql.DriverManager.getConnection(
            self.database.url, properties
        )
        try:
            yield _Connection(connection)
        finally:
            connection.close()


class DatabaseTable(DatabaseRows):
    """A database table that is created on first write and loaded atomically.

    Appended batch names are recorded in `<name>_batches`, in the same transaction as their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        split: JdbcPartitioning | None = None,
    ):
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
            raise ValueError(f"not a table name: {name!r}")
        super().__init__(spark, database, name, split)
        self._batch_log = f"{name}_batches"

    def exists(self) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            return connection.columns_of(self.relation) is not None

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        with self._connection() as connection:
            if connection.columns_of(self._batch_log) is None:
                return []
            return [
                name
                for (name,) in connection.query(
                    f"SELECT batch_name FROM {self._batch_log}"
                )
            ]

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        with self._connection() as connection:
            sql = f"SELECT batch_name FROM {self._batch_log} WHERE batch_name = ?"
            return bool(
                connection.columns_of(self._batch_log)
                and connection.query(sql, batch_name)
            )

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append the rows unless the batch is already committed. Columns are matched by name, ignoring case."""
        if not self.has_batch(batch_name):
            with self._committing(df, batch_name) as (
                connection,
                staging_table,
                target_columns,
            ):
                if target_columns is None:
                    self._rename_into_place(connection, staging_table)
                else:
                    connection.execute(
                        self._insertion(
                            connection, staging_table, df.columns, target_columns
                        )
                    )

    @contextmanager
    def appending(
        self, df: DataFrame, batch_name: str, unit_col: str
    ) -> Iterator[DataFrame]:
        """Commit an append on context exit, skipping any load unit that contains a row the table rejects.

        A load unit is the set of rows that share a `unit_col` value, such as a source file. Yields the rejected units
        with the error message in `refusal`. All rows are first tried in a single INSERT. On a data error the units
        are bisected, so isolating a few invalid units among many takes only a few statements each.
        """
        if not self.exists() or self.has_batch(batch_name):
            yield create_small_dataframe(
                self.spark, [], f"{unit_col} string, refusal string"
            )
            self.append(df, batch_name)
            return
        hashed_df = df.withColumn("unit_no", shiftrightunsigned(xxhash64(unit_col), 1))
        with self._committing(hashed_df, batch_name) as (
            connection,
            staging_table,
            target_columns,
        ):
            insert_sql = self._insertion(
                connection, staging_table, df.columns, target_columns
            )
            rejects = list(
                _insert_units_yielding_rejects(connection, insert_sql, staging_table)
            )
            rejects_df = create_small_dataframe(
                self.spark, rejects, "unit_no long, refusal string"
            )
            yield hashed_df.select(unit_col, "unit_no").distinct().join(
                rejects_df, "unit_no"
            ).drop("unit_no")

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table atomically and return the new row count. A failure leaves the table unchanged."""
        with self._staged(df) as (connection, staging_table):
            tables_to_drop = [
                name
                for name in (self.relation, self._batch_log)
                if connection.columns_of(name)
            ]
            with connection.transaction():
                for name in tables_to_drop:
                    connection.execute(f"DROP TABLE {name}")
                self._rename_into_place(connection, staging_table)
            return connection.count(self.relation)

    def _primary_key(self) -> list[str]:
        with self._connection() as connection:
            return connection.primary_key(self.relation)

    @contextmanager
    def _committing(
        self, df: DataFrame, batch_name: str
    ) -> Iterator[tuple["_Connection", str, list[str] | None]]:
        """Stage the rows and open a transaction that records the batch.

        Yields the connection, the staging table name and the target table's columns (None if it does not exist).
        """
        with self._staged(df) as (connection, staging_table):
            if connection.columns_of(self._batch_log) is None:
                connection.execute(
                    f"CREATE TABLE {self._batch_log} (batch_name VARCHAR(200) PRIMARY KEY)"
                )
            target_columns = connection.columns_of(self.relation)
            with connection.transaction():
                connection.execute(
                    f"INSERT INTO {self._batch_log} VALUES (?)", batch_name
                )
                yield connection, staging_table, target_columns

    def _insertion(
        self,
        connection: "_Connection",
        staging_table: str,
        source_columns: list[str],
        target_columns: list[str],
    ) -> str:
        target_by_lowercase = {name.lower(): name for name in target_columns}
        insert_list = ", ".join(
            connection.quote(target_by_lowercase.get(name.lower(), name))
            for name in source_columns
        )
        select_list = ", ".join(map(connection.quote, source_columns))
        return f"INSERT INTO {self.relation} ({insert_list}) SELECT {select_list} FROM {staging_table}"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple["_Connection", str]]:
        """Yield a connection and a new staging table that contains each input row exactly once."""
        for _ in range(MAX_WRITE_ATTEMPTS):
            staging_table = f"{self.relation}_{uuid.uuid4().hex[:12]}"
            try:
                expected_count = self._send(df, staging_table)
                with self._connection() as connection:
                    if connection.count(staging_table) == expected_count:
                        yield connection, staging_table
                        return
                log.warning(
                    "a retried task wrote rows twice to %s; loading again",
                    staging_table,
                )
            finally:
                with self._connection() as connection:
                    connection.drop_if_there(staging_table)
        raise RuntimeError(
            f"{self.relation}: the row count was wrong after {MAX_WRITE_ATTEMPTS} attempts"
        )

    def _send(self, df: DataFrame, staging_table: str) -> int:
        observation = Observation()
        observed_df = df.repartition(self.split.connections).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.jdbc(
            self.database.url, staging_table, properties=self.database.options()
        )
        return observation.get["rows"]

    def _rename_into_place(self, connection: "_Connection", staging_table: str) -> None:
        rename_sql = RENAME_TABLE_SQL_BY_DIALECT.get(
            self.database.url.split(":")[1], DEFAULT_RENAME_TABLE_SQL
        )
        connection.execute(
            rename_sql.format(old=staging_table, new=self.relation.rpartition(".")[2])
        )


def _insert_units_yielding_rejects(
    connection: "_Connection", insert_sql: str, staging_table: str
) -> Iterator[tuple[int, str]]:
    """Insert the valid load units from the staging table and yield `(unit_no, error message)` for each rejected one."""
    if connection.refusal_of(insert_sql) is None:
        return
    unit_no_col = connection.quote("unit_no")
    connection.execute(
        f"CREATE INDEX {staging_table.rpartition('.')[2]}_units ON {staging_table} ({unit_no_col})"
    )
    ranges = [(0, 2**63 - 1)]
    while ranges:
        where_clause = "WHERE {} BETWEEN {} AND {}".format(unit_no_col, *ranges.pop())
        if error_message := connection.refusal_of(f"{insert_sql} {where_clause}"):
            low, high = map(
                int,
                connection.query(
                    f"SELECT MIN({unit_no_col}), MAX({unit_no_col}) FROM {staging_table} {where_clause}"
                )[0],
            )
            if low == high:
                yield low, error_message
            else:
                ranges += [((low + high) // 2 + 1, high), (low, (low + high) // 2)]


def _sql_state(error: Py4JJavaError) -> str:
    java_exception = error.java_exception
    return "getSQLState" in dir(java_exception) and java_exception.getSQLState() or ""


class _Connection:
    """A JDBC connection wrapper for single statements and small result sets, not for bulk data transfer."""

    def __init__(self, connection: JavaObject):
        self._java = connection

    def quote(self, identifier: str) -> str:
        quote_char = self._java.getMetaData().getIdentifierQuoteString()
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def execute(self, sql: str, *params: str) -> None:
        statement = self._prepared(sql, params)
        statement.execute()
        statement.close()

    def drop_if_there(self, table: str) -> None:
        if self.columns_of(table):
            self.execute(f"DROP TABLE {table}")

    def refusal_of(self, sql: str) -> str | None:
        """Execute a statement in the current transaction, returning None on success.

        On a data error or constraint violation, roll back the statement and return the error message.
        """
        savepoint = self._java.setSavepoint()
        try:
            self.execute(sql)
        except Py4JJavaError as error:
            if not _sql_state(error).startswith(DATA_ERROR_SQLSTATES):
                raise
            self._java.rollback(savepoint)
            return error.java_exception.getMessage()
        return None

    def primary_key(self, table: str) -> list[str]:
        for case_variant in (table, table.upper(), table.lower()):
            catalog, schema, name = [None, None, *case_variant.split(".")][-3:]
            if key_metadata := self._rows(
                self._java.getMetaData().getPrimaryKeys(catalog, schema, name)
            ):
                return [
                    column
                    for *_, column, position, _ in key_metadata
                    if position == "1"
                ]
        return []

    def query(self, sql: str, *params: str) -> list[list[str | None]]:
        return self._rows(self._prepared(sql, params).executeQuery())

    def _prepared(self, sql: str, params: Sequence[str]) -> JavaObject:
        statement = self._java.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        return statement

    @staticmethod
    def _rows(result_set: JavaObject) -> list[list[str | None]]:
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        rows = []
        while result_set.next():
            rows.append([result_set.getString(index) for index in column_indexes])
        result_set.close()
        return rows

    def count(self, table: str) -> int:
        # SQL Server's COUNT overflows at two billion rows.
        count_function = (
            "COUNT_BIG"
            if "SQL Server" in self._java.getMetaData().getDatabaseProductName()
            else "COUNT"
        )
        return int(self.query(f"SELECT {count_function}(*) FROM {table}")[0][0])

    def columns_of(self, table: str) -> list[str] | None:
        """Return the table's column names, or None if the table does not exist."""
        try:
            result_set = self._java.createStatement().executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            )
        except Py4JJavaError as error:
            if _sql_state(error) in MISSING_TABLE_SQLSTATES:
                return None
            raise
        metadata = result_set.getMetaData()
        names = [
            metadata.getColumnName(index + 1)
            for index in range(metadata.getColumnCount())
        ]
        result_set.close()
        return names

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._java.setAutoCommit(False)
        try:
            yield
            self._java.commit()
        except BaseException:
            self._java.rollback()
            raise
        finally:
            self._java.setAutoCommit(True)
