"""Load a job's JSON config and resolve it into the DataFrames and tables the job needs."""

import json
import os
import posixpath
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.functions.paths import is_direct_child
from claimloom.operators.columns import rename_columns
from claimloom.operators.joins import prefilter_by_key
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import read_table
from claimloom.sources.files import find_files, list_files
from claimloom.sources.jdbc import (
    Database,
    DatabaseRows,
    DatabaseTable,
    JdbcPartitioning,
)
from claimloom.sources.stored import BatchTable, Table
from claimloom.streaming.batches import (
    StreamSource,
    StreamConfig,
    FileShareSource,
    read_table_stream,
)


class ConfigError(ValueError):
    """Raised when a required setting is missing from the config."""


class Config:
    """Job configuration. See the README for the available settings."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]):
        self.spark = spark
        self.settings = settings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Config":
        """Load the config from a local JSON file."""
        return cls(spark, json.loads(Path(path).read_text("utf-8")))

    def __contains__(self, key: str) -> bool:
        return key in self.settings

    def __getitem__(self, key: str) -> Any:
        if key not in self:
            raise ConfigError(
                f"the config needs {key!r} beside {sorted(self.settings)}"
            )
        return self.settings[key]

    def get(self, key: str, default: Any) -> Any:
        """Return an optional setting, or `default` if it is missing."""
        return self.settings.get(key, default)

    def given(self, *keys: str) -> dict[str, Any]:
        """Return the requested settings as keyword arguments, omitting missing keys so that job defaults apply."""
        return {key: self[key] for key in keys if key in self}

    def section(self, key: str) -> "Config":
        """Return the nested config under `key`."""
        return Config(self.spark, self[key])

    def today(self) -> date:
        """Return the `today` setting, defaulting to the current date."""
        return date.fromisoformat(self["today"]) if "today" in self else date.today()

    def load_time(self) -> datetime:
        """Return the `load_time` setting, defaulting to the current time."""
        return (
            datetime.fromisoformat(self["load_time"])
            if "load_time" in self
            else datetime.now()
        )

    def database(self) -> Database:
        """Build a `Database` from a JDBC `url`, or from a SQL Server `host`, `port` and `database`."""
        credentials = self.given("user", "password")
        if "password_env" in self:
            credentials["password"] = os.environ[self["password_env"]]
        properties = {**credentials, **self.get("properties", {})}
        if "url" in self:
            return Database(self["url"], properties)
        return Database.sql_server(
            self["host"], self["port"], self["database"], properties
        )

    def database_table(self) -> DatabaseTable:
        """Return the configured database `table`, using the JDBC partitioning options in `split`."""
        return DatabaseTable(
            self.spark,
            self.database(),
            self["table"],
            JdbcPartitioning(**self.get("split", {})),
        )

    def database_rows(self) -> DatabaseRows:
        """Return a JDBC source for `query` if it is set, otherwise for `table`."""
        if "query" not in self:
            return self.database_table()
        return DatabaseRows.of_query(
            self.spark,
            self.database(),
            self["query"],
            JdbcPartitioning(**self.get("split", {})),
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a raw table from the path or database configured in `tables`, defaulting to the `data` folder."""
        if table_name not in self.get("tables", {}):
            return read_table(self.spark, self["data"], table_name)
        if isinstance(path := self["tables"][table_name], str):
            return self.spark.read.parquet(path)
        source_config = self.section("tables").section(table_name)
        return rename_columns(
            source_config.database_rows().read(), source_config.get("mapping", {})
        )

    def table_for(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        """Read a raw table prefiltered by `keys_df`, which must have a single string column.

        The result may also include non-matching rows. For JDBC sources, the filter is pushed down to the database.
        """
        (key_column,) = keys_df.columns
        if not isinstance(self.get("tables", {}).get(table_name), Mapping):
            return prefilter_by_key(self.table(table_name), keys_df, key_column)
        source_config = self.section("tables").section(table_name)
        mapping = source_config.get("mapping", {})
        source_column = next(
            (old for old, new in mapping.items() if new == key_column), key_column
        )
        return rename_columns(
            source_config.database_rows().matching(source_column, keys_df), mapping
        )

    def target(self, key: str = "target") -> Table:
        """Return the target table: a Parquet folder if the setting is a path, otherwise a database table."""
        if isinstance(self[key], str):
            return BatchTable(self.spark, self[key])
        return self.section(key).database_table()

    def files(self, table_name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """List the files directly in `folders`, or all files if `folders` is None.

        Reads from `share` if it is set, otherwise from the given file table.
        """
        if folders is None:
            return (
                list_files(self.spark, self["share"], recursive=True)
                if "share" in self
                else self.table(table_name)
            )
        if "share" in self:
            return list_files(self.spark, self["share"], folders)
        return self.table(table_name).where(is_direct_child("file_path", *folders))

    def files_at(self, table_name: str, paths_df: DataFrame) -> DataFrame:
        """Look up files by `file_path` under `share` if it is set, otherwise return the unfiltered file table."""
        return (
            find_files(paths_df, self["share"])
            if "share" in self
            else self.table(table_name)
        )

    def workbooks(self, key: str) -> DataFrame:
        """Return the workbook at the configured path, or all workbooks in it if the path is a folder."""
        if not self[key].lower().endswith((".xls", ".xlsx")):
            return list_files(self.spark, self[key]).where(
                col("file_path").rlike(r"(?i)\A(?!~\$).*\.xlsx?\z")
            )
        folder, file_name = posixpath.split(self[key])
        workbook_df = find_files(
            create_small_dataframe(self.spark, [(file_name,)], "file_path string"),
            folder or ".",
        )
        if workbook_df.isEmpty():
            raise FileNotFoundError(f"there is no workbook at {self[key]}")
        return workbook_df

    def arrivals(
        self, table_name: str, folders: Sequence[str] | None = None
    ) -> StreamSource:
        """Return a streaming source for the table's `landing` folder, falling back to the files under `share`."""
        if "landing" not in self and "share" in self:
            return FileShareSource(self.spark, self["share"], folders)
        return read_table_stream(
            self.spark,
            self.section("landing")[table_name],
            table_name,
            **self.given("files_per_batch"),
        )

    def schedule(self) -> StreamConfig:
        """Build a `StreamConfig` from `checkpoint` and the optional `every` and `state_partitions` settings."""
        return StreamConfig(
            self["checkpoint"], **self.given("every", "state_partitions")
        )
