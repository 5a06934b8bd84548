"""Partitioned reads and transactional loads for relational databases over JDBC."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import replace
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import java_method, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata

_ID_RANGE = schemas.build_schema(least_id=schemas.BIGINT, greatest_id=schemas.BIGINT)
_METADATA_SCHEMA = schemas.build_schema(
    mark_name=schemas.STRING, mark_value=schemas.STRING
)


def partition_by_id(
    spark: SparkSession, source: Location, column: str, num_partitions: int
) -> Location:
    """Return ``source`` configured for a parallel JDBC read, range-partitioned on an integer column.

    The bounds are queried from the database and only set the stride: the first and last partitions
    are open-ended, so no row is dropped or duplicated. Non-JDBC and already partitioned sources are
    returned unchanged.
    """
    if source.format != "jdbc" or "partitionColumn" in source.options:
        return source
    if "query" in source.options:
        # Spark cannot partition a read that uses the query option, so wrap it as a derived table.
        source = replace(source, options=Location.jdbc_query(**source.options).options)
    url = source.options["url"]
    table = source.options["dbtable"]
    column = source.columns.get(column, column)
    source_cols = spark.read.format("jdbc").options(**source.options).load().columns
    quoted = _quote_identifier(
        spark, url, next(name for name in source_cols if name.lower() == column.lower())
    )
    query = f"(SELECT MIN({quoted}) AS least_id, MAX({quoted}) AS greatest_id FROM {table}) bounds"
    lower_bound, upper_bound = (
        _with_options(source, dbtable=query).read(spark, _ID_RANGE).first()
    )
    if lower_bound is None:
        return source
    return _with_options(
        source,
        partitionColumn=column,
        lowerBound=str(lower_bound),
        upperBound=str(upper_bound),
        numPartitions=str(num_partitions),
    )


class DatabaseTable:
    """A warehouse table in a relational database.

    Spark's JDBC writer commits each partition separately, so task retries can write duplicates.
    Executors therefore write rows with row IDs to a staging table. A single transaction then
    deduplicates by row ID, inserts into the target and records the commit metadata (``marks``) in
    ``<table>_marks``.
    """

    def __init__(
        self, spark: SparkSession, location: Location, schema: StructType
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._location = location
        self._url = location.options["url"]
        self._name = location.options["dbtable"]
        self._marks = _with_options(
            location,
            dbtable=f"{self._name}_marks",
            createTableColumnTypes="mark_name VARCHAR(255), mark_value VARCHAR(2000)",
        )
        self._pinned_marks: dict[str, Any] | None = None

    def pinned(self) -> DatabaseTable:
        """Return a view whose loads raise ``RuntimeError`` if another load has since committed."""
        if self._pinned_marks is not None:
            return self
        view = copy.copy(self)
        with self._transaction() as connection:
            view._pinned_marks = self._read_marks(connection)
        return view

    @property
    def loads_files(self) -> bool:
        return self._location.bulk_load is not None

    def read(self) -> DataFrame:
        return self._location.read(self.spark, self.schema)

    def create_if_absent(self) -> None:
        self._location.create_if_absent(self.spark, self.schema)
        self._marks.create_if_absent(self.spark, _METADATA_SCHEMA)

    def mark(self, name: str, default: Any = None) -> Any:
        return self.pinned()._pinned_marks.get(name, default)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        staging_name = f"{self._name}_load_{uuid.uuid4().hex[:12]}"
        staging = _with_options(self._location, dbtable=staging_name)
        numbered_df = self._numbered(df)
        staging.create_if_absent(self.spark, numbered_df.schema)
        try:
            staging.append(numbered_df)
            self._load(self._copy_statement(staging_name), marks)
        finally:
            with self._transaction() as connection:
                _execute(connection, f"DROP TABLE {staging_name}")

    def load_files(self, folder: str, marks: CommitMetadata | None = None) -> None:
        """Bulk load a folder of staged files directly into the warehouse in one transaction.

        Runs the location's ``bulk_load`` statement, replacing ``$table`` with the table name and
        ``$folder`` with the folder path without its scheme. For example, on Redshift:
        ``COPY $table FROM 's3://$folder/part-' IAM_ROLE default CSV IGNOREHEADER 1``.
        """
        escaped_path = folder.rpartition("://")[2].replace("'", "''")
        statement = Template(self._location.bulk_load).substitute(
            table=self._name, folder=escaped_path
        )
        self._load(statement, marks)

    def _load(self, statement: str, marks: CommitMetadata | None) -> None:
        """Check for write conflicts, load and update metadata in one serializable transaction."""
        with self._transaction() as connection:
            old_metadata = self._read_marks(connection)
            if self._pinned_marks not in (None, old_metadata):
                raise RuntimeError(
                    f"Another writer has loaded {self._name} in the meantime"
                )
            _execute(connection, statement)
            self._record(
                connection, {**(marks or {}), "loads": old_metadata.get("loads", 0) + 1}
            )
            new_metadata = self._read_marks(connection)
        if self._pinned_marks is not None:
            self._pinned_marks = new_metadata

    def _read_marks(self, connection: Any) -> dict[str, Any]:
        query = f"SELECT * FROM {self._marks.options['dbtable']}"
        with closing(connection.prepareStatement(query)) as prepared:
            result_set, metadata = prepared.executeQuery(), {}
            while result_set.next():
                name = result_set.getString(1)
                metadata[name] = json.loads(result_set.getString(2))
        return metadata

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add a row ID that is stable across task retries and a timestamp that differs per attempt."""
        columns = self.schema.names
        timestamp = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
        dedup_cols = {
            "load_row": monotonically_increasing_id(),
            "load_stamp": timestamp,
        }
        return (
            df.select(*columns).sortWithinPartitions(*columns).withColumns(dedup_cols)
        )

    def _copy_statement(self, staging_name: str) -> str:
        columns = ", ".join(map(self._quote, self.schema.names))
        row_id = self._quote("load_row")
        timestamp = self._quote("load_stamp")
        return (
            f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {staging_name} JOIN"
            f" (SELECT {row_id} AS kept_row, MAX({timestamp}) AS kept_stamp"
            f" FROM {staging_name} GROUP BY {row_id}) kept"
            f" ON {row_id} = kept_row AND {timestamp} = kept_stamp"
        )

    def _record(self, connection: Any, marks: CommitMetadata) -> None:
        table = self._marks.options["dbtable"]
        for name, value in marks.items():
            _execute(
                connection,
                f"DELETE FROM {table} WHERE {self._quote('mark_name')} = ?",
                name,
            )
            _execute(
                connection,
                f"INSERT INTO {table} VALUES (?, ?)",
                name,
                json.dumps(value),
            )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._location.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setTransactionIsolation(
                java.sql.Connection.TRANSACTION_SERIALIZABLE
            )
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _quote(self, name: str) -> str:
        return _quote_identifier(self.spark, self._url, name)


def _with_options(location: Location, **options: str) -> Location:
    return replace(location, options={**location.options, **options})


def _quote_identifier(spark: SparkSession, url: str, name: str) -> str:
    """Quote a column name using Spark's JDBC dialect for ``url``."""
    dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
    return dialects.get(url).quoteIdentifier(name)


def _execute(connection: Any, sql: str, *parameters: str) -> None:
    with closing(connection.prepareStatement(sql)) as prepared:
        for position, value in enumerate(parameters, start=1):
            prepared.setString(position, value)
        prepared.executeUpdate()
