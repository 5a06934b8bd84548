"""Table locations, defined by a Spark data source format, a path and options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.sources.declared import (
    conform_to_schema,
    preserve_float_types,
    create_empty_df,
)
from clickledger.sources.stored_table import is_stored_table, read_stored_table

# Files are read with the declared schema. Connectors supply their own, which is cast afterwards.
_TYPED_FORMATS = frozenset({"parquet", "orc", "avro"})
_TEXT_FORMATS = frozenset({"json", "csv"})

# By default, a file stream silently skips files more than a week older than the latest file.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Location:
    """The location of a table backed by files, a stored table or a connector.

    ``options`` are passed to Spark unchanged. ``columns`` maps declared column names to source
    names where they differ. ``bulk_load`` is the SQL template a warehouse uses to load staged
    files directly; see ``DatabaseTable.load_files``. ``options`` and ``bulk_load`` may contain
    credentials, so they are excluded from the repr. ``as_declared`` indicates that the files
    already have the declared types, which skips schema inference.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    bulk_load: str | None = field(default=None, repr=False)
    as_declared: bool = False

    @classmethod
    def cassandra(cls, keyspace: str, table: str, **options: str) -> Location:
        """Create a Cassandra location. Requires the Spark Cassandra connector on the classpath."""
        return cls(
            format="org.apache.spark.sql.cassandra",
            options={"keyspace": keyspace, "table": table, **options},
        )

    @classmethod
    def jdbc(
        cls, url: str, table: str, bulk_load: str | None = None, **options: str
    ) -> Location:
        """Create a location for a JDBC table."""
        options = {"url": url, "dbtable": table, **options}
        return cls(format="jdbc", options=options, bulk_load=bulk_load)

    @classmethod
    def jdbc_query(cls, url: str, query: str, **options: str) -> Location:
        """Create a location for a query that is pushed down to the database."""
        return cls.jdbc(url, f"({query}) query_result", **options)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table and cast it to ``schema``. Integers stored as floats must be exact."""
        return conform_to_schema(self.read_unchecked(spark, schema), schema)

    def read_unchecked(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Like :meth:`read`, but without casting integer columns stored as floating point."""
        if self._is_stored_table(spark):
            stored_df = read_stored_table(spark, self.path)
            return conform_to_schema(stored_df, self._at_source(schema)).toDF(
                *schema.names
            )
        return self._load(spark, spark.read, schema)

    def read_stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        self._refuse_stored_table(spark)
        reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
        return conform_to_schema(self._load(spark, reader, schema), schema)

    def create_if_absent(self, spark: SparkSession, schema: StructType) -> None:
        self._write(create_empty_df(spark, schema), "ignore")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType,
    ) -> DataFrame:
        declared_schema = self._at_source(schema)
        reader = reader.format(self.format).options(**self.options)
        if self.format in _TYPED_FORMATS:
            file_schema = (
                declared_schema if self.as_declared else self._types_in_files(spark)
            )
            reader = reader.schema(preserve_float_types(declared_schema, file_schema))
        elif self.format in _TEXT_FORMATS:
            reader = reader.schema(schemas.with_string_ids(declared_schema))
        df = reader.load(self.path)
        df = conform_to_schema(df, preserve_float_types(declared_schema, df.schema))
        return df.toDF(*schema.names) if self.columns else df

    def _types_in_files(self, spark: SparkSession) -> StructType:
        """Infer the schema from one file, or return an empty schema if there are no files yet."""
        try:
            return (
                spark.read.format(self.format)
                .options(**self.options)
                .load(self.path)
                .schema
            )
        except AnalysisException as error:
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
            return StructType()

    def _at_source(self, schema: StructType) -> StructType:
        return schemas.build_schema(
            **{self.columns.get(c.name, c.name): c.dataType for c in schema}
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        self._refuse_stored_table(df.sparkSession)
        df.write.format(self.format).options(**self.options).mode(mode).save(self.path)

    def _is_stored_table(self, spark: SparkSession) -> bool:
        return self.format == "parquet" and is_stored_table(spark, self.path)

    def _refuse_stored_table(self, spark: SparkSession) -> None:
        if self._is_stored_table(spark):
            raise ValueError(
                f"{self.path} is a stored table, and its commits cannot be bypassed"
            )


def table_location(data_dir: str, name: str) -> Location:
    """Return the location ``<data_dir>/<name>.parquet``: a file, a folder or a stored table.

    Only the event log may deviate from its declared types, by storing IDs as floating point.
    """
    return Location(f"{data_dir}/{name}.parquet", as_declared=name != "tracking")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return table_location(data_dir, name).read(spark, schemas.TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
