"""CSV readers and writers for staged fact files and relational table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.sources.declared import conform_to_schema

# UTF-8 with a header row. Embedded quotes are doubled and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def write_staged_fact(
    fact_df: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Append fact rows to ``folder`` as CSV with a header, writing nulls as ``""``.

    ``single_file`` repartitions the output to one partition, so use it only for small runs.
    """
    df = fact_df.select(*schemas.HOURLY_FACT.names)
    if single_file:
        df = df.repartition(1)
    df.write.mode("append").options(**CSV_OPTIONS, nullValue='""').csv(folder)


def read_staged_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Read :func:`write_staged_fact` output by column position, failing on malformed records."""
    reader = spark.read.schema(schemas.HOURLY_FACT).options(
        **CSV_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(folder)


def read_as_text(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files with a header row into the columns of ``schema``, all as strings."""
    string_schema = schemas.build_schema(**dict.fromkeys(schema.names, schemas.STRING))
    reader = spark.read.schema(string_schema).options(**{**CSV_OPTIONS, **options})
    return reader.csv(path, recursiveFileLookup=True)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table export, failing if a header or value does not match ``schema``.

    Empty fields are null, and integers may have a trailing ``.0``. Multiline CSV is not splittable,
    so each file is read by one task: export large tables as multiple files.
    """
    reader = spark.read.schema(schemas.with_string_ids(schema)).options(
        **CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    return conform_to_schema(reader.csv(path), schema)
