"""Load staged CSV files into the warehouse as they arrive."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, unix_date

from clickledger import schemas
from clickledger.functions.funnel import FUNNEL_COUNTS
from clickledger.functions.numbers import sum_columns
from clickledger.operators.csv_lines import STAGED_FACT_COLUMNS
from clickledger.operators.upserts import upsert
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.sources.text_files import ParsedFiles, parsed_files, stream_text
from clickledger.streaming.job import StreamJob, TableUpdate, make_sum_merge

LOADED_FACT_SCHEMA = schemas.build_schema(schemas.HOURLY_FACT, file_name=schemas.STRING)

DAILY_TOTALS_SCHEMA = schemas.build_schema(
    Date=schemas.DATE,
    publisher_id=schemas.BIGINT,
    row_count=schemas.BIGINT,
    file_count=schemas.BIGINT,
    spend=schemas.DOUBLE,
    **dict.fromkeys(FUNNEL_COUNTS, schemas.BIGINT),
)


class StagedFileJob(StreamJob):
    """Loads each source file exactly once and maintains daily totals per publisher.

    A file never spans two batches, so even the distinct file count is additive across batches.
    """

    def __init__(self, spark: SparkSession, source: Location, folder: str) -> None:
        super().__init__(spark, source, folder)
        self.warehouse = self.table("result", LOADED_FACT_SCHEMA)
        self.totals = self.table("daily_totals", DAILY_TOTALS_SCHEMA, by_date="Date")
        self.quarantine = self.table("quarantine", schemas.FILE_LINES)

    def rows(self) -> DataFrame:
        return stream_text(self.spark, self.source)

    def prepared(self, batch: DataFrame) -> AbstractContextManager[ParsedFiles]:
        return parsed_files(batch, self.source.path, STAGED_FACT_COLUMNS)

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        return [
            (self.quarantine, self._set_aside),
            (self.warehouse, self._load),
            (self.totals, self._add_totals),
        ]

    def result(self) -> DataFrame:
        return self.totals.read()

    def _set_aside(
        self, table: StoredTable, parsed: ParsedFiles, metadata: CommitMetadata
    ) -> None:
        table.append(parsed.rejected, metadata)

    def _load(
        self, table: StoredTable, parsed: ParsedFiles, metadata: CommitMetadata
    ) -> None:
        table.append(parsed.valid, metadata)

    def _add_totals(
        self, table: StoredTable, parsed: ParsedFiles, metadata: CommitMetadata
    ) -> None:
        key_columns = ["Date", "publisher_id"]
        totals = parsed.valid.groupBy(*key_columns).agg(
            count("*").alias("row_count"),
            count_distinct("file_name").alias("file_count"),
            F.sum("spend_hour").alias("spend"),
            *sum_columns(*FUNNEL_COUNTS),
        )
        upsert(
            table,
            totals,
            key_columns,
            make_sum_merge(*key_columns),
            unix_date("Date"),
            metadata,
        )
