"""Replay stored tables through a live table to backfill it or update it incrementally."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.operators.deliveries import arrival_position, batch_number
from daybeat.sinks.folders import HadoopFolder
from daybeat.sinks.partitions import read_table_or_empty
from daybeat.sources.files import (
    FILE_SCHEMA,
    collect_file_versions,
    list_source_files,
    filter_by_files,
)
from daybeat.sources.readers import read_stream
from daybeat.sources.schemas import DELIVERIES, TableSchema
from daybeat.streaming.live import LiveTable
from daybeat.workspace import run_concurrently, materialize


class RewrittenInputError(ValueError):
    """Raised when a file that a live table has already ingested was modified or deleted."""


def replay(
    live_table: LiveTable,
    *tables: DataFrame,
    num_waves: int = 3,
    batch_bytes: int = 16 << 30,
) -> DataFrame:
    """Stream rows from unprocessed files into the live table and return its result.

    Pass one Parquet-backed DataFrame per entry of ``live_table.SOURCES``. New rows are split into
    ``num_waves`` chunks (waves), or more if needed to limit a micro-batch to about ``batch_bytes``
    per table. The query stops after each wave and resumes from its checkpoint, so an interrupted
    replay is safe to rerun. Inputs must be append-only: counted rows cannot be retracted, so
    modifying or deleting a file raises ``RewrittenInputError``.
    """
    inboxes = [_Inbox(live_table, schema, batch_bytes) for schema in live_table.SOURCES]
    inputs = zip(inboxes, tables, strict=True)
    run_concurrently(
        live_table.spark, lambda pair: pair[0].stage(pair[1], num_waves), inputs
    )
    streams = [inbox.stream() for inbox in inboxes]
    for _ in range(max(1, *(len(inbox.waiting()) for inbox in inboxes))):
        for inbox in inboxes:
            inbox.release()
        live_table.start(*streams).awaitTermination()
    return live_table.read()


class _Inbox:
    """A stream's input directory and the waves staged for it, grouped by load (``intake``)."""

    def __init__(self, live_table: LiveTable, schema: TableSchema, batch_bytes: int):
        self.spark = live_table.spark
        self.layout = schema
        self.batch_bytes = batch_bytes
        self.folder = HadoopFolder(
            live_table.spark, f"{live_table.folder}/sources/{schema.name}"
        )

    def stage(self, table: DataFrame, num_waves: int) -> None:
        load_id = self.folder.count("*.staged")
        manifest_path = f"{self.folder.path}/files"
        manifest = read_table_or_empty(
            self.spark, manifest_path, f"{FILE_SCHEMA}, intake int"
        )
        staged_files = collect_file_versions(
            manifest.filter(F.col("intake") == load_id - 1)
        )
        listing = list_source_files(table)
        current_files = collect_file_versions(
            materialize(listing, f"{manifest_path}/intake={load_id}")
        )
        if changed_files := staged_files - current_files:
            raise RewrittenInputError(
                f"{min(changed_files).path} has changed; replay into a new folder"
            )
        if new_files := current_files - staged_files:
            # Event logs have no arrival timestamp, but their row order approximates arrival order.
            is_queue = self.layout is DELIVERIES
            position = arrival_position() if is_queue else F.col("_metadata.row_index")
            num_waves = max(
                num_waves,
                math.ceil(sum(file.size for file in new_files) / self.batch_bytes),
            )
            new_rows = filter_by_files(table, new_files) if staged_files else table
            with_wave = new_rows.withColumn(
                "wave", batch_number(new_rows, position, num_waves)
            )
            writer = with_wave.write.partitionBy("wave")
            writer.parquet(f"{self.folder.path}/intake-{load_id}", mode="overwrite")
            self.folder.mark(f"{load_id}.staged")

    def waiting(self) -> list[tuple[int, int]]:
        """Return the load ID and wave number of each staged wave that is not yet released."""
        return sorted(
            (load_id, int(name.removeprefix("wave=")))
            for load_id in range(self.folder.count("*.staged"))
            for name in self.folder.names(f"intake-{load_id}/wave=*")
        )

    def release(self) -> None:
        for load_id, wave in self.waiting()[:1]:
            self.folder.move(
                f"intake-{load_id}/wave={wave}", f"inbox/wave-{load_id}-{wave}"
            )

    def stream(self) -> DataFrame:
        """Read the input directory as a stream.

        Deliveries are ordered only across waves, so their waves are not split into smaller batches.
        """
        self.folder.make("inbox")
        options = (
            {}
            if self.layout is DELIVERIES
            else {"maxBytesPerTrigger": str(self.batch_bytes)}
        )
        return read_stream(
            self.spark, self.layout, f"{self.folder.path}/inbox", **options
        )
