"""Extract files ingested as a restartable stream.

The source is a folder of line files (``file_name, line_no, line``). An extract
file's lines may arrive over several micro-batches and in any order. Lines
whose header is known are typed and appended to the daily table; others wait as
they are until the micro-batch that brings their header. Each micro-batch
appends slices of its own. Progress in the checkpoint, plus a reader that keeps
one row per (file, line) from the latest slice, gives each line exactly once,
across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescast.sources import batch_log, feed_csv
from salescast.sources.tables import DAILY_SALES_SCHEMA, FEED_LINES_SCHEMA

KEYS = ["file_name", "line_no"]
COLUMNS = feed_csv.OUTPUT_COLUMNS
DAILY_SCHEMA = T.StructType([*FEED_LINES_SCHEMA.fields[:2], T.StructField("date", T.DateType()), *[f for f in DAILY_SALES_SCHEMA.fields if f.name in COLUMNS and f.name != "date"]])


def start(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(source_dir)

    headers_dir, waiting_dir, daily_dir = (os.path.join(table_dir, part) for part in ("headers", "waiting", "daily"))

    def kept(folder: str) -> DataFrame:
        return batch_log.latest(batch_log.read_log(spark, folder, FEED_LINES_SCHEMA), KEYS)

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        # one large file is a single task to read; its lines are typed by all cores
        batch = batch.repartition(spark.sparkContext.defaultParallelism, "file_name", "line_no").persist()
        try:
            brought = batch.where("line_no = 1")
            batch_log.write_batch(brought, headers_dir, batch_id)
            headers = kept(headers_dir)
            data = batch.where("line_no > 1")
            batch_log.write_batch(data.join(headers, "file_name", "left_anti"), waiting_dir, batch_id)
            waited = kept(waiting_dir).join(brought, "file_name", "left_semi")
            typed = feed_csv.parse_feed(headers.unionByName(data).unionByName(waited), check=False)
            batch_log.write_batch(typed, daily_dir, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed daily table: each extract line once, whatever batch it came
    in. Lines whose header hasn't arrived yet are missing until it does; those of
    files without a date column are dropped."""
    log = batch_log.read_log(spark, os.path.join(table_dir, "daily"), DAILY_SCHEMA)
    return batch_log.latest(log, KEYS).select(*COLUMNS)
