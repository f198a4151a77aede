"""Headed CSV files on a file system: daily sale extracts in, feature
tables out and back.

Every extract file is read by its own header, so files of one folder may order
their columns differently, lack some or add others. A line is a row: quoted
fields may hold commas, but no line ends.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions.dates import parse_day
from salescast.sources import feed_csv
from salescast.sources.feed_csv import DAILY_COLUMNS, FeedInputMissing, MissingDateColumn


def read_daily_text(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all headed CSV files under ``path``, typed but for ``date``,
    which stays as written. Missing-value tokens and columns that a file lacks
    are null; blank lines are skipped.

    A missing path and a file without a date column raise distinct errors. The
    header is the first line of the file's first block; it is looked up in one
    pass that keeps a row for each file, and read again, as data, it goes."""
    try:
        text = spark.read.option("recursiveFileLookup", True).text(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FeedInputMissing(f"no CSV input at {path}") from exc
        raise
    lines = text.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.regexp_replace("value", "^\ufeff", "").alias("_text"))
    first = lines.withColumn("place", F.monotonically_increasing_id()).where("block = 0").groupBy("file_name").agg(F.min_by("_text", "place").alias("header"))
    headers = first.withColumn("names", feed_csv.split_fields(F.col("header")))
    undated = headers.where(~F.array_contains("names", "date")).select("file_name").limit(1).collect()
    if undated:
        raise MissingDateColumn(f"CSV file {undated[0][0]} has no 'date' column")
    rows = lines.where(F.trim("_text") != "").join(feed_csv.header_positions(headers), "file_name")
    own_name = feed_csv.pick("date").eqNullSafe("date") & (F.array_join("names", ",") == F.array_join("fields", ","))
    rows = rows.withColumn("fields", feed_csv.split_fields(F.col("_text"))).where(~own_name)
    return rows.select(feed_csv.pick("date").alias("date"), *feed_csv.typed_columns()).select(*DAILY_COLUMNS)


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_daily_text`, with dates parsed; rows whose date is missing
    or does not parse are dropped."""
    return read_daily_text(spark, path).withColumn("date", parse_day("date")).where(F.col("date").isNotNull())


#: Rows in a file of a feature table. A compressed file is read by one task.
FEATURE_FILE_ROWS = 250_000


def write_feature_table(df: DataFrame, path: str) -> None:
    """Writes a feature table as headed CSV to a new folder ``path``; an
    existing folder is an error rather than something to delete. The files are
    compressed, since scaled indicators repeat two long numbers a column."""
    df.write.option("header", True).option("compression", "gzip").option("maxRecordsPerFile", FEATURE_FILE_ROWS).csv(path)


def read_feature_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a feature table written by :func:`write_feature_table` with its
    declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
