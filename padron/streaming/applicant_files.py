"""Continuous ingest of applicant files arriving in a landing folder.

The stream watches file names only.  The files of each batch are then read in
splits, so that one large file is parsed by many tasks, numbered by counting
the lines of each split, and typed by the batch rules of
``padron.sources.delimited``.  A batch appears in the table in one step, and a
restart after a stop at any point neither loses a file nor writes a line twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from padron.session import move, written
from padron.sources.delimited import parse_applicant_lines

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``archivo, linea, contenido``: the lines of whole files, numbered from 1 in each file.

    Splits are read by separate tasks.  A line's number is its place in its
    split plus the lines of the file's earlier splits.  The lines are written
    once before they are counted, as another read could split the files elsewhere.
    """
    plain = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths]  # names are no patterns
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))  # given as in a URL
    lines = written(
        spark.read.option("lineSep", "\n").text(plain).select(
            name.alias("archivo"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").cast("binary").alias("contenido"),
        ),
        "arrived-lines",
    )
    earlier = Window.partitionBy("archivo").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("archivo", "_split")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return lines.join(splits, ["archivo", "_split"]).select("archivo", number.alias("linea"), "contenido")


def start_applicant_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
    processing_time: str | None = None,
    pattern: str = "*.csv",
) -> StreamingQuery:
    """Start appending typed applicant rows to the parquet table at ``table_dir``.

    ``available_now`` processes every file present and stops; otherwise the
    query keeps running with ``processing_time`` triggers.

    The table has one partition ``lote`` per batch.  A batch is written aside,
    under ``_intentos``, and then renamed into place, so the storage must
    rename folders in one step.  What a stopped attempt leaves there is never
    read.  A table belongs to one ``checkpoint_dir``: a batch whose partition
    exists is taken as done.
    """

    def ingest(files: DataFrame, batch: int) -> None:
        paths = [row["path"] for row in files.collect()]
        if paths:
            attempt = f"{table_dir}/_intentos/{batch}-{uuid.uuid4().hex[:12]}"
            parse_applicant_lines(numbered_lines(spark, paths), "null").write.parquet(attempt)
            move(spark, attempt, f"{table_dir}/lote={batch}")

    files = (
        spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_dir).select("path")
    )
    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
