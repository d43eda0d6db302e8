"""Readers for text streams with one integer per line.

These sources provide no sequence numbers. They return ``port``, ``line`` and ``origin``, which identifies an
input split that a single task reads sequentially. Origins sort in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.parsing import parse_integer, trim_spaces_and_tabs


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into an ``item`` column, which is null if the line is not a valid 64-bit integer."""
    return lines.withColumn("item", parse_integer(trim_spaces_and_tabs(F.col("line"))))


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a text socket.

    A single partition preserves arrival order. Sockets are not replayable, so in-flight lines are lost on failure.
    """
    socket_stream = (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )
    return socket_stream.select(
        F.lit(port).alias("port"),
        F.col("value").alias("line"),
        F.lit(host).alias("origin"),
    )


def read_file_lines(
    spark: SparkSession, path: str, port: int, files_per_batch: int = 64
) -> DataFrame:
    """Stream lines from text files arriving in a folder, oldest file first. ``port`` only labels the stream."""
    file_stream = (
        spark.readStream.schema("line string")
        .option("maxFilesPerTrigger", files_per_batch)
        .text(path)
    )
    origin = F.struct(
        *(
            f"_metadata.file_{field}"
            for field in ("modification_time", "path", "block_start")
        )
    )
    return file_stream.select(F.lit(port).alias("port"), "line", origin.alias("origin"))
