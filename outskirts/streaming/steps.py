"""Stream and micro-batch transformations shared by the streaming jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.operators.kernels import deduplicate_within_batches


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key would go to one task. To
    limit this skew, rows are first deduplicated locally, before the shuffle.
    """
    return stream.mapInArrow(
        lambda batches: deduplicate_within_batches(batches, key), stream.schema
    ).dropDuplicates([key])


def nullify_parsed_lines(lines: DataFrame) -> DataFrame:
    """Set ``line`` to null where ``item`` was parsed, since only the quarantine table needs the raw text."""
    return lines.withColumn("line", F.when(F.isnull("item"), F.col("line")))


def window_start(
    column: str, length: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the start of the window containing a timestamp. With a ``slide``, produce one row per such window."""
    durations = (
        f"{duration // timedelta(microseconds=1)} microseconds"
        for duration in (length, slide or length)
    )
    return F.window(column, *durations)["start"]


def time_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a timestamp column's min and max as literals, enabling file skipping when scanning stored history."""
    bounds = df.agg(
        *(agg_func(column).cast("string") for agg_func in (F.min, F.max))
    ).first()
    min_time, max_time = (
        F.lit(bound).cast(df.schema[column].dataType) for bound in bounds
    )
    return min_time, max_time
