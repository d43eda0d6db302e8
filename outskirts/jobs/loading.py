"""Write parsed and labelled points, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.operators.grid import label_points
from outskirts.plans.scratch import scratch_scope
from outskirts.sources.point_files import split_point_lines
from outskirts.sources.versioned import AppendTable


class PointFileStore:
    """A typed ``points`` table parsed from text files, with a ``quarantine`` table for malformed lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        base_schema = "line_id bigint, file_name string"
        self.points = AppendTable(
            spark, f"{folder}/points", f"{base_schema}, x double, y double"
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{base_schema}, line string, reason string"
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest complete files from rows of ``line_id``, ``file_name`` and ``line``, skipping files already loaded."""
        with scratch_scope(lines.sparkSession):
            points, malformed = split_point_lines(lines)
            self.quarantine.append_missing(malformed, ["file_name"])
            self.points.append_missing(points, ["file_name"])


def write_labelled_points(
    readings: DataFrame, distance: float, max_neighbors: int, folder: str
) -> DataFrame:
    """Write valid readings with their grid labels to ``points``, and invalid readings to ``quarantine``."""
    labelled = label_points(
        readings.filter(has_valid_coordinates()), distance, max_neighbors
    )
    readings.filter(~has_valid_coordinates()).write.parquet(f"{folder}/quarantine")
    labelled.write.parquet(f"{folder}/points")
    return readings.sparkSession.read.schema(labelled.schema).parquet(
        f"{folder}/points"
    )
