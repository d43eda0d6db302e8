"""Column expressions for 2D coordinates stored in ``x`` and ``y``.

Comparisons use squared distances. Floating-point rounding is monotonic, so the bounds computed here for a
bounding box hold exactly for the squared distance computed here for any point in that box.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.parameters import require_choice

COORDINATE_LIMIT = 1e9
MAX_CELL_INDEX = 2.0**62
ROUNDING_MODES = ("floor", "trunc")


def sql_double(value: float) -> str:
    """Format ``value`` as an exact SQL double literal; a bare ``0.07`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def has_valid_coordinates(limit: float = COORDINATE_LIMIT) -> Column:
    """Check that both coordinates are numbers with absolute value below ``limit``. Never evaluates to null."""
    bound = sql_double(limit)
    return F.expr(
        " AND ".join(
            f"{c} IS NOT NULL AND {c} > -{bound} AND {c} < {bound}" for c in "xy"
        )
    )


def squared_distance(other_x: str, other_y: str) -> Column:
    return F.expr(
        f"(x - {other_x}) * (x - {other_x}) + (y - {other_y}) * (y - {other_y})"
    )


def squared_distance_to_box() -> Column:
    """Return the squared distance to the nearest point of the bounding box ``x_min, x_max, y_min, y_max``."""
    dx, dy = (f"greatest({c}_min - {c}, {c} - {c}_max, 0D)" for c in "xy")
    return F.expr(f"{dx} * {dx} + {dy} * {dy}")


def squared_distance_to_far_corner() -> Column:
    """Return the squared distance to the farthest point of the bounding box ``x_min, x_max, y_min, y_max``."""
    dx, dy = (f"greatest({c} - {c}_min, {c}_max - {c})" for c in "xy")
    return F.expr(f"{dx} * {dx} + {dy} * {dy}")


def squared_distances_between_boxes() -> tuple[Column, Column]:
    """Return the min and max squared distances between the bounding boxes ``x_min, ...`` and ``other_x_min, ...``."""
    gaps = [
        f"greatest({c}_min - other_{c}_max, other_{c}_min - {c}_max, 0D)" for c in "xy"
    ]
    spans = [
        f"greatest({c}_max - other_{c}_min, other_{c}_max - {c}_min)" for c in "xy"
    ]
    min_dist2, max_dist2 = (
        F.expr(f"{dx} * {dx} + {dy} * {dy}") for dx, dy in (gaps, spans)
    )
    return min_dist2, max_dist2


def grid_index(
    coordinate: str,
    cell_width: float | str,
    rounding: str = "floor",
    limit: float = MAX_CELL_INDEX,
) -> Column:
    """Return a coordinate's grid cell index along one axis. ``cell_width`` is a number or a SQL expression.

    Fails the query for null or non-finite coordinates and for indices beyond ``limit``, all of which Spark's
    ``floor`` would silently assign to the wrong cell.
    """
    require_choice("rounding", rounding, ROUNDING_MODES)
    quotient = f"({coordinate}) / ({cell_width if isinstance(cell_width, str) else sql_double(cell_width)})"
    index = (
        f"floor({quotient})" if rounding == "floor" else f"CAST({quotient} AS BIGINT)"
    )
    error_message = "a coordinate is null, not finite, or too large for this distance"
    return F.expr(
        f"IF(abs({quotient}) < {sql_double(limit)}, {index}, raise_error('{error_message}'))"
    )


def grid_indices_within(coordinate: str, reach: float, cell_width: float) -> Column:
    """Explode to one row per grid interval within distance ``reach`` of a coordinate."""
    low, high = (
        grid_index(f"{coordinate} {sign} {sql_double(reach)}", cell_width)
        for sign in "-+"
    )
    return F.explode(F.sequence(low, high))
