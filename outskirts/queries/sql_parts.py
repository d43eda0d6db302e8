"""DuckDB subqueries shared by the ``*_SQL`` constants.

Point subqueries return ``part``, ``point_id``, ``x`` and ``y``; each ``part`` identifies an independent point set.
"""

from outskirts.queries.settings import NUM_BUCKETS, NUM_CENTERS, DISTANCE, MAX_NEIGHBORS

# Parquet statistics exclude NaN, so DuckDB may optimize away a plain range filter and return NaN rows.
FINITE = "isfinite(x) AND isfinite(y)"
USABLE = f"{FINITE} AND abs(x) < 1e9 AND abs(y) < 1e9"
DIST2 = "((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

POINTS = f"(SELECT 0 AS part, point_id, x, y FROM points WHERE {USABLE})"
POINTS_PER_SET = f"(SELECT set_id AS part, point_id, x, y FROM points WHERE {USABLE} AND set_id IS NOT NULL)"
FEED = f"(SELECT DISTINCT 0 AS part, point_id, x, y FROM point_feed WHERE {USABLE})"
SITES = f"(SELECT 0 AS part, site_id, x, y FROM center_sites WHERE {USABLE})"
ITEMS = "(SELECT * FROM stream_items WHERE item IS NOT NULL)"

PARSED_POINT_LINES = rf"""(
    SELECT *, CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t]*') THEN 'blank'
                   WHEN regexp_full_match(line, '[ \t]*{DECIMAL_PATTERN}[ \t]*,[ \t]*{DECIMAL_PATTERN}[ \t]*') AND {USABLE}
                   THEN 'point' ELSE 'malformed' END AS kind
    FROM (SELECT *, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS x,
                    TRY_CAST(split_part(line, ',', 2) AS DOUBLE) AS y FROM point_lines))"""

CAPTURED_ITEMS = r"""(
    SELECT DISTINCT seq, port, TRY_CAST(line AS BIGINT) AS item, received_at FROM item_lines
    WHERE regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*') AND item IS NOT NULL)"""

CLASS_COUNTS = """
    coalesce(sum(size) FILTER (status = 'sure'), 0)::BIGINT AS n_sure,
    coalesce(sum(size) FILTER (status = 'uncertain'), 0)::BIGINT AS n_uncertain"""


def double(value: float) -> str:
    return f"'{value!r}'::DOUBLE"


def within_distance(distance: str = double(DISTANCE)) -> str:
    """Build a predicate that checks whether points ``a`` and ``b`` share a ``part`` and are within ``distance``."""
    return f"a.part = b.part AND {DIST2} <= {distance} * {distance}"


def with_neighbor_counts(points: str, distance: str = double(DISTANCE)) -> str:
    return f"(SELECT a.*, count(*) AS neighbors FROM {points} a JOIN {points} b ON {within_distance(distance)} GROUP BY ALL)"


def outliers(points: str, distance: str = double(DISTANCE)) -> str:
    return f"(SELECT * FROM {with_neighbor_counts(points, distance)} WHERE neighbors <= {MAX_NEIGHBORS})"


def with_cell_indices(
    points: str, distance: str = double(DISTANCE), rounding: str = "floor"
) -> str:
    cell_side = f"({distance} / (2 * sqrt(2)))"
    return f"""(SELECT *, {rounding}(x / {cell_side})::BIGINT AS cell_i, {rounding}(y / {cell_side})::BIGINT AS cell_j
                FROM {points})"""


def classified_cells(
    points: str,
    distance: str = double(DISTANCE),
    rounding: str = "floor",
    threshold: str = str(MAX_NEIGHBORS),
) -> str:
    return f"""(
        WITH cells AS (
            SELECT part, cell_i, cell_j, count(*) AS size FROM {with_cell_indices(points, distance, rounding)} GROUP BY ALL),
        blocks AS (
            SELECT a.*, sum(b.size) FILTER (abs(di) <= 1 AND abs(dj) <= 1)::BIGINT AS n3, sum(b.size)::BIGINT AS n7
            FROM cells a, range(-3, 4) i(di), range(-3, 4) j(dj), cells b
            WHERE b.part = a.part AND b.cell_i = a.cell_i + di AND b.cell_j = a.cell_j + dj GROUP BY ALL)
        SELECT *, CASE WHEN n7 <= {threshold} THEN 'sure' WHEN n3 <= {threshold} THEN 'uncertain'
                       ELSE 'non_outlier' END AS status
        FROM blocks)"""


def labelled_points(points: str, rounding: str = "floor") -> str:
    cells = classified_cells(points, rounding=rounding)
    return f"(SELECT * FROM {with_cell_indices(points, rounding=rounding)} JOIN {cells} USING (part, cell_i, cell_j))"


def traversal(points: str, k: int | str) -> str:
    return f"""(
        WITH RECURSIVE steps AS (
            SELECT part, point_id, x, y, 1 AS center_rank, 'infinity'::DOUBLE AS gap2 FROM {points}
            UNION ALL
            SELECT part, point_id, x, y, center_rank + 1, least(gap2, (x - px) * (x - px) + (y - py) * (y - py))
            FROM (SELECT *, first_value(x) OVER farthest AS px, first_value(y) OVER farthest AS py
                  FROM steps WHERE gap2 > 0 AND center_rank < {k}
                  WINDOW farthest AS (PARTITION BY part ORDER BY gap2 DESC, point_id)))
        SELECT * FROM steps WHERE gap2 > 0
        QUALIFY row_number() OVER (PARTITION BY part, center_rank ORDER BY gap2 DESC, point_id) = 1)"""


def coreset(
    points: str, k: int | str = NUM_CENTERS, buckets: int | str = NUM_BUCKETS
) -> str:
    bucket = f"(point_id % {buckets} + {buckets}) % {buckets}"
    bucketed = f"(SELECT {{'whole': part, 'bucket': {bucket}, 'k': {k}}} AS part, point_id, x, y FROM {points})"
    return f"""(SELECT t.part.whole AS part, t.part.bucket::INT AS bucket, center_rank, point_id, x, y
                FROM {traversal(bucketed, "part.k")} t)"""


def k_center(
    points: str, k: int | str = NUM_CENTERS, buckets: int | str = NUM_BUCKETS
) -> str:
    return traversal(coreset(points, k, buckets), k)


def assign_nearest_center(
    points: str, centers: str, center_id_column: str = "center_rank"
) -> str:
    """Build a subquery that adds each point's nearest ``center`` and the squared distance ``dist2`` to it."""
    return f"""(
        SELECT a.*, b.{center_id_column} AS center, {DIST2} AS dist2 FROM {points} a LEFT JOIN {centers} b ON a.part = b.part
        QUALIFY row_number() OVER (PARTITION BY a.part, a.point_id ORDER BY dist2, center) = 1)"""
