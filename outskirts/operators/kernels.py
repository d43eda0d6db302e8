"""NumPy kernels that run inside Spark tasks, on groups whose size is bounded by the calling operator.

They implement the few steps that cannot be written as column expressions.
"""

import sys
from collections.abc import Iterator
from itertools import product
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pad the search radius so that floating-point error cannot exclude a point on the boundary.
_REACH_MARGIN = 1.001

# (scoring radius, removal radius) pairs, as multiples of the cover radius. The first variant uses whole blocks of
# cells, which gives the greedy cover its approximation guarantee; the tighter ones usually do better.
COVER_VARIANTS = (
    (np.inf, np.inf),
    (1, 2),
    (1, 1.5),
    (1, 1),
    (0.93, 0.93),
    (0.87, 0.87),
    (0.81, 0.81),
    (0.76, 0.76),
)

_INITIAL_COMPARISON_SIZE = 3
_PROBE_BATCH_SIZE = 64
_TESTS_AT_ONCE = 1 << 15


def squared_distances(coordinates: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Return squared distances to ``center``, summed axis by axis to be bitwise equal to ``dx*dx + dy*dy``."""
    total = np.square(coordinates[0] - center[0])
    for axis_values, center_value in zip(coordinates[1:], center[1:]):
        total += np.square(axis_values - center_value)
    return total


def traverse(rows: pa.Table, k: int, spare: int = 0) -> pa.Table:
    """Select up to ``k + spare`` rows by farthest-first traversal of ``position``, adding ``center_rank`` and ``gap2``.

    The optional ``_limit`` column caps ``k``, and ``_settled2`` holds squared distances to previously selected centers.
    A new center only affects points within its own gap, so only that slice of the widest axis is updated.
    """
    coordinates = _to_vector_array(rows["position"].combine_chunks())
    widest_axis = np.ptp(coordinates, axis=1).argmax()
    order = np.argsort(coordinates[widest_axis])
    coordinates = coordinates.take(order, axis=1)
    ids = rows["point_id"].to_numpy()[order]

    k = min(k, rows["_limit"][0].as_py()) if "_limit" in rows.column_names else k
    min_dist2 = (
        rows["_settled2"].to_numpy()[order]
        if "_settled2" in rows.column_names
        else np.full(len(rows), np.inf)
    )
    selected, gaps = [], []
    while len(selected) < k + spare and (gap2 := min_dist2.max()) > 0:
        tied = np.flatnonzero(min_dist2 == gap2)
        farthest = tied[ids[tied].argmin()]
        selected.append(order[farthest])
        gaps.append(gap2)
        center = coordinates[:, farthest]
        radius = _REACH_MARGIN * np.sqrt(gap2)
        axis_values = coordinates[widest_axis]
        center_value = center[widest_axis]
        window = slice(
            axis_values.searchsorted(center_value - radius),
            axis_values.searchsorted(center_value + radius, side="right"),
        )
        np.minimum(
            min_dist2[window],
            squared_distances(coordinates[:, window], center),
            out=min_dist2[window],
        )
    ranked = rows.take(selected).append_column(
        "center_rank", pa.array(range(1, len(selected) + 1), pa.int32())
    )
    return ranked.append_column(
        "gap2",
        pa.array([gaps[0] if gaps[0] < np.inf else None, *gaps[1:]], pa.float64()),
    )


def exclude_center_locations(rows: pa.Table, picks: pa.Table) -> pa.Table:
    """Cap ``_settled2`` at the squared distance to the nearest center in ``picks`` and drop rows where it is zero."""
    if not len(rows):
        return rows
    _, dist2 = _nearest(
        _to_vector_array(rows["position"].combine_chunks()),
        _to_vector_array(picks["position"].combine_chunks()).T,
    )
    dist2 = np.minimum(dist2, rows["_settled2"].to_numpy())
    return rows.set_column(
        rows.column_names.index("_settled2"), "_settled2", pa.array(dist2)
    ).filter(dist2 > 0)


def nearest_centers(
    x: pa.Array, y: pa.Array, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance, breaking ties by lowest index."""
    return _nearest(_to_coordinate_array(x, y), centers)


def find_farthest_points_per_layout(
    batches: Iterator[pa.RecordBatch], layouts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield the point farthest from each set of centers, breaking ties by lowest id."""
    for batch in batches:
        ids = batch["point_id"].to_numpy()
        records = []
        for index, centers in enumerate(layouts):
            _, dist2 = nearest_centers(batch["x"], batch["y"], centers)
            records.append(
                {
                    "layout_index": index,
                    "dist2": dist2.max(),
                    "point_id": ids[dist2 == dist2.max()].min(),
                }
            )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def prefix_radii(
    batches: Iterator[pa.RecordBatch], centers: np.ndarray, ranks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each ``center_rank``, yield the maximum nearest-center ``dist2`` after adding the centers up to that rank."""
    max_dist2 = np.zeros(len(centers))
    for batch in batches:
        coordinates = _to_coordinate_array(batch["x"], batch["y"])
        min_dist2 = batch["dist2"].to_numpy().copy()
        for index, center in enumerate(centers):
            np.minimum(min_dist2, squared_distances(coordinates, center), out=min_dist2)
            max_dist2[index] = min_dist2.max(initial=max_dist2[index])
    yield pa.record_batch({"center_rank": ranks.astype(np.int32), "dist2": max_dist2})


def distance_histograms(
    batches: Iterator[pa.RecordBatch], layouts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield a histogram of nearest-center distances for each batch and set of centers.

    Bins are logarithmic and 1% wide. A distance of 0 falls into bin -inf.
    """
    for batch in batches:
        for index, centers in enumerate(layouts):
            with np.errstate(divide="ignore"):
                log_distances = np.log(
                    nearest_centers(batch["x"], batch["y"], centers)[1]
                ) / np.log(1.01**2)
            bins, counts = np.unique(np.floor(log_distances), return_counts=True)
            yield pa.record_batch(
                {"layout": np.full(len(bins), index), "bin": bins, "n": counts}
            )


def greedy_covers(cells: pa.Table, k: int, reach: int) -> pa.Table:
    """For each ``variant``, select the highest-weight disk up to ``k`` times, marking the cells around it as covered.

    A disk lies within ``reach`` cells of its center, and the covered cells within three times that. Only cells with a
    non-null ``rank`` can be centers, and ties go to the lowest rank. Returns the centers and the total ``covered`` weight.
    """
    cells = cells.sort_by("rank")
    coordinates = (
        _to_coordinate_array(cells["x"], cells["y"]) / cells["radius"][0].as_py()
    )
    sizes = cells["size"].to_numpy()
    cell_keys = list(zip(cells["cell_i"].to_pylist(), cells["cell_j"].to_pylist()))
    index_by_key = {key: index for index, key in enumerate(cell_keys)}

    def get_nearby_cells(index: int, max_offset: int) -> list[int]:
        spans = (
            range(coord - max_offset, coord + max_offset + 1)
            for coord in cell_keys[index]
        )
        return [index_by_key[key] for key in product(*spans) if key in index_by_key]

    candidates = range(len(cells) - cells["rank"].null_count)
    members, centers = np.array(
        sorted(
            (member, center)
            for center in candidates
            for member in get_nearby_cells(center, reach)
        )
    ).T
    dist2 = squared_distances(coordinates[:, members], coordinates[:, centers])
    covers = []
    for variant, (scoring_radius, removal_radius) in enumerate(COVER_VARIANTS):
        member, center = (
            members[dist2 <= scoring_radius * scoring_radius],
            centers[dist2 <= scoring_radius * scoring_radius],
        )
        starts = member.searchsorted(np.arange(len(cells) + 1))
        uncovered = sizes.copy()
        gains = np.bincount(center, sizes[member])
        selected = []
        while len(selected) < k and gains.max() > 0:
            selected.append(best := gains.argmax())
            nearby = np.array(get_nearby_cells(best, 3 * reach))
            for cell in nearby[
                squared_distances(coordinates[:, nearby], coordinates[:, best])
                <= removal_radius * removal_radius
            ]:
                gains[center[starts[cell] : starts[cell + 1]]] -= uncovered[cell]
                uncovered[cell] = 0
        cover = cells.select(["radius", "point_id", "x", "y"]).take(selected)
        cover = cover.append_column("variant", pa.repeat(variant, len(selected)))
        covers.append(
            cover.append_column(
                "covered", pa.repeat((sizes - uncovered).sum(), len(selected))
            )
        )
    return pa.concat_tables(covers)


def count_leaf_neighbors(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """For each location in ``members``, sum the weights of ``other_members`` within squared distance ``limit``.

    The sum is returned as ``credit``. Locations with a sum of zero are omitted.
    """
    for batch in batches:
        neighbor_weights = np.concatenate(
            [
                (dist2 <= limit) @ other_weights
                for dist2, _, other_weights in _leaf_distances(batch)
            ]
        )
        members, row_indices = batch["members"].flatten(), np.repeat(
            np.arange(len(batch)), batch["members"].value_lengths()
        )
        keys = {name: batch[name].take(row_indices) for name in batch.column_names[:-2]}
        result = pa.record_batch(
            keys
            | {
                "x": members.field("x"),
                "y": members.field("y"),
                "credit": neighbor_weights,
            }
        )
        yield result.filter(neighbor_weights > 0)


def leaf_pair_counts(
    batches: Iterator[pa.RecordBatch], limits: list[float]
) -> Iterator[pa.RecordBatch]:
    """Count point pairs between ``members`` and ``other_members`` by ``level``, the first limit they fall within."""
    cumulative = [0] * len(limits)
    for batch in batches:
        for dist2, weights, other_weights in _leaf_distances(batch):
            min_dist2 = dist2.min()
            max_dist2 = dist2.max()
            n_pairs = int(weights.sum()) * int(other_weights.sum())
            for level, limit in enumerate(limits):
                if max_dist2 <= limit:
                    cumulative[level] += n_pairs
                elif min_dist2 <= limit:
                    cumulative[level] += sum(
                        map(
                            mul,
                            weights.tolist(),
                            ((dist2 <= limit) @ other_weights).tolist(),
                        )
                    )
    counts = pa.array(
        [high - low for low, high in zip([0, *cumulative], cumulative)],
        pa.decimal128(38),
    )
    yield pa.record_batch(
        {"level": np.arange(len(limits), dtype=np.int32), "n": counts}
    )


def assign_nearest_vector_centers(
    batches: Iterator[pa.RecordBatch], centers: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Update each vector's ``center_id`` and ``dist2`` if one of ``centers`` is closer, breaking ties by lowest index."""
    ids = centers["point_id"].to_numpy()
    positions = _to_vector_array(centers["vector"].combine_chunks()).T
    for batch in batches:
        nearest, dist2 = _nearest(_to_vector_array(batch["vector"]), positions)
        center_id = np.where(
            dist2 < batch["dist2"].to_numpy(), ids[nearest], batch["center_id"]
        )
        columns = [
            batch["point_id"],
            batch["vector"],
            center_id,
            np.minimum(dist2, batch["dist2"]),
        ]
        yield pa.record_batch(columns, batch.column_names)


def count_close_vectors(
    probes: pa.Table, candidates: pa.Table, limit: float
) -> pa.Table:
    """Count the ``candidates`` within squared distance ``limit`` of each probe, returning ``point_id`` and ``neighbors``.

    A matrix product classifies every pair that differs from the limit by more than its rounding error. Distances
    for the borderline pairs are recomputed axis by axis.
    """
    neighbors = np.zeros(len(probes), np.int64)
    if len(probes) and len(candidates):
        probe_coords, candidate_coords = (
            _to_vector_array(table["vector"].combine_chunks())
            for table in (probes, candidates)
        )
        candidate_norms = np.square(candidate_coords).sum(axis=0)
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probe_coords[:, start : start + _PROBE_BATCH_SIZE]
            norms = np.square(batch).sum(axis=0)[:, None] + candidate_norms
            excess = norms - 2 * batch.T @ candidate_coords - limit
            tolerance = (len(probe_coords) + 4) * 1e-15 * norms
            neighbors[start : start + _PROBE_BATCH_SIZE] = (excess < -tolerance).sum(
                axis=1
            )
            is_borderline = np.abs(excess) <= tolerance
            for row in np.flatnonzero(is_borderline.any(axis=1)):
                neighbors[start + row] += (
                    squared_distances(
                        candidate_coords[:, is_borderline[row]], batch[:, row]
                    )
                    <= limit
                ).sum()
    return pa.table({"point_id": probes["point_id"], "neighbors": neighbors})


def peel_tile(
    tile: pa.Table, distance: float, max_neighbors: int, iterations: range
) -> pa.Table:
    """Iteratively remove outliers and return the tile's non-halo rows with updated ``neighbors`` and ``removed_in``."""
    coordinates = _to_coordinate_array(tile["x"], tile["y"])
    neighbors = tile["neighbors"].to_numpy().copy()
    removed_in = np.zeros(len(tile), dtype=np.int32)

    column, row = (
        (coordinates - coordinates.min(axis=1, keepdims=True))
        / (_REACH_MARGIN * distance)
    ).astype(np.int64)
    height = row.max() + 3
    buckets = column * height + row
    order = np.argsort(buckets)
    sorted_buckets = buckets[order]
    for iteration in iterations:
        outliers = np.flatnonzero((removed_in == 0) & (neighbors <= max_neighbors))
        if not len(outliers):
            break
        removed_in[outliers] = iteration
        for offset in (-height, 0, height):
            starts = np.searchsorted(sorted_buckets, buckets[outliers] + offset - 1)
            lengths = (
                np.searchsorted(sorted_buckets, buckets[outliers] + offset + 2) - starts
            )
            nearby = order[
                np.repeat(starts - lengths.cumsum() + lengths, lengths)
                + np.arange(lengths.sum())
            ]
            dist2 = squared_distances(
                coordinates[:, nearby], coordinates[:, np.repeat(outliers, lengths)]
            )
            neighbors -= np.bincount(
                nearby[dist2 <= distance * distance], minlength=len(tile)
            )

    result = tile.select(["point_id", "x", "y"]).append_column(
        "neighbors", pa.array(neighbors)
    )
    return result.append_column(
        "removed_in", pa.array(removed_in, mask=removed_in == 0)
    ).filter(tile["is_own"])


def find_connected_components(links: pa.Table) -> pa.Table:
    """Map each ``node`` in the edge list ``a``-``b`` to its ``root``, the lowest node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    root = _merge_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[root]})


def reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of about ``max_links`` edges ``a``-``b`` to a forest with the same connectivity."""
    for first_batch in batches:
        chunk, n_edges = [first_batch], len(first_batch)
        while n_edges < max_links and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            n_edges += len(batch)
        root_edges = find_connected_components(
            pa.Table.from_batches(chunk)
        ).rename_columns(["a", "b"])
        yield from root_edges.filter(
            root_edges["a"].to_numpy() != root_edges["b"].to_numpy()
        ).to_batches()


def label_cliques(
    batches: Iterator[pa.RecordBatch], limit: float, reach: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Set each clique's ``label`` to the lowest ``point_id`` reachable through close pairs within its tile.

    Input must be sorted by tile and clique. A tile has ``2^bits`` cliques per side plus a halo of width ``reach``.
    ``is_own`` is false for cliques in the halo.
    """
    width = (1 << bits) + 4 * reach
    offsets = [
        offset
        for offset in product(range(-reach, reach + 1), repeat=2)
        if offset > (0, 0)
    ]
    for tiles, tile_indices in _rebatch_by_tile(batches):
        i, j = (
            tiles[f"clique_{axis}"].to_numpy()
            - (tiles[f"tile_{axis}"].to_numpy() << bits)
            for axis in "ij"
        )
        keys, starts, sizes = np.unique(
            (tile_indices * width + i) * width + j,
            return_index=True,
            return_counts=True,
        )
        coordinates = _to_coordinate_array(tiles["x"], tiles["y"])
        root = np.arange(len(keys))

        # In dense regions, a small sample of each clique connects most cliques, which then skip the full comparison.
        for sample_sizes, (offset_i, offset_j) in product(
            (sizes.clip(max=_INITIAL_COMPARISON_SIZE), sizes), offsets
        ):
            neighbor_keys = keys + offset_i * width + offset_j
            b = np.searchsorted(keys, neighbor_keys).clip(max=len(keys) - 1)
            a = np.flatnonzero((keys[b] == neighbor_keys) & (root != root[b]))
            a = a[_have_close_pair(coordinates, starts, sample_sizes, a, b[a], limit)]
            root = _merge_components(root, a, b[a])

        labels = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(
            labels, root, np.minimum.reduceat(tiles["point_id"].to_numpy(), starts)
        )
        cliques = {
            name: tiles[name].to_numpy()[starts] for name in ("clique_i", "clique_j")
        }
        yield pa.record_batch(
            cliques
            | {"label": labels[root], "is_own": (i[starts] | j[starts]) >> bits == 0}
        )


def deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch independently by ``key``."""
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def _merge_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components joined by edges ``a``-``b`` and return the lowest ``root`` in each node's component."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by tile so that no tile is split, yielding each table with its per-row tile indices."""

    def index_tiles(chunks: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(chunks)
        i, j = (rows[name].to_numpy() for name in ("tile_i", "tile_j"))
        return rows, np.r_[0, (i[1:] != i[:-1]) | (j[1:] != j[:-1])].cumsum()

    pending = []
    for batch in filter(len, batches):
        rows, tile_indices = index_tiles([*pending, batch])
        last_tile_start = np.searchsorted(tile_indices, tile_indices[-1])
        if last_tile_start:
            yield rows.slice(0, last_tile_start), tile_indices[:last_tile_start]
        pending = rows.slice(last_tile_start).to_batches()
    if pending:
        yield index_tiles(pending)


def _have_close_pair(
    coordinates: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    limit: float,
) -> np.ndarray:
    """Check, for each pair of groups in ``a`` and ``b``, if any cross-group pair is within squared distance ``limit``."""
    n_comparisons = sizes[a] * sizes[b]
    ends = n_comparisons.cumsum()
    has_match = np.zeros(len(a), bool)
    for batch_start in range(0, n_comparisons.sum(), _TESTS_AT_ONCE):
        comparison_indices = np.arange(
            batch_start, min(batch_start + _TESTS_AT_ONCE, ends[-1])
        )
        pair = np.searchsorted(ends, comparison_indices, side="right")
        offset_a, offset_b = np.divmod(
            ends[pair] - 1 - comparison_indices, sizes[b[pair]]
        )
        dist2 = squared_distances(
            coordinates[:, starts[a[pair]] + offset_a],
            coordinates[:, starts[b[pair]] + offset_b],
        )
        has_match[pair[dist2 <= limit]] = True
    return has_match


def _nearest(
    coordinates: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance.

    Recursively bisects the points until brute force is cheap, pruning centers with each half's bounding box.
    """
    n_points = coordinates.shape[1]
    if n_points * len(centers) <= _TESTS_AT_ONCE or n_points == 1:
        dist2 = squared_distances(coordinates[:, :, None], centers.T)
        nearest = dist2.argmin(axis=1)
        return nearest, dist2[np.arange(n_points), nearest]

    nearest = np.empty(n_points, np.int64)
    min_dist2 = np.empty(n_points)
    origin = np.zeros(len(coordinates))
    split_values = coordinates[np.ptp(coordinates, axis=1).argmax()]
    for half in np.split(np.argpartition(split_values, n_points // 2), [n_points // 2]):
        subset = coordinates.take(half, axis=1)
        below = subset.min(axis=1, keepdims=True) - centers.T
        above = centers.T - subset.max(axis=1, keepdims=True)
        lower_bounds = squared_distances(np.maximum(below, above).clip(min=0), origin)
        candidates = np.flatnonzero(
            lower_bounds <= squared_distances(np.minimum(below, above), origin).min()
        )
        nearest_candidate, min_dist2[half] = _nearest(subset, centers[candidates])
        nearest[half] = candidates[nearest_candidate]
    return nearest, min_dist2


def _leaf_distances(
    pairs: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row's squared distance matrix between ``members`` and ``other_members``, and both weight arrays."""

    def unpack_leaves(members: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        x, y, weights = members.flatten().flatten()
        ends = members.value_lengths().to_numpy().cumsum()[:-1]
        return zip(
            np.split(_to_coordinate_array(x, y), ends, axis=1),
            np.split(weights.to_numpy(), ends),
        )

    for (left, left_weights), (right, right_weights) in zip(
        unpack_leaves(pairs["members"]), unpack_leaves(pairs["other_members"])
    ):
        yield squared_distances(left[:, :, None], right), left_weights, right_weights


def _to_coordinate_array(x: pa.Array, y: pa.Array) -> np.ndarray:
    return _require_finite(
        np.stack([x.to_numpy(zero_copy_only=False), y.to_numpy(zero_copy_only=False)])
    )


def _to_vector_array(positions: pa.ListArray) -> np.ndarray:
    """Convert vectors to an array with one row per axis, like :func:`_to_coordinate_array`."""
    if positions.null_count or len(positions.value_lengths().unique()) > 1:
        raise ValueError("vectors must not be null and must all have the same length")
    values = positions.flatten().to_numpy(zero_copy_only=False)
    return _require_finite(np.ascontiguousarray(values.reshape(len(positions), -1).T))


def _require_finite(coordinates: np.ndarray) -> np.ndarray:
    if not np.isfinite(coordinates).all():
        raise ValueError("a coordinate is null or not finite")
    return coordinates
