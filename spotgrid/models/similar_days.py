"""Find, for every zone and day, the earlier days of any zone with the most similar price curve.

This is an exact k-nearest-neighbour search. Curves are partitioned into Voronoi cells around a bounded
number of centroids. Each query day first searches the nearest cell with enough earlier days, where its
k-th match gives an upper bound on the distance to its true neighbours. It then searches every other cell
whose boundary is within that bound. The number of cells searched is not capped, and large cells are split
into tiles that are searched in parallel. All bounds are exact, so cells and tiles affect only the cost.

A query may need hundreds of other cells, so it is not shuffled to each of them. Queries and candidates are
stored once, in blocks of bounded size, and tasks read every pair of blocks. Disk usage is therefore linear
in the number of days, while the number of comparisons is superlinear, as in any exact search.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    ceil,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from spotgrid.functions.times import HOURS_PER_DAY
from spotgrid.models.vectors import as_matrix, fit_kmeans_centroids
from spotgrid.operators.profiles import complete_day_profiles
from spotgrid.plans.ordering import top_per_group
from spotgrid.schemas import ZONE
from spotgrid.settings import get_shuffle_partitions
from spotgrid.workspace import materialize

_DAY_KEY = [ZONE, "day"]
_MATCHES_SCHEMA = (
    "bidding_zone STRING, day INT, match_zone STRING, match_day INT, distance DOUBLE"
)

_MIN_DAYS_PER_CELL = 256
# Limits the number of centroids, and the size of every per-cell table that is collected or broadcast.
_MAX_CELLS = 4096
_TRAINING_DAYS_PER_CELL = 64
# Approximate number of queries, and of candidates, that a task compares at a time.
_TILE_SIDE = 2048
_DAYS_PER_BATCH = 128
# A block of this many days takes about 15 MB.
_BLOCK_DAYS = 65_536
_HOURS_PER_PART = 4
# Upper bound on the relative rounding error of the dot product of two curves.
_ROUNDING_TOLERANCE = 1e-13

# Query row indices and candidate row indices.
_Selection = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _CellIndex:
    """Search index holding each cell's centroid and the day numbers of its earliest and k-th earliest members."""

    centres: np.ndarray
    first_day: np.ndarray
    kth_day: np.ndarray

    def first_to_search(self, curves: np.ndarray, days: np.ndarray) -> pa.Array:
        """Return each day's nearest cell with at least k earlier members, or an arbitrary cell if there is none."""
        sq_distances = np.where(
            self.kth_day < days[:, None],
            _squared_distances(curves, self.centres),
            np.inf,
        )
        return pa.array(sq_distances.argmin(axis=1), pa.int32())

    def further_tiles(
        self, days: pa.Table, candidates: pa.Table
    ) -> Iterator[_Selection]:
        """Pair each tile of ``candidates`` with the days that have not searched it and have it within their bound."""
        searched_cell, nearest_cell, bounds = (
            days[name].to_numpy() for name in ("cell", "home", "bound")
        )
        curves = as_matrix(days["profile"])
        candidate_curves = as_matrix(candidates["profile"])
        projections = _project_curves(curves)
        candidate_cells = candidates["cell"].to_numpy()
        curves = curves - self.centres[0]
        centres = self.centres - self.centres[0]
        sq_norms = _squared_norms(centres)
        nearest_scores = sq_norms[nearest_cell] - 2 * np.einsum(
            "ij,ij->i", curves, centres[nearest_cell]
        )
        for cell in np.unique(candidate_cells):
            # A cell lies beyond the hyperplane halfway between its centroid and the query's nearest centroid.
            scales = np.maximum(2 * _euclidean_distances(centres, centres[cell]), 1e-9)
            margins = np.where(
                nearest_cell == cell,
                0,
                (sq_norms[cell] - curves @ (2 * centres[cell]) - nearest_scores)
                / scales[nearest_cell],
            )
            rows = np.flatnonzero((margins < bounds) & (searched_cell != cell))
            members = np.flatnonzero(candidate_cells == cell)
            for tile in np.array_split(members, math.ceil(len(members) / _TILE_SIDE)):
                tile_proj = _project_curves(candidate_curves[tile])
                query_proj = projections[rows]
                yield rows[
                    _euclidean_distances(
                        query_proj,
                        query_proj.clip(tile_proj.min(axis=0), tile_proj.max(axis=0)),
                    )
                    <= bounds[rows]
                ], tile


def similar_price_days(prices: DataFrame, k: int = 5) -> DataFrame:
    """Find each complete day's ``k`` nearest earlier complete days, by Euclidean distance of hourly means."""
    days = materialize(
        complete_day_profiles(prices).select(
            ZONE, unix_date("date").alias("day"), "profile"
        )
    )
    n_days = days.count()
    centres = _fit_centroids(days, n_days)
    # Among days with identical curves, only the k earliest can be needed as matches.
    candidates = top_per_group(days, ["profile"], [asc("day"), asc(ZONE)], k).drop(
        "rank"
    )
    members = materialize(
        candidates.withColumn(
            "cell", _apply_curve_udf(partial(_find_nearest_centroid, centres), "int")
        )
    )
    index = _build_cell_index(members, centres, k)

    days = materialize(
        days.withColumn("cell", _apply_curve_udf(index.first_to_search, "int", "day"))
    )
    initial_matches = materialize(
        _select_top_k_matches(
            _search_cells(days.withColumn("bound", lit(math.inf)), members, k), k
        ).drop("rank")
    )

    bounds = initial_matches.groupBy(*_DAY_KEY).agg(
        when(count("*") == k, F.max("distance")).alias("bound")
    )
    days_with_bounds = days.join(bounds, _DAY_KEY, "left").fillna(math.inf, "bound")
    queries = days_with_bounds.withColumn(
        "home", _apply_curve_udf(partial(_find_nearest_centroid, centres), "int")
    )
    return _select_top_k_matches(
        initial_matches.unionByName(
            _search_remaining_cells(queries, members, index, n_days, k)
        ),
        k,
    ).select(
        ZONE,
        date_from_unix_date("day").alias("date"),
        "rank",
        "match_zone",
        date_from_unix_date("match_day").alias("match_date"),
        "distance",
    )


def _fit_centroids(days: DataFrame, n_days: int) -> np.ndarray:
    """Fit the cell centroids. They affect only search cost, so a few k-means iterations on a sample are enough."""
    n_cells = min(n_days // _MIN_DAYS_PER_CELL, math.isqrt(n_days), _MAX_CELLS)
    if n_cells < 2:
        return np.zeros((1, HOURS_PER_DAY))
    training = days.sample(min(1.0, n_cells * _TRAINING_DAYS_PER_CELL / n_days), seed=1)
    return np.unique(
        fit_kmeans_centroids(
            training, "profile", n_cells, initMode="random", maxIter=5
        ),
        axis=0,
    )


def _build_cell_index(members: DataFrame, centres: np.ndarray, k: int) -> _CellIndex:
    earliest = top_per_group(members.select("cell", "day"), ["cell"], [asc("day")], k)
    days = np.full((len(centres), k), np.inf)
    for cell, rank, day in earliest.collect():
        days[cell, rank - 1] = day
    return _CellIndex(centres, first_day=days[:, 0], kth_day=days[:, -1])


def _apply_curve_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func(curves, *columns)`` to NumPy arrays in an Arrow UDF, batching rows to limit matrix sizes."""

    @arrow_udf(result_type)
    def apply_in_batches(profiles: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        arrays = [as_matrix(profiles), *(column.to_numpy() for column in extra_columns)]
        starts = range(0, len(profiles), _TILE_SIDE)
        return pa.concat_arrays(
            [func(*(values[i : i + _TILE_SIDE] for values in arrays)) for i in starts]
        )

    return apply_in_batches("profile", *columns)


def _find_nearest_centroid(centres: np.ndarray, curves: np.ndarray) -> pa.Array:
    return pa.array(_squared_distances(curves, centres).argmin(axis=1), pa.int32())


def _search_cells(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k`` matches within its ``bound``, per tile of its assigned cell.

    Each cell is split into a grid of tiles, with queries hash-partitioned into rows and members into columns.
    """

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / _TILE_SIDE).cast("int").alias(f"n_{axis}s")
        )

    def group_by_tile(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        return (
            df.join(broadcast(grid), "cell")
            .withColumn(hashed_axis, pmod(F.hash(*_DAY_KEY), col(f"n_{hashed_axis}s")))
            .withColumn(
                replicated_axis,
                explode(sequence(lit(0), col(f"n_{replicated_axis}s") - 1)),
            )
            # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
            .select(*(col(name).alias(name) for name in (*df.columns, "row", "column")))
            .groupBy("cell", "row", "column")
        )

    def search_tile(days: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_nearest_earlier_days(
            days, candidates, [(np.arange(len(days)), np.arange(len(candidates)))], k
        )

    grid = materialize(
        count_tiles(queries, "row").join(count_tiles(members, "column"), "cell")
    )
    return (
        group_by_tile(queries, "row", "column")
        .cogroup(group_by_tile(members, "column", "row"))
        .applyInArrow(search_tile, _MATCHES_SCHEMA)
    )


def _search_remaining_cells(
    queries: DataFrame, members: DataFrame, index: _CellIndex, n_days: int, k: int
) -> DataFrame:
    """Find each query's top ``k`` matches within its ``bound``, per block of members, skipping its first ``cell``."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in zip(*batch.columns):
                days, candidates = (
                    pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks
                )
                yield from _find_nearest_earlier_days(
                    days, candidates, index.further_tiles(days, candidates), k
                ).to_batches()

    spark = queries.sparkSession
    n_tasks = max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    n_blocks = (
        max(n_days // _BLOCK_DAYS, min(n_days // _TILE_SIDE, math.isqrt(n_tasks - 1)))
        + 1
    )
    tile_counts = members.groupBy("cell").agg(
        ceil(count("*") / _TILE_SIDE).alias("n_tiles")
    )
    partitioned = members.join(broadcast(tile_counts), "cell").repartition(
        n_blocks, "cell", pmod(F.hash(*_DAY_KEY), "n_tiles")
    )
    days = _serialise_partitions(queries.repartition(n_blocks, *_DAY_KEY), "days")
    candidates = _serialise_partitions(partitioned.drop("n_tiles"), "offers")
    return (
        days.crossJoin(candidates.hint("shuffle_replicate_nl"))
        .coalesce(n_tasks)
        .mapInArrow(search_blocks, _MATCHES_SCHEMA)
    )


def _serialise_partitions(df: DataFrame, name: str) -> DataFrame:
    """Serialise each partition of ``df`` to one block, stored as an Arrow IPC stream in the column ``name``."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if record_batches := list(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, record_batches[0].schema) as writer:
                writer.write_table(
                    pa.Table.from_batches(record_batches).combine_chunks()
                )
            yield pa.record_batch({name: [sink.getvalue().to_pybytes()]})

    return materialize(df.mapInArrow(serialise, f"{name} BINARY"))


def _find_nearest_earlier_days(
    days: pa.Table, candidates: pa.Table, tiles: Iterable[_Selection], k: int
) -> pa.Table:
    """Find each day's ``k`` nearest earlier candidates within its bound, among those paired with it in ``tiles``."""
    query_curves = as_matrix(days["profile"])
    candidate_curves = as_matrix(candidates["profile"])
    query_days = days["day"].to_numpy()
    candidate_days = candidates["day"].to_numpy()
    bounds = days["bound"].to_numpy()
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for rows, tile in tiles:
        rows = rows[query_days[rows].argsort()]
        tile = tile[candidate_days[tile].argsort()]
        n_earlier = np.searchsorted(candidate_days[tile], query_days[rows])
        for query_idx, candidate_idx in _iter_candidate_pairs(
            query_curves[rows], candidate_curves[tile], n_earlier, bounds[rows], k
        ):
            query_idx = rows[query_idx]
            candidate_idx = tile[candidate_idx]
            distances = _euclidean_distances(
                query_curves[query_idx], candidate_curves[candidate_idx]
            )
            within_bound = distances < bounds[query_idx]
            matches.append(
                (
                    query_idx[within_bound],
                    candidate_idx[within_bound],
                    distances[within_bound],
                )
            )

    query_idx, candidate_idx, distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((candidate_days[candidate_idx], distances, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {
            ZONE: days[ZONE].take(query_idx[top_k]),
            "day": days["day"].take(query_idx[top_k]),
            "match_zone": candidates[ZONE].take(candidate_idx[top_k]),
            "match_day": candidates["day"].take(candidate_idx[top_k]),
            "distance": distances[top_k],
        }
    )


def _iter_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    n_earlier: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> Iterator[_Selection]:
    """Yield index pairs that include each query's ``k`` nearest candidates within its bound.

    Each query considers only its first ``n_earlier`` candidates; ``n_earlier`` must be in ascending order.
    A matrix product scores each pair as its squared distance minus the query's squared norm. The thresholds
    allow for rounding error, so it can add pairs but never drop a match.
    """
    if not n_earlier.any():
        return
    origin = np.median(candidates[:: math.isqrt(len(candidates))], axis=0)
    queries = queries - origin
    candidates = candidates - origin
    sq_norms = _squared_norms(queries)[:, None]
    thresholds = bounds[:, None] ** 2 * (1 + _ROUNDING_TOLERANCE) - sq_norms * (
        1 - _ROUNDING_TOLERANCE
    )
    left = np.column_stack([queries, np.ones(len(queries))])
    right = np.column_stack(
        [-2 * candidates, _squared_norms(candidates) * (1 - _ROUNDING_TOLERANCE)]
    )
    for start in range(np.searchsorted(n_earlier, 1), len(queries), _DAYS_PER_BATCH):
        batch = slice(start, start + _DAYS_PER_BATCH)
        n_candidates = n_earlier[batch][-1]
        scores = left[batch] @ right[:n_candidates].T
        is_near = scores <= thresholds[batch]
        if np.count_nonzero(is_near) > 4 * k * len(scores):
            scores[np.arange(n_candidates) >= n_earlier[batch, None]] = np.inf
            kth_score = np.partition(scores, k - 1, axis=1)[:, k - 1 : k]
            is_near &= scores <= kth_score + 8 * _ROUNDING_TOLERANCE * (
                np.abs(kth_score) + 2 * sq_norms[batch]
            )
        query_idx, candidate_idx = np.divmod(np.flatnonzero(is_near), n_candidates)
        is_earlier = candidate_idx < n_earlier[start + query_idx]
        yield start + query_idx[is_earlier], candidate_idx[is_earlier]


def _project_curves(curves: np.ndarray) -> np.ndarray:
    """Reduce curves to seven dimensions, in which distances are lower bounds on the original distances.

    The dimensions are the scaled means of six segments of the day and the norm of the residual.
    """
    segments = curves.reshape(
        len(curves), HOURS_PER_DAY // _HOURS_PER_PART, _HOURS_PER_PART
    )
    means = segments.mean(axis=2, keepdims=True)
    return np.column_stack(
        [
            means[:, :, 0] * math.sqrt(_HOURS_PER_PART),
            np.linalg.norm(segments - means, axis=(1, 2)),
        ]
    )


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left - right, axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        matches, _DAY_KEY, [asc("distance"), asc("match_day"), asc("match_zone")], k
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Shift the origin to a nearby point to avoid catastrophic cancellation for small distances.
    origin = right[0] if len(right) else 0
    left, right = left - origin, right - origin
    sq_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.maximum(sq_distances, 0)
