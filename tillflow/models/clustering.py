"""K-means and silhouette scores for ``points``: DataFrames of coordinate columns, with one row per observation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    min_by,
    stddev_pop,
    var_pop,
)

from tillflow.functions.constants import array_literal
from tillflow.models.blocks import cogroup_blocks, replicate_per_block
from tillflow.models.features import (
    SMALL_INPUT_ROWS,
    coordinate_columns,
    feature_vector,
    materialise_for_fitting,
    repartition_for_fitting,
)
from tillflow.models.metrics import with_metrics
from tillflow.operators.ranking import PARTITION_ROW_INDEX
from tillflow.runtime import checkpoint, run_concurrently

Centres = list[list[float]]

# Defaults for the number of clusters, the random seed and the iteration limit.
CLUSTERS, SEED, MAX_ITERATIONS = 3, 1, 20

# Candidate splits are this many quantiles (a multiple of every common k) plus as many evenly spaced values.
RANGE_SPLIT_CANDIDATES = 240
QUANTILE_ERROR = 1e-4
# Centres initialised from the optimal ranges are already close to convergence.
REFINEMENT_ITERATIONS = 3
# Relative margin in squared distance by which a centre must be the nearest to rule out rounding error.
MIN_DISTANCE_MARGIN = 1e-9

# Number of clusters that points are compared with per pass when computing silhouette scores.
CLUSTERS_PER_PASS = 2000


def materialise_points(
    df: DataFrame, dimensions: int, folder: str | None = None, axis: int = 0
) -> DataFrame:
    """Materialise the coordinate columns for reuse across fits.

    Large inputs are written to ``folder``. Each file is sorted by ``axis``, so range filters read only a few pages.
    """
    points = df.select(*coordinate_columns(dimensions))
    row_count = points.count()
    if row_count > SMALL_INPUT_ROWS:
        points = points.sortWithinPartitions(points.columns[axis])
    return materialise_for_fitting(
        repartition_for_fitting(points, row_count), row_count, folder
    )


def _squared_distance(centre: Sequence[str]) -> str:
    return " + ".join(
        f"({x} - {c}) * ({x} - {c})"
        for x, c in zip(coordinate_columns(len(centre)), centre)
    )


def assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre's index as ``cluster``, and its ``squared_distance``. Ties go to the lowest index.

    The centres are passed as data rather than as literals, so all iterations of a fit reuse the same generated code.
    """
    centre_cols = [
        [f"_c{cluster_id}{x}" for x in coordinate_columns(len(centre))]
        for cluster_id, centre in enumerate(centres)
    ]
    centre_values = {
        name: value for pair in zip(centre_cols, centres) for name, value in zip(*pair)
    }
    fields = ", ".join(f"{name} double" for name in centre_values)
    distance_cols = [f"_distance{cluster_id}" for cluster_id in range(len(centres))]
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster_id}"
        for cluster_id, name in enumerate(distance_cols)
    )
    return (
        points.select(
            "*", inline(array_literal([centre_values], f"array<struct<{fields}>>"))
        )
        .selectExpr(
            "*",
            *(
                f"{_squared_distance(centre)} AS {name}"
                for centre, name in zip(centre_cols, distance_cols)
            ),
        )
        .selectExpr("*", f"least(NULL, {', '.join(distance_cols)}) AS _least")
        .selectExpr(
            "*",
            f"CASE _least {when_clauses} END AS cluster",
            "_least AS squared_distance",
        )
        .drop("_least", *distance_cols, *centre_values)
    )


def with_centre(clustered: DataFrame, centres: Centres) -> DataFrame:
    """Add the coordinates of each row's ``cluster`` as ``centre``."""
    return clustered.withColumn(
        "centre", get(array_literal(centres, "array<array<double>>"), "cluster")
    )


def _find_optimal_splits(sizes: np.ndarray, means: np.ndarray, k: int) -> list[int]:
    """Return the bounds of the ``k`` contiguous bucket ranges that minimise squared error, by dynamic programming."""
    centred = (means - np.average(means, axis=0, weights=sizes)) * sizes[:, None]
    prefix_counts = np.append(0, sizes.cumsum())
    prefix_sums = np.vstack([np.zeros(means.shape[1]), centred.cumsum(axis=0)])
    range_counts = prefix_counts[None] - prefix_counts[:, None]
    explained_ss = sum(
        (column[None] - column[:, None]) ** 2 for column in prefix_sums.T
    ) / np.maximum(range_counts, 1)
    explained_ss[range_counts <= 0] = -np.inf
    best_scores = [explained_ss[0]]
    for _ in range(k - 2):
        best_scores.append((best_scores[-1][:, None] + explained_ss).max(axis=0))
    splits = [len(sizes)]
    for previous_scores in reversed(best_scores[: k - 1]):
        splits.insert(0, int((previous_scores + explained_ss[:, splits[0]]).argmax()))
    return [0, *splits]


def _quantiles(df: DataFrame, probabilities: list[float]) -> np.ndarray:
    """Compute approximate quantiles of a single column at ``probabilities`` that run from 0 to 1.

    Sorting costs far less per row than the quantile sketch. For large inputs, each partition is therefore sorted and
    sampled at a fixed interval first, which adds at most another ``QUANTILE_ERROR`` of rank error.
    """
    (column,), row_count = df.columns, df.count()
    if row_count <= SMALL_INPUT_ROWS:
        return np.array(df.approxQuantile(column, probabilities, QUANTILE_ERROR))
    step = math.ceil(row_count * QUANTILE_ERROR / df.rdd.getNumPartitions())
    sampled = df.sortWithinPartitions(column).filter(
        f"{PARTITION_ROW_INDEX} % {step} = {step // 2}"
    )
    min_value, max_value = df.select(F.min(column), F.max(column)).first()
    return np.array(
        [
            min_value,
            *sampled.approxQuantile(column, probabilities[1:-1], QUANTILE_ERROR),
            max_value,
        ]
    )


@dataclass(frozen=True)
class Slabs:
    """The row count, mean and bounding box of each of a few hundred range buckets (slabs), ascending along ``axis``."""

    axis: int
    sizes: np.ndarray
    means: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, axis: int) -> "Slabs":
        """Bucket the points at quantiles and evenly spaced values along ``axis``, and summarise each bucket."""
        column = points.columns[axis]
        probabilities = np.linspace(0, 1, RANGE_SPLIT_CANDIDATES + 1)
        quantiles = _quantiles(points.select(column), probabilities.tolist())
        # Each quantile gets its own bucket, so a frequent value can be assigned to the range on either side.
        edges = np.unique(
            [
                quantiles,
                np.nextafter(quantiles, np.inf),
                quantiles[0] + probabilities * np.ptp(quantiles),
            ]
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *edges, math.inf], inputCol=column, outputCol="group"
        )
        agg_exprs = (
            array(*map(agg_func, points.columns)) for agg_func in (avg, F.min, F.max)
        )
        _, *bucket_stats = zip(
            *sorted(
                bucketizer.transform(points)
                .groupBy("group")
                .agg(count("*"), *agg_exprs)
                .collect()
            )
        )
        return cls(axis, *map(np.array, bucket_stats))

    def settled(self, centres: Centres) -> dict[int, list[int]]:
        """Map each cluster to its largest run, by row count, of consecutive slabs entirely within it, if it has any."""
        slab_indices = np.arange(len(self.sizes))
        with np.errstate(all="ignore"):
            # Axes are (bound, slab, centre, coordinate). The margin is smallest at a corner of the bounding box.
            squared_diffs = (
                np.stack([self.lowest, self.highest])[:, :, None] - np.array(centres)
            ) ** 2
            nearest = squared_diffs.sum(axis=(0, 3)).argmin(axis=1)
            margins = (
                (
                    squared_diffs * (1 - MIN_DISTANCE_MARGIN)
                    - squared_diffs[:, slab_indices, nearest][:, :, None]
                )
                .min(axis=0)
                .sum(axis=2)
            )
        assignments = np.where(
            (np.isfinite(margins) & (margins > 0)).sum(axis=1) == len(centres) - 1,
            nearest,
            -1,
        ).tolist()
        runs = [
            (cluster_id, list(run))
            for cluster_id, run in groupby(
                slab_indices.tolist(), assignments.__getitem__
            )
            if cluster_id >= 0
        ]
        return dict(sorted(runs, key=lambda run: self.sizes[run[1]].sum()))


def init_range_centres(
    points: DataFrame, axis: int, k: int, slabs: Slabs | None = None
) -> Centres | None:
    """Return the means of the ``k`` optimal ranges along ``axis``, or ``None`` if it has too few distinct values."""
    slabs = slabs or Slabs.of(points, axis)
    if len(slabs.sizes) < k:
        return None
    slab_ranges = (
        slice(*bounds)
        for bounds in pairwise(_find_optimal_splits(slabs.sizes, slabs.means, k))
    )
    return [
        np.average(
            slabs.means[slab_range], axis=0, weights=slabs.sizes[slab_range]
        ).tolist()
        for slab_range in slab_ranges
    ]


def cost_of(points: DataFrame, centres: Centres) -> float:
    """Return the sum of squared distances from the points to their nearest centres."""
    return assign_clusters(points, centres).agg(F.sum("squared_distance")).first()[0]


def init_random_centres(points: DataFrame, k: int, seed: int) -> Centres:
    """Sample up to ``k`` distinct points with k-means++, weighted by squared distance to the nearest chosen centre."""
    centres = []
    weighted = points.withColumn("squared_distance", lit(1.0))
    for sample_seed in (
        np.random.default_rng(seed % 2**64).integers(2**62, size=k).tolist()
    ):
        # Weighted sampling: each exponential variate is the minimum with probability proportional to its rate.
        candidates = weighted.withColumn(
            "_wait",
            F.expr(f"try_divide(-ln(1 - rand({sample_seed})), squared_distance)"),
        )
        sampled_point = list(
            candidates.select(*(min_by(x, "_wait") for x in points.columns)).first()
        )
        if None in sampled_point:
            break
        centres.append(sampled_point)
        weighted = assign_clusters(points, centres)
    return centres


def kmeans(
    points: DataFrame, order_by: int, k: int = CLUSTERS, seed: int = SEED
) -> Centres:
    """Fit k-means and return the centres in ascending order of the coordinate at index ``order_by``.

    Random initialisation can converge to a poor local optimum. If the optimal range split of that coordinate has a
    lower cost, it is used for initialisation instead. With at most ``k`` distinct points, those are the centres.

    Spark ML creates and caches an object per point, so large inputs are fitted with column aggregations instead.
    """
    min_coords, max_coords = points.select(
        *(array(*map(agg_func, points.columns)) for agg_func in (F.min, F.max))
    ).first()
    if None in min_coords:
        raise ValueError("There are no rows to cluster")
    if min_coords == max_coords:
        return [min_coords]

    spark = points.sparkSession
    is_large_input = points.count() > SMALL_INPUT_ROWS

    def compute_candidate_centres() -> Centres:
        if is_large_input:
            return init_random_centres(points, k, seed)
        vectors = points.select(feature_vector(len(points.columns)).alias("features"))
        return [
            x.tolist()
            for x in KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS)
            .fit(vectors)
            .clusterCenters()
        ]

    centres, slabs = run_concurrently(
        spark, [compute_candidate_centres, partial(Slabs.of, points, order_by)]
    )
    if is_large_input:
        centres, _ = refine_centres(points, centres, slabs=slabs)
    if range_centres := init_range_centres(points, order_by, k, slabs):
        cost, range_cost = run_concurrently(
            spark,
            (
                partial(cost_of, points, candidate)
                for candidate in (centres, range_centres)
            ),
        )
        if range_cost < cost:
            centres, _ = refine_centres(
                points,
                range_centres,
                REFINEMENT_ITERATIONS,
                slabs if is_large_input else None,
            )
    return sorted(centres, key=lambda centre: (centre[order_by], centre))


def init_centres_along_axis(points: DataFrame, axis: int, k: int = CLUSTERS) -> Centres:
    """Return deterministic initial centres around the mean, one standard deviation apart along ``axis``."""
    *mean, stddev = points.select(
        *map(avg, points.columns), stddev_pop(points.columns[axis])
    ).first()
    if stddev is None:
        raise ValueError("There are no rows to cluster")
    offsets = [(cluster_id - (k - 1) / 2) * stddev for cluster_id in range(k)]
    return [
        [*mean[:axis], mean[axis] + offset, *mean[axis + 1 :]] for offset in offsets
    ]


def _compute_partial_cluster_stats(
    points: DataFrame, centres: Centres, slabs: Slabs | None
) -> dict[int, list[tuple]]:
    """Return the partial ``(size, mean)`` aggregates that together cover each cluster's points."""
    partial_stats = {}
    for cluster_id, slab_indices in (slabs.settled(centres) if slabs else {}).items():
        partial_stats[cluster_id] = list(
            zip(slabs.sizes[slab_indices].tolist(), slabs.means[slab_indices])
        )
        bounds = float(slabs.lowest[slab_indices[0], slabs.axis]), float(
            slabs.highest[slab_indices[-1], slabs.axis]
        )
        points = points.filter(~col(points.columns[slabs.axis]).between(*bounds))
    clusters = assign_clusters(points, centres).groupBy("cluster")
    for cluster_id, size, mean in clusters.agg(
        count("*"), array(*map(avg, points.columns))
    ).collect():
        partial_stats.setdefault(cluster_id, []).append((size, mean))
    return partial_stats


def refine_centres(
    points: DataFrame,
    centres: Centres,
    iterations: int = MAX_ITERATIONS,
    slabs: Slabs | None = None,
) -> tuple[Centres, list[int]]:
    """Run Lloyd's algorithm from the given initial centres, which Spark ML's k-means does not support.

    Returns the centres after the last update and the cluster sizes from the last assignment. The centre of an empty
    cluster is left unchanged.

    If ``slabs`` is given, slabs entirely within a cluster contribute their precomputed size and mean, and only the
    remaining points are rescanned. Every point is still assigned to its nearest centre.
    """
    for _ in range(iterations):
        new_centres = list(centres)
        sizes = [0] * len(centres)
        for cluster_id, partial_stats in _compute_partial_cluster_stats(
            points, centres, slabs
        ).items():
            counts, means = zip(*partial_stats)
            new_centres[cluster_id], sizes[cluster_id] = (
                np.divide(counts, sum(counts)) @ np.array(means)
            ).tolist(), sum(counts)
        if new_centres == centres:
            break
        centres = new_centres
    return centres, sizes


def _summarise_clusters(points: DataFrame, coord_cols: Sequence[str]) -> DataFrame:
    """Compute each cluster's ``size``, mean coordinates and ``spread``, the mean squared distance to its centre."""
    return points.groupBy("cluster").agg(
        count("*").alias("size"),
        sum(map(var_pop, coord_cols)).alias("spread"),
        *(avg(x).alias(f"mean{x}") for x in coord_cols),
    )


def _with_cluster_distances(
    points: DataFrame, coord_cols: Sequence[str], summaries: DataFrame
) -> DataFrame:
    """Add each point's mean squared distance to its ``own`` cluster and to the nearest ``other`` cluster.

    Collects ``summaries`` to the driver, so the number of clusters must be small.
    """
    clusters = array_literal(
        [row.asDict() for row in summaries.collect()],
        f"array<{summaries.schema.simpleString()}>",
    )
    distance_expr = (
        f"({_squared_distance([f'c.mean{x}' for x in coord_cols])} + c.spread)"
    )
    # Exclude a point's zero distance to itself from the mean for its own cluster.
    own_expr = f"IF(c.cluster = cluster, {distance_expr} * try_divide(c.size, c.size - 1), NULL)"
    other_expr = f"IF(c.cluster = cluster, NULL, {distance_expr})"
    min_distances = {
        name: F.expr(f"array_min(transform(_clusters, c -> {expr}))")
        for name, expr in (("own", own_expr), ("other", other_expr))
    }
    return (
        points.withColumn("_clusters", clusters)
        .withColumns(min_distances)
        .drop("_clusters")
    )


def _compute_cluster_distances_by_block(
    points: DataFrame, coord_cols: Sequence[str], summaries: DataFrame, block_count: int
) -> DataFrame:
    """Return distinct points with their count (``copies``), ``own`` and ``other``, without collecting ``summaries``."""
    key_cols = [*coord_cols, "cluster"]
    distinct_points = checkpoint(
        points.groupBy(*key_cols).agg(count("*").alias("copies"))
    )
    columns = distinct_points.columns

    def compute_distances(batch: pa.Table, block: pa.Table) -> pa.Table:
        coords = {x: batch[x].to_numpy() for x in coord_cols}
        cluster_ids = batch["cluster"].to_numpy()
        (own, other), (has_own, has_other) = np.full((2, len(batch)), np.nan), np.zeros(
            (2, len(batch)), bool
        )
        for summary in block.to_pylist():
            distances = (
                sum((coords[x] - summary[f"mean{x}"]) ** 2 for x in coord_cols)
                + summary["spread"]
            )
            in_cluster = cluster_ids == summary["cluster"]
            size = summary["size"]
            np.fmin(other, distances, out=other, where=~in_cluster)
            has_other |= ~in_cluster
            if size > 1:
                own[in_cluster], has_own[in_cluster] = (
                    distances[in_cluster] * (size / (size - 1)),
                    True,
                )
        result = batch.select(columns).append_column(
            "own", pa.array(own, mask=~has_own)
        )
        return result.append_column("other", pa.array(other, mask=~has_other))

    blocks = summaries.withColumn(
        "block", F.expr(f"int(cluster / {CLUSTERS_PER_PASS})")
    )
    cogrouped = cogroup_blocks(
        replicate_per_block(distinct_points, block_count),
        blocks,
        key_cols,
        distinct_points.count(),
    )
    fields = ", ".join(f"{name} {dtype}" for name, dtype in distinct_points.dtypes)
    min_distances = (F.min(name).alias(name) for name in ("own", "other"))
    return (
        cogrouped.applyInArrow(compute_distances, f"{fields}, own double, other double")
        .groupBy(*columns)
        .agg(*min_distances)
    )


def silhouettes(points: DataFrame, dimensions: int, cluster_count: int) -> DataFrame:
    """Compute squared-Euclidean silhouette scores for points whose ``cluster`` is an index below ``cluster_count``.

    Returns ``cluster, row_count, cluster_silhouette`` and the overall ``silhouette``. A singleton cluster scores 0;
    if there is only one cluster, the score is null.

    The mean squared distance to a cluster's rows is the squared distance to their mean plus their variance,
    so points are compared with one summary per cluster and no pairwise distances are needed.
    """
    coord_cols = coordinate_columns(dimensions)
    summaries = checkpoint(_summarise_clusters(points, coord_cols))
    if cluster_count <= CLUSTERS_PER_PASS:
        distances = _with_cluster_distances(
            points.selectExpr(*coord_cols, "cluster", "1L AS copies"),
            coord_cols,
            summaries,
        )
    else:
        distances = _compute_cluster_distances_by_block(
            points, coord_cols, summaries, math.ceil(cluster_count / CLUSTERS_PER_PASS)
        )

    score_expr = "IF(other IS NULL, NULL, coalesce(try_divide(other - own, greatest(own, other)), 0))"
    agg_exprs = (
        "coalesce(sum(copies), 0) AS row_count",
        f"sum(copies * {score_expr}) / sum(copies) AS cluster_silhouette",
    )
    scores = checkpoint(distances.groupBy("cluster").agg(*map(F.expr, agg_exprs)))
    overall_score = scores.selectExpr(
        "sum(row_count * cluster_silhouette) / sum(row_count)"
    ).first()[0]
    return with_metrics(scores, silhouette=overall_score)
