"""Fitting a random forest to many rows by tallying them once.

Spark ML walks every row down every tree once per level, and keeps all rows with their bootstrap counts meanwhile.
Yet a tree sees only the bins of a row's features, its *cell*. Here every row is drawn into every tree's bootstrap
sample just the same, but the draws are added up per tree and cell, and the trees grow from those sums, which loses
nothing. The result is an ordinary Spark ML model.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tillflow.models.features import coordinate_columns
from tillflow.models.trees import TreeRules
from tillflow.runtime import (
    checkpoint,
    narrow_arrow_rows,
    new_folder,
    create_small_dataframe,
)
from tillflow.sources import files

Forest = RandomForestRegressor | RandomForestClassifier

CELL_STATS_COLUMNS = ["tree", "cell", "draws", "total", "squares"]
CELL_STATS_SCHEMA = "tree int, cell bigint, draws double, total double, squares double"
NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# As in Spark ML, which takes 10,000 rows for it, a sample places the thresholds. All rows then choose among them.
THRESHOLD_SAMPLE_ROWS = 50_000
# The most occupied cells from which one task grows a tree.
MAX_CELLS = 1_000_000
# Each task emits its own tallies, so small partitions are joined up to this many rows.
ROWS_PER_TASK = 2_000_000


def _compute_bin_thresholds(sample: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between neighbouring values: all of them if ``bins`` suffice, else those nearest to equal shares."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > bins:
        places = np.searchsorted(
            (counts.cumsum() - counts / 2)[1:], np.arange(1, bins) * len(sample) / bins
        )
        # A value that fills several shares passes the spare thresholds on to the values after it.
        places = np.maximum.accumulate(places - np.arange(bins - 1)) + np.arange(
            bins - 1
        )
        midpoints = midpoints[np.minimum(places, len(midpoints) - 1)]
    return np.unique(midpoints)


def build_tree_config(
    forest: Forest, rows: DataFrame, count: int, labels: list[int], classes: int
) -> TreeRules:
    """The rules of ``forest`` for ``count`` rows whose features have so many ``labels``, 0 for a number."""
    names = coordinate_columns(len(labels))
    max_bins = forest.getMaxBins()
    sample = (
        rows.select(*names)
        .sample(min(THRESHOLD_SAMPLE_ROWS / count, 1.0), forest.getSeed())
        .toArrow()
    )
    thresholds = [
        None if size else _compute_bin_thresholds(sample[x].to_numpy(), max_bins)
        for x, size in zip(names, labels)
    ]
    bins = [size or len(cuts) + 1 for size, cuts in zip(labels, thresholds)]
    subset = math.ceil(math.sqrt(len(names)) if classes else len(names) / 3)
    per_node = subset if forest.getNumTrees() > 1 else len(names)
    return TreeRules(
        tuple(bins),
        tuple(thresholds),
        classes,
        forest.getMaxDepth(),
        max_bins,
        per_node,
    )


def with_bin(
    rows: DataFrame, name: str, thresholds: Sequence[float], output: str
) -> DataFrame:
    """Add how many of the ascending ``thresholds`` lie below each row's value of ``name``."""
    if not len(thresholds):
        return rows.withColumn(output, lit(0.0))
    # A tree sends a value that equals its threshold to the left, and a bucket includes its lower edge.
    edges = [-math.inf, *np.nextafter(thresholds, np.inf), math.inf]
    return Bucketizer(splits=edges, inputCol=name, outputCol=output).transform(rows)


def _assign_cells(rows: DataFrame, rules: TreeRules) -> DataFrame:
    """Each row's ``_target`` and ``cell``: one number for its bins and, where there are classes, its class."""
    cell = lit(0).cast("long")
    for name, bins, thresholds in zip(
        coordinate_columns(len(rules.bins)), rules.bins, rules.thresholds
    ):
        if thresholds is None:
            cell = cell * bins + col(name).cast("long")
        else:
            rows = with_bin(rows, name, thresholds, f"{name}_bin")
            cell = cell * bins + col(f"{name}_bin").cast("long")
    if rules.classes:
        cell = cell * rules.classes + col("_target").cast("long")
    return rows.select(
        cell.alias("cell"), col("_target").cast("int" if rules.classes else "double")
    )


def _bootstrap_class_counts(cells: DataFrame, trees: int, seed: int) -> DataFrame:
    """A cell's rows share its class, and ``n`` Poisson(1) draws add up to a Poisson(``n``) draw: a count will do."""

    def tally(batches):
        for batch in batches:
            occupied, labels, sizes = (column.to_numpy() for column in batch.columns)
            draws = np.empty((len(batch), trees))
            for place, (cell, size) in enumerate(zip(occupied, sizes)):
                draws[place] = np.random.default_rng([seed, 2, int(cell)]).poisson(
                    size, trees
                )
            places, owners = np.nonzero(draws)
            sums = (
                draws[places, owners] * labels[places].astype(float) ** power
                for power in range(3)
            )
            yield pa.record_batch(
                [owners.astype(np.int32), occupied[places], *sums], CELL_STATS_COLUMNS
            )

    counts = cells.groupBy("cell", "_target").count()
    # Every cell becomes a row per tree, which Spark cannot foresee when it sizes the tasks.
    cores = cells.sparkSession.sparkContext.defaultParallelism
    return counts.repartition(cores, "cell").mapInArrow(tally, CELL_STATS_SCHEMA)


def bootstrap_tallies(cells: DataFrame, trees: int, seed: int) -> DataFrame:
    """Draw each row a Poisson(1) number of times per tree, and sum draws, labels and squares by tree and cell.

    A ``_target`` of an integer type is a class, which is part of its ``cell``.
    """
    if isinstance(cells.schema["_target"].dataType, IntegralType):
        return _bootstrap_class_counts(cells, trees, seed)

    def tally(batches):
        random = np.random.default_rng([seed, 0, TaskContext.get().partitionId()])
        for batch in batches:
            occupied, starts = np.unique(batch["cell"].to_numpy(), return_index=True)
            labels = batch["_target"].to_numpy()
            sums = np.empty((3, trees, len(occupied)))
            powers = np.stack([np.ones(len(labels)), labels, labels * labels])
            for tree in range(trees):
                # Poisson(n) picks among n rows draw each an independent Poisson(1) number of times, and cost less.
                picks = random.integers(len(labels), size=random.poisson(len(labels)))
                draws = np.bincount(picks, minlength=len(labels)).astype(float)
                sums[:, tree] = np.add.reduceat(powers * draws, starts, axis=1)
            owners, places = np.nonzero(sums[0])
            columns = [
                owners.astype(np.int32),
                occupied[places],
                *sums[:, owners, places],
            ]
            yield pa.record_batch(columns, CELL_STATS_COLUMNS)

    shares = cells.sortWithinPartitions("cell").mapInArrow(tally, CELL_STATS_SCHEMA)
    return shares.groupBy("tree", "cell").agg(
        *(F.sum(name).alias(name) for name in shares.columns[2:])
    )


def _grow_trees(
    tallies: DataFrame, rules: TreeRules, trees: int, seed: int
) -> DataFrame:
    declared = StructType.fromDDL(NODES_SCHEMA)
    schema = to_arrow_schema(declared)

    def grow(table):
        table, tree = table.sort_by("cell"), table["tree"][0].as_py()
        *cells, labels = np.unravel_index(
            table["cell"].to_numpy(), (*rules.bins, max(rules.classes, 1))
        )
        sums = np.column_stack(
            [table[name].to_numpy() for name in ("draws", "total", "squares")]
        )
        if rules.classes:
            sums = sums[:, :1] * (labels[:, None] == np.arange(rules.classes))
        nodes = rules.grow(
            np.array(cells), sums, np.random.default_rng([seed, 1, tree])
        )
        return pa.Table.from_pylist(
            [{"treeID": tree, "nodeData": node} for node in nodes], schema
        )

    return (
        tallies.repartition(trees, "tree").groupBy("tree").applyInArrow(grow, declared)
    )


def to_spark_model(nodes: DataFrame, forest: Forest, rules: TreeRules) -> Model:
    """The Spark ML model with these nodes. Its saved form is the only public way to make one."""
    spark = nodes.sparkSession
    kind = (
        RandomForestClassificationModel
        if rules.classes
        else RandomForestRegressionModel
    )
    settings = {param.name: value for param, value in forest.extractParamMap().items()}

    def description(name: str, params: dict) -> str:
        java_class = f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{name}"
        header = {
            "class": java_class,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": forest.uid,
        }
        sizes = {
            "numFeatures": len(rules.bins),
            "numClasses": rules.classes,
            "numTrees": forest.getNumTrees(),
        }
        return json.dumps(
            {**header, **sizes, "paramMap": params, "defaultParamMap": {}}
        )

    tree_settings = {
        name: settings[name] for name in ("impurity", "maxDepth", "maxBins")
    }
    tree = description(
        kind.__name__.replace("RandomForest", "DecisionTree"), tree_settings
    )
    trees = [
        {"treeID": number, "metadata": tree, "weights": 1.0}
        for number in range(forest.getNumTrees())
    ]
    path = new_folder(spark, "forest")
    nodes.repartition(1).write.parquet(f"{path}/data")
    listing = create_small_dataframe(
        spark, trees, "treeID int, metadata string, weights double"
    )
    listing.coalesce(1).write.parquet(f"{path}/treesMetadata")
    files.write_text(
        spark, f"{path}/metadata/part-00000", description(kind.__name__, settings)
    )
    return kind.load(path)


def fit_forests_from_cell_stats(
    forests: Sequence[Forest],
    rows: DataFrame,
    count: int,
    labels: list[int],
    classes: int,
) -> list[Model] | None:
    """Fit ``forests`` to all ``count`` rows of coordinates and ``_target``; ``None`` if they occupy too many cells.

    The forests differ only in depth, and so share the tallies. Their trees, bins and seed apply, and their other
    learning settings are taken to be Spark ML's defaults.
    """
    forest = forests[0]
    rules = build_tree_config(forest, rows, count, labels, classes)
    possible = math.prod(rules.bins) * max(classes, 1)
    if possible >= 2**63:
        return None
    # A tally has a sum per class, so many classes leave room for fewer cells.
    cells = _assign_cells(rows, rules)
    most = MAX_CELLS / max(classes / 8, 1)
    if possible > most and cells.select("cell").distinct().count() > most:
        return None
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = cores * math.ceil(count / cores / ROWS_PER_TASK)
    trees = forest.getNumTrees()
    seed = forest.getSeed() % 2**64
    with narrow_arrow_rows(rows.sparkSession):
        tallies = checkpoint(bootstrap_tallies(cells.coalesce(tasks), trees, seed))
    grown = (
        _grow_trees(tallies, replace(rules, max_depth=x.getMaxDepth()), trees, seed)
        for x in forests
    )
    return [
        to_spark_model(nodes, forest, rules) for nodes, forest in zip(grown, forests)
    ]
