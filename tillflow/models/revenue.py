"""Models that predict a transaction's ``Total_Amount``: a random forest, least squares and an elastic net.

All models train on the output of :func:`examples`, which is materialised once and reused for fitting and evaluation.
Forests sample individual rows. Linear fits and metrics aggregate rows with identical features, with exact results.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, stddev_pop

from tillflow.models.dictionaries import Dictionaries
from tillflow.models.features import (
    get_categorical_features,
    coordinate_columns,
    feature_vector,
    materialise_for_fitting,
    with_coordinates,
)
from tillflow.models.metrics import (
    RegressionMetrics,
    grouped_regression_metrics,
    aggregate_label_stats,
)
from tillflow.models.predictor import MODEL_COLUMNS, Predictor, fit_forest_predictors
from tillflow.operators.cleaning import DEFAULTS, fill_defaults
from tillflow.runtime import checkpoint, run_concurrently, create_small_dataframe

LABEL = "Total_Amount"

# Feature sets for the forest and least squares, the elastic net, and live scoring, respectively.
FEATURES = ("Age", "Total_Purchases", "Ratings", "Customer_Segment")
ELASTIC_NET_FEATURES = (*FEATURES, "Income", "Shipping_Method")
SHOPPER_FEATURES = ("Age", "Gender", "Product_Category")

# Forest hyperparameters, and the elastic net's regularisation strength and L1 ratio.
TREES, MAX_DEPTH, SEED = 50, 8, 42
SHOPPER_TREES, SHOPPER_MAX_DEPTH = 20, 5
STRENGTH, MIX = 0.1, 0.3


def examples(
    transactions: DataFrame,
    features: tuple[str, ...] = FEATURES,
    folder: str | None = None,
    **splits: Column,
) -> DataFrame:
    """Materialise the ``features``, label and any named ``splits`` columns, filling missing values with defaults.

    Large datasets are stored in ``folder``.
    """
    filled_df = fill_defaults(
        transactions.withColumns(splits).select(*splits, *features, LABEL)
    )
    return materialise_for_fitting(filled_df, filled_df.count(), folder)


def fit_forest(
    rows: DataFrame,
    features: tuple[str, ...] = FEATURES,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> Predictor:
    """Fit a random forest on the output of :func:`examples`."""
    return fit_forests(rows, [max_depth], features, trees, seed)[0]


def fit_forests(
    rows: DataFrame,
    depths: Sequence[int],
    features: tuple[str, ...] = FEATURES,
    trees: int = TREES,
    seed: int = SEED,
) -> list[Predictor]:
    """Fit a forest for each of ``depths``, as :func:`fit_forest` would, preparing the training data only once."""
    dictionaries = Dictionaries.fit(rows, get_categorical_features(features))
    forests = [
        RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed)
        for depth in depths
    ]
    return fit_forest_predictors(
        forests, rows.withColumn("_target", col(LABEL)), features, LABEL, dictionaries
    )


def fit_shopper_forest(rows: DataFrame) -> Predictor:
    """Fit the small live-scoring forest on :func:`examples` built with ``SHOPPER_FEATURES``."""
    return fit_forest(rows, SHOPPER_FEATURES, SHOPPER_TREES, SHOPPER_MAX_DEPTH)


def fit_linear(
    rows: DataFrame,
    features: tuple[str, ...] = FEATURES,
    reg_param: float = 0.0,
    l1_ratio: float = 0.0,
) -> Predictor:
    """Fit a linear model with an intercept on :func:`examples`, using ordinary least squares if ``reg_param`` is 0.

    Rows with identical features are reduced to two weighted points, one standard deviation either side of their
    label mean. This preserves the first and second moments, so the solution, including penalty scaling, matches
    a fit on the original rows.
    """
    label_stats = checkpoint(aggregate_label_stats(rows, features, LABEL))
    if label_stats.isEmpty():
        raise ValueError(f"There are no rows to learn {LABEL} from")
    dictionaries = Dictionaries.fit(
        label_stats, get_categorical_features(features), weight="row_count"
    )
    weighted_points = with_coordinates(label_stats, features, dictionaries).select(
        feature_vector(len(features)).alias("_features"),
        expr(
            "stack(2, label_mean - sqrt(label_variance), label_mean + sqrt(label_variance)) AS _target"
        ),
        expr("row_count / 2 AS _weight"),
    )
    regression = LinearRegression(
        regParam=reg_param,
        elasticNetParam=l1_ratio,
        solver="normal",
        tol=1e-12,
        maxIter=1000,
        **MODEL_COLUMNS,
    )
    return Predictor(
        features,
        LABEL,
        dictionaries,
        regression.setWeightCol("_weight").fit(weighted_points),
    )


def fit_elastic_net(
    rows: DataFrame, reg_param: float = STRENGTH, l1_ratio: float = MIX
) -> Predictor:
    """Fit an elastic net on :func:`examples` built with ``ELASTIC_NET_FEATURES``."""
    return fit_linear(rows, ELASTIC_NET_FEATURES, reg_param, l1_ratio)


def fit_linear_pipeline(
    transactions: DataFrame, features: tuple[str, ...] = FEATURES
) -> PipelineModel:
    """Fit least squares as a plain Spark ML pipeline, including imputation and indexing, for use without this library.

    Unlike a :class:`Predictor`, the pipeline holds all its category labels on one machine.
    """
    feature_cols = dict(zip(features, coordinate_columns(len(features))))
    categorical_features = get_categorical_features(features)
    categorical_exprs = (
        f"coalesce({name}, '{DEFAULTS[name]}') AS _{name}"
        for name in categorical_features
    )
    numeric_exprs = (
        f"IF(abs({name}) < double('inf'), {name}, {DEFAULTS[name]}D) AS {output_col}"
        for name, output_col in {**feature_cols, LABEL: "_target"}.items()
        if name not in categorical_features
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join([*categorical_exprs, *numeric_exprs])} FROM __THIS__"
        ),
        *(
            StringIndexer(
                inputCol=f"_{name}", outputCol=feature_cols[name], handleInvalid="keep"
            )
            for name in categorical_features
        ),
        VectorAssembler(inputCols=list(feature_cols.values()), outputCol="_features"),
        LinearRegression(
            featuresCol="_features",
            labelCol="_target",
            solver="normal",
            tol=1e-12,
            maxIter=1000,
        ),
    ]
    return Pipeline(stages=stages).fit(transactions.select(*features, LABEL))


def evaluate(predictor: Predictor, rows: DataFrame) -> RegressionMetrics:
    """Compute a predictor's regression metrics on rows from :func:`examples`."""
    return grouped_regression_metrics(
        predictor.score(
            checkpoint(aggregate_label_stats(rows, predictor.features, LABEL))
        )
    )


def _elastic_net_penalty(
    predictor: Predictor, rows: DataFrame, label_stddev: float
) -> float:
    """Compute a linear model's elastic-net penalty, which applies to the weights of standardised features."""
    reg_param = predictor.model.getRegParam()
    l1_ratio = predictor.model.getElasticNetParam()
    if not (reg_param and label_stddev):
        return 0.0
    feature_stddevs = with_coordinates(
        rows, predictor.features, predictor.dictionaries
    ).select(*map(stddev_pop, coordinate_columns(len(predictor.features))))
    weights = [
        weight * stddev
        for weight, stddev in zip(predictor.model.coefficients, feature_stddevs.first())
    ]
    l1_penalty = sum(map(abs, weights))
    l2_penalty = sum(weight * weight for weight in weights) / (2 * label_stddev)
    return reg_param * (l1_ratio * l1_penalty + (1 - l1_ratio) * l2_penalty)


def coefficient_report(predictor: Predictor, rows: DataFrame) -> DataFrame:
    """Report a linear model's intercept and coefficients, with its training objective and error metrics."""
    metrics = evaluate(predictor, rows)
    training_summary = {
        "objective": metrics.rmse**2 / 2
        + _elastic_net_penalty(predictor, rows, metrics.label_stddev),
        "training_rows": metrics.row_count,
        "rmse": metrics.rmse,
        "r2": metrics.r2,
    }
    terms = [
        ("intercept", predictor.model.intercept),
        *zip(predictor.features, predictor.model.coefficients),
    ]
    return create_small_dataframe(
        rows.sparkSession,
        [
            {"term": term, "coefficient": coefficient, **training_summary}
            for term, coefficient in terms
        ],
        "term string, coefficient double, objective double, training_rows bigint, rmse double, r2 double",
    )


def importance_report(forest: Predictor, rows: DataFrame) -> DataFrame:
    """Rank a forest's features by importance and report each feature's univariate R squared."""

    def build_entry(feature: str, importance: float) -> dict:
        univariate_metrics = grouped_regression_metrics(
            aggregate_label_stats(rows, [feature], LABEL), "label_mean"
        )
        return {
            "feature": feature,
            "importance": importance,
            "alone_r2": univariate_metrics.r2,
        }

    importances = zip(forest.features, forest.model.featureImportances.toArray())
    entries = run_concurrently(
        rows.sparkSession, (partial(build_entry, *pair) for pair in importances)
    )
    entries.sort(key=lambda entry: (-entry["importance"], entry["feature"]))
    return create_small_dataframe(
        rows.sparkSession,
        [{**entry, "rank": rank} for rank, entry in enumerate(entries, 1)],
        "feature string, importance double, rank int, alone_r2 double",
    )
