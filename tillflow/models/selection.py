"""Model selection and hyperparameter tuning based on held-out error."""

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from tillflow.models import revenue
from tillflow.models.metrics import RegressionMetrics, regression_metrics
from tillflow.models.predictor import Predictor
from tillflow.models.ratings import aggregate_ratings
from tillflow.models.recommender import Recommender
from tillflow.models.splits import assign_fold, holdout_split, is_held_out
from tillflow.operators.cleaning import REQUIRED_NUMBERS, drop_incomplete
from tillflow.runtime import checkpoint, run_concurrently, create_small_dataframe

DEPTHS = (2, 5, 8)
FOLDS = 3


def _evaluate_mean_baseline(training: DataFrame, test: DataFrame) -> RegressionMetrics:
    label_mean = training.agg(avg(revenue.LABEL)).first()[0]
    if label_mean is None or test.isEmpty():
        raise ValueError("There are too few rows to both train and test on")
    return regression_metrics(
        test.withColumn("prediction", lit(label_mean)), revenue.LABEL
    )


def compare_models(transactions: DataFrame) -> DataFrame:
    """Evaluate the three revenue models and a mean baseline on held-out data, flagging the lowest RMSE as ``best``."""
    spark = transactions.sparkSession
    examples_df = revenue.examples(
        transactions, revenue.ELASTIC_NET_FEATURES, held_out=is_held_out(transactions)
    )
    training = examples_df.filter("NOT held_out")
    test = examples_df.filter("held_out")
    trials = {
        "mean": lambda: _evaluate_mean_baseline(training, test),
        "linear": lambda: revenue.evaluate(revenue.fit_linear(training), test),
        "forest": lambda: revenue.evaluate(revenue.fit_forest(training), test),
        "elastic_net": lambda: revenue.evaluate(
            revenue.fit_elastic_net(training), test
        ),
    }
    results = dict(zip(trials, run_concurrently(spark, trials.values())))
    best_model = min(results, key=lambda name: (results[name].rmse, name))
    train_row_count = training.count()
    return create_small_dataframe(
        spark,
        [
            {
                "model": name,
                "train_rows": train_row_count,
                "test_rows": metrics.row_count,
                "rmse": metrics.rmse,
                "r2": metrics.r2,
                "best": name == best_model,
            }
            for name, metrics in results.items()
        ],
        "model string, train_rows bigint, test_rows bigint, rmse double, r2 double, best boolean",
    )


def tune_forest(
    transactions: DataFrame, depths: tuple[int, ...] = DEPTHS, folds: int = FOLDS
) -> tuple[Predictor, DataFrame]:
    """Cross-validate the forest's max depth. Return the best model, refitted on all rows, and each trial's RMSE.

    The source is scanned once for all folds. Folds run concurrently, and each reuses its data across depths.
    """
    spark = transactions.sparkSession
    examples_df = revenue.examples(transactions, fold=assign_fold(transactions, folds))
    splits = [
        (examples_df.filter(f"fold != {fold}"), examples_df.filter(f"fold = {fold}"))
        for fold in range(folds)
    ]
    baselines = run_concurrently(
        spark, (partial(_evaluate_mean_baseline, *split) for split in splits)
    )

    def evaluate_fold(training: DataFrame, test: DataFrame) -> list[float]:
        return [
            revenue.evaluate(forest, test).rmse
            for forest in revenue.fit_forests(training, depths)
        ]

    rmse_by_fold = run_concurrently(
        spark, (partial(evaluate_fold, *split) for split in splits)
    )
    trial_rmse = {
        (depth, fold): rmse
        for fold in range(folds)
        for depth, rmse in zip(depths, rmse_by_fold[fold])
    }
    mean_rmse = {
        depth: fmean(trial_rmse[depth, fold] for fold in range(folds))
        for depth in depths
    }
    best_depth = min(depths, key=lambda depth: (mean_rmse[depth], depth))
    report_df = create_small_dataframe(
        spark,
        [
            {
                "max_depth": depth,
                "fold": fold,
                "test_rows": baselines[fold].row_count,
                "baseline_rmse": baselines[fold].rmse,
                "rmse": trial_rmse[depth, fold],
                "mean_rmse": mean_rmse[depth],
                "chosen": depth == best_depth,
            }
            for depth, fold in sorted(trial_rmse)
        ],
        "max_depth int, fold int, test_rows bigint, baseline_rmse double, rmse double, mean_rmse double, "
        "chosen boolean",
    )
    return revenue.fit_forest(examples_df, max_depth=best_depth), report_df


def _apply_missing_policies(
    df: DataFrame, required_cols: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return training data for the fill and drop policies. Fill is a no-op here, as models impute their own inputs."""
    return df, drop_incomplete(df, required_cols)


def compare_missing_policies(transactions: DataFrame) -> DataFrame:
    """Compare held-out RMSE of the revenue forest and recommender when incomplete rows are imputed or dropped.

    Both policies are evaluated on the same test set: complete rows that the models from both policies can score.
    """
    training, test = holdout_split(transactions)

    def evaluate_revenue() -> list[RegressionMetrics]:
        columns = (*REQUIRED_NUMBERS["revenue"], revenue.LABEL)
        test_examples_df = revenue.examples(drop_incomplete(test, columns))
        forests = (
            revenue.fit_forest(revenue.examples(df))
            for df in _apply_missing_policies(training, columns)
        )
        return [revenue.evaluate(forest, test_examples_df) for forest in forests]

    def evaluate_recommender() -> list[RegressionMetrics]:
        columns = REQUIRED_NUMBERS["recommender"]
        fill_model, drop_model = (
            Recommender.fit(aggregate_ratings(df))
            for df in _apply_missing_policies(training, columns)
        )
        ratings_df = aggregate_ratings(drop_incomplete(test, columns))
        common_ratings_df = checkpoint(
            drop_model.predict(ratings_df).select(*ratings_df.columns)
        )
        return [fill_model.evaluate(common_ratings_df), drop_model.evaluate(ratings_df)]

    results = run_concurrently(
        transactions.sparkSession, [evaluate_revenue, evaluate_recommender]
    )
    return create_small_dataframe(
        transactions.sparkSession,
        [
            {
                "model": model,
                "policy": policy,
                "test_rows": metrics.row_count,
                "rmse": metrics.rmse,
            }
            for model, policy_metrics in zip(("revenue", "recommender"), results)
            for policy, metrics in zip(("fill", "drop"), policy_metrics)
        ],
        "model string, policy string, test_rows bigint, rmse double",
    )
