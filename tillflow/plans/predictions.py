"""Training, evaluation and scoring plans for the revenue and payment models, plus the full training job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import training
from tillflow.models import payment, revenue, selection
from tillflow.models.metrics import regression_metrics, with_metrics
from tillflow.models.predictor import Predictor
from tillflow.operators.cleaning import value_or_default
from tillflow.operators.csv_lines import parse_lines
from tillflow.plans.dataset import Dataset
from tillflow.runtime import T, run_concurrently
from tillflow.sources.exports import read_export_lines, read_exports


def _evaluate_while_saving(
    predictor: Predictor, data: Dataset, evaluate: Callable[[], T]
) -> T:
    """Run ``evaluate`` and save the predictor to a new directory concurrently, returning the evaluation result."""
    return run_concurrently(
        data.spark, [evaluate, lambda: predictor.save(data.new_folder("model"))]
    )[0]


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the segmenter, revenue forest and recommender on the CSV exports, and return their metrics."""
    data = Dataset(spark, data_dir)
    return training.train_all_models(
        read_exports(spark, data.exports), data.new_folder("models")
    )


def revenue_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the revenue random forest, and return its training predictions with RMSE and R-squared."""
    data = Dataset(spark, data_dir)
    train_df = data.transactions().select(
        "ingest_seq", *revenue.FEATURES, revenue.LABEL
    )
    forest = revenue.fit_forest(revenue.examples(train_df))
    scored_df = _evaluate_while_saving(
        forest, data, lambda: forest.score_table(train_df)
    )
    predictions_df = scored_df.select(
        "ingest_seq", value_or_default(revenue.LABEL).alias("label"), "prediction"
    )
    metrics = regression_metrics(predictions_df, "label")
    return with_metrics(predictions_df, rmse=metrics.rmse, r2=metrics.r2)


def revenue_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the least-squares revenue model, and return its coefficients."""
    data = Dataset(spark, data_dir)
    examples = revenue.examples(data.transactions())
    model = revenue.fit_linear(examples)
    return _evaluate_while_saving(
        model, data, lambda: revenue.coefficient_report(model, examples)
    ).drop("objective")


def revenue_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the elastic net revenue model, and return its coefficients."""
    data = Dataset(spark, data_dir)
    examples = revenue.examples(data.transactions(), revenue.ELASTIC_NET_FEATURES)
    model = revenue.fit_elastic_net(examples)
    return _evaluate_while_saving(
        model, data, lambda: revenue.coefficient_report(model, examples)
    )


def revenue_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the revenue random forest by importance."""
    examples = revenue.examples(Dataset(spark, data_dir).transactions())
    return revenue.importance_report(revenue.fit_forest(examples), examples)


def revenue_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three revenue models and a mean baseline on a holdout set."""
    return selection.compare_models(Dataset(spark, data_dir).transactions())


def revenue_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree depth of the revenue forest by cross-validation, save the best model and return the trials."""
    data = Dataset(spark, data_dir)
    best_model, trials_df = selection.tune_forest(data.transactions())
    best_model.save(data.new_folder("model"))
    return trials_df


def missing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputing missing values with dropping incomplete rows for the revenue forest and recommender."""
    return selection.compare_missing_policies(Dataset(spark, data_dir).transactions())


def payment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the payment classifier, and return its prediction for every stored transaction."""
    data = Dataset(spark, data_dir)
    classifier = payment.fit_classifier(data.transactions())
    return _evaluate_while_saving(
        classifier,
        data,
        lambda: payment.predict_payment_methods(classifier, data.transactions()),
    )


def payment_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment classifier's confusion matrix on a holdout set."""
    return payment.holdout_confusion_matrix(Dataset(spark, data_dir).transactions())


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the exports with both the original and the reloaded revenue and payment models, for comparison."""
    data = Dataset(spark, data_dir)

    def fit_and_reload(model_name: str) -> tuple[Predictor, Predictor]:
        model = training.PREDICTORS[model_name](data.transactions())
        path = data.new_folder(model_name)
        model.save(path)
        return model, Predictor.load(spark, path)

    (forest, reloaded_forest), (classifier, reloaded_classifier) = run_concurrently(
        spark,
        (
            partial(fit_and_reload, model_name)
            for model_name in ("revenue-forest", "payment")
        ),
    )
    predictors_by_col = {
        "predicted_amount": reloaded_forest,
        "predicted_method": reloaded_classifier,
        "amount_before_save": forest,
        "method_before_save": classifier,
    }
    df = parse_lines(read_export_lines(spark, data.exports))
    for output_col, predictor in predictors_by_col.items():
        df = predictor.score(df, output_col)
    return df.select("line_id", *predictors_by_col)
