"""Queries for feature preparation and the naive baselines used to evaluate models."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import training
from tillflow.models import baselines, drift, features, metrics, revenue
from tillflow.models.dictionaries import Dictionaries
from tillflow.operators import cleaning
from tillflow.plans.dataset import Dataset
from tillflow.schema import MESSAGE_KEY


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions with missing model inputs filled with defaults."""
    return cleaning.fill_defaults(Dataset(spark, data_dir).transactions())


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that each model can train on without imputing numeric values."""
    columns = ("ingest_seq", "Age", "Total_Purchases", "Ratings", "Total_Amount")
    df = Dataset(spark, data_dir).transactions().select(*columns)
    return cleaning.explode_training_sets(df).select("training_set", *columns)


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the dictionaries for all categorical model columns."""
    dataset = Dataset(spark, data_dir)
    path = dataset.new_folder("dictionaries")
    features.fit_model_dictionaries(dataset.transactions()).save(path)
    return Dictionaries.load(spark, path).table


def index_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the topic's categorical columns with dictionaries fitted on the store, then decode the product index."""
    dataset = Dataset(spark, data_dir)
    index_cols = {
        "Customer_Segment": "segment_index",
        "Shipping_Method": "shipping_index",
        "Product_Type": "product_index",
    }
    dictionaries = features.fit_model_dictionaries(
        dataset.transactions(), list(index_cols)
    )
    df = cleaning.fill_defaults(dataset.message_records(list(index_cols)))
    for input_col, output_col in index_cols.items():
        df = dictionaries.encode(df, input_col, output_col)
    decoded_df = dictionaries.decode(df, "Product_Type", "product_index", "product")
    return decoded_df.select(*MESSAGE_KEY, *index_cols.values(), "product")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build revenue feature vectors from rows with no missing numeric values."""
    df = (
        Dataset(spark, data_dir)
        .transactions()
        .select("ingest_seq", *revenue.FEATURES, revenue.LABEL)
    )
    assembled_df = features.assemble_features(df, revenue.FEATURES)
    return assembled_df.selectExpr(
        "ingest_seq", "features", f"{revenue.LABEL} AS label"
    )


def ratings_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the customer and product dictionaries, and return each rating with its customer and product index."""
    dataset = Dataset(spark, data_dir)
    return training.build_ratings_matrix(
        dataset.transactions(), dataset.new_folder("ratings")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical feature drift between the store and the topic."""
    dataset = Dataset(spark, data_dir)
    return drift.compute_feature_drift(
        dataset.transactions(), dataset.message_records(features.INPUT_CATEGORIES)
    )


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to the store's mean amount for its age, gender and product category."""
    dataset = Dataset(spark, data_dir)
    feature_cols = revenue.SHOPPER_FEATURES
    predictions = baselines.compute_mean_predictions(
        dataset.transactions(), feature_cols, revenue.LABEL
    )
    records = dataset.message_records(["Transaction_ID", *feature_cols])
    joined_df = baselines.attach_predictions(records, predictions, feature_cols)
    return joined_df.select(*MESSAGE_KEY, "Transaction_ID", *feature_cols, "prediction")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the group-mean baselines for revenue and ratings."""
    return baselines.evaluate_regression_baselines(
        Dataset(spark, data_dir).transactions()
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the per-group majority-class baseline for payment method."""
    outcomes_df = baselines.count_majority_class_outcomes(
        Dataset(spark, data_dir).transactions(),
        baselines.PAYMENT_BASELINE_GROUPS,
        "Payment_Method",
    )
    metrics_df = metrics.classification_metrics(outcomes_df)
    return metrics_df.withColumnsRenamed(
        {"label": "Payment_Method", "label_f1": "method_f1"}
    )
