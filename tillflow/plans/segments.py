"""Transaction and customer segmentation plans."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import segments
from tillflow.models.segments import Segmenter
from tillflow.plans.dataset import Dataset


def segment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored transactions into three segments and return the assignments."""
    transactions_df = Dataset(spark, data_dir).transactions()
    assignments_df = Segmenter.fit(
        segments.prepare_training_data(transactions_df)
    ).assign(transactions_df)
    return assignments_df.select("ingest_seq", "features", "cluster", "centre")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the fitted segments."""
    training_data = segments.prepare_training_data(
        Dataset(spark, data_dir).transactions()
    )
    return Segmenter.fit(training_data).silhouettes(training_data)


def segment_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by fitted segment and payment method."""
    transactions_df = Dataset(spark, data_dir).transactions()
    return Segmenter.fit(
        segments.prepare_training_data(transactions_df)
    ).payment_profile(transactions_df)


def segment_income_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by fitted segment and income bracket."""
    transactions_df = Dataset(spark, data_dir).transactions()
    return Segmenter.fit(
        segments.prepare_training_data(transactions_df)
    ).income_profile(transactions_df)


def segment_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments deterministically from fixed initial centroids."""
    return segments.fit_deterministic_segments(
        segments.prepare_training_data(Dataset(spark, data_dir).transactions())
    )


def segment_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k from 2 to 6 and flag the value with the best cluster separation."""
    return segments.compare_segment_counts(
        segments.prepare_training_data(Dataset(spark, data_dir).transactions())
    )


def declared_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the customer segments declared in the source data."""
    return segments.declared_segment_silhouettes(
        segments.prepare_training_data(Dataset(spark, data_dir).transactions())
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by payment behaviour."""
    return segments.segment_customers(Dataset(spark, data_dir).transactions())
