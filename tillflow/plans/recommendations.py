"""Training, evaluation and serving plans for the product recommender."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import training
from tillflow.models import recommendations
from tillflow.models.metrics import with_metrics
from tillflow.models.ratings import PAIR_KEY, select_purchases, aggregate_ratings
from tillflow.models.recommender import Recommender, holdout_predictions
from tillflow.plans.dataset import Dataset
from tillflow.streaming.running import await_queries
from tillflow.streaming.scoring import (
    RECOMMENDATION_RESPONSE_SCHEMA,
    serve_recommendations,
)


def _fit_and_reload_recommender(
    data: Dataset, ratings_df: DataFrame | None = None
) -> Recommender:
    """Fit, save and reload a recommender. ``ratings_df`` defaults to the store's aggregated ratings."""
    path = data.new_folder("recommender")
    Recommender.fit(
        aggregate_ratings(data.transactions()) if ratings_df is None else ratings_df
    ).save(path)
    return Recommender.load(data.spark, path)


def recommender_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the recommender, and return its latent factors and training RMSE."""
    data = Dataset(spark, data_dir)
    ratings_df = aggregate_ratings(data.transactions())
    recommender = _fit_and_reload_recommender(data, ratings_df)
    return with_metrics(
        recommender.factors(), rmse=recommender.evaluate(ratings_df).rmse
    )


def recommender_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recommender on held-out ratings."""
    return holdout_predictions(Dataset(spark, data_dir).transactions())


def recommender_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit rates of the recommender and a best-seller baseline on held-out purchases."""
    return recommendations.holdout_hit_rates(Dataset(spark, data_dir).transactions())


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each distinct customer-product pair on the topic where the model knows both."""
    data = Dataset(spark, data_dir)
    pairs_df = (
        select_purchases(data.message_records(["Customer_ID", "Product_Type"]))
        .select(*PAIR_KEY)
        .distinct()
    )
    predictions_df = _fit_and_reload_recommender(data).predict(pairs_df)
    return predictions_df.select(
        *PAIR_KEY, "prediction", "customer_factors", "product_factors"
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top five recommendations for each logged request for a known customer."""
    data = Dataset(spark, data_dir)
    recommender = _fit_and_reload_recommender(data)
    return training.answer_logged_requests(
        recommender, data.recommend_requests(), data.new_folder("lookups")
    )


def recommend_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and save the top five recommendations per customer, so serving only needs a table read."""
    data = Dataset(spark, data_dir)
    return data.new_table("recommendations").replace(
        _fit_and_reload_recommender(data).recommend(with_factors=True)
    )


def recommend_unbought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five product types per customer, excluding those they have already purchased."""
    data = Dataset(spark, data_dir)
    ratings_df = aggregate_ratings(data.transactions())
    return recommendations.recommend_unpurchased_products(
        _fit_and_reload_recommender(data, ratings_df), bought=ratings_df
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer on the topic, falling back to best sellers for cold-start customers."""
    data = Dataset(spark, data_dir)
    customers_df = data.message_records(["Customer_ID"])
    return recommendations.with_fallback(
        _fit_and_reload_recommender(data), customers_df, data.transactions()
    )


def stream_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of recommendation requests with exactly-once semantics."""
    data = Dataset(spark, data_dir)
    recommender = _fit_and_reload_recommender(data)
    response_table = data.new_table("answers")
    requests_df = data.recommend_request_stream()
    await_queries(
        serve_recommendations(
            requests_df, recommender, response_table, data.new_folder("checkpoint")
        )
    )
    responses_df = response_table.read(spark, RECOMMENDATION_RESPONSE_SCHEMA)
    return responses_df.select(
        "request_id", "Customer_ID", "status", "recommended", "scores"
    )
