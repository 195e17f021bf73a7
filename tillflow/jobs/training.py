"""Model training and batch inference jobs."""

from pyspark.sql import DataFrame

from tillflow.models import payment, ratings, revenue, selection
from tillflow.models.recommendations import recommend_for_requests
from tillflow.models.recommender import Recommender
from tillflow.models.suite import TRAINING_FIELDS, ModelSuite, TrainingData
from tillflow.operators.chart_requests import deduplicate_requests
from tillflow.operators.ranking import arrival_order
from tillflow.runtime import checkpoint, run_concurrently
from tillflow.sources.json_records import write_json_records
from tillflow.sources.location import Location

# Maps each predictor name to a function that takes transactions and returns the fitted model.
PREDICTORS = {
    "revenue-forest": lambda df: revenue.fit_forest(revenue.examples(df)),
    "revenue-tuned-forest": lambda df: selection.tune_forest(df)[0],
    "revenue-linear": lambda df: revenue.fit_linear(revenue.examples(df)),
    "revenue-elastic-net": lambda df: revenue.fit_elastic_net(
        revenue.examples(df, revenue.ELASTIC_NET_FEATURES)
    ),
    "shopper-forest": lambda df: revenue.fit_shopper_forest(
        revenue.examples(df, revenue.SHOPPER_FEATURES)
    ),
    "payment": payment.fit_classifier,
}


def train_all_models(
    transactions: DataFrame, output_dir: str, missing_strategy: str = "fill"
) -> DataFrame:
    """Fit and save the segmenter, revenue forest and recommender, and return their training metrics.

    The metrics and the segments' payment and income profiles are also written to ``output_dir/reports``.
    """
    df = checkpoint(transactions.select(*TRAINING_FIELDS))
    training_data = TrainingData.of(df, missing_strategy)
    suite = ModelSuite.fit(training_data)
    reports_dir = f"{output_dir}/reports"
    metrics, *_ = run_concurrently(
        transactions.sparkSession,
        [
            lambda: suite.quality(training_data),
            lambda: suite.save(output_dir),
            lambda: write_json_records(
                suite.segmenter.payment_profile(df), f"{reports_dir}/payment_profile"
            ),
            lambda: write_json_records(
                suite.segmenter.income_profile(df), f"{reports_dir}/income_profile"
            ),
        ],
    )
    write_json_records(metrics.coalesce(1), f"{reports_dir}/quality")
    return metrics


def build_ratings_matrix(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Save the customer and product dictionaries to ``output_dir``, and return ratings with user and item indexes."""
    id_cols = arrival_order(transactions)
    ratings_df = ratings.select_ratings(transactions).select(
        *id_cols, "rating", *ratings.PAIR_KEY
    )
    customers, products = run_concurrently(
        transactions.sparkSession,
        [
            lambda: Location(f"{output_dir}/customers").replace(
                ratings.build_customer_dictionary(ratings_df)
            ),
            lambda: Location(f"{output_dir}/products").replace(
                ratings.build_product_dictionary(ratings_df)
            ),
        ],
    )
    matrix = ratings.index_ratings(ratings_df, customers, products)
    return matrix.select(
        *id_cols, "user_index", "item_index", "rating", *ratings.PAIR_KEY
    )


def answer_logged_requests(
    recommender: Recommender, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Return recommendations for logged requests, one row per request and rank, without retraining.

    Writes the results to ``output_dir/answers`` as JSON records, and requests with invalid IDs to ``output_dir/errors``.
    """
    responses = checkpoint(
        recommend_for_requests(recommender, deduplicate_requests(requests))
    )
    recommendations = responses.selectExpr(
        "*", "posexplode(recommended) AS (place, product)"
    ).selectExpr(
        "request_id",
        "place + 1 AS rank",
        "Customer_ID",
        "product",
        "scores[place] AS score",
    )
    errors = responses.filter("status = 'bad_id'").selectExpr(
        "request_id", "customer_text", "'The customer id is not a number' AS error"
    )
    run_concurrently(
        requests.sparkSession,
        [
            lambda: write_json_records(recommendations, f"{output_dir}/answers"),
            lambda: write_json_records(errors, f"{output_dir}/errors"),
        ],
    )
    return recommendations
