"""Recommendation serving: request lookups, unpurchased products, and a cold-start fallback."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, posexplode

from tillflow.functions.constants import array_literal
from tillflow.functions.numbers import parse_number
from tillflow.models.ratings import PAIR_KEY, aggregate_ratings
from tillflow.models.recommender import RECOMMENDATION_COUNT, Recommender
from tillflow.models.splits import holdout_split
from tillflow.operators.cleaning import UNKNOWN
from tillflow.operators.customers import filter_identified_customers
from tillflow.operators.joins import lookup_join
from tillflow.operators.sales import best_sellers
from tillflow.runtime import checkpoint


def recommend_for_requests(
    recommender: Recommender,
    requests: DataFrame,
    top_k: int = RECOMMENDATION_COUNT,
    with_rating_count: bool = False,
) -> DataFrame:
    """Add ``Customer_ID``, a ``status`` and the ``recommended`` products and ``scores`` to each request.

    The status is ``ok``, ``bad_id`` for unparseable ``customer_text``, or ``unknown_customer``; the last two
    get empty arrays. Recommendations are computed once per customer, even for repeated or differently formatted IDs.
    The optional ``rating_count`` column is the number of the customer's ratings used in training.
    """
    parsed_requests = requests.withColumn("Customer_ID", parse_number("customer_text"))
    filtered_model = recommender.for_customers(parsed_requests)
    recommendations = (
        filtered_model.recommend(top_k)
        .groupBy("Customer_ID")
        .agg(expr("sort_array(collect_list(struct(rank, product, score))) AS best"))
        .selectExpr(
            "Customer_ID", "best.product AS recommended", "best.score AS scores"
        )
    )
    if with_rating_count:
        recommendations = recommendations.join(
            filtered_model.customers.select("Customer_ID", "rating_count"),
            "Customer_ID",
        )
    return lookup_join(
        parsed_requests, checkpoint(recommendations), ["Customer_ID"]
    ).selectExpr(
        *requests.columns,
        "Customer_ID",
        """CASE WHEN Customer_ID IS NULL THEN 'bad_id'
                WHEN recommended IS NULL THEN 'unknown_customer'
                ELSE 'ok' END AS status""",
        "coalesce(recommended, array()) AS recommended",
        "coalesce(scores, array()) AS scores",
        *(["coalesce(rating_count, 0) AS rating_count"] if with_rating_count else []),
    )


def recommend_unpurchased_products(
    recommender: Recommender, bought: DataFrame, top_k: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Return each customer's top unpurchased products, with the number eligible as ``candidate_count``.

    ``bought`` holds distinct pairs of ``Customer_ID`` and ``product``. ``Unknown`` is never recommended.
    """
    filtered_model = recommender.without_products(UNKNOWN)
    purchases = lookup_join(
        bought.select(*PAIR_KEY),
        filtered_model.products.select("product"),
        ["product"],
        "inner",
    )
    purchase_counts = purchases.groupBy("Customer_ID").agg(count("*").alias("owned"))
    return (
        filtered_model.recommend(top_k, barred=bought.select(*PAIR_KEY))
        .join(purchase_counts, "Customer_ID", "left")
        .selectExpr(
            "Customer_ID",
            "rank",
            f"{filtered_model.products.count()} - coalesce(owned, 0) AS candidate_count",
            "product",
            "score",
        )
    )


def with_fallback(
    recommender: Recommender,
    customers: DataFrame,
    transactions: DataFrame,
    top_k: int = RECOMMENDATION_COUNT,
) -> DataFrame:
    """Recommend products to ``customers``, falling back to the best sellers in ``transactions`` for unseen ones."""
    customer_ids = checkpoint(
        filter_identified_customers(customers).select("Customer_ID").distinct()
    )
    personalised_df = recommender.for_customers(customer_ids).recommend(top_k)
    popular_products = [
        row.product for row in sorted(best_sellers(transactions, top_k).collect())
    ]
    fallback_df = customer_ids.join(
        recommender.customers, "Customer_ID", "left_anti"
    ).select(
        "Customer_ID",
        posexplode(array_literal(popular_products, "array<string>")).alias(
            "place", "product"
        ),
    )
    return personalised_df.selectExpr(
        "Customer_ID", "rank", "'model' AS source", "product", "score"
    ).union(
        fallback_df.selectExpr(
            "Customer_ID", "place + 1", "'popular'", "product", "double(NULL)"
        )
    )


def holdout_hit_rates(
    transactions: DataFrame, top_k: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Compute the top-k hit rate on held-out purchases and the mean rating of the hits.

    Returns one row for the ``model``, including its cold-start fallback, and one for the ``popular`` baseline.
    Hit rate shows whether the recommendations are relevant, which a low rating error alone does not.
    """
    train_df, test_df = holdout_split(transactions)
    test_pairs = aggregate_ratings(test_df)
    recommendations = with_fallback(
        Recommender.fit(aggregate_ratings(train_df)), test_pairs, train_df, top_k
    )
    popular_products = [row.product for row in best_sellers(train_df, top_k).collect()]
    outcomes = (
        test_pairs.join(recommendations, list(PAIR_KEY), "left")
        .withColumns(
            {
                "model": isnotnull("rank"),
                "popular": col("product").isin(popular_products),
            }
        )
        .unpivot(["row_count", "label_mean"], ["model", "popular"], "strategy", "hit")
    )
    return outcomes.groupBy("strategy").agg(
        expr("sum(row_count) AS test_rows"),
        expr("sum(IF(hit, row_count, 0)) AS hits"),
        expr("sum(IF(hit, row_count, 0)) / sum(row_count) AS hit_rate"),
        expr(
            "sum(IF(hit, row_count * label_mean, NULL)) / sum(IF(hit, row_count, NULL)) AS hit_rating"
        ),
    )
