"""Customer ratings of product types: raw rows, customer-product aggregates, and an indexed matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, format_string

from tillflow.models.metrics import aggregate_label_stats
from tillflow.operators.cleaning import value_or_default
from tillflow.operators.customers import filter_identified_customers
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import rank_rows
from tillflow.runtime import checkpoint

PAIR_KEY = ("Customer_ID", "product")


def select_purchases(transactions: DataFrame) -> DataFrame:
    """Return rows that have a customer ID, adding the product type as ``product`` (``Unknown`` if missing)."""
    return filter_identified_customers(transactions).withColumn(
        "product", value_or_default("Product_Type")
    )


def select_ratings(transactions: DataFrame) -> DataFrame:
    """Return the rows of :func:`select_purchases` with a ``rating`` column (0 if missing)."""
    return select_purchases(transactions).withColumn(
        "rating", value_or_default("Ratings")
    )


def aggregate_ratings(transactions: DataFrame) -> DataFrame:
    """Compute the rating count, mean and variance per customer and product, used to train the recommender."""
    return checkpoint(
        aggregate_label_stats(select_ratings(transactions), PAIR_KEY, "rating")
    )


def build_customer_dictionary(ratings: DataFrame) -> DataFrame:
    """Index customers from 0 by descending row count, breaking ties by the ID compared as a string."""
    counts = ratings.groupBy("Customer_ID").agg(count("*").alias("row_count"))
    sort_order = [desc("row_count"), "id_text", "Customer_ID"]
    with_id_text = counts.withColumn("id_text", format_string("%.20f", "Customer_ID"))
    return rank_rows(with_id_text, sort_order, "user_index", first=0).drop("id_text")


def build_product_dictionary(ratings: DataFrame) -> DataFrame:
    """Index products from 0 by descending row count, breaking ties by name in code point order."""
    counts = ratings.groupBy("product").agg(count("*").alias("row_count"))
    return rank_rows(counts, [desc("row_count"), "product"], "item_index", first=0)


def index_ratings(
    ratings: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``user_index`` and ``item_index``, the dense integer IDs required by tools such as Spark ML's ALS."""
    with_item_index = lookup_join(
        ratings, products.select("product", "item_index"), ["product"]
    )
    return lookup_join(
        with_item_index, customers.select("Customer_ID", "user_index"), ["Customer_ID"]
    )
