"""Co-purchase analysis of product types, for item-to-item recommendations to unknown customers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr

from tillflow.operators.customers import filter_identified_customers
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import rank_rows, top_rows_per_group
from tillflow.runtime import checkpoint

SIMILAR_PRODUCT_COUNT = 5
PRODUCTS_PER_BLOCK = 256


def _count_shared_buyers(purchases_df: DataFrame, width: int) -> DataFrame:
    """Count shared buyers for each pair of different product indices, given distinct ``Customer_ID, number`` rows.

    Each customer's products are collected into one list per catalogue block, and tasks count co-occurrences by
    block matrix multiplication. This limits join fan-out: even a customer who has bought every product produces
    one row per block pair rather than per product pair.
    """
    blocks_df = purchases_df.groupBy(
        "Customer_ID", expr(f"number div {width} * {width} AS block")
    ).agg(collect_list(col("number") % width).alias("places"))

    def to_indicator_matrix(offsets: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(offsets), offsets.flatten().to_numpy().max() + 1))
        matrix[offsets.value_parent_indices(), offsets.flatten()] = 1
        return matrix

    def count_cooccurrences(batches):
        for batch in batches:
            blocks = np.column_stack([batch["block"], batch["other_block"]])
            for (block, other), start, size in zip(
                *np.unique(blocks, return_index=True, return_counts=True, axis=0)
            ):
                tile = batch.slice(start, size)
                counts = to_indicator_matrix(tile["places"]).T @ to_indicator_matrix(
                    tile["other_places"]
                )
                rows, columns = np.nonzero(counts)
                yield pa.record_batch(
                    {
                        "number": block + rows,
                        "other": other + columns,
                        "shared": counts[counts > 0],
                    }
                )

    return (
        blocks_df.join(
            blocks_df.toDF("Customer_ID", "other_block", "other_places"), "Customer_ID"
        )
        .sortWithinPartitions("block", "other_block")
        .mapInArrow(count_cooccurrences, "number bigint, other bigint, shared double")
        .filter("number != other")
        .groupBy("number", "other")
        .agg(expr("bigint(sum(shared)) AS shared_buyers"))
    )


def also_bought(
    transactions: DataFrame,
    count: int = SIMILAR_PRODUCT_COUNT,
    width: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return the ``count`` most similar product types for each product type, breaking ties by name.

    ``similarity`` is the Jaccard index: customers who bought both divided by customers who bought either.
    """
    purchases_df = (
        filter_identified_customers(transactions)
        .selectExpr("Customer_ID", "Product_Type AS product")
        .dropna()
    )
    deduped_df = checkpoint(purchases_df.distinct())
    products_df = rank_rows(
        deduped_df.groupBy("product").agg(F.count("*").alias("buyers")),
        ["product"],
        "number",
        first=0,
    )
    counts_df = checkpoint(
        _count_shared_buyers(
            lookup_join(deduped_df, products_df.drop("buyers"), ["product"]), width
        )
    )
    other_products_df = products_df.toDF("also_bought", "other_buyers", "other")
    pairs_df = lookup_join(
        lookup_join(counts_df, products_df, ["number"]), other_products_df, ["other"]
    ).withColumn(
        "similarity", expr("shared_buyers / (buyers + other_buyers - shared_buyers)")
    )
    top_pairs_df = top_rows_per_group(
        pairs_df, ["product"], [desc("similarity"), "also_bought"], count
    )
    return top_pairs_df.select(
        "product", "rank", "also_bought", "shared_buyers", "similarity"
    )
