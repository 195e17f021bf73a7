"""Non-negative matrix factorisation by alternating least squares, for many customers and skewed data.

Spark ML's ALS minimises the same objective, but shuffles all ratings of a customer or product to one task. A
shop has few product types and a shared walk-in account, so a handful of tasks would hold the entire dataset. Here
repeated ratings are merged into weighted pairs, and the normal equations, which are additive, are aggregated
within each partition. Only fixed-size partial sums are transferred, however skewed the keys are.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tillflow.models.factor_math import (
    indexed_normal_equations,
    solve_non_negative,
    equation_length,
    to_list_array,
    to_matrix,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import rank_rows
from tillflow.runtime import checkpoint

CUSTOMERS_SCHEMA = "Customer_ID double, rating_count bigint, factors array<double>"
PRODUCTS_SCHEMA = (
    "product string, rating_count bigint, item_index int, factors array<double>"
)
BASKET_BATCH_SCHEMA = (
    "Customer_ID array<double>, rating_count array<bigint>, basket_size array<int>, "
    "item_index array<int>, row_count array<bigint>, rating_sum array<double>"
)

# Maximum number of products whose factors are broadcast to every task.
BROADCAST_PRODUCTS = 20_000
# Above this many terms across all tasks, partial sums are aggregated with a shuffle before the driver collects them.
GATHERED_TERMS = 100_000
# Customer factors are solved in batches of about this many pairs.
PAIRS_PER_LOT = 30_000

Factors = tuple[DataFrame, DataFrame]


@dataclass(frozen=True)
class FactorisationSettings:
    """Hyperparameters for the matrix factorisation."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = 42

    def __post_init__(self):
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError("Rank, iterations and regularisation must be positive")


def factorise(pairs: DataFrame, settings: FactorisationSettings) -> Factors:
    """Fit customer and product factors to ``Customer_ID, product, row_count, label_mean`` pairs.

    Products are indexed in code point order. The broadcast and join strategies produce the same factors.
    """
    pairs = pairs.selectExpr(
        "Customer_ID", "product", "row_count", "row_count * label_mean AS rating_sum"
    )
    counts = pairs.groupBy("product").agg(F.sum("row_count").alias("rating_count"))
    products = rank_rows(counts, ["product"], "item_index", first=0).withColumn(
        "factors", _start(settings)
    )
    catalogue = (
        products.filter(col("item_index") <= BROADCAST_PRODUCTS)
        .toArrow()
        .sort_by("item_index")
    )
    if not catalogue:
        raise ValueError("There are no ratings to learn from")
    if len(catalogue) <= BROADCAST_PRODUCTS:
        return _iterate_by_broadcast(pairs, catalogue, settings)
    return _iterate_by_join(pairs, products, settings)


def _start(settings: FactorisationSettings) -> Column:
    """Return initial factors between 0 and 1 that depend only on the seed and the product name."""
    factor_exprs = (
        f"0.5 + xxhash64(product, {i}, {settings.seed}) / pow(2, 64)"
        for i in range(settings.rank)
    )
    return expr(f"array({', '.join(factor_exprs)})")


def _batch_baskets(baskets: DataFrame) -> DataFrame:
    """Pack baskets into one row per batch, with arrays of customers and their flattened entries in the same order.

    Spark converts numeric arrays to Arrow much faster than rows or structs, and every iteration reads all baskets.
    """

    def pack_batches(batches):
        for batch in batches:
            _, starts = np.unique(
                batch["basket"].offsets.to_numpy()[:-1] // PAIRS_PER_LOT,
                return_index=True,
            )
            for start, end in pairwise([*starts, len(batch)]):
                customer_ids, rating_counts, entries = batch[start:end].columns
                fields = {
                    "Customer_ID": customer_ids,
                    "rating_count": rating_counts,
                    "basket_size": entries.value_lengths(),
                }
                fields.update(
                    zip(
                        ("item_index", "row_count", "rating_sum"),
                        entries.flatten().flatten(),
                    )
                )
                yield pa.record_batch(
                    {
                        name: pa.ListArray.from_arrays([0, len(x)], x)
                        for name, x in fields.items()
                    }
                )

    return baskets.mapInArrow(pack_batches, BASKET_BATCH_SCHEMA)


def _iterate_by_broadcast(
    pairs: DataFrame, catalogue: pa.Table, settings: FactorisationSettings
) -> Factors:
    """Run ALS in one pass per iteration: tasks solve their customers' factors and emit partial product equations."""
    spark = pairs.sparkSession
    rank = settings.rank
    regularisation = settings.regularisation
    product_indices = spark.createDataFrame(catalogue.select(["product", "item_index"]))
    # A basket has one entry per product, so its size is bounded by the catalogue size.
    baskets = (
        pairs.join(broadcast(product_indices), "product")
        # Shuffle first: a customer's pairs are spread across partitions, so map-side aggregation would merge very few.
        .repartition("Customer_ID")
        .groupBy("Customer_ID")
        .agg(
            F.sum("row_count").alias("rating_count"),
            expr(
                "collect_list(struct(int(item_index), bigint(row_count), double(rating_sum))) AS basket"
            ),
        )
    )
    basket_batches = checkpoint(_batch_baskets(baskets))
    product_factors = to_matrix(catalogue["factors"].combine_chunks(), rank)

    def solve_customer_factors(batches):
        for batch in batches:
            for customer_ids, rating_counts, *basket_fields in zip(*batch.columns):
                basket_sizes, item_indices, counts, sums = (
                    field.values.to_numpy() for field in basket_fields
                )
                customer_indices = np.repeat(np.arange(len(customer_ids)), basket_sizes)
                equations = indexed_normal_equations(
                    customer_indices,
                    len(customer_ids),
                    item_indices,
                    product_factors,
                    counts,
                    sums,
                )
                customer_fields = {
                    "Customer_ID": customer_ids.values,
                    "rating_count": rating_counts.values,
                }
                yield customer_fields, solve_non_negative(
                    equations, rank, regularisation
                ), customer_indices, item_indices, counts, sums

    def compute_product_equations(batches):
        total = np.zeros((len(product_factors), equation_length(rank)))
        for (
            _,
            customer_factors,
            customer_indices,
            item_indices,
            counts,
            sums,
        ) in solve_customer_factors(batches):
            total += indexed_normal_equations(
                item_indices,
                len(product_factors),
                customer_indices,
                customer_factors,
                counts,
                sums,
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "term": total.ravel()[nonzero_indices]}
        )

    def emit_customer_factors(batches):
        for customer_fields, customer_factors, *_ in solve_customer_factors(batches):
            yield pa.record_batch(
                {**customer_fields, "factors": to_list_array(customer_factors)}
            )

    cell_count = len(product_factors) * equation_length(rank)
    exceeds_collect_limit = (
        basket_batches.rdd.getNumPartitions() * cell_count > GATHERED_TERMS
    )
    for _ in range(settings.iterations):
        partial_sums = basket_batches.mapInArrow(
            compute_product_equations, "cell bigint, term double"
        )
        if exceeds_collect_limit:
            partial_sums = partial_sums.groupBy("cell").agg(expr("sum(term) AS term"))
        product_equations = np.bincount(
            *(column.to_numpy() for column in partial_sums.toArrow().columns),
            cell_count,
        )
        product_factors = solve_non_negative(
            product_equations.reshape(len(product_factors), -1), rank, regularisation
        )

    products = catalogue.drop_columns("factors").append_column(
        "factors", to_list_array(product_factors)
    )
    return (
        checkpoint(basket_batches.mapInArrow(emit_customer_factors, CUSTOMERS_SCHEMA)),
        spark.createDataFrame(products, PRODUCTS_SCHEMA).coalesce(1),
    )


def _solve_factors(
    pairs: DataFrame,
    side: str,
    fixed_factors: DataFrame,
    settings: FactorisationSettings,
) -> DataFrame:
    """Solve the factors of one ``side``, given the other side's ``fixed_factors``, whose first column is the join key."""
    rank = settings.rank
    regularisation = settings.regularisation
    join_key = fixed_factors.columns[0]
    terms = [
        *(
            f"row_count * factors[{i}] * factors[{j}]"
            for i, j in combinations_with_replacement(range(rank), 2)
        ),
        *(f"rating_sum * factors[{i}]" for i in range(rank)),
        "double(row_count)",
    ]
    equations = (
        lookup_join(
            pairs, fixed_factors.select(join_key, "factors"), [join_key], "inner"
        )
        .groupBy(side)
        .agg(
            F.sum("row_count").alias("rating_count"),
            expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS factors"),
        )
    )

    def solve_batches(batches):
        for batch in batches:
            factors = solve_non_negative(
                to_matrix(batch["factors"], equation_length(rank)), rank, regularisation
            )
            yield batch.drop_columns("factors").append_column(
                "factors", to_list_array(factors)
            )

    return checkpoint(equations.mapInArrow(solve_batches, equations.schema))


def _iterate_by_join(
    pairs: DataFrame, products: DataFrame, settings: FactorisationSettings
) -> Factors:
    """Run ALS with two joins and aggregations per iteration, for a catalogue of any size."""
    customer_factors = _solve_factors(pairs, "Customer_ID", products, settings)
    for _ in range(settings.iterations):
        product_factors = _solve_factors(pairs, "product", customer_factors, settings)
        customer_factors = _solve_factors(
            pairs, "Customer_ID", product_factors, settings
        )
    return customer_factors, checkpoint(
        products.drop("factors").join(product_factors.drop("rating_count"), "product")
    )
