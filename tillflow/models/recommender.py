"""Matrix factorisation recommender that predicts ratings and each customer's top product types."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    isnull,
    lit,
    pmod,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.models import factorisation
from tillflow.models.blocks import cogroup_blocks, replicate_per_block
from tillflow.models.factor_math import top_k_by_dot_product, to_matrix
from tillflow.models.factorisation import (
    CUSTOMERS_SCHEMA,
    PRODUCTS_SCHEMA,
    FactorisationSettings,
)
from tillflow.models.metrics import (
    RegressionMetrics,
    grouped_regression_metrics,
    regression_metrics,
    with_metrics,
)
from tillflow.models.ratings import PAIR_KEY, aggregate_ratings, select_ratings
from tillflow.models.splits import holdout_split
from tillflow.operators.joins import fits_in_broadcast, lookup_join
from tillflow.operators.ranking import arrival_order, top_rows_per_group
from tillflow.runtime import checkpoint, run_concurrently
from tillflow.sources import files
from tillflow.sources.location import Location
from tillflow.sources.versions import VersionStore

RECOMMENDATION_COUNT = 5
RECOMMENDATIONS_SCHEMA = "Customer_ID double, rank int, product string, score double"
FACTORS_SCHEMA = "customer_factors array<double>, product_factors array<double>"

# Saved customers are partitioned by a hash of their ID, so small lookups benefit from partition pruning.
CUSTOMERS_PER_BUCKET = 250_000
MAX_BUCKETS = 4096


def _customer_bucket(buckets: int) -> Column:
    return pmod(F.hash("Customer_ID"), lit(buckets)).alias("bucket")


def _product_block() -> Column:
    return expr(f"int(item_index div {factorisation.BROADCAST_PRODUCTS}) AS block")


def _make_top_k_scorer(
    top_k: int, columns: list[str]
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Build the function each task runs to find its customers' top-k products within one product block."""

    def score_batches(
        batches: Iterable[pa.RecordBatch], products: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if not products:
            return
        sorted_products = products.select(["product", "item_index", "factors"]).sort_by(
            "item_index"
        )
        product_names, item_indices, product_factors = (
            column.combine_chunks() for column in sorted_products.columns
        )
        rank = len(product_factors[0])
        for batch in batches:
            customer_matrix = to_matrix(batch["factors"], rank)
            product_matrix = to_matrix(product_factors, rank)
            exclusions = (
                batch["barred"].value_parent_indices().to_numpy(),
                item_indices.to_numpy().searchsorted(
                    batch["barred"].flatten().to_numpy()
                ),
            )
            for rows, positions, items, scores in top_k_by_dot_product(
                customer_matrix, product_matrix, top_k, exclusions
            ):
                recommendations = {
                    "Customer_ID": batch["Customer_ID"].take(rows),
                    "rank": pa.array(positions + 1, pa.int32()),
                    "product": product_names.take(items),
                    "score": scores,
                    "customer_factors": batch["factors"].take(rows),
                    "product_factors": product_factors.take(items),
                }
                yield pa.record_batch(recommendations).select(columns)

    return score_batches


class Catalogue:
    """A model's product table. Size checks and collected factors are cached for reuse across batches."""

    def __init__(self, products: DataFrame):
        self.products = products

    @cached_property
    def fits_in_broadcast(self) -> bool:
        """Whether the whole table is small enough to broadcast."""
        return fits_in_broadcast(self.products)

    @cached_property
    def slice_count(self) -> int:
        """The number of product blocks, each small enough to send to every task."""
        max_index = self.products.selectExpr("coalesce(max(item_index), 0)").first()[0]
        return max_index // factorisation.BROADCAST_PRODUCTS + 1

    @cached_property
    def only_slice(self) -> pa.Table | None:
        """The products collected to the driver if they fit in one block, otherwise ``None``."""
        return (
            self.products.select("product", "item_index", "factors").toArrow()
            if self.slice_count == 1
            else None
        )


@dataclass(frozen=True)
class _SavedTables:
    versions: VersionStore
    version: int
    buckets: int
    customers: DataFrame


@dataclass(frozen=True)
class Recommender:
    """A model stored as customer and product factor tables, keyed by the original IDs and names.

    Lookups take and return the original IDs without separate dictionaries, and neither table has to fit on one machine.
    """

    customers: DataFrame
    catalogue: Catalogue
    saved: _SavedTables | None = None

    @classmethod
    def fit(
        cls, pairs: DataFrame, settings: FactorisationSettings | None = None
    ) -> "Recommender":
        """Factorise the output of :func:`~tillflow.models.ratings.aggregate_ratings`, counting every repeat rating."""
        customers, products = factorisation.factorise(
            pairs, settings or FactorisationSettings()
        )
        return cls(customers, Catalogue(products))

    @property
    def products(self) -> DataFrame:
        """The product factor table."""
        return self.catalogue.products

    @property
    def version(self) -> int | None:
        """The saved version that this recommender was loaded from, if any."""
        return self.saved.version if self.saved else None

    def save(self, path: str) -> int:
        """Save both factor tables as the next version under ``path`` and return the version number.

        Subsequent loads default to this version. Readers of earlier versions are unaffected.
        """
        spark = self.customers.sparkSession
        buckets = (
            min(math.ceil(self.customers.count() / CUSTOMERS_PER_BUCKET), MAX_BUCKETS)
            or 1
        )
        customers = self.customers.select("*", _customer_bucket(buckets)).repartition(
            "bucket"
        )

        def write_version(folder: str) -> None:
            writers = [
                lambda: customers.write.parquet(
                    f"{folder}/customers", mode="overwrite", partitionBy="bucket"
                ),
                lambda: self.products.write.parquet(
                    f"{folder}/products", mode="overwrite"
                ),
                lambda: files.write_text(spark, f"{folder}/buckets", str(buckets)),
            ]
            run_concurrently(spark, writers)

        return VersionStore(spark, path).add(write_version)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Recommender":
        """Load the given version of a recommender from ``path``, defaulting to the latest."""
        version_store = VersionStore(spark, path)
        if (version := version or version_store.latest()) is None:
            raise FileNotFoundError(path)
        folder = version_store.folder(version)
        customers = Location(f"{folder}/customers").read(
            spark, f"{CUSTOMERS_SCHEMA}, bucket int"
        )
        saved = _SavedTables(
            version_store,
            version,
            int(files.read_text(spark, f"{folder}/buckets")),
            customers,
        )
        products = Location(f"{folder}/products").read(spark, PRODUCTS_SCHEMA)
        return cls(customers.drop("bucket"), Catalogue(products), saved)

    def newest(self) -> "Recommender":
        """Load the latest version from this model's source path, or return ``self`` if there is no newer one."""
        if (
            not self.saved
            or (latest := self.saved.versions.latest(self.version)) == self.version
        ):
            return self
        return self.load(self.customers.sparkSession, self.saved.versions.path, latest)

    def factors(self) -> DataFrame:
        """Union the customer and product factor tables, with a ``side`` column identifying the source."""
        customers = self.customers.withColumn("side", lit("customer"))
        products = self.products.withColumn("side", lit("product"))
        combined_df = customers.unionByName(products, allowMissingColumns=True)
        return combined_df.select("side", *PAIR_KEY, "rating_count", "factors")

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add the ``prediction`` and both factor vectors to rows of ``Customer_ID`` and ``product``.

        Rows with an unseen customer or product are dropped, or get a null prediction if ``keep_unknown`` is set.
        """
        join_type = "left" if keep_unknown else "inner"
        products = self.products.selectExpr("product", "factors AS product_factors")
        customers = self.customers.selectExpr(
            "Customer_ID", "factors AS customer_factors"
        )
        joined_df = lookup_join(pairs, customers, ["Customer_ID"], join_type)
        joined_df = lookup_join(
            joined_df,
            products,
            ["product"],
            join_type,
            self.catalogue.fits_in_broadcast,
        )
        dot_product = "aggregate(zip_with(customer_factors, product_factors, (a, b) -> a * b), 0D, (a, b) -> a + b)"
        return joined_df.withColumn("prediction", expr(dot_product))

    def evaluate(self, pairs: DataFrame) -> RegressionMetrics:
        """Compute metrics over all ratings aggregated in ``pairs``, excluding unseen customers and products."""
        return grouped_regression_metrics(self.predict(pairs))

    def for_customers(self, requested_customers: DataFrame) -> "Recommender":
        """Return the model filtered to the ``Customer_ID`` values in ``requested_customers``.

        For a small set of customers, only their buckets of a saved model are read, and no factors are shuffled.
        """
        ids, customers = (
            checkpoint(requested_customers.select("Customer_ID").dropna().distinct()),
            self.customers,
        )
        if self.saved and self.saved.buckets > 1:
            bucket_ids = [
                row.bucket
                for row in ids.select(_customer_bucket(self.saved.buckets))
                .distinct()
                .collect()
            ]
            customers = self.saved.customers.where(col("bucket").isin(bucket_ids)).drop(
                "bucket"
            )
        ids = broadcast(ids) if fits_in_broadcast(ids) else ids
        return Recommender(
            customers.join(ids, "Customer_ID", "left_semi"), self.catalogue
        )

    def without_products(self, *product_names: str) -> "Recommender":
        """Return the model with the given products removed, so they are never recommended."""
        return Recommender(
            self.customers,
            Catalogue(self.products.where(~col("product").isin(*product_names))),
        )

    def recommend(
        self,
        top_k: int = RECOMMENDATION_COUNT,
        barred: DataFrame | None = None,
        with_factors: bool = False,
    ) -> DataFrame:
        """Rank each customer's top-k products, breaking ties by name and excluding the pairs in ``barred``.

        Each task scores its customers against the catalogue by matrix multiplication and emits only the top k. A
        catalogue too large to send to every task is cogrouped with the customers in blocks, and the per-block
        results are then merged.
        """
        schema = StructType.fromDDL(
            f"{RECOMMENDATIONS_SCHEMA}, {FACTORS_SCHEMA}"
            if with_factors
            else RECOMMENDATIONS_SCHEMA
        )
        customers = self._customers_by_slice(barred)
        scorer = _make_top_k_scorer(top_k, schema.names)
        if (collected_products := self.catalogue.only_slice) is not None:
            return customers.mapInArrow(
                lambda batches: scorer(batches, collected_products), schema
            )
        empty_table = to_arrow_schema(schema).empty_table()

        def score_cogroup(customer_group: pa.Table, products: pa.Table) -> pa.Table:
            scored_batches = list(scorer(customer_group.to_batches(), products))
            return (
                pa.Table.from_batches(scored_batches) if scored_batches else empty_table
            )

        product_blocks = self.products.select(
            "product", "item_index", "factors", _product_block()
        )
        cogrouped = cogroup_blocks(
            customers, product_blocks, ["Customer_ID"], self.customers.count()
        )
        top_per_block = cogrouped.applyInArrow(score_cogroup, schema)
        return top_rows_per_group(
            top_per_block, ["Customer_ID"], [desc("score"), "product"], top_k
        )

    def _customers_by_slice(self, barred: DataFrame | None) -> DataFrame:
        """Return one row per customer and product block, with the excluded item indices in ``barred``.

        The ``block`` column is added only if there are multiple blocks.
        """
        customers = self.customers.select("Customer_ID", "factors")
        join_keys = ["Customer_ID"]
        if is_multi_block := self.catalogue.slice_count > 1:
            customers = replicate_per_block(customers, self.catalogue.slice_count)
            join_keys = [*join_keys, "block"]
        if barred is None:
            return customers.withColumn("barred", lit(None).cast("array<int>"))
        items = self.products.select("product", "item_index", _product_block())
        exclusions = lookup_join(
            barred,
            items,
            ["product"],
            "inner",
            not is_multi_block or self.catalogue.fits_in_broadcast,
        )
        # The collected arrays are bounded by the block size.
        return customers.join(
            exclusions.groupBy(*join_keys).agg(
                collect_set("item_index").alias("barred")
            ),
            join_keys,
            "left",
        )


def holdout_predictions(
    transactions: DataFrame, settings: FactorisationSettings | None = None
) -> DataFrame:
    """Fit on the training split and predict held-out ratings, flagging unseen customers or products as ``cold``.

    Cold-start rows are excluded from ``rmse`` and ``baseline_rmse``, the error of predicting the mean training rating.
    """
    train_df, test_df = holdout_split(transactions)
    train_pairs = aggregate_ratings(train_df)
    test_ratings = select_ratings(test_df).select(
        *arrival_order(test_df), *PAIR_KEY, "rating"
    )
    predictions = Recommender.fit(train_pairs, settings).predict(
        test_ratings, keep_unknown=True
    )
    is_cold_start = isnull("prediction").alias("cold")
    scored_df = checkpoint(
        predictions.select(
            *arrival_order(test_df), "rating", is_cold_start, "prediction"
        )
    )
    metrics = regression_metrics(scored_df, "rating")
    mean_rating = grouped_regression_metrics(train_pairs, "label_mean").label_mean
    return with_metrics(
        scored_df,
        rmse=metrics.rmse,
        baseline_rmse=metrics.rmse_of_constant(mean_rating),
    )
