"""Tests for the recommender: linear algebra, broadcast and join-based fitting, and top-N recommendations."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tests.support import (
    run_sql,
    assert_same_rows,
    connect_duckdb,
    transactions,
    collect_tuples,
)
from tillflow.jobs import training
from tillflow.models import blocks, factor_math, factorisation, recommendations
from tillflow.models.factorisation import FactorisationSettings
from tillflow.models.metrics import regression_metrics
from tillflow.models.ratings import aggregate_ratings
from tillflow.models.recommender import Catalogue, Recommender
from tillflow.models.splits import holdout_split
from tillflow.plans import recommendations as queries
from tillflow.plans.dataset import Dataset
from tillflow.plans.features import ratings_matrix
from tillflow.runtime import create_small_dataframe

RATINGS_SQL = """
SELECT ingest_seq, Customer_ID, Product_Type AS product, Ratings AS rating FROM filled WHERE isfinite(Customer_ID)
"""
LOOKUPS_SQL = r"""
SELECT DISTINCT request_id,
       CASE WHEN regexp_full_match(customer_text, ' *[\d.e]+ *') THEN customer_text::DOUBLE END AS Customer_ID
FROM recommend_requests
"""


@pytest.fixture(scope="module")
def ratings(shop):
    return run_sql(shop, RATINGS_SQL).to_pandas()


@pytest.fixture(scope="module")
def pairs(spark, awkward_dir):
    return aggregate_ratings(Dataset(spark, awkward_dir).transactions())


@pytest.fixture(scope="module")
def recommender(pairs):
    return Recommender.fit(pairs)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def brute_force_recommendations(recommender, is_candidate=lambda customer, name: True):
    """Score every customer-product pair and return each customer's top five ``(Customer_ID, rank, product, score)``."""
    products = collect_tuples(recommender.products, "product", "factors")
    recs = []
    for customer, user_vec in sorted(
        collect_tuples(recommender.customers, "Customer_ID", "factors")
    ):
        scores = sorted(
            (-np.dot(user_vec, item_vec), name)
            for name, item_vec in products
            if is_candidate(customer, name)
        )
        recs += [
            (customer, rank, name, pytest.approx(-score))
            for rank, (score, name) in enumerate(scores[:5], 1)
        ]
    return recs


def collect_recommendations(recs_df):
    return sorted(collect_tuples(recs_df, "Customer_ID", "rank", "product", "score"))


def assert_scores_track_customer_ratings(recs_pdf, ratings):
    """Assert that customers' mean scores correlate with their mean ratings, to catch misaligned IDs and factors."""
    scores = recs_pdf.groupby("Customer_ID").score.mean().astype(float)
    assert scores.corr(ratings.groupby("Customer_ID").rating.mean()) > 0.5


@pytest.mark.parametrize("block_exchanges", [0, factor_math.BLOCK_EXCHANGES])
def test_solver_finds_optimal_non_negative_solution(monkeypatch, block_exchanges):
    monkeypatch.setattr(factor_math, "BLOCK_EXCHANGES", block_exchanges)
    rng = np.random.default_rng(3)
    group_ids = np.repeat(np.arange(60), 3)
    fixed_factors = rng.normal(size=(180, 4))
    counts = rng.integers(1, 5, 180)
    means = rng.normal(size=180)
    equations = factor_math.normal_equations(
        group_ids, 60, fixed_factors, counts, counts * means
    )

    for i, solution in enumerate(factor_math.solve_non_negative(equations, 4, 0.1)):
        inputs, labels = (
            np.repeat(arr[group_ids == i], counts[group_ids == i], 0)
            for arr in (fixed_factors, means)
        )
        matrix, rhs = (
            inputs.T @ inputs + 0.1 * len(labels) * np.eye(4),
            inputs.T @ labels,
        )
        candidates = []
        for free_mask in map(np.array, product([False, True], repeat=4)):
            candidates.append(np.zeros(4))
            candidates[-1][free_mask] = np.linalg.solve(
                matrix[free_mask][:, free_mask], rhs[free_mask]
            )
        expected = min(
            (x for x in candidates if x.min() >= 0),
            key=lambda x: x @ matrix @ x / 2 - rhs @ x,
        )
        assert solution == pytest.approx(expected, abs=1e-9)


def test_join_and_broadcast_fitting_produce_same_factors(pairs, monkeypatch, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    settings = FactorisationSettings(rank=3, iterations=2)
    broadcast_model = Recommender.fit(pairs, settings)
    monkeypatch.setattr(factorisation, "BROADCAST_PRODUCTS", 5)
    join_model = Recommender.fit(pairs, settings)
    assert_same_rows(join_model.customers, broadcast_model.customers)
    assert_same_rows(join_model.products, broadcast_model.products)


def test_factors_do_not_depend_on_partitioning(
    spark, awkward_dir, recommender, setting, monkeypatch
):
    setting("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(factorisation, "GATHERED_TERMS", 0)
    refitted_model = Recommender.fit(
        aggregate_ratings(Dataset(spark, awkward_dir).transactions())
    )
    assert_same_rows(refitted_model.factors(), recommender.factors())


@pytest.mark.parametrize("slice_size", [7, factorisation.BROADCAST_PRODUCTS])
def test_recommendations_match_brute_force(recommender, pairs, monkeypatch, slice_size):
    monkeypatch.setattr(factorisation, "BROADCAST_PRODUCTS", slice_size)
    monkeypatch.setattr(factor_math, "SCORES_PER_STEP", 50)
    model = Recommender(recommender.customers, Catalogue(recommender.products))
    purchases = collect_tuples(pairs, "Customer_ID", "product")
    assert collect_recommendations(model.recommend()) == brute_force_recommendations(
        model
    )
    assert collect_recommendations(
        recommendations.recommend_unpurchased_products(model, pairs)
    ) == brute_force_recommendations(
        model,
        lambda customer, name: name != "Unknown" and (customer, name) not in purchases,
    )


def test_multi_slice_catalogue_is_not_collected_to_driver(
    recommender, monkeypatch, fetched_columns
):
    monkeypatch.setattr(factorisation, "BROADCAST_PRODUCTS", 3)
    monkeypatch.setattr(blocks, "ROWS_PER_LOT", 10)
    model_with_gap = Recommender(
        recommender.customers,
        Catalogue(recommender.products.where("item_index div 3 != 1")),
    )
    recs = collect_recommendations(
        model_with_gap.recommend(with_factors=True).drop(
            "customer_factors", "product_factors"
        )
    )
    assert "factors" not in fetched_columns
    assert recs == brute_force_recommendations(model_with_gap)


def test_ties_break_by_name_and_purchased_products_are_excluded(spark):
    records = [
        {"Customer_ID": 1, "Product_Type": name} for name in ("b", "a", None)
    ] + [{"Customer_ID": 2}]
    pairs = aggregate_ratings(transactions(spark, records))
    recommender = Recommender.fit(pairs, FactorisationSettings(iterations=1))
    assert collect_recommendations(recommender.recommend())[:3] == [
        (1, 1, "Unknown", 0),
        (1, 2, "a", 0),
        (1, 3, "b", 0),
    ]
    assert sorted(
        collect_tuples(
            recommendations.recommend_unpurchased_products(recommender, pairs)
        )
    ) == [
        (2, 1, 2, "a", 0),
        (2, 2, 2, "b", 0),
    ]


def test_lookups_return_recommendations_for_requested_customer(
    spark, awkward_dir, recommender, tmp_path
):
    recommender.save(str(tmp_path / "model"))
    loaded_model = Recommender.load(spark, str(tmp_path / "model"))
    requests_df = Dataset(spark, awkward_dir).recommend_requests()
    responses_df = training.answer_logged_requests(
        loaded_model, requests_df, str(tmp_path)
    )

    lookups = sorted(
        zip(*run_sql(connect_duckdb(awkward_dir), LOOKUPS_SQL).to_pydict().values())
    )
    expected_recs = brute_force_recommendations(recommender)
    assert sorted(
        collect_tuples(
            responses_df, "request_id", "Customer_ID", "rank", "product", "score"
        )
    ) == [
        (request, *rec)
        for request, customer in lookups
        for rec in expected_recs
        if rec[0] == customer
    ]
    assert_same_rows(
        spark.read.json(str(tmp_path / "answers"), responses_df.schema), responses_df
    )
    errors_df = spark.read.json(str(tmp_path / "errors"))
    assert sorted(collect_tuples(errors_df, "request_id")) == [
        (request,) for request, customer in lookups if customer is None
    ]


def test_unknown_or_invalid_customer_ids_return_no_recommendations(spark, recommender):
    requests_df = create_small_dataframe(
        spark, [{"customer_text": "0"}, {"customer_text": "x"}], "customer_text string"
    )
    assert sorted(
        collect_tuples(recommendations.recommend_for_requests(recommender, requests_df))
    ) == [
        ("0", 0, "unknown_customer", [], []),
        ("x", None, "bad_id", [], []),
    ]


def test_hit_rate_counts_recommended_holdout_purchases(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    store = Dataset(spark, awkward_dir).transactions()
    test = run_sql(connection, f"{RATINGS_SQL} AND ingest_seq % 5 = 0").to_pandas()
    popular = run_sql(
        connection,
        """SELECT Product_Type FROM stored WHERE ingest_seq % 5 <> 0 AND Product_Type IS NOT NULL
           GROUP BY 1 ORDER BY round(coalesce(sum(Total_Amount), 0), 4) DESC, 1 LIMIT 5""",
    )[0].to_pylist()
    recs_by_customer = defaultdict(list)
    for customer, _, name, _ in brute_force_recommendations(
        Recommender.fit(aggregate_ratings(holdout_split(store)[0]))
    ):
        recs_by_customer[customer].append(name)
    hits = {
        "model": test[
            [
                row.product in recs_by_customer.get(row.Customer_ID, popular)
                for row in test.itertuples()
            ]
        ],
        "popular": test[test["product"].isin(popular)],
    }
    assert {
        strategy: metrics
        for strategy, *metrics in collect_tuples(
            queries.recommender_hit_rate(spark, awkward_dir)
        )
    } == {
        strategy: pytest.approx(
            [len(test), len(rows), len(rows) / len(test), rows.rating.mean()]
        )
        for strategy, rows in hits.items()
    }


def test_empty_ratings_or_invalid_settings_raise(spark, empty_dir):
    with pytest.raises(ValueError, match="no ratings"):
        queries.recommender_fit(spark, empty_dir)
    with pytest.raises(ValueError, match="positive"):
        FactorisationSettings(regularisation=0)


@pytest.mark.query("recommender_fit")
def test_fit_reports_correct_rmse_and_beats_customer_mean_baseline(result, ratings):
    result_pdf = result.toPandas()
    customers = result_pdf[result_pdf.side == "customer"].set_index("Customer_ID")
    products = result_pdf[result_pdf.side == "product"].set_index("product")
    user_vecs = np.stack(customers.factors[ratings.Customer_ID])
    item_vecs = np.stack(products.factors[ratings["product"]])
    expected_rmse = rmse((user_vecs * item_vecs).sum(axis=1) - ratings.rating)

    assert (
        customers.rating_count.to_dict() == ratings.Customer_ID.value_counts().to_dict()
    )
    assert (
        products.rating_count.to_dict() == ratings["product"].value_counts().to_dict()
    )
    assert user_vecs.shape[1] == 10 and min(user_vecs.min(), item_vecs.min()) >= 0
    assert result_pdf.rmse.unique() == pytest.approx([expected_rmse])
    assert expected_rmse < rmse(
        ratings.groupby("Customer_ID").rating.transform("mean") - ratings.rating
    )


@pytest.mark.query("recommender_holdout")
def test_holdout_rmse_beats_mean_baseline_and_matches_spark_als(
    result, spark, shop_dir, ratings
):
    train = ratings[ratings.ingest_seq % 5 != 0]
    test = ratings[ratings.ingest_seq % 5 == 0]
    test = test.assign(
        cold=~(
            test.Customer_ID.isin(train.Customer_ID)
            & test["product"].isin(train["product"])
        )
    )
    result_pdf = result.toPandas()
    warm_pdf = result_pdf[~result_pdf.cold]

    assert (
        len(result_pdf)
        == len(test)
        == len(result_pdf.merge(test, on=["ingest_seq", "rating", "cold"]))
    )
    assert (
        result_pdf.prediction.isna().equals(result_pdf.cold)
        and warm_pdf.prediction.min() >= 0
    )
    assert result_pdf.rmse.unique() == pytest.approx(
        [rmse(warm_pdf.prediction - warm_pdf.rating)]
    )
    assert result_pdf.baseline_rmse.unique() == pytest.approx(
        [rmse(train.rating.mean() - warm_pdf.rating)]
    )
    assert result_pdf.rmse[0] < result_pdf.baseline_rmse[0]

    train_df, test_df = holdout_split(ratings_matrix(spark, shop_dir))
    als = ALS(
        userCol="user_index",
        itemCol="item_index",
        nonnegative=True,
        coldStartStrategy="drop",
        seed=1,
    )
    als_predictions = als.fit(train_df).transform(test_df)
    assert (
        result_pdf.rmse[0] <= 1.02 * regression_metrics(als_predictions, "rating").rmse
    )


@pytest.mark.query("predict_ratings")
def test_predicts_ratings_only_for_known_customers_and_products(result, shop, ratings):
    expected = run_sql(
        shop,
        "SELECT Customer_ID, coalesce(Product_Type, 'Unknown') AS product FROM decoded_messages",
    )
    expected = expected.to_pandas().drop_duplicates()
    expected = expected[
        expected.Customer_ID.isin(ratings.Customer_ID)
        & expected["product"].isin(ratings["product"])
    ]
    result_pdf = result.toPandas()

    assert len(result_pdf) == len(expected) == len(result_pdf.merge(expected))
    dot_products = (
        np.stack(result_pdf.customer_factors) * np.stack(result_pdf.product_factors)
    ).sum(axis=1)
    assert result_pdf.prediction.to_numpy() == pytest.approx(dot_products)
    rated_pdf = result_pdf.merge(ratings)
    assert rmse(rated_pdf.prediction - rated_pdf.rating) < rated_pdf.rating.std(ddof=0)


@pytest.mark.query("recommend_all_customers")
def test_recommends_five_products_per_customer(result, ratings):
    result_pdf = result.toPandas().sort_values(["Customer_ID", "rank"])
    assert (
        result_pdf["rank"].tolist() == [1, 2, 3, 4, 5] * ratings.Customer_ID.nunique()
    )
    dot_products = (
        np.stack(result_pdf.customer_factors) * np.stack(result_pdf.product_factors)
    ).sum(axis=1)
    assert result_pdf.score.to_numpy() == pytest.approx(dot_products)
    assert_scores_track_customer_ratings(result_pdf, ratings)


@pytest.mark.query("recommend_unbought_products")
def test_unpurchased_recommendations_exclude_purchase_history(result, ratings):
    catalogue = set(ratings["product"]) - {"Unknown"}
    candidate_counts = ratings.groupby("Customer_ID")["product"].agg(
        lambda purchases: len(catalogue - set(purchases))
    )
    result_pdf = result.toPandas()

    assert result_pdf.merge(ratings).empty and set(result_pdf["product"]) <= catalogue
    assert (
        result_pdf.candidate_count.tolist()
        == candidate_counts[result_pdf.Customer_ID].tolist()
    )
    assert (
        result_pdf.Customer_ID.value_counts().to_dict()
        == candidate_counts[candidate_counts > 0].clip(upper=5).to_dict()
    )
    assert_scores_track_customer_ratings(result_pdf, ratings)


@pytest.mark.query("recommend_with_fallback")
def test_unknown_customers_fall_back_to_popular_products(result, shop, ratings):
    customer_ids = (
        run_sql(shop, "SELECT DISTINCT Customer_ID FROM decoded_messages")
        .to_pandas()
        .Customer_ID.dropna()
    )
    sales = (
        run_sql(shop, "SELECT Product_Type, Total_Amount FROM stored")
        .to_pandas()
        .groupby("Product_Type")
        .sum()
    )
    result_pdf = result.toPandas().sort_values(["Customer_ID", "rank"])
    popular = result_pdf[result_pdf.source == "popular"]

    assert result_pdf.Customer_ID.tolist() == sorted(customer_ids.repeat(5))
    assert (result_pdf.source == "model").equals(
        result_pdf.Customer_ID.isin(ratings.Customer_ID)
    )
    assert set(zip(popular["rank"], popular["product"])) == set(
        enumerate(sales.Total_Amount.nlargest(5).index, 1)
    )
    assert popular.score.isna().all()
    assert_scores_track_customer_ratings(result_pdf.dropna(), ratings)


def test_stream_returns_one_response_per_request_and_matches_batch(
    spark, shop_dir, shop, ratings
):
    customer_ids = (
        run_sql(shop, LOOKUPS_SQL)
        .to_pandas()
        .set_index("request_id")
        .sort_index()
        .Customer_ID
    )
    statuses = np.select(
        [customer_ids.isna(), customer_ids.isin(ratings.Customer_ID)],
        ["bad_id", "ok"],
        "unknown_customer",
    )
    stream_df = queries.stream_recommend(spark, shop_dir)
    responses_pdf = stream_df.toPandas().set_index("request_id").sort_index()
    assert (
        responses_pdf.Customer_ID.equals(customer_ids)
        and responses_pdf.status.tolist() == statuses.tolist()
    )
    assert responses_pdf.recommended.map(len).tolist() == [
        5 * (status == "ok") for status in statuses
    ]

    batch_df = queries.recommend_products(spark, shop_dir)
    exploded_df = stream_df.selectExpr(
        "*", "posexplode(recommended) AS (place, product)"
    )
    assert_same_rows(
        batch_df,
        exploded_df.selectExpr(
            "request_id",
            "place + 1 AS rank",
            "Customer_ID",
            "product",
            "scores[place] AS score",
        ),
    )
    assert_scores_track_customer_ratings(batch_df.toPandas(), ratings)


def test_indexed_normal_equations_match_per_pair_computation(monkeypatch):
    rng = np.random.default_rng(5)
    group_ids = rng.integers(40, size=300)
    factor_ids = rng.integers(9, size=300)
    factors = rng.random((9, 4))
    ratings = rng.integers(1, 5, 300), rng.normal(size=300)
    expected = factor_math.normal_equations(
        group_ids, 41, factors[factor_ids], *ratings
    )
    monkeypatch.setattr(
        factor_math,
        "normal_equations",
        lambda *_: pytest.fail("Factors were multiplied per pair"),
    )
    assert factor_math.indexed_normal_equations(
        group_ids, 41, factor_ids, factors, *ratings
    ) == pytest.approx(expected, rel=1e-12)


def test_nearly_singular_systems_are_solved_with_pivoting():
    matrices = np.array([[[2, 1], [1, 3]], [[1e12 + 0.1, 3e12], [3e12, 9e12 + 0.1]]])
    rhs = np.ones((2, 2))
    expected = np.linalg.solve(matrices, rhs[..., None])[..., 0]
    assert factor_math._solve_positive_definite(matrices.T, rhs).T == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("lot_size", [1, 25])
def test_factors_do_not_depend_on_block_size(pairs, monkeypatch, setting, lot_size):
    def fit_customer_factors():
        customers, _ = factorisation.factorise(
            pairs, FactorisationSettings(iterations=2)
        )
        return np.array(
            [[*fields, *factors] for *fields, factors in sorted(customers.collect())]
        )

    with monkeypatch.context() as join_patch:
        join_patch.setattr(factorisation, "BROADCAST_PRODUCTS", 0)
        expected = fit_customer_factors()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    monkeypatch.setattr(factorisation, "PAIRS_PER_LOT", lot_size)
    assert fit_customer_factors() == pytest.approx(expected, rel=0, abs=1e-9)
