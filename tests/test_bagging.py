"""Tests for random forests trained on histograms against Spark ML forests trained on individual rows."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr, lit

from tests.support import get_executed_plan, transactions, collect_tuples
from tillflow.models import bagging, features, payment, predictor, revenue, selection
from tillflow.models.predictor import Predictor
from tillflow.models.suite import ModelVersions
from tillflow.runtime import get_shared_folder
from tillflow.sources import files
from tillflow.streaming.model_refresh import retrain_if_grown


def make_sales(spark, n_rows: int, segments: int = 5):
    """Generate synthetic sales whose amount and payment method are noisy functions of the features."""
    features_df = spark.range(n_rows).selectExpr(
        "id AS ingest_seq",
        "double(pmod(hash(id, 0), 500)) AS Customer_ID",
        "double(pmod(hash(id, 1), 30)) AS Age",
        "double(pmod(hash(id, 2), 10)) AS Total_Purchases",
        "double(pmod(hash(id, 3), 5)) AS Ratings",
        f"string(pmod(hash(id, 4), {segments})) AS Customer_Segment",
        "string(pmod(hash(id, 5), 3)) AS Shipping_Method",
        "string(pmod(hash(id, 6), 4)) AS Income",
        "string(pmod(hash(id, 7), 6)) AS Product_Type",
    )
    amount_expr = "Age / 3 + Total_Purchases * Ratings / 2 + pmod(hash(Customer_Segment), 9) + pmod(hash(ingest_seq, 8), 9)"
    method_expr = "pmod(hash(Customer_Segment, Income), 3) + int(Total_Amount / 15) + pmod(hash(ingest_seq, 9), 2)"
    sales_df = features_df.selectExpr("*", f"round({amount_expr}) AS Total_Amount")
    return sales_df.selectExpr("*", f"string(({method_expr}) % 4) AS Payment_Method")


def forbid_spark_ml_fit(monkeypatch) -> None:
    for estimator_cls in (RandomForestRegressor, RandomForestClassifier):
        monkeypatch.setattr(
            estimator_cls,
            "fit",
            lambda *_: pytest.fail("The rows were walked once per level"),
        )


def disable_bootstrap(monkeypatch) -> None:
    """Force histogram training with each row counted once, matching a single-tree Spark ML forest without bootstrap."""

    def aggregate_without_resampling(cells, _n_trees, _seed):
        row_stats = cells.selectExpr(
            "0 AS tree",
            "cell",
            "1D AS draws",
            "_target AS total",
            "pow(_target, 2) AS squares",
        )
        return (
            row_stats.groupBy("tree", "cell")
            .sum(*row_stats.columns[2:])
            .toDF(*row_stats.columns)
        )

    forbid_spark_ml_fit(monkeypatch)
    monkeypatch.setattr(predictor, "UNTALLIED_ROWS", 0)
    monkeypatch.setattr(bagging, "bootstrap_tallies", aggregate_without_resampling)


def test_bootstrap_samples_each_row_independently_per_tree(spark):
    cells = spark.range(40_000).selectExpr("id % 100 AS cell", "3D AS _target")
    stats = bagging.bootstrap_tallies(cells, 50, 42).toPandas()
    assert len(stats) == 50 * 100
    assert stats.draws.mean() == pytest.approx(
        400, rel=0.005
    ) and stats.draws.var() == pytest.approx(400, rel=0.1)
    assert stats.total.equals(3 * stats.draws) and stats.squares.equals(9 * stats.draws)


def test_histogram_regression_tree_matches_spark_ml(spark, monkeypatch):
    df = revenue.examples(make_sales(spark, 8000, segments=40))
    monkeypatch.setattr(
        revenue,
        "RandomForestRegressor",
        lambda **kwargs: RandomForestRegressor(bootstrap=False, **kwargs),
    )
    expected = revenue.fit_forest(df, trees=1, max_depth=5)
    disable_bootstrap(monkeypatch)
    actual = revenue.fit_forest(df, trees=1, max_depth=5)
    assert np.allclose(
        collect_tuples(actual.score(df), "prediction"),
        collect_tuples(expected.score(df), "prediction"),
        rtol=1e-12,
    )
    assert np.allclose(
        actual.model.featureImportances.toArray(),
        expected.model.featureImportances.toArray(),
    )


def test_large_input_uses_histograms_with_comparable_rmse(spark, monkeypatch):
    df = revenue.examples(make_sales(spark, 260_000))
    with monkeypatch.context() as patch:
        patch.setattr(predictor, "UNTALLIED_ROWS", 260_000)
        expected_rmse = revenue.evaluate(revenue.fit_forest(df, trees=20), df).rmse
    forbid_spark_ml_fit(monkeypatch)
    forest = revenue.fit_forest(df, trees=20)
    assert [tree.depth for tree in forest.model.trees] == [8] * 20
    assert revenue.evaluate(forest, df).rmse == pytest.approx(expected_rmse, rel=0.02)


def test_falls_back_to_row_level_training_above_max_cells(spark, monkeypatch):
    df = revenue.examples(make_sales(spark, 2000))
    expected = revenue.fit_forest(df, trees=2, max_depth=2)
    monkeypatch.setattr(predictor, "UNTALLIED_ROWS", 0)
    monkeypatch.setattr(bagging, "MAX_CELLS", 100)
    actual = revenue.fit_forest(df, trees=2, max_depth=2)
    assert collect_tuples(actual.score(df), "prediction") == collect_tuples(
        expected.score(df), "prediction"
    )


def test_tuning_reuses_fold_histogram_across_depths_without_changing_rmse(
    spark, monkeypatch
):
    df = make_sales(spark, 3000)
    calls = []
    original_bootstrap = bagging.bootstrap_tallies
    monkeypatch.setattr(predictor, "UNTALLIED_ROWS", 0)
    monkeypatch.setattr(
        bagging,
        "bootstrap_tallies",
        lambda *args: calls.append(1) or original_bootstrap(*args),
    )
    _, report = selection.tune_forest(df, depths=(1, 3), folds=2)
    assert len(calls) == 3
    examples = revenue.examples(df, fold=df.ingest_seq % 2)
    expected = revenue.evaluate(
        revenue.fit_forest(examples.where("fold = 1"), max_depth=3),
        examples.where("fold = 0"),
    )
    assert report.where("max_depth = 3 AND fold = 0").first().rmse == pytest.approx(
        expected.rmse
    )


@pytest.mark.parametrize("segments, methods", [(5, 4), (12, 4), (12, 2)])
def test_histogram_classification_tree_matches_spark_ml(
    spark, monkeypatch, segments, methods
):
    df = make_sales(spark, 8000, segments).where(f"int(Payment_Method) < {methods}")
    monkeypatch.setattr(
        payment,
        "RandomForestClassifier",
        lambda **kwargs: RandomForestClassifier(bootstrap=False, **kwargs),
    )
    expected = payment.fit_classifier(df, trees=1, max_depth=4)
    disable_bootstrap(monkeypatch)
    actual = payment.fit_classifier(df, trees=1, max_depth=4)
    assert collect_tuples(actual.score(df), "prediction") == collect_tuples(
        expected.score(df), "prediction"
    )
    assert actual.model.totalNumNodes == expected.model.totalNumNodes


def test_histogram_forest_predictions_are_unchanged_after_save_and_load(
    spark, monkeypatch, tmp_path
):
    forbid_spark_ml_fit(monkeypatch)
    train_df = make_sales(spark, 260_000)
    test_df = make_sales(spark, 500, segments=7)
    for model in (
        revenue.fit_forest(revenue.examples(train_df), trees=5),
        payment.fit_classifier(train_df, trees=5),
    ):
        model.save(str(tmp_path))
        predictions = collect_tuples(
            Predictor.load(spark, str(tmp_path)).score(test_df), "prediction"
        )
        assert (
            predictions == collect_tuples(model.score(test_df), "prediction")
            and (None,) not in predictions
        )


def test_both_missing_value_policies_use_histogram_forests(spark, monkeypatch):
    forbid_spark_ml_fit(monkeypatch)
    monkeypatch.setattr(predictor, "UNTALLIED_ROWS", 0)
    df = make_sales(spark, 3000).withColumn(
        "Total_Amount", expr("IF(ingest_seq % 3 > 0, Total_Amount, NULL)")
    )
    report = (
        selection.compare_missing_policies(df).toPandas().set_index(["model", "policy"])
    )
    assert (
        report.test_rows["revenue"].tolist() == [400, 400]
        and report.test_rows["recommender"].nunique() == 1
    )
    assert report.rmse["revenue", "drop"] < report.rmse["revenue", "fill"]


def test_retraining_publishes_histogram_forest(spark, monkeypatch, tmp_path):
    forbid_spark_ml_fit(monkeypatch)
    monkeypatch.setattr(predictor, "UNTALLIED_ROWS", 0)
    df = make_sales(spark, 3000).withColumn("Gender", lit("Unknown"))
    versions = ModelVersions(spark, str(tmp_path))
    suite = versions.load(retrain_if_grown(df, versions))
    assert len(suite.forest.model.trees) == revenue.TREES
    assert suite.score(df).corr("predicted_amount", "Total_Amount") > 0.8


def predict_with_spark_ml(model: Predictor, df) -> list[tuple]:
    return sorted(
        collect_tuples(
            model._predict(model._encode(df), "prediction"), "ingest_seq", "prediction"
        )
    )


def test_class_bootstrap_counts_are_poisson_and_independent_of_partitioning(spark):
    cells = spark.range(40_000).selectExpr("id % 100 AS cell", "int(id % 4) AS _target")
    stats, repartitioned_stats = (
        bagging.bootstrap_tallies(cells.repartition(n_partitions), 50, 42)
        .orderBy("tree", "cell")
        .toPandas()
        for n_partitions in (2, 5)
    )
    assert len(stats) == 50 * 100 and stats.equals(repartitioned_stats)
    assert stats.draws.mean() == pytest.approx(
        400, rel=0.005
    ) and stats.draws.var() == pytest.approx(400, rel=0.1)


def test_prediction_lookup_size_is_bounded_by_bins_for_high_cardinality_amounts(
    spark, monkeypatch
):
    df = make_sales(spark, 20_000).withColumn(
        "Total_Amount", expr("Total_Amount + ingest_seq / 20000")
    )
    monkeypatch.setattr(predictor, "UNTALLIED_ROWS", 0)
    monkeypatch.setattr(features, "SMALL_INPUT_ROWS", 0)
    classifier = payment.fit_classifier(df, trees=5)
    lookup_sizes = []
    original_join = predictor.lookup_join

    def lookup_join_spy(left_df, lookup_df, *args, **kwargs):
        lookup_sizes.append(lookup_df.count())
        return original_join(left_df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(predictor, "lookup_join", lookup_join_spy)
    actual = collect_tuples(
        payment.predict_payment_methods(classifier, df),
        "ingest_seq",
        "predicted_method",
    )
    assert sorted(actual) == predict_with_spark_ml(classifier, df)
    assert max(lookup_sizes) <= 6 * 4 * 5 * payment.BINS


@pytest.mark.parametrize("tabulated_cells", [0, predictor.TABULATED_CELLS])
def test_lookup_predictions_match_spark_ml_at_split_thresholds(
    spark, monkeypatch, tmp_path, tabulated_cells
):
    monkeypatch.setattr(predictor, "TABULATED_CELLS", tabulated_cells)
    df = make_sales(spark, 3000)
    thresholds = np.arange(-2, 100) / 2
    values = [
        *thresholds,
        *np.nextafter(thresholds, np.inf),
        *np.nextafter(thresholds, -np.inf),
        -0.0,
        1e308,
        -np.inf,
        np.nan,
    ]
    fields = ("Age", "Total_Purchases", "Ratings", "Total_Amount")
    edge_case_df = transactions(
        spark,
        (
            {**dict.fromkeys(fields, x), "Customer_Segment": segment}
            for x in values
            for segment in ("1", "new", None)
        ),
    )
    for model in (
        revenue.fit_forest(revenue.examples(df), trees=5),
        payment.fit_classifier(df, trees=5),
    ):
        model.save(str(tmp_path))
        loaded_model = Predictor.load(spark, str(tmp_path))
        expected = predict_with_spark_ml(model, edge_case_df)
        for scored_df in (
            loaded_model.score(edge_case_df),
            loaded_model.score_table(edge_case_df),
        ):
            assert (
                sorted(collect_tuples(scored_df, "ingest_seq", "prediction"))
                == expected
            )
        assert ("UDF(array(" in get_executed_plan(loaded_model.score(df))) == (
            not tabulated_cells
        )


def test_retraining_cleans_up_materialized_examples(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(features, "SMALL_INPUT_ROWS", 0)
    pattern = f"{get_shared_folder(spark)}/training-*/examples-*"
    existed_at_publish = []
    original_publish = ModelVersions.publish
    monkeypatch.setattr(
        ModelVersions,
        "publish",
        lambda *args: existed_at_publish.append(files.glob_exists(spark, pattern))
        or original_publish(*args),
    )
    df = make_sales(spark, 300).withColumn("Gender", lit("Unknown"))
    versions = ModelVersions(spark, str(tmp_path))
    suite = versions.load(retrain_if_grown(df, versions))
    assert existed_at_publish == [True] and not files.glob_exists(spark, pattern)
    assert suite.score(df).dropna().count() == 300
