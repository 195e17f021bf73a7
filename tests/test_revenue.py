"""Test the revenue models against exact solutions and on holdout data."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from tests.support import run_sql, connect_duckdb, transactions, collect_tuples
from tillflow.models import revenue, selection
from tillflow.models.metrics import regression_metrics
from tillflow.models.predictor import Predictor
from tillflow.models.splits import holdout_split, is_held_out
from tillflow.operators.cleaning import DEFAULTS
from tillflow.plans import predictions
from tillflow.plans.dataset import Dataset


def load_filled_rows(data_dir):
    return (
        run_sql(connect_duckdb(data_dir), "SELECT * FROM filled")
        .to_pandas()
        .sort_values("ingest_seq")
    )


def build_design_matrix(pdf, features, train_pdf=None):
    """Return an intercept column and the features, with categories indexed by their frequency in ``train_pdf``."""
    columns = [np.ones(len(pdf))]
    for name in features:
        column = pdf[name]
        if column.dtype == object:
            counts = (pdf if train_pdf is None else train_pdf)[name].value_counts()
            labels = sorted(counts.index, key=lambda label: (-counts[label], label))
            column = column.map(
                {label: index for index, label in enumerate(labels)}
            ).fillna(len(labels))
        columns.append(column.to_numpy(float))
    return np.column_stack(columns)


def fit_least_squares(inputs, labels):
    return np.linalg.lstsq(inputs, labels, rcond=None)[0]


def rmse(predicted, labels):
    return np.sqrt(np.mean((predicted - labels) ** 2))


@pytest.mark.query("revenue_linear")
def test_least_squares_on_aggregated_rows_matches_row_level_fit(result, data_dir):
    pdf = load_filled_rows(data_dir)
    inputs = build_design_matrix(pdf, revenue.FEATURES)
    labels = pdf.Total_Amount.to_numpy()
    weights = fit_least_squares(inputs, labels)
    error = rmse(inputs @ weights, labels)

    assert [row.term for row in result.collect()] == ["intercept", *revenue.FEATURES]
    assert collect_tuples(result.drop("term")) == [
        pytest.approx((weight, len(pdf), error, 1 - error**2 / labels.var()), rel=1e-8)
        for weight in weights
    ]


def test_linear_fit_is_optimal_with_collinear_and_constant_features(spark):
    records = [
        {
            "Age": float(x),
            "Total_Purchases": 2.0 * x,
            "Ratings": 0.1,
            "Total_Amount": 3.0 * x + x % 2,
        }
        for x in range(30)
    ]
    examples = revenue.examples(transactions(spark, records))
    inputs = np.column_stack([np.ones(30), range(30)])
    labels = [record["Total_Amount"] for record in records]
    optimal_rmse = rmse(inputs @ fit_least_squares(inputs, labels), labels)
    assert revenue.evaluate(
        revenue.fit_linear(examples), examples
    ).rmse == pytest.approx(optimal_rmse)


def test_r2_is_none_for_constant_label(spark):
    examples = revenue.examples(
        transactions(spark, [{"Age": x % 3.0, "Total_Amount": 0.1} for x in range(10)])
    )
    metrics = revenue.evaluate(revenue.fit_linear(examples), examples)
    assert metrics.r2 is None and metrics.rmse == pytest.approx(0, abs=1e-9)


@pytest.mark.query("revenue_elastic_net")
def test_elastic_net_minimizes_objective(result, data_dir):
    pdf = load_filled_rows(data_dir)
    inputs = build_design_matrix(pdf, revenue.ELASTIC_NET_FEATURES)
    labels = pdf.Total_Amount.to_numpy()
    scales = inputs[:, 1:].std(axis=0)
    x_scaled = (inputs[:, 1:] - inputs[:, 1:].mean(axis=0)) / scales
    y_centered = labels - labels.mean()

    def objective(residuals, weights):
        return (
            np.mean(residuals**2) / 2
            + 0.03 * np.abs(weights).sum()
            + 0.035 * (weights**2).sum() / labels.std()
        )

    ref_coefs = np.zeros(6)
    for j in list(range(6)) * 100:
        rho = (
            np.mean(x_scaled[:, j] * (y_centered - x_scaled @ ref_coefs)) + ref_coefs[j]
        )
        ref_coefs[j] = (
            np.sign(rho) * max(abs(rho) - 0.03, 0) / (1 + 0.07 / labels.std())
        )

    result_pdf = result.toPandas()
    coefs = result_pdf.coefficient.to_numpy()
    assert result_pdf.term.tolist() == ["intercept", *revenue.ELASTIC_NET_FEATURES]
    assert result_pdf.objective[0] == pytest.approx(
        objective(labels - inputs @ coefs, coefs[1:] * scales), rel=1e-10
    )
    assert result_pdf.objective[0] == pytest.approx(
        objective(y_centered - x_scaled @ ref_coefs, ref_coefs), rel=1e-9
    )
    assert result_pdf.rmse[0] == pytest.approx(rmse(inputs @ coefs, labels))


@pytest.mark.query("revenue_forest")
def test_forest_scores_every_row_and_fits_no_worse_than_linear_model(result, data_dir):
    pdf = load_filled_rows(data_dir)
    inputs = build_design_matrix(pdf, revenue.FEATURES)
    labels = pdf.Total_Amount.to_numpy()
    result_pdf = result.toPandas().sort_values("ingest_seq")
    predicted = result_pdf.prediction.to_numpy()

    assert np.array_equal(result_pdf.ingest_seq, pdf.ingest_seq) and np.array_equal(
        result_pdf.label, labels
    )
    assert labels.min() <= predicted.min() and predicted.max() <= labels.max()
    assert (
        pdf.assign(predicted=predicted)
        .groupby(list(revenue.FEATURES))
        .predicted.nunique()
        .max()
        == 1
    )
    assert result_pdf.rmse.unique() == pytest.approx([rmse(predicted, labels)])
    assert result_pdf.r2.unique() == pytest.approx(
        [1 - rmse(predicted, labels) ** 2 / labels.var()]
    )
    assert rmse(predicted, labels) <= rmse(
        inputs @ fit_least_squares(inputs, labels), labels
    )


def test_forest_is_as_accurate_as_spark_ml_baseline(spark, shop_dir):
    pdf = load_filled_rows(shop_dir)
    pdf[list(revenue.FEATURES)] = build_design_matrix(pdf, revenue.FEATURES)[:, 1:]
    assembled_df = VectorAssembler(
        inputCols=revenue.FEATURES, outputCol="features"
    ).transform(
        spark.createDataFrame(pdf[["ingest_seq", *revenue.FEATURES, "Total_Amount"]])
    )
    forest = RandomForestRegressor(
        labelCol="Total_Amount", numTrees=50, maxDepth=8, seed=1
    )
    train_df, test_df = holdout_split(assembled_df)
    scored_df = forest.fit(train_df).transform(test_df)

    store_df = Dataset(spark, shop_dir).transactions()
    examples = revenue.examples(store_df, held_out=is_held_out(store_df))
    metrics = revenue.evaluate(
        revenue.fit_forest(examples.where("NOT held_out")), examples.where("held_out")
    )
    assert metrics.rmse <= 1.02 * regression_metrics(scored_df, "Total_Amount").rmse


def test_holdout_split_is_deterministic_without_sequence_number(spark, shop_dir):
    messages_df = Dataset(spark, shop_dir).message_records(["Age"])
    train_df, test_df = holdout_split(messages_df)
    assert (
        train_df.count() + test_df.count()
        == messages_df.count()
        == pytest.approx(5 * test_df.count(), rel=0.15)
    )
    assert set(collect_tuples(holdout_split(messages_df.repartition(3))[1])) == set(
        collect_tuples(test_df)
    )


def test_frequent_feature_combination_is_sampled_by_every_tree(spark):
    records = [{"Age": 20.0, "Total_Amount": 10.0}] * 300 + [
        {"Age": 60.0, "Total_Amount": 90.0}
    ] * 100
    df = transactions(spark, records)
    forest = revenue.fit_forest(revenue.examples(df, ("Age",)), ("Age",))
    assert set(collect_tuples(forest.score(df), "Age", "prediction")) == {
        (20, 10),
        (60, 90),
    }


@pytest.mark.parametrize("segments", [32, 33, 200])
def test_forest_uses_categorical_splits_at_any_cardinality(spark, segments):
    records = [
        {"Customer_Segment": f"s{x:03}", "Total_Amount": 100.0 * (x % 2)}
        for x in range(segments)
    ] * 20
    examples = revenue.examples(transactions(spark, records))
    assert (
        revenue.evaluate(
            revenue.fit_forest(examples, ("Customer_Segment",), trees=5), examples
        ).r2
        > 0.99
    )


def test_forest_learns_rare_segment_in_large_dataset(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id < 20, 'rare', 'usual') AS Customer_Segment",
        "IF(id < 20, 1000D, 10D) AS Total_Amount",
    )
    forest = revenue.fit_forest(
        revenue.examples(df, ("Customer_Segment",)), ("Customer_Segment",)
    )
    assert set(
        collect_tuples(forest.score(df.distinct()), "Total_Amount", "prediction")
    ) == {(1000, 1000), (10, 10)}


def test_r2_is_numerically_stable_with_large_mean_and_small_variance(spark):
    rng = np.random.default_rng(0)
    labels = 1e9 + rng.normal(size=1000)
    predicted = labels + rng.normal(scale=0.5, size=1000)
    scored_df = spark.createDataFrame(
        zip(labels.tolist(), predicted.tolist()), "label double, prediction double"
    )
    metrics = regression_metrics(scored_df, "label")
    expected = 1 - rmse(predicted, labels) ** 2 / labels.var(), labels.std()
    assert (metrics.r2, metrics.label_stddev) == pytest.approx(expected)


def test_save_overwrites_existing_model_of_different_type(spark, awkward_dir, tmp_path):
    df = Dataset(spark, awkward_dir).transactions()
    revenue.fit_forest(revenue.examples(df), trees=2).save(str(tmp_path))
    linear = revenue.fit_elastic_net(revenue.examples(df, revenue.ELASTIC_NET_FEATURES))
    linear.save(str(tmp_path))
    loaded = Predictor.load(spark, str(tmp_path))
    assert collect_tuples(loaded.score(df), "prediction") == collect_tuples(
        linear.score(df), "prediction"
    )


def test_empty_input_or_missing_model_raises(spark, empty_dir, tmp_path):
    for query in (
        predictions.revenue_forest,
        predictions.revenue_linear,
        predictions.payment_classifier,
    ):
        with pytest.raises(ValueError, match="no rows"):
            query(spark, empty_dir)
    with pytest.raises(FileNotFoundError):
        Predictor.load(spark, str(tmp_path))


@pytest.mark.query("revenue_feature_importance")
def test_feature_importance(result, shop_dir):
    pdf = load_filled_rows(shop_dir)
    labels = pdf.Total_Amount
    feature_r2 = {
        name: labels.groupby(pdf[name]).transform("mean").var() / labels.var()
        for name in revenue.FEATURES
    }
    result_pdf = result.toPandas()

    assert dict(zip(result_pdf.feature, result_pdf.alone_r2)) == pytest.approx(
        feature_r2
    )
    assert (
        result_pdf.importance.sum() == pytest.approx(1)
        and result_pdf.importance.is_monotonic_decreasing
    )
    assert result_pdf["rank"].tolist() == [1, 2, 3, 4] and result_pdf.feature[0] == max(
        feature_r2, key=feature_r2.get
    )


def test_constant_feature_has_zero_importance(spark):
    examples = revenue.examples(
        transactions(spark, [{"Age": x, "Total_Amount": x} for x in range(40)])
    )
    report = revenue.importance_report(revenue.fit_forest(examples, trees=5), examples)
    assert collect_tuples(report, "feature", "importance") == [
        ("Age", 1),
        ("Customer_Segment", 0),
        ("Ratings", 0),
        ("Total_Purchases", 0),
    ]


@pytest.mark.query("revenue_model_comparison")
def test_models_are_compared_on_holdout_set(result, shop_dir):
    pdf = load_filled_rows(shop_dir)
    train_pdf = pdf[pdf.ingest_seq % 5 != 0]
    test_pdf = pdf[pdf.ingest_seq % 5 == 0]
    weights = fit_least_squares(
        build_design_matrix(train_pdf, revenue.FEATURES), train_pdf.Total_Amount
    )
    linear_rmse = rmse(
        build_design_matrix(test_pdf, revenue.FEATURES, train_pdf) @ weights,
        test_pdf.Total_Amount,
    )
    report = result.toPandas().set_index("model")

    assert set(zip(report.train_rows, report.test_rows)) == {
        (len(train_pdf), len(test_pdf))
    }
    assert report.rmse["mean"] == pytest.approx(
        rmse(train_pdf.Total_Amount.mean(), test_pdf.Total_Amount)
    )
    assert report.rmse["linear"] == pytest.approx(linear_rmse)
    assert max(report.rmse["forest"], report.rmse["elastic_net"]) <= 1.2 * linear_rmse
    assert report.r2.tolist() == pytest.approx(
        (1 - report.rmse**2 / test_pdf.Total_Amount.var(ddof=0)).tolist()
    )
    assert report.index[report.best].tolist() == [report.rmse.idxmin()]


@pytest.mark.query("revenue_forest_tuning")
def test_cross_validation_selects_depth_with_lowest_rmse(result, shop_dir):
    pdf = load_filled_rows(shop_dir)
    report = result.toPandas()

    assert list(zip(report.max_depth, report.fold)) == [
        (depth, fold) for depth in (2, 5, 8) for fold in range(3)
    ]
    for trial in report.itertuples():
        holdout_mask = pdf.ingest_seq % 3 == trial.fold
        baseline_rmse = rmse(
            pdf.Total_Amount[~holdout_mask].mean(), pdf.Total_Amount[holdout_mask]
        )
        assert (trial.test_rows, trial.baseline_rmse) == pytest.approx(
            (holdout_mask.sum(), baseline_rmse)
        )
    assert report.mean_rmse.tolist() == pytest.approx(
        report.groupby("max_depth").rmse.transform("mean").tolist()
    )
    assert (
        report.chosen.tolist() == (report.mean_rmse == report.mean_rmse.min()).tolist()
    )
    assert report.mean_rmse.min() < report.baseline_rmse.mean()


def test_dropping_nulls_outperforms_zero_imputation(spark):
    complete = {"Age": 30, "Total_Purchases": 1, "Ratings": 4, "Total_Amount": 100}
    variants = [
        complete,
        complete | {"Total_Amount": None},
        complete | {"Ratings": None},
    ]
    df = transactions(
        spark, [{"Customer_ID": i % 2, **variants[i % 3]} for i in range(300)]
    )
    report = (
        selection.compare_missing_policies(df).toPandas().set_index(["model", "policy"])
    )
    assert report.test_rows.tolist() == [20, 20, 40, 40]
    # A tree's error is 50 if it splits on the rating, and a third of the amount otherwise.
    assert (
        100 / 3 < report.rmse["revenue", "fill"] < 50
        and report.rmse["revenue", "drop"] == 0
    )
    assert report.rmse["recommender"].tolist() == pytest.approx(
        [4 / 3 + 0.1, 0.1], abs=0.05
    )


@pytest.mark.query("missing_policy_comparison")
def test_missing_value_policies_are_evaluated_on_same_complete_rows(result, shop):
    predicate = "ingest_seq % 5 = 0 AND Age + Total_Purchases + Ratings + Total_Amount IS NOT NULL"
    amounts = (
        run_sql(shop, f"SELECT Total_Amount FROM stored WHERE {predicate}")
        .to_pandas()
        .Total_Amount
    )
    report = result.toPandas().set_index(["model", "policy"])
    assert (
        report.test_rows["revenue"].tolist() == [len(amounts)] * 2
        and report.test_rows["recommender"].nunique() == 1
    )
    assert (report.rmse["revenue"] < amounts.std()).all()


@pytest.mark.query("train_all_models")
def test_training_job_reports_metrics_on_all_exported_records(result, shop):
    amounts = (
        run_sql(shop, "SELECT Total_Amount FROM export_records")
        .to_pandas()
        .Total_Amount.fillna(0)
    )
    report = result.toPandas().set_index(["model", "metric"])
    rmse_row = report.loc["revenue", "rmse"]
    assert (
        report.training_rows["segments", "silhouette"]
        == rmse_row.training_rows
        == len(amounts)
    )
    assert rmse_row.value < rmse_row.label_stddev == pytest.approx(amounts.std(ddof=0))
    assert (
        report.value["recommender", "rmse"] < report.label_stddev["recommender", "rmse"]
    )


@pytest.mark.query("score_with_saved_models")
def test_reloaded_models_reproduce_predictions_on_exports(result, shop_dir, shop):
    train_pdf = load_filled_rows(shop_dir)
    exported_pdf = run_sql(
        shop, "SELECT line_id, Total_Amount, Payment_Method FROM export_records"
    ).to_pandas()
    result_pdf = result.toPandas()
    assert sorted(result_pdf.line_id) == sorted(
        exported_pdf.line_id
    ) and result_pdf.notna().all(axis=None)
    assert result_pdf.predicted_amount.equals(result_pdf.amount_before_save)
    assert result_pdf.predicted_method.equals(result_pdf.method_before_save)

    eval_pdf = result_pdf.merge(exported_pdf).dropna()
    assert rmse(eval_pdf.predicted_amount, eval_pdf.Total_Amount) < rmse(
        train_pdf.Total_Amount.mean(), eval_pdf.Total_Amount
    )
    majority_class = train_pdf.Payment_Method.mode()[0]
    assert (eval_pdf.predicted_method == eval_pdf.Payment_Method).mean() > (
        eval_pdf.Payment_Method == majority_class
    ).mean()


@pytest.mark.query("stream_score_fan_out")
def test_both_sinks_receive_every_message_with_same_prediction(result, shop_dir, shop):
    key_cols = ["topic_partition", "topic_offset"]
    value_cols = [*revenue.SHOPPER_FEATURES, "Total_Amount"]
    input_pdf = run_sql(
        shop, f"SELECT {', '.join(key_cols + value_cols)} FROM decoded_messages"
    ).to_pandas()
    result_pdf = result.toPandas().set_index(["sink", *key_cols]).sort_index()
    store_pdf = result_pdf.loc["store"]

    assert store_pdf.equals(result_pdf.loc["topic"]) and store_pdf[value_cols].equals(
        input_pdf.set_index(key_cols).sort_index()
    )
    assert np.isfinite(store_pdf.prediction).all()
    assert (
        store_pdf.groupby(list(revenue.SHOPPER_FEATURES), dropna=False)
        .prediction.nunique()
        .max()
        == 1
    )
    eval_pdf = store_pdf.dropna(subset="Total_Amount")
    mean_amount = load_filled_rows(shop_dir).Total_Amount.mean()
    assert rmse(eval_pdf.prediction, eval_pdf.Total_Amount) < rmse(
        mean_amount, eval_pdf.Total_Amount
    )


@pytest.mark.query("stream_score_supplied_models")
def test_supplied_pipelines_match_least_squares_predictions(result, shop_dir, shop):
    train_pdf = load_filled_rows(shop_dir)
    result_pdf = result.toPandas().sort_values(["topic_partition", "topic_offset"])
    input_pdf = run_sql(
        shop, "SELECT * FROM decoded_messages ORDER BY topic_partition, topic_offset"
    ).to_pandas()
    for model, features in (
        ("shopper", revenue.SHOPPER_FEATURES),
        ("revenue", revenue.FEATURES),
    ):
        weights = fit_least_squares(
            build_design_matrix(train_pdf, features), train_pdf.Total_Amount
        )
        for sink in ("store", "topic"):
            predicted = result_pdf.prediction[
                (result_pdf.model == model) & (result_pdf.sink == sink)
            ].to_numpy()
            assert predicted == pytest.approx(
                build_design_matrix(input_pdf.fillna(DEFAULTS), features, train_pdf)
                @ weights
            )
