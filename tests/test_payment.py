"""Tests for the payment method classifier."""

from itertools import product

import pytest

from tests.support import run_sql, connect_duckdb, transactions, collect_tuples
from tillflow.models import payment


@pytest.mark.query("payment_classifier")
def test_predicts_known_payment_method_for_every_row(result, data_dir):
    input_pdf = (
        run_sql(connect_duckdb(data_dir), "SELECT * FROM filled")
        .to_pandas()
        .set_index("ingest_seq")
        .sort_index()
    )
    labelled = input_pdf.dropna(subset="Payment_Method")
    result_pdf = result.toPandas().set_index("ingest_seq").sort_index()
    accuracy = (result_pdf.predicted_method == result_pdf.Payment_Method).sum() / len(
        labelled
    )
    baseline_accuracy = labelled.groupby(["Income", "Payment_Method"]).size().groupby(
        "Income"
    ).max().sum() / len(labelled)

    assert result_pdf.Payment_Method.equals(input_pdf.Payment_Method)
    assert set(result_pdf.predicted_method) <= set(labelled.Payment_Method)
    assert (
        result_pdf.predicted_method.groupby(
            [input_pdf[name] for name in payment.FEATURES]
        )
        .nunique()
        .max()
        == 1
    )
    assert result_pdf.accuracy.unique() == pytest.approx([accuracy])
    assert accuracy >= 0.95 * baseline_accuracy


@pytest.mark.query("payment_holdout_confusion")
def test_confusion_matrix_is_complete_and_model_beats_majority_class(result, shop):
    labelled = (
        run_sql(shop, "SELECT ingest_seq, Payment_Method FROM stored")
        .to_pandas()
        .dropna()
    )
    train, test = (
        labelled.Payment_Method[(labelled.ingest_seq % 5 == 0) == is_test]
        for is_test in (False, True)
    )
    result_pdf = result.toPandas()

    assert sorted(zip(result_pdf.actual_method, result_pdf.predicted_method)) == sorted(
        product(set(test), set(train))
    )
    assert (
        result_pdf.groupby("actual_method").row_count.sum().to_dict()
        == test.value_counts().to_dict()
    )
    assert set(zip(result_pdf.actual_method, result_pdf.actual_rows)) == set(
        test.value_counts().items()
    )
    correct_count = result_pdf.row_count[
        result_pdf.actual_method == result_pdf.predicted_method
    ].sum()
    assert correct_count > (test == train.mode()[0]).sum()


def test_learns_amount_threshold(spark):
    records = [
        {"Total_Amount": x / 2, "Payment_Method": "Cash" if x < 700 else "Card"}
        for x in range(2000)
    ]
    classifier = payment.fit_classifier(transactions(spark, records))
    test_df = transactions(
        spark, [{"Total_Amount": x, "Income": "new"} for x in (-5, 330, 370, 1e9, None)]
    )
    predictions = [row.prediction for row in classifier.score(test_df).collect()]
    assert predictions == ["Cash", "Cash", "Card", "Card", "Cash"]


def test_single_class_model_always_predicts_that_class(spark):
    df = transactions(spark, [{"Payment_Method": ""}, {"Total_Amount": 3.0}])
    assert collect_tuples(payment.fit_classifier(df).score(df), "prediction") == [
        ("",),
        ("",),
    ]


def test_handles_more_income_categories_than_default_bins(spark):
    records = [
        {"Income": f"i{x:02}", "Payment_Method": ("Cash", "Card")[x % 2]}
        for x in range(65)
    ] * 40
    df = transactions(spark, records)
    assert (
        payment.predict_payment_methods(payment.fit_classifier(df), df).first().accuracy
        >= 0.95
    )


def test_learns_minority_class_with_large_amounts(spark):
    majority_records = [
        {"Total_Amount": amount, "Payment_Method": "Cash"} for amount in (10.0, 20.0)
    ] * 1988
    df = transactions(
        spark,
        majority_records
        + [{"Total_Amount": 5000.0, "Payment_Method": "Transfer"}] * 25,
    )
    assert (
        payment.predict_payment_methods(payment.fit_classifier(df), df).first().accuracy
        == 1
    )
