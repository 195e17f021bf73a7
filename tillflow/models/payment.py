"""Random forest classifier that predicts a transaction's payment method."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from tillflow.models.dictionaries import Dictionaries
from tillflow.models.features import (
    LABEL_CATEGORY,
    get_categorical_features,
    materialise_for_fitting,
)
from tillflow.models.metrics import count_outcomes, with_metrics
from tillflow.models.predictor import Predictor, fit_forest_predictors
from tillflow.models.splits import holdout_split
from tillflow.operators.cleaning import fill_defaults
from tillflow.operators.ranking import arrival_order
from tillflow.runtime import checkpoint

LABEL = LABEL_CATEGORY

# Classifier features and default hyperparameters.
FEATURES = ("Customer_Segment", "Shipping_Method", "Income", "Total_Amount")
TREES, MAX_DEPTH, BINS, SEED = 50, 5, 64, 42


def fit_classifier(
    transactions: DataFrame,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    bins: int = BINS,
    seed: int = SEED,
) -> Predictor:
    """Fit the classifier on rows with a non-null payment method."""
    labelled_df = fill_defaults(
        transactions.filter(isnotnull(LABEL)).select(*FEATURES, LABEL)
    )
    train_df = materialise_for_fitting(labelled_df, labelled_df.count())
    dictionaries = Dictionaries.fit(
        train_df, [*get_categorical_features(FEATURES), LABEL]
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(dictionaries.size(LABEL), 2)}
    }
    encoded_df = dictionaries.encode(train_df, LABEL, "_target").withMetadata(
        "_target", label_metadata
    )
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=bins,
        seed=seed,
        rawPredictionCol="",
        probabilityCol="",
    )
    return fit_forest_predictors([forest], encoded_df, FEATURES, LABEL, dictionaries)[0]


def predict_payment_methods(
    classifier: Predictor, transactions: DataFrame
) -> DataFrame:
    """Return each row's actual method and ``predicted_method``, with the ``accuracy`` over labelled rows."""
    input_df = transactions.select(*arrival_order(transactions), *FEATURES, LABEL)
    scored_df = classifier.score_table(input_df, "predicted_method")
    accuracy = scored_df.selectExpr(f"avg(double({LABEL} = predicted_method))").first()[
        0
    ]
    return with_metrics(
        scored_df.select(*arrival_order(scored_df), LABEL, "predicted_method"),
        accuracy=accuracy,
    )


def confusion_matrix(classifier: Predictor, transactions: DataFrame) -> DataFrame:
    """Count rows for each actual method in ``transactions`` and each trained class, including zero counts."""
    labelled_df = transactions.filter(isnotnull(LABEL)).select(*FEATURES, LABEL)
    outcome_counts = checkpoint(
        count_outcomes(classifier.score_table(labelled_df), LABEL, "prediction")
    )
    num_classes = classifier.dictionaries.size(LABEL)
    class_pairs = (
        outcome_counts.groupBy("actual")
        .agg(F.sum("row_count").alias("actual_rows"))
        .withColumn("known", expr(f"explode(sequence(0, {num_classes - 1}))"))
    )
    return (
        classifier.dictionaries.decode(class_pairs, LABEL, "known", "predicted")
        .join(outcome_counts, ["actual", "predicted"], "left")
        .selectExpr(
            "actual AS actual_method",
            "predicted AS predicted_method",
            "coalesce(row_count, 0) AS row_count",
            "actual_rows",
        )
    )


def holdout_confusion_matrix(transactions: DataFrame) -> DataFrame:
    """Fit a classifier on the training split and return its confusion matrix on the holdout split."""
    train_df, test_df = holdout_split(transactions)
    return confusion_matrix(fit_classifier(train_df), test_df)
