"""Build a training mix: drop toxic, near-duplicate and contaminated documents, redact secrets, and mix sources.

Each stage is a function of ``(spark, docs, sf_dir)``. It processes the full output of the previous stage and reads only
auxiliary tables, such as labels and the benchmark, from ``sf_dir``. Null and empty texts count as clean, but are
near-duplicates of one another. Extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillflow.llm import decontamination, mixing, secret_scan, simhash, toxicity
from tillflow.llm.queries import read_table
from tillflow.llm.tables import ScratchTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and their labels, then drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, keeping all documents."""
    model = secret_scan.fit_randomness_model(secret_scan.generate_training_tokens(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to match each source's target weight, then shuffle them."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
