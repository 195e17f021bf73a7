"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Queries that train a model hold out one fold of the
documents, so the results also show how well the model generalises.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillflow.llm import (
    decontamination,
    language_id,
    main_text,
    mixing,
    pitman_yor,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
)
from tillflow.operators.joins import lookup_join

# Spark's default allows 64 MB of text per Arrow batch, held in memory by both the executor and its Python worker.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "8m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, and set an Arrow batch size suited to text unless the session already configures one."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate that is true when the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a Pitman-Yor model trained on 90% of documents."""
    held_out = in_fold(0, 10)
    scores = pitman_yor.score_documents(
        read_table(spark, data_dir, "documents"), trains=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the language labels of 75% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = language_id.fit_language_model(
        docs.filter(~held_out), language_id.load_default_vocabulary()
    )
    return language_id.identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.code").alias("lang_pred"),
        col("language.probability").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using documents labelled high quality as the target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    model = quality.fit_quality_model(
        lookup_join(docs, trusted_ids, ["doc_id"], "inner"), docs
    )
    return quality.assess_quality(docs, model).select("doc_id", "assessment.*")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and the remaining text's hash."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secret spans, plus counts and a hash of the fixed-pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(secret_scan.generate_training_tokens(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix with each source weighted by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


QUERIES = (
    page_main_text,
    document_languages,
    quality_verdicts,
    toxicity_scores,
    language_model_scores,
    near_duplicate_groups,
    repeated_passage_removal,
    benchmark_contamination,
    secret_spans,
    source_mix,
)
