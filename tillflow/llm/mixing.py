"""Mix sources to target weights with Poisson resampling, using only Spark SQL functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document. Documents are sampled
independently, so a source never has to be ranked or collected, regardless of its size.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillflow.llm.tables import deterministic_uniform
from tillflow.operators.joins import lookup_join
from tillflow.runtime import checkpoint, get_parallelism

TEMPERATURE = 2.0
# Truncate the distribution this many standard deviations from the mean; a 53-bit draw cannot resolve rarer counts.
TAIL_DEVIATIONS = 10
# Documents with more copies are split into chunks of this size and repartitioned before the explode to avoid skew.
MAX_COPIES_PER_CHUNK = 1024
ADDED_COLUMNS = ("copy_number", "shuffle_key")


def _target_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        if not temperature > 0:
            raise ValueError("temperature must be positive")
        return F.pow("size", 1 / temperature)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"), lit(list(by_source.values()))
    )
    fallback_weight = when(
        col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return coalesce(try_element_at(weight_map, col("source")), fallback_weight)


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_share`` of the mix and repetition ``rate`` for each ``source``.

    A document's size is its UTF-8 byte length plus one for the end marker, so null and empty texts also count. The
    mix is ``epochs`` times the size of the corpus. ``weights`` are normalised to sum to 1 over the sources present
    in the data. Unlisted sources get zero weight, and null is treated as a regular source. Without ``weights``,
    each source is weighted by its size raised to the power ``1 / temperature``.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    source_stats = checkpoint(
        docs.groupBy("source")
        .agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1).alias("size"))
        .withColumn("weight", _target_weight(weights, temperature))
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return source_stats.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF (``cumulative``), starting at count ``fewest``, for each source with a positive rate.

    The PMF is computed from successive ratios in log space and then normalised, because exp(-rate) underflows.
    """
    half_width = TAIL_DEVIATIONS * (sqrt("rate") + 1)
    counts = sequence(
        greatest(floor(col("rate") - half_width), lit(0)),
        ceil(col("rate") + half_width),
    )
    source_window = Window.partitionBy("origin")
    running_window = source_window.orderBy("copies")
    return (
        rates.filter("rate > 0")
        .select(
            struct("source").alias("origin"), "rate", explode(counts).alias("copies")
        )
        .withColumn(
            "log_mass",
            F.sum(log(col("rate") / greatest("copies", lit(1)))).over(running_window),
        )
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "below",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("origin")
        .agg(
            F.min("copies").alias("fewest"),
            sort_array(collect_list("below")).alias("cumulative"),
        )
    )


def _split_copies_into_chunks(df: DataFrame) -> DataFrame:
    """Add a ``first_copy`` offset, splitting rows with many copies into chunks repartitioned across all tasks."""
    is_oversized = col("copies") > MAX_COPIES_PER_CHUNK
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(MAX_COPIES_PER_CHUNK))
    chunks = df.filter(is_oversized).withColumn("first_copy", explode(chunk_starts))
    repartitioned = chunks.repartition(
        get_parallelism(df.sparkSession), "identity", "first_copy"
    )
    return (
        df.filter(~is_oversized)
        .withColumn("first_copy", lit(0))
        .unionByName(repartitioned)
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-resample each document at the ``rate`` of its ``source`` and shuffle the result globally.

    The result has the columns of ``docs`` plus a zero-based ``copy_number`` and the sort key ``shuffle_key``, which
    overwrite existing columns of the same name. Draws depend only on ``seed``, ``doc_id`` and ``text`` (including
    nulls), so reruns and task retries are deterministic and duplicate rows get identical copies. Sources without a
    rate are dropped. Empty input returns an empty DataFrame.
    """
    cdfs = checkpoint(_build_poisson_cdfs(rates))
    keyed_docs = docs.select(
        struct(col("source").alias("source")).alias("origin"),
        xxhash64(lit(seed), "doc_id", "text").alias("identity"),
        struct("*").alias("row"),
    )
    cdf_index = size(
        F.filter("cumulative", lambda prob: prob <= deterministic_uniform("identity"))
    )
    sampled = (
        lookup_join(keyed_docs, cdfs, ["origin"], "inner")
        .select("row", "identity", (col("fewest") + cdf_index).alias("copies"))
        .filter("copies > 0")
    )
    needs_chunking = cdfs.filter(
        col("fewest") + size("cumulative") > MAX_COPIES_PER_CHUNK
    ).count()
    chunks = (
        _split_copies_into_chunks(sampled)
        if needs_chunking
        else sampled.withColumn("first_copy", lit(0))
    )
    copy_numbers = sequence(
        "first_copy", least(col("first_copy") + MAX_COPIES_PER_CHUNK, "copies") - 1
    )
    copies = chunks.select(
        "row", "identity", explode(copy_numbers).alias("copy_number")
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ADDED_COLUMNS
    ]
    shuffle_key = xxhash64("identity", "copy_number").alias("shuffle_key")
    return copies.select(*passthrough_columns, "copy_number", shuffle_key).orderBy(
        "shuffle_key"
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return a shuffled mix in which each source's expected share of the text matches its target.

    See :func:`compute_repetition_rates` for the targets and :func:`resample_documents` for the output schema.
    """
    return resample_documents(
        docs, compute_repetition_rates(docs, weights, temperature, epochs), seed
    )
