"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the full corpus.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words that follow it. Each
of its tables is a customer in a parent restaurant shared by all contexts. The parent's base distribution is uniform
over the vocabulary plus one unknown word. Each sweep of the blocked Gibbs sampler has two steps:

1. Word shards aggregate restaurant counts, resample the parent's table counts, and draw each context's auxiliary
   variable and the parent distribution.
2. Given those draws, the cells of the bigram grid resample their table counts and send the sums to the shards.

Only *repeated* dishes (those with more than one customer) need resampling, and most dishes are not repeated. Static
cell and shard data is therefore written once to bucketed tables, and each sweep shuffles only the draws and table
counts of repeated dishes. Predictive probabilities for all dishes are computed afterwards from the saved samples.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import hash_pairs, sizes_to_offsets, run_start_mask
from tillflow.llm.bigram_grid import (
    MESSAGE_WRITE_OPTIONS,
    Bigrams,
    Coded,
    Grid,
    extract_bigrams,
    decode_messages,
    merge_bigrams,
    iter_merged_blocks,
    build_message_schema,
    assign_hash_ranges,
    iter_runs,
    encode_messages,
)
from tillflow.llm.seating import (
    STRENGTH_GRID,
    sample_table_counts,
    strength_log_likelihoods,
)
from tillflow.llm.tables import ScratchTable, select_keyed_texts
from tillflow.llm.words import batch_by_size
from tillflow.operators.joins import lookup_join
from tillflow.runtime import checkpoint

# Partition and batch sizing: text bytes per cell, cells per task, and tokens and partial scores per batch.
CELL_BYTES = 2**24
CELLS_PER_TASK = 2
SCORING_BATCH_TOKENS = 2**18
PARTIAL_SCORE_BATCH_ROWS = 2**20
# A very frequent bigram can skew a cell. Cells above this multiple of the mean token count are salted for scoring.
SKEW_FACTOR = 3
# Maximum samples buffered on disk before being added to the averages, so disk usage does not grow with chain length.
HELD_SAMPLES = 4
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

SIDES = ("context", "word")
COUNT_COLUMNS = (*SIDES, "customers", "tokens")
DOCUMENT_KEY = ("rank", "tie")
TOKEN_COLUMNS = (*SIDES, *DOCUMENT_KEY)
METRIC_COLUMNS = {
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base_score": pa.float64(),
    "score": pa.float64(),
}
DISH_ARRAYS = ("context_values", "context_places", "word_values", "word_places")
REPEATED_ARRAYS = ("repeated_context", "repeated_word", "repeated_customers")
CELL_SCHEMA = build_message_schema(
    ["cell", "tokens"],
    [*DISH_ARRAYS, "customers", *REPEATED_ARRAYS, "probabilities", "word_counts"],
)
ROUTING_KEY = ("side", "shard", "cell")
TOTAL_COLUMNS = ("tokens", "vocabulary", "parent_customers", "parent_tables")
COUNT_SCHEMA = build_message_schema(
    ROUTING_KEY, ["hashes", "customers", "dishes", "repeated"]
)
SHARD_SCHEMA = build_message_schema(
    ["side", "shard"],
    [
        "customers",
        "dishes",
        "cells",
        "sizes",
        "places",
        "repeated_sizes",
        "repeated_places",
    ],
)
TABLE_COUNT_SCHEMA = build_message_schema(ROUTING_KEY, ["tables"])
STATE_SCHEMA = build_message_schema(
    [*ROUTING_KEY, *TOTAL_COLUMNS], ["draws", "masses", "tables"]
).append(pa.field("likelihoods", pa.list_(pa.float64())))
SAMPLE_SCHEMA = build_message_schema(
    [*ROUTING_KEY, "sweep"], ["customers", "masses", "tables"]
)
PARTIAL_SCORE_SCHEMA = build_message_schema(
    ["shard", "cell"], [*DOCUMENT_KEY, *METRIC_COLUMNS]
)
SCORE_SUM_SCHEMA = pa.schema(dict.fromkeys(DOCUMENT_KEY, pa.int64()) | METRIC_COLUMNS)


@dataclass(frozen=True)
class SamplerConfig:
    """Prior hyperparameters and chain length. The context strength starts at ``strength`` and is then sampled."""

    discount: float = 0.8
    strength: float = 1.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0
            and self.samples >= 1
        ):
            raise ValueError(
                "Needs a discount between 0 and 1, a positive strength and at least one sample"
            )


@dataclass(frozen=True)
class SweepState:
    """State shared by all tasks in a sweep: the sampler config and the global counts."""

    sampler: SamplerConfig
    context_strength: float
    number: int = 0
    tokens: int = 0
    vocabulary: int = 0
    parent_customers: int = 0
    parent_tables: int = 0

    def random(self, *partition_key: int) -> np.random.Generator:
        """Return the RNG for a cell or shard, seeded deterministically so task retries get the same draws."""
        return np.random.default_rng(
            [self.sampler.seed, self.number, len(partition_key), *partition_key]
        )

    @property
    def base_mass(self) -> float:
        """The per-word weight of a new table in the parent restaurant."""
        return (self.sampler.strength + self.sampler.discount * self.parent_tables) / (
            self.vocabulary + 1
        )

    def in_parent(self, masses: np.ndarray) -> np.ndarray:
        """Convert per-word table masses to probabilities under the parent distribution."""
        return (masses + self.base_mass) / (
            self.sampler.strength + self.parent_customers
        )


def _sum_by_index(places: np.ndarray, counts: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(places, counts, size).astype(np.int64)


def _split_by_sizes(values: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    return np.split(values, sizes_to_offsets(sizes)[1:-1])


def _filter_rows(rows: list[dict], **filters: int | None) -> list[dict]:
    return [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    ]


def _concat_field(rows: list[dict], name: str, **filters: int | None) -> np.ndarray:
    return np.concatenate([row[name] for row in _filter_rows(rows, **filters)])


def _cogroup_messages(
    stored: DataFrame, parcels: DataFrame, key: str, step: Callable, schema: pa.Schema
) -> DataFrame:
    """Cogroup stored cells or shards with their incoming messages by ``key`` and apply ``step`` to each group."""
    cogrouped = stored.groupBy(key).cogroup(parcels.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: encode_messages(step(left, right), schema),
        from_arrow_schema(schema),
    )


def _encode_pairs(bigrams: Bigrams) -> np.ndarray:
    return (
        bigrams["context"].places.astype(np.int64) * len(bigrams["word"].values)
        + bigrams["word"].places
    )


def _count_block_bigrams(batch: pa.RecordBatch) -> Bigrams:
    """Count total occurrences (``tokens``) and training occurrences (``customers``) of each bigram in a block."""
    bigrams, lengths = extract_bigrams(batch["text"])
    packed = 2 * _encode_pairs(bigrams) + batch["trains"].to_numpy(
        zero_copy_only=False
    ).repeat(lengths)
    packed.sort()
    run_starts = np.flatnonzero(run_start_mask(packed >> 1))
    vocabulary = bigrams["word"].values
    contexts, words = (
        Coded(vocabulary, x.astype(np.int32))
        for x in np.divmod(packed[run_starts] >> 1, len(vocabulary))
    )
    customers = np.add.reduceat(packed & 1, run_starts)
    tokens = np.diff(run_starts, append=len(packed))
    counts = (
        Coded(np.arange(tokens.max() + 1), x.astype(np.int32))
        for x in (customers, tokens)
    )
    return dict(zip(COUNT_COLUMNS, (contexts, words, *counts)))


def _tokenize_block(batch: pa.RecordBatch) -> Bigrams:
    bigrams, lengths = extract_bigrams(batch["text"])
    return bigrams | {
        name: Coded.of(batch[name].to_numpy()).repeat(lengths) for name in DOCUMENT_KEY
    }


def _init_cell(parcels: pa.Table) -> pa.Table:
    """Merge a cell's bigram counts and extract its repeated dishes, densely reindexing their contexts and words."""
    bigrams = merge_bigrams(decode_messages(parcels), COUNT_COLUMNS)
    pairs = Coded.of(_encode_pairs(bigrams))
    customers = _sum_by_index(pairs.places, np.take(*bigrams["customers"]))
    repeated_indices = np.flatnonzero(customers > 1)
    cell = {
        "cell": parcels["cell"][0].as_py(),
        "tokens": int(np.take(*bigrams["tokens"]).sum()),
        "customers": customers,
        "repeated_customers": customers[repeated_indices],
        "probabilities": np.zeros(len(customers), np.float32),
    }
    for name, indices in zip(
        SIDES, np.divmod(pairs.values, len(bigrams["word"].values))
    ):
        cell |= {f"{name}_values": bigrams[name].values, f"{name}_places": indices}
        cell[f"repeated_{name}"] = Coded.of(indices[repeated_indices]).places
    return encode_messages([cell], CELL_SCHEMA)


def _split_counts_by_shard(cell: dict, shards: int) -> Iterator[dict]:
    for side, name in enumerate(SIDES):
        hashes = cell[f"{name}_values"]
        indices = cell[f"{name}_places"].astype(np.intp)
        customers = _sum_by_index(indices, cell["customers"])
        dishes = _sum_by_index(indices, cell["customers"] > 0)
        arrays = {
            "hashes": hashes,
            "customers": customers,
            "dishes": dishes,
            "repeated": customers > dishes,
        }
        for shard, run in iter_runs(assign_hash_ranges(hashes, shards)):
            yield {"side": side, "shard": shard, "cell": cell["cell"]} | {
                key: x[run] for key, x in arrays.items()
            }


def _send_counts(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in decode_messages(batch):
            yield from encode_messages(
                _split_counts_by_shard(cell, shards), COUNT_SCHEMA
            ).to_batches()


def _init_shard(parcels: pa.Table) -> pa.Table:
    """Aggregate a shard's context and word counts, and record each cell's indices into them, ordered by cell."""
    messages = list(decode_messages(parcels.sort_by("cell")))
    shard_rows = []
    for side in {row["side"] for row in messages}:
        counts = _filter_rows(messages, side=side)
        indices = Coded.of(_concat_field(counts, "hashes"), in_runs=True).places.astype(
            np.intp
        )
        shard = {
            "side": side,
            "shard": counts[0]["shard"],
            "cells": np.array([row["cell"] for row in counts]),
            "sizes": np.array([len(row["hashes"]) for row in counts]),
            "places": indices,
            "repeated_sizes": np.array([row["repeated"].sum() for row in counts]),
            "repeated_places": indices.compress(_concat_field(counts, "repeated")),
        }
        shard_rows.append(
            shard
            | {
                name: _sum_by_index(indices, _concat_field(counts, name))
                for name in ("customers", "dishes")
            }
        )
    return encode_messages(shard_rows, SHARD_SCHEMA)


def _compute_shard_state(
    stored: pa.Table, parcels: pa.Table, sweep: SweepState
) -> Iterator[dict]:
    """Yield a shard's sampler state: per-cell draws, shard masses and totals, and any pass-through seating rows.

    A context's mass is the weight of a new table in its restaurant; a word's mass is the weight of its parent tables.
    The draws are Gamma variates with those means. If no table counts were received, each dish has a single table.
    """
    messages = list(decode_messages(parcels.sort_by("cell")))
    discount = sweep.sampler.discount
    yield from _filter_rows(messages, side=None)
    for shard in decode_messages(stored):
        shard_key = {name: shard[name] for name in ("side", "shard")}
        customers, tables = shard["customers"], shard["dishes"].astype(np.int64)
        if side_messages := _filter_rows(messages, side=shard["side"]):
            tables += _sum_by_index(
                shard["repeated_places"],
                _concat_field(side_messages, "tables"),
                len(tables),
            )
        rng = sweep.random(*shard_key.values())
        if SIDES[shard_key["side"]] == "context":
            masses = sweep.context_strength + discount * tables
            draws = discount * rng.standard_gamma(masses / discount)
            totals = {
                "likelihoods": strength_log_likelihoods(
                    customers, tables, discount
                ).tolist()
            }
        else:
            parent_tables = sample_table_counts(
                tables, np.full(len(tables), sweep.base_mass), discount, rng
            )
            masses = tables - discount * parent_tables
            draws = rng.standard_gamma(masses)
            totals = {
                name: int(x.sum())
                for name, x in zip(
                    TOTAL_COLUMNS, (customers, customers > 0, tables, parent_tables)
                )
            }
        yield shard_key | totals | {"masses": masses.astype(np.float32)}
        cell_draws = _split_by_sizes(
            draws.take(shard["repeated_places"]).astype(np.float32),
            shard["repeated_sizes"],
        )
        yield from (
            shard_key | {"cell": cell, "draws": x}
            for cell, x in zip(shard["cells"].tolist(), cell_draws)
            if len(x)
        )


def _reseat_cell(
    stored: pa.Table, parcels: pa.Table, sweep: SweepState
) -> Iterator[dict]:
    """Resample table counts for a cell's repeated dishes and yield per-shard sums, aligned with each shard's draws.

    The sums exclude each dish's first table. The seating (per-dish table counts) is emitted as a row with a null
    ``side``, routed to the shard with the same ID as the cell.
    """
    (cell,), messages = decode_messages(stored), list(
        decode_messages(parcels.sort_by("shard"))
    )
    if not messages:
        return
    context_draws, word_draws = (
        _concat_field(messages, "draws", side=side) for side in range(len(SIDES))
    )
    weights = context_draws.take(cell["repeated_context"]) * sweep.in_parent(
        word_draws
    ).take(cell["repeated_word"])
    tables = sample_table_counts(
        cell["repeated_customers"],
        weights,
        sweep.sampler.discount,
        sweep.random(cell["cell"]),
    )
    yield {"shard": cell["cell"], "cell": cell["cell"], "tables": tables}
    for side, name in enumerate(SIDES):
        side_messages, extra_tables = _filter_rows(messages, side=side), _sum_by_index(
            cell[f"repeated_{name}"], tables - 1
        )
        for message, counts in zip(
            side_messages,
            _split_by_sizes(extra_tables, [len(row["draws"]) for row in side_messages]),
        ):
            yield {key: message[key] for key in ROUTING_KEY} | {"tables": counts}


def _run_sweep(
    shards: DataFrame, table_counts: DataFrame, sweep: SweepState
) -> tuple[ScratchTable, SweepState, float]:
    """Run the shard step and return the chain state, the sweep with updated totals, and the next context strength."""
    compute_state = partial(_compute_shard_state, sweep=sweep)
    state_rows = _cogroup_messages(
        shards.drop("sizes", "places"),
        table_counts,
        "shard",
        compute_state,
        STATE_SCHEMA,
    )
    state = ScratchTable(state_rows, "seating", MESSAGE_WRITE_OPTIONS)
    likelihood_sql = ", ".join(
        f"coalesce(sum(likelihoods[{i}]), 0)" for i in range(len(STRENGTH_GRID))
    )
    agg_exprs = (
        *(f"coalesce(sum({name}), 0)" for name in TOTAL_COLUMNS),
        f"array({likelihood_sql})",
    )
    *totals, log_likelihoods = (
        state.rows.where("cell IS NULL").selectExpr(*agg_exprs).first()
    )
    strength = STRENGTH_GRID[
        np.argmax(
            np.array(log_likelihoods) + sweep.random().gumbel(size=len(STRENGTH_GRID))
        )
    ]
    return state, replace(sweep, **dict(zip(TOTAL_COLUMNS, totals))), float(strength)


def _send_masses(stored: pa.Table, parcels: pa.Table) -> Iterator[dict]:
    """Send each cell the customer counts and per-sample masses for all of its contexts and words."""
    samples = list(decode_messages(parcels))
    for shard in decode_messages(stored):
        for cell, indices in zip(
            shard["cells"].tolist(),
            _split_by_sizes(shard["places"].astype(np.intp), shard["sizes"]),
        ):
            routing_key = {"side": shard["side"], "shard": shard["shard"], "cell": cell}
            yield routing_key | {"customers": shard["customers"][indices]}
            for sample in _filter_rows(samples, side=shard["side"]):
                yield routing_key | {
                    "sweep": sample["sweep"],
                    "masses": sample["masses"][indices],
                }


def _average_cell(
    stored: pa.Table, parcels: pa.Table, sweeps: list[SweepState]
) -> Iterator[dict]:
    """Add the predictive probabilities from ``sweeps`` to the running average for every dish in a cell."""
    messages = list(decode_messages(parcels.sort_by("shard")))
    sides = range(len(SIDES))
    (cell,) = decode_messages(
        stored.select(["context_places", "word_places", "customers", "probabilities"])
    )
    context_indices, word_indices = (
        cell.pop(f"{name}_places").astype(np.intp) for name in SIDES
    )
    context_counts, word_counts = (
        _concat_field(messages, "customers", side=side, sweep=None) for side in sides
    )
    tables = np.minimum(cell["customers"], 1)
    repeated_indices = np.flatnonzero(cell["customers"] > 1)
    for sweep in sweeps:
        for seating in _filter_rows(messages, side=None, sweep=sweep.number):
            tables[repeated_indices] = seating["tables"]
        context_masses, word_masses = (
            _concat_field(messages, "masses", side=side, sweep=sweep.number)
            for side in sides
        )
        predictive = cell["customers"] - sweep.sampler.discount * tables
        predictive += (
            context_masses[context_indices] * sweep.in_parent(word_masses)[word_indices]
        )
        predictive /= (sweep.context_strength + context_counts)[context_indices]
        predictive /= sweep.sampler.samples
        cell["probabilities"] += predictive
    yield stored.to_pylist()[0] | {
        "probabilities": cell["probabilities"],
        "word_counts": word_counts,
    }


def _average_samples(
    cells: DataFrame, shards: DataFrame, samples: dict[SweepState, ScratchTable]
) -> DataFrame:
    """Return ``cells`` with the given samples added to their running probability averages."""
    states = reduce(
        DataFrame.union,
        (x.rows.withColumn("sweep", lit(sweep.number)) for sweep, x in samples.items()),
    )
    masses = states.where("cell IS NULL").select("side", "shard", "sweep", "masses")
    seatings = states.where("side IS NULL").select("cell", "sweep", "tables")
    messages = _cogroup_messages(
        shards, masses, "shard", _send_masses, SAMPLE_SCHEMA
    ).unionByName(seatings, allowMissingColumns=True)
    return _cogroup_messages(
        cells,
        messages,
        "cell",
        partial(_average_cell, sweeps=list(samples)),
        CELL_SCHEMA,
    )


def _fit_model(
    texts: DataFrame, grid: Grid, sampler: SamplerConfig, buckets: int
) -> tuple[ScratchTable, SweepState]:
    """Run the Gibbs sampler and return the cells with sample-averaged probabilities, and the final sweep state."""
    bigrams = grid.deal(texts, _count_block_bigrams, COUNT_COLUMNS).repartition(
        buckets, "cell"
    )
    cell_rows = bigrams.groupBy("cell").applyInArrow(
        _init_cell, from_arrow_schema(CELL_SCHEMA)
    )
    cells = ScratchTable(
        cell_rows, "dishes", MESSAGE_WRITE_OPTIONS, bucket_by=(buckets, "cell")
    )
    counts = cells.rows.select("cell", *DISH_ARRAYS, "customers").mapInArrow(
        partial(_send_counts, shards=grid.cells), from_arrow_schema(COUNT_SCHEMA)
    )
    by_shard = counts.repartition(buckets, "shard").groupBy("shard")
    shard_rows = by_shard.applyInArrow(_init_shard, from_arrow_schema(SHARD_SCHEMA))
    shards = ScratchTable(
        shard_rows,
        "restaurant-totals",
        MESSAGE_WRITE_OPTIONS,
        bucket_by=(buckets, "shard"),
    )

    sweep = SweepState(sampler, sampler.strength)
    num_sweeps = sampler.burn_in + sampler.samples
    table_counts = texts.sparkSession.createDataFrame(TABLE_COUNT_SCHEMA.empty_table())
    samples = {}
    stale_states = []
    while sweep.number < num_sweeps:
        state, sweep, strength = _run_sweep(shards.rows, table_counts, sweep)
        while stale_states:
            stale_states.pop().discard()
        if sweep.number < sampler.burn_in:
            stale_states.append(state)
        else:
            samples[sweep] = state
        if len(samples) == HELD_SAMPLES or sweep.number == num_sweeps - 1:
            averaged_rows = _average_samples(cells.rows, shards.rows, samples)
            averaged_cells = ScratchTable(
                averaged_rows,
                "dishes",
                MESSAGE_WRITE_OPTIONS,
                bucket_by=(buckets, "cell"),
            )
            cells.discard()
            cells, samples, stale_states = averaged_cells, {}, list(samples.values())
        draws = state.rows.dropna(subset=ROUTING_KEY).select(*ROUTING_KEY, "draws")
        repeated = cells.rows.select("cell", *REPEATED_ARRAYS)
        table_counts = _cogroup_messages(
            repeated,
            draws,
            "cell",
            partial(_reseat_cell, sweep=sweep),
            TABLE_COUNT_SCHEMA,
        )
        sweep = replace(sweep, number=sweep.number + 1, context_strength=strength)
    for scratch_table in (*stale_states, shards):
        scratch_table.discard()
    return cells, sweep


def _score_cell(
    stored: pa.Table, parcels: pa.Table, sweep: SweepState, shards: int
) -> Iterator[dict]:
    """Yield per-document partial scores for the tokens in one cell, routed to each document's shard."""
    cell = next(decode_messages(stored))
    num_words = np.int64(len(cell["word_values"]))
    pair_codes = cell.pop("context_places") * num_words + cell.pop("word_places")
    baseline_total = sweep.tokens + BASELINE_SMOOTHING * (sweep.vocabulary + 1)
    baseline = np.log10((cell["word_counts"] + BASELINE_SMOOTHING) / baseline_total)
    for block in iter_merged_blocks(
        decode_messages(parcels), TOKEN_COLUMNS, SCORING_BATCH_TOKENS
    ):
        contexts, words = (
            np.searchsorted(cell[f"{x}_values"], block[x].values)[block[x].places]
            for x in SIDES
        )
        pairs = Coded.of(contexts * num_words + words)
        scores = np.log10(
            cell["probabilities"][np.searchsorted(pair_codes, pairs.values)],
            dtype=np.float64,
        )
        doc_starts = np.flatnonzero(
            run_start_mask(block["rank"].places, block["tie"].places)
        )
        columns = (
            *(np.take(*block[name].take(doc_starts)) for name in ("rank", "tie")),
            np.diff(doc_starts, append=len(words)),
            np.add.reduceat(cell["word_counts"][words] > 0, doc_starts, dtype=np.int64),
            np.add.reduceat(baseline[words], doc_starts),
            np.add.reduceat(scores[pairs.places], doc_starts),
        )
        shard_ids = assign_hash_ranges(
            hash_pairs(columns[0].astype(np.uint64), columns[1]), shards
        )
        order = np.argsort(shard_ids, kind="stable")
        for shard, run in iter_runs(shard_ids[order]):
            partial_scores = dict(
                zip(SCORE_SUM_SCHEMA.names, (column[order[run]] for column in columns))
            )
            yield partial_scores | {"shard": shard, "cell": cell["cell"]}


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_scores = (
        pa.record_batch(message, schema=SCORE_SUM_SCHEMA)
        for batch in batches
        for message in decode_messages(batch)
    )
    for chunk in batch_by_size(partial_scores, len, PARTIAL_SCORE_BATCH_ROWS):
        sums = (
            pa.Table.from_batches(chunk)
            .group_by(DOCUMENT_KEY, use_threads=False)
            .aggregate([(x, "sum") for x in METRIC_COLUMNS])
        )
        yield from sums.rename_columns(SCORE_SUM_SCHEMA.names).to_batches()


def _score_tokens(
    texts: DataFrame,
    cells: DataFrame,
    grid: Grid,
    sweep: SweepState,
    num_partitions: int,
) -> DataFrame:
    """Route each token to its cell for scoring and pre-aggregate the results. Returns partial sums per document."""
    messages = grid.deal(texts, _tokenize_block, TOKEN_COLUMNS)
    group_keys = ["cell"]
    max_tokens, total_tokens = cells.selectExpr(
        "coalesce(max(tokens), 0)", "coalesce(sum(tokens), 0)"
    ).first()
    if max_tokens > (skew_threshold := SKEW_FACTOR * total_tokens / grid.cells):
        num_salts = ceil(col("tokens") / skew_threshold)
        messages = lookup_join(
            messages,
            checkpoint(cells.select("cell", num_salts.alias("lots"))),
            ["cell"],
        )
        messages = messages.withColumn("lot", pmod(spark_partition_id(), "lots"))
        cells = cells.withColumn("lot", explode(sequence(lit(0), num_salts - 1)))
        group_keys = ["cell", "lot"]
    cogrouped = (
        cells.drop("customers", *REPEATED_ARRAYS)
        .groupBy(group_keys)
        .cogroup(messages.groupBy(group_keys))
    )
    num_shards = min(num_partitions, grid.fan_out)
    partial_scores = cogrouped.applyInArrow(
        lambda cell, parcels: encode_messages(
            _score_cell(cell, parcels, sweep, num_shards), PARTIAL_SCORE_SCHEMA
        ),
        from_arrow_schema(PARTIAL_SCORE_SCHEMA),
    )
    repartitioned = partial_scores.repartition(
        num_partitions, "shard", col("cell") % (num_partitions // num_shards)
    ).sortWithinPartitions("shard")
    return repartitioned.mapInArrow(
        _sum_partial_scores, from_arrow_schema(SCORE_SUM_SCHEMA)
    )


def score_documents(
    docs: DataFrame,
    trains: Column | None = None,
    sampler: SamplerConfig = SamplerConfig(),
    grid: Grid | None = None,
) -> DataFrame:
    """Train on the rows where ``trains`` is true (all rows by default) and score the full text of every row.

    Texts are lower-cased (A-Z only) and tokenized into words plus an end token. The result has ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an
    add-0.1 unigram model), ``score`` (log10 probability under the sample-averaged predictive distribution) and
    per-token ``perplexity``. To train on one corpus and score another, pass their union and select the training rows
    with ``trains``.

    A null or blank text has only the end token. Rows with a null or duplicate ID are used for training as usual, and
    each is scored on its own text. With no training rows, every token is out of vocabulary and scores 0. Other columns
    are ignored, and empty input returns an empty DataFrame. By default, ``grid`` is sized from the corpus.
    """
    trains = lit(True) if trains is None else coalesce(trains, lit(False))
    texts = select_keyed_texts(docs, trains.alias("trains"))
    grid = grid or Grid.for_size(
        texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0, CELL_BYTES
    )
    buckets = max(
        grid.cells // CELLS_PER_TASK,
        min(grid.cells, docs.sparkSession.sparkContext.defaultParallelism),
    )

    cells, sweep = _fit_model(texts.select("text", "trains"), grid, sampler, buckets)
    partial_scores = _score_tokens(
        texts.select(*DOCUMENT_KEY, "text"), cells.rows, grid, sweep, buckets
    )
    sums = ScratchTable(
        partial_scores.groupBy(*DOCUMENT_KEY).agg(
            *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
        ),
        "scores",
    )
    cells.discard()
    # Rows with the same ID and text share a key, so divide their sums by the duplicate count and restore each row.
    doc_counts = texts.groupBy(*DOCUMENT_KEY).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return (
        doc_counts.join(sums.rows, list(DOCUMENT_KEY))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .selectExpr(
            "doc_id",
            "n_tokens DIV copies AS n_tokens",
            "n_known DIV copies AS n_known",
            f"{sweep.tokens}L AS train_tokens",
            "base_score / copies AS base_score",
            "score / copies AS score",
            "pow(10, -score / n_tokens) AS perplexity",
        )
    )
