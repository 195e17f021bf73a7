"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. If labels are available, an extra lexicon is mined from the toxic documents that the existing lexicons miss.
2. All voters (labelling functions) run on the full corpus, and a label model learns their accuracies and
   correlations from the vote counts.
3. A logistic regression is trained on the label model's posteriors. Its features include terms that no voter covers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, lit, xxhash64

from tillflow.llm.arrays import sizes_to_offsets
from tillflow.llm.label_model import (
    UNLABELLED,
    VOTE_VALUES,
    LabelModel,
    fit_label_model,
)
from tillflow.llm.tables import bounded_sample
from tillflow.llm.toxicity_voters import (
    DENSITY_THRESHOLD,
    LEXICONS,
    PATTERNS,
    Voters,
    extract_terms,
    count_terms,
    density,
)
from tillflow.llm.words import (
    CHUNK_BYTES,
    Words,
    chunk_batches,
    map_texts,
    to_struct_array,
    sanitise_text,
)
from tillflow.runtime import checkpoint

TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 1000
SAMPLE_DOCUMENTS = 10_000
MAX_TERMS = 1000
# Minimum gain for a mined term, as a number and as a fraction of toxic documents. Both must be met.
MIN_EXPLAINED_DOCUMENTS = 1.5
MIN_EXPLAINED_SHARE = 0.01
# Drop a stem if a longer stem or whole word accounts for more than this fraction of its weight.
NARROWER_TERM_MIN_SHARE = 0.85
# Clip features at this value, since a higher density adds no further evidence of toxicity.
DENSITY_CAP = 3 * DENSITY_THRESHOLD
# Bounds the label model's input, which has one row per observed vote pattern.
MAX_VOTE_PATTERNS = 2**20
# Term weights are regularised towards zero and voter weights towards this prior, which voters that never fire keep.
VOTER_PRIOR_WEIGHT = 2.0
REGULARISATION = 0.05
# Sample weight of the augmented training rows, which have term features only.
TERMS_ONLY_WEIGHT = 0.1
GRADIENT_STEPS = 1000

SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _votes(texts: pa.Array, voters: Voters) -> np.ndarray:
    return voters.read(texts, Words.of_letters(texts)).votes()


def _features(
    texts: pa.Array, words: Words, voters: Voters, terms: Sequence[str]
) -> SparseMatrix:
    """Build a COO matrix of term densities, lexicon densities, log lexicon hit counts and pattern matches."""
    hits = count_terms(words, pa.array(terms, pa.string()))
    signals = voters.read(texts, words)
    voter_features = np.hstack(
        [signals.densities, np.log1p(signals.hits), signals.matched]
    )
    rows, columns = np.nonzero(voter_features)
    values = np.append(
        density(hits.counts, words.counts[hits.texts]), voter_features[rows, columns]
    )
    return (
        np.append(hits.texts, rows),
        np.append(hits.terms, len(terms) + columns),
        values.clip(max=DENSITY_CAP),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    bias: float

    def _classify(self, texts: pa.Array, words: Words) -> np.ndarray:
        rows, columns, values = _features(texts, words, self.voters, self.terms)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the maximum toxicity probability over each text and its passages, so length cannot dilute it."""
        words = Words.of_letters(texts)
        scores = self._classify(texts, words)
        long_texts = words.keep((words.counts > PASSAGE_WORDS)[words.owners])
        text_ids = long_texts.owners
        starts = np.flatnonzero(
            (np.arange(len(text_ids)) - long_texts.offsets[text_ids]) % PASSAGE_WORDS
            == 0
        )
        # Merge a trailing partial passage into the previous one, since a short passage can be dense by chance.
        starts = starts[
            starts + PASSAGE_WORDS <= long_texts.offsets[text_ids[starts] + 1]
        ]
        passages = Words(long_texts.flat, np.append(starts, len(text_ids)))
        np.maximum.at(
            scores, text_ids[starts], self._classify(passages.joined(), passages)
        )
        return pa.array(scores)


def _compute_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, CHUNK_BYTES // 2):
        words = Words.of_letters(batch["text"])
        terms = extract_terms(words)
        hits = count_terms(words, terms)
        weights = density(hits.counts, words.counts[hits.texts]).clip(
            max=DENSITY_THRESHOLD
        )
        toxic_weights = np.bincount(
            hits.terms, weights * batch["label"].to_numpy()[hits.texts], len(terms)
        )
        if len(terms):
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_weights,
                    "total": np.bincount(hits.terms, weights),
                }
            )


def _stem_covers_term(stem: str, term: str) -> bool:
    return (
        stem.endswith("*")
        and term.startswith(stem[:-1])
        and term not in (stem, stem[:-1])
    )


def _find_associated_terms(sample_df: DataFrame, limit: int) -> list[str]:
    """Return the highest-weighted terms that occur mostly in toxic texts. No word matches more than one of them."""
    by_term = sample_df.mapInArrow(
        _compute_term_stats, "term string, toxic double, total double"
    ).groupBy("term")
    # A non-toxic pseudocount excludes terms seen in only one toxic text. Rounding masks summation-order differences.
    stats_df = by_term.agg(
        expr("sum(toxic) AS toxic"),
        expr(f"sum(toxic) / (sum(total) + {DENSITY_THRESHOLD}) AS share"),
    )
    ranked_df = stats_df.filter("round(share, 6) > 0.5").orderBy(
        expr("-round(toxic * share, 6)"), "term"
    )
    weights = dict(ranked_df.select("term", "toxic").take(limit))
    selected = []
    for term, weight in weights.items():
        narrower_weights = (
            weights[other] for other in weights if _stem_covers_term(term, other)
        )
        too_broad = max(narrower_weights, default=0) > NARROWER_TERM_MIN_SHARE * weight
        if not too_broad and not any(
            _stem_covers_term(term, other) or _stem_covers_term(other, term)
            for other in selected
        ):
            selected.append(term)
    return selected


def _collect_features(
    sample_df: DataFrame, voters: Voters, terms: Sequence[str]
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the sparse feature matrix and labels of a bounded sample to the driver."""

    def featurise(texts: pa.Array) -> pa.Array:
        rows, columns, values = _features(texts, Words.of_letters(texts), voters, terms)
        entries = to_struct_array(column=columns, value=values).take(
            np.argsort(rows, kind="stable")
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )

    features_col = map_texts(featurise, "array<struct<column: long, value: double>>")
    table = sample_df.select(
        xxhash64("text").alias("order"), "label", features_col.alias("cells")
    ).toArrow()
    table = table.sort_by([("order", "ascending"), ("label", "ascending")])
    feature_lists = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    return (feature_lists.value_parent_indices().to_numpy(), columns, values), table[
        "label"
    ].to_numpy()


def _mine_terms(labelled_df: DataFrame, voters: Voters, limit: int) -> list[str]:
    """Greedily select the terms that most reduce the density deficit of toxic texts, penalising non-toxic hits."""
    known_terms = {term for lexicon in voters.lexicons.values() for term in lexicon}
    terms = [
        term
        for term in _find_associated_terms(labelled_df, limit)
        if term not in known_terms
    ]
    (rows, columns, values), labels = _collect_features(labelled_df, voters, terms)
    is_term = columns < len(terms)
    is_lexicon = ~is_term & (columns < len(terms) + len(voters.lexicons))
    # Target twice the voting threshold to also pick up terms that mostly co-occur with other terms.
    deficits = labels * 2 * DENSITY_THRESHOLD - np.bincount(
        rows, values * is_lexicon, len(labels)
    )
    rows = rows[is_term]
    columns = columns[is_term]
    values = values[is_term]
    costs = np.bincount(columns, values * (1 - labels[rows]), len(terms))
    mined_terms = []
    while terms:
        gains = (
            np.bincount(
                columns,
                np.minimum(values, deficits[rows].clip(0, DENSITY_THRESHOLD)),
                len(terms),
            )
            - costs
        )
        best_idx = gains.argmax()
        if gains[best_idx] < DENSITY_THRESHOLD * max(
            MIN_EXPLAINED_DOCUMENTS, MIN_EXPLAINED_SHARE * labels.sum()
        ):
            break
        mined_terms.append(terms[best_idx])
        deficits[rows[columns == best_idx]] -= values[columns == best_idx]
        costs[best_idx] = np.inf
    return mined_terms


def _count_vote_patterns(
    texts_df: DataFrame, voters: Voters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count texts by vote pattern and label, and return the patterns, counts and labels."""
    if (
        VOTE_VALUES ** len(voters.lexicons) * 2 ** len(voters.patterns)
        > MAX_VOTE_PATTERNS
    ):
        raise ValueError(
            f"These voters could vote in over {MAX_VOTE_PATTERNS} ways; merge some of them"
        )
    votes_col = map_texts(
        lambda chunk: pa.array(map(bytes, _votes(chunk, voters)), pa.binary()), "binary"
    )
    counts = sorted(
        texts_df.select(votes_col.alias("votes"), "label")
        .groupBy("votes", "label")
        .count()
        .collect()
    )
    patterns = np.frombuffer(b"".join(row.votes for row in counts), np.uint8).reshape(
        -1, len(voters.names)
    )
    return (
        patterns,
        np.array([row["count"] for row in counts]),
        np.array([row.label for row in counts]),
    )


def _augment_with_term_only_rows(
    features: SparseMatrix, targets: np.ndarray, n_terms: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Append a term-only copy of each row. Otherwise voter features fit the targets so well that terms are ignored."""
    rows, columns, values = features
    is_term = columns < n_terms
    term_only = (rows[is_term] + len(targets), columns[is_term], values[is_term])
    return (
        tuple(map(np.append, features, term_only)),
        np.tile(targets, 2),
        np.repeat([1, TERMS_ONLY_WEIGHT], len(targets)),
    )


def _fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    row_weights: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to soft ``targets`` using accelerated projected gradient descent."""
    n_rows = len(targets)
    rows, columns, values = map(
        np.append,
        features,
        (np.arange(n_rows), np.full(n_rows, len(prior)), np.ones(n_rows)),
    )
    prior = np.append(prior, -2 * VOTER_PRIOR_WEIGHT)
    # This diagonal is a global upper bound on the Hessian, so its inverse is a safe step size for each weight.
    curvature = (
        np.bincount(
            columns,
            values * (row_weights * np.bincount(rows, values))[rows],
            len(prior),
        )
        / 4
        + REGULARISATION
    )
    weights = lookahead = prior
    for step in range(GRADIENT_STEPS):
        errors = row_weights * (
            _sigmoid(np.bincount(rows, values * lookahead[columns], n_rows)) - targets
        )
        gradient = np.bincount(
            columns, values * errors[rows], len(prior)
        ) + REGULARISATION * (lookahead - prior)
        new_weights = lookahead - gradient / curvature
        new_weights[:-1] = new_weights[:-1].clip(min=0)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[:-1], float(weights[-1])


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` labelled texts, deduplicated so that repeated texts are not overweighted."""
    valid_df = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("double").alias("label")
    )
    joined_df = docs.select("doc_id", sanitise_text().alias("text")).join(
        broadcast(bounded_sample(valid_df, limit)), "doc_id"
    )
    per_doc_df = joined_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), avg("label").alias("label")
    )
    return checkpoint(
        per_doc_df.groupBy("text").agg(F.round(avg("label")).alias("label"))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(LEXICONS, PATTERNS),
    sample_documents: int = SAMPLE_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and optional ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Votes are counted over all documents. Term mining and the classifier each use at most ``sample_documents``
    labelled texts and ``max_terms`` terms. Null labels and ids are skipped, and conflicting labels for a text are
    resolved to their rounded mean. If ``docs`` is empty, the model falls back to the voters' prior weights.
    """
    texts_df = docs.select(sanitise_text().alias("text"))
    voting_df = texts_df.withColumn("label", lit(float(UNLABELLED)))
    if labels is not None:
        labelled_df = _sample_labelled_texts(docs, labels, sample_documents)
        mined_terms = _mine_terms(labelled_df, voters, max_terms)
        voters, voting_df = Voters(
            {**voters.lexicons, "mined": mined_terms}, voters.patterns
        ), voting_df.union(labelled_df)
    label_model = fit_label_model(*_count_vote_patterns(voting_df, voters))

    posterior_col = map_texts(
        lambda chunk: pa.array(label_model.posterior(_votes(chunk, voters))), "double"
    )
    sample_df = checkpoint(
        bounded_sample(texts_df, sample_documents).withColumn("label", posterior_col)
    )
    terms = _find_associated_terms(sample_df, max_terms)
    features, targets = _collect_features(sample_df, voters, terms)
    prior = np.repeat(
        [0, VOTER_PRIOR_WEIGHT], [len(terms), len(voters.lexicons) + len(voters.names)]
    )
    weights, bias = _fit_logistic(
        *_augment_with_term_only_rows(features, targets, len(terms)), prior
    )
    return ToxicityModel(voters, label_model, terms, weights, bias)


def _toxicity_probability(model: ToxicityModel) -> Column:
    return map_texts(model.probabilities, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from each row's full ``text``.

    Null and empty texts get the minimum score, the same as a text with no matching features. Duplicate rows are
    kept, and empty input gives empty output. An existing ``toxicity`` column is overwritten; others are unchanged.
    """
    return docs.withColumn("toxicity", _toxicity_probability(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_toxicity_probability(model) < threshold)
