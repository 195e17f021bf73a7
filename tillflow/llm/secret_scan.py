"""Credential detection using three fixed regexes and a character-level randomness model.

Character Markov chains are trained on labelled tokens, one per style of random string (hex, base64, ...) and of
ordinary identifier (camelCase, paths, ...). A token is flagged when it is far more likely under the random chains
than under the ordinary ones. Unlike an entropy threshold, this allows long identifiers with many distinct letters.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sha1,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from tillflow.llm.arrays import group_sums, sizes_to_offsets
from tillflow.llm.tables import bounded_sample
from tillflow.llm.words import map_texts

# Span kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")
Span = tuple[str, int, int]
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY_PATTERN = re.compile(r"[0-9a-f]{32,}")
CANDIDATE_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")

# Markov chain states, grouped by character class. The space is the start-of-token state.
CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Weights for character-level transitions, class-level transitions and the uniform distribution.
INTERPOLATION_WEIGHTS = (0.75, 0.24, 0.01)
MAX_STYLES = 256
# Minimum log-likelihood ratio, in nats, for flagging a token.
MIN_EVIDENCE = 6.0
SAMPLE_DOCUMENTS = 2000
SAMPLE_PHRASES = 2000
PLACEHOLDER = "[SECRET]"

# Words commonly found in source code and configuration identifiers.
IDENTIFIER_WORDS = (
    "abstract access account add address application array async back base block buffer build byte cache callback "
    "check child class client column config connection context controller count create current data default delete "
    "display document element error event exception execute factory fetch field file filter find format function get "
    "group handler header helper http image index input item java job json key layout length library list load manager "
    "map max message method model module name network next node number object option output package page parse path "
    "process project property provider proxy public query queue read request resource response result row search "
    "server service session set size source state stream string system table task test text thread time type update "
    "url user util value version view widget window worker write xml"
).split()


def generate_training_tokens(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_phrases: int = SAMPLE_PHRASES,
) -> DataFrame:
    """Generate synthetic ``token, is_random, style`` training rows for an unlabelled corpus.

    Up to ``sample_phrases`` phrases from ``sample_documents`` texts, plus ``sample_phrases`` phrases built from common
    identifier words, are formatted in each identifier style. Their hashes, encoded in each key format, provide the
    random examples.
    """
    trigrams = regexp_extract_all(
        lower("text"), lit(r"\b[a-z]{2,24} [a-z]{2,24} [a-z]{2,24}\b"), 0
    )
    prose_df = bounded_sample(docs.select("text"), sample_documents).select(
        explode(trigrams).alias("phrase")
    )
    word_indices = [
        pmod(F.hash("id", lit(position)), lit(len(IDENTIFIER_WORDS)))
        for position in range(3)
    ]
    code_df = docs.sparkSession.range(sample_phrases, numPartitions=1).select(
        concat_ws(" ", *(get(lit(IDENTIFIER_WORDS), index) for index in word_indices))
    )
    identifier_styles = {
        "joined": "replace(phrase, ' ')",
        "camel": "replace(initcap(phrase), ' ')",
        "camel_numbered": "replace(initcap(concat(phrase, number % 100, ' ', upper(left(phrase, 4)))), ' ')",
        "camel_acronym": "concat(upper(right(phrase, 2)), upper(left(phrase, 2)), replace(initcap(phrase), ' '))",
        "snake": "translate(phrase, ' ', '_')",
        "constant": "upper(translate(phrase, ' ', '_'))",
        "slug": "concat(translate(phrase, ' ', '-'), '-', number % 3000)",
        "path": "concat('/', translate(phrase, ' ', '/'), '/v', number % 10, '/', initcap(left(phrase, 2)))",
        "dated": "concat(translate(phrase, ' ', '_'), '_', date_add(date'2000-01-01', int(number % 12000)))",
        "number": "string(number)",
        "grouped_number": "translate(format_number(number, 0), ',', '-')",
        "filler": f"repeat(substr('{ALPHABET}', int(number % {len(ALPHABET) - 1}) + 2, 1), 24)",
    }
    random_styles = {
        "hex": "lower(hex(digest))",
        "upper_hex": "hex(digest)",
        "base64": "translate(base64(digest), '=', '')",
        "url_base64": "translate(base64(digest), '+/=', '-_')",
        "base36": "lower(translate(base64(digest), '+/=', ''))",
        "upper_base36": "upper(translate(base64(digest), '+/=', ''))",
    }
    variants = [
        expr(
            f"struct({token_expr} AS token, {style in random_styles} AS is_random, '{style}' AS style)"
        )
        for style, token_expr in (identifier_styles | random_styles).items()
    ]
    seeds = {
        "number": shiftrightunsigned(xxhash64("phrase"), 1),
        "digest": unhex(sha1("phrase")),
    }
    return (
        bounded_sample(prose_df, sample_phrases)
        .union(code_df)
        .withColumns(seeds)
        .select(inline(array(*variants)))
    )


def _encode_states(characters: str) -> np.ndarray:
    translation_table = bytes.maketrans(ALPHABET.encode(), bytes(range(len(ALPHABET))))
    return np.frombuffer(characters.encode().translate(translation_table), np.uint8)


def _log_transitions(counts: np.ndarray) -> np.ndarray:
    """Compute one chain's smoothed transition log-probabilities. Unseen characters back off to their class."""
    membership = np.array(
        [[char in char_class for char in ALPHABET] for char_class in CHARACTER_CLASSES],
        float,
    )
    class_counts = membership @ counts @ membership.T
    class_counts += (class_counts.sum(axis=0) + 1) / (
        class_counts.sum() + len(membership)
    )
    class_probs = (
        membership.T
        @ (
            class_counts
            / class_counts.sum(axis=1, keepdims=True)
            / membership.sum(axis=1)
        )
        @ membership
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    char_weight, class_weight, uniform_weight = INTERPOLATION_WEIGHTS
    return np.log(
        char_weight * char_probs
        + class_weight * class_probs
        + uniform_weight / len(ALPHABET)
    )


@dataclass(frozen=True)
class RandomnessModel:
    """First-order Markov chains: ``log_transitions[chain, previous, next]`` and an ``is_random`` label per chain."""

    log_transitions: np.ndarray
    is_random: np.ndarray

    def evidence(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio of random to ordinary chains, both taken as uniform mixtures."""
        states = _encode_states("".join(f" {token}" for token in tokens))
        previous = states[:-1][states[1:] > 0]
        current = states[states > 0]
        offsets = sizes_to_offsets([len(token) for token in tokens])
        log_probs = np.array(
            [
                group_sums(chain[previous, current], offsets)
                for chain in self.log_transitions
            ]
        )
        random_log_prob, ordinary_log_prob = (
            np.logaddexp.reduce(log_probs[chain_mask]) - np.log(chain_mask.sum())
            for chain_mask in (self.is_random, ~self.is_random)
        )
        return random_log_prob - ordinary_log_prob


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit one chain per label and style from the character transitions in all ``token, is_random, style`` rows.

    Rows without a token or label are skipped, as are characters outside ``ALPHABET``. A null style is treated as its
    own style. Raises ``ValueError`` unless both labels are present.
    """
    bigrams = regexp_extract_all(
        concat(lit(" "), "token"), lit(f"(?=([{ALPHABET}]{{2}}))")
    )
    chains = (
        samples.dropna(subset="is_random")
        .select("is_random", "style", explode(bigrams).alias("pair"))
        .groupBy("is_random", "style", "pair")
        .count()
        .groupBy("is_random", "style")
        .agg(map_from_entries(collect_list(struct("pair", "count"))).alias("counts"))
        .orderBy("is_random", "style")
        .take(MAX_STYLES + 1)
    )
    if len(chains) > MAX_STYLES or {chain.is_random for chain in chains} != {
        False,
        True,
    }:
        raise ValueError(
            f"Samples must hold random and ordinary tokens, in at most {MAX_STYLES} styles"
        )
    counts = np.zeros((len(chains), len(ALPHABET), len(ALPHABET)))
    for chain_counts, chain in zip(counts, chains):
        states = _encode_states("".join(chain.counts))
        chain_counts[states[::2], states[1::2]] = list(chain.counts.values())
    log_transitions = np.stack(
        [_log_transitions(chain_counts) for chain_counts in counts]
    )
    return RandomnessModel(
        log_transitions, np.array([chain.is_random for chain in chains])
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in zip(
        PATTERN_KINDS, (ASSIGNMENT_PATTERN, ACCESS_KEY_PATTERN, HEX_KEY_PATTERN)
    ):
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_CHARS:
                yield kind, *match.span()


def _find_secret_spans(
    texts: list[str], model: RandomnessModel, min_evidence: float
) -> list[list[Span]]:
    doc_spans = [list(_find_pattern_spans(text)) for text in texts]
    candidates = [
        (spans, match)
        for spans, text in zip(doc_spans, texts)
        for match in CANDIDATE_PATTERN.finditer(text)
    ]
    for (spans, match), evidence in zip(
        candidates, model.evidence([match[1] for _, match in candidates])
    ):
        if evidence >= min_evidence:
            spans.append(("random", *match.span()))
    return [
        sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        for spans in doc_spans
    ]


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after the sorted spans. Overlapping spans are merged."""
    position = 0
    for _, start, end in spans:
        if start >= position:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Scan each full text and add a ``secrets`` column of ``kind, start, end`` spans.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Offsets are zero-based code point positions with an
    exclusive end. An assignment span runs from its keyword to the end of its value. Spans of different kinds may
    overlap. Null and empty texts have no spans. Duplicate rows are preserved and empty input gives empty output.
    Other columns pass through, but an existing ``secrets`` column is overwritten.
    """

    def scan_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            _find_secret_spans(chunk.to_pylist(), model, min_evidence),
            pa.list_(SPAN_TYPE),
        )

    return docs.withColumn(
        "secrets",
        map_texts(scan_chunk, "array<struct<kind: string, start: int, end: int>>"),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_evidence: float = MIN_EVIDENCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    def redact_chunk(chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        scanned = zip(texts, _find_secret_spans(texts, model, min_evidence))
        redacted = [
            placeholder.join(_split_around_spans(text, spans)) if spans else None
            for text, spans in scanned
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", coalesce(map_texts(redact_chunk, "string"), "text"))
