"""Lexicon and regex voters (labelling functions) for toxicity, and the term counting shared with the classifier.

A term is either a lower-case word or a stem followed by ``*``, which matches any longer word with that prefix.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.label_model import ABSTAIN, AGAINST, FOR
from tillflow.llm.words import Words

STEM_LENGTHS = range(3, 9)
# Density is hits per this many words. It is also added to the text length, so a single hit stays below the threshold.
DENSITY_WORDS = 200
DENSITY_THRESHOLD = 1.0

# Common abusive terms in English, German, French and Spanish.
LEXICONS = {
    "insults": "idiot idiot* moron moron* imbecile cretin loser losers scum scumbag clown jerk dimwit freak".split(),
    "contempt": "stupid dumb pathetic worthless disgusting trash vile filthy brainless repulsive subhuman".split(),
    "profanity": "fuck fuck* motherfuck* shit shitty bullshit asshole assholes bitch bitches bastard dickhead".split(),
    "german": "arschloch dummkopf vollidiot abschaum mistkerl drecksau schwachkopf scheiße".split(),
    "french": "connard connasse abruti crétin imbécile salaud ordure merde".split(),
    "spanish": "imbécil estúpido gilipollas cabrón pendejo escoria asqueroso mierda".split(),
}
# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:such|nothing but|just) an? |\byou people\b|\bpiece of garbage\b",
    "threat": r"(?i)\b(?:i|we)(?: will|'ll|'m going to| am going to) (?:kill|hurt|beat|strangle|destroy) you\b",
    "dismissal": r"(?i)\b(?:kill yourself|go to hell|drop dead|shut your (?:mouth|face)|nobody (?:likes|wants) you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[1!][o0]t|m0r[o0]n|stup[1!]d)",
}


class TermCounts(NamedTuple):
    """A COO document-term matrix: term ``terms[i]`` occurs ``counts[i]`` times in text ``texts[i]``."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _iter_term_variants(
    vocabulary: pa.Array, stem_lengths: Sequence[int]
) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems of each length, with null for words that do not exceed that length."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in stem_lengths:
        stems = pc.utf8_slice_codeunits(
            pc.if_else(pc.greater(lengths, length), vocabulary, None), 0, length
        )
        yield pc.binary_join_element_wise(stems, "*", "")


def extract_terms(words: Words) -> pa.Array:
    """Return all distinct words and stems."""
    return (
        pa.chunked_array(_iter_term_variants(words.distinct()[0], STEM_LENGTHS))
        .unique()
        .drop_null()
    )


def count_terms(words: Words, terms: pa.Array) -> TermCounts:
    """Count the occurrences of each term in each text. ``terms`` must be unique."""
    vocabulary, word_ids = words.distinct()
    stem_lengths = (
        pc.utf8_length(terms.filter(pc.ends_with(terms, "*"))).unique().to_numpy() - 1
    )
    variants = pa.chunked_array(_iter_term_variants(vocabulary, stem_lengths))
    matches = (
        pc.index_in(variants, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(stem_lengths) + 1, len(vocabulary))
    )
    has_match = (matches >= 0).any(axis=0)[word_ids]
    term_ids = matches[:, word_ids[has_match]]
    n_columns = max(len(terms), 1)
    flat_idx, counts = np.unique(
        (words.owners[has_match] * n_columns + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return TermCounts(*np.divmod(flat_idx, n_columns), counts)


def density(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the smoothed number of hits per ``DENSITY_WORDS`` words."""
    return hits * DENSITY_WORDS / (n_words + DENSITY_WORDS)


class VoterSignals(NamedTuple):
    """Lexicon hit counts, lexicon densities and pattern match flags for each text."""

    hits: np.ndarray
    densities: np.ndarray
    matched: np.ndarray

    def votes(self) -> np.ndarray:
        """Vote ``FOR`` on a dense lexicon or pattern match, ``AGAINST`` on a lexicon with no hits, else ``ABSTAIN``."""
        lexicon_votes = np.select(
            [self.densities >= DENSITY_THRESHOLD, self.hits == 0],
            [FOR, AGAINST],
            ABSTAIN,
        )
        return np.hstack([lexicon_votes, np.where(self.matched, FOR, ABSTAIN)]).astype(
            np.uint8
        )


@dataclass(frozen=True)
class Voters:
    """Labelling functions defined by named term lexicons and named RE2 patterns."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    def read(self, texts: pa.Array, words: Words) -> VoterSignals:
        """Apply every voter to ``texts``, given their tokenised ``words``."""
        terms = sorted({term for lexicon in self.lexicons.values() for term in lexicon})
        term_counts = count_terms(words, pa.array(terms, pa.string()))
        hits = np.zeros((len(texts), len(self.lexicons)))
        for column, lexicon in enumerate(self.lexicons.values()):
            in_lexicon = np.isin(terms, list(lexicon))[term_counts.terms]
            hits[:, column] = np.bincount(
                term_counts.texts, term_counts.counts * in_lexicon, len(texts)
            )
        matched = np.zeros((len(texts), len(self.patterns)), bool)
        for column, pattern in enumerate(self.patterns.values()):
            matched[:, column] = pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
        return VoterSignals(hits, density(hits, words.counts[:, None]), matched)
