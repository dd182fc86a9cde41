"""A toxicity classifier with a counterfactual fairness penalty.

The model is a sparse noisy-OR over a text's unigrams, stems and bigrams: each feature has an
independent probability of making the text toxic. Their evidence is additive and the score is
``1 - exp(-evidence)``, so benign text around an insult does not dilute it.

Labelled data tends to mention some identity groups mostly in abusive text, which would bias the
model against those terms. Each labelled sentence with an identity term is therefore paired with
counterfactuals that name other groups or just "people", and the squared differences in evidence
are added to the loss.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyforge.llm.arrays import Ragged
from tallyforge.llm.hashing import combine_hashes, hash_spans, find_word_spans
from tallyforge.llm.labelled import SampleLimits, collect_labelled_sample
from tallyforge.llm.tasks import iter_chunk_slices, make_text_udf, sanitize_text

# Terms for identity groups. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "straight",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly"),
)
_NEUTRAL_TERM = "people"
_SWAPS_PER_SENTENCE = 2

_MAX_FEATURES = 20_000
# Critical value of the likelihood-ratio test (G-test) at a significance level of about 0.01.
_MIN_FEATURE_SCORE = 6.6
_STEM_BYTES = 6
# This bit is set in stem and bigram hashes, and cleared in unigram hashes.
_DERIVED_FEATURE_FLAG = np.uint64(1)
_FILTER_BITS, _MET_BITS = 22, 24
_TRAINING_STEPS = 600
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class _SparseBinaryMatrix(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0]).astype(
            float
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, errors[self.rows], self.shape[1]).astype(float)


class ToxicityModel(NamedTuple):
    """A fitted model: the selected feature hashes in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return -np.expm1(
            -_build_presence_matrix(texts, self.features).times(self.weights)
            - self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Compute toxicity probabilities for a text column, without a shuffle.

        A null or empty text is scored from the bias alone, and long texts are not truncated.
        Identical texts get identical scores. Other columns, duplicate rows and empty DataFrames
        need no special handling.
        """
        score_udf = make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )
        return score_udf(sanitize_text(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    bound: SampleLimits = SampleLimits(documents=10_000, text_bytes=24 << 20),
    **settings,
) -> ToxicityModel:
    """Train on a sample of labelled documents capped by ``bound``, passing ``settings`` to ``fit``.

    Null, unmatched and conflicting labels are ignored, and texts are deduplicated. If there are no
    labelled documents, as with empty input, every score is 0.5.
    """
    return fit(
        *collect_labelled_sample(docs, labels, label_col, bound, id_col, text_col),
        **settings,
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    fairness: float = 1.0,
    sparsity: float = 0.5,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Minimize log loss with L1 (``sparsity``) and counterfactual (``fairness``) penalties."""
    features = _select_features(texts, labels)
    presence_matrix = _build_presence_matrix(texts, features)
    pairs = list(generate_counterfactuals(texts, identity_terms))
    originals, counterfactuals = (
        _build_presence_matrix(
            pa.array([pair[i] for pair in pairs], pa.string()), features
        )
        for i in (0, 1)
    )
    # Penalize stems and bigrams more, so they are used only where unigrams are not enough.
    l1_penalties = sparsity * np.where(features & _DERIVED_FEATURE_FLAG, 2, 1)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        bias = np.exp(parameters[-1])
        loss_grads = _compute_loss_gradients(
            presence_matrix.times(weights) + bias, labels
        )
        gap_grads = (
            2 * fairness * (originals.times(weights) - counterfactuals.times(weights))
        )
        fairness_grad = originals.transposed_times(
            gap_grads
        ) - counterfactuals.transposed_times(gap_grads)
        # A pseudocount of one empty text per class keeps the bias positive and finite.
        bias_grad = bias * (
            loss_grads.sum() + _compute_loss_gradients(bias, np.array([0, 1])).sum()
        )
        return np.append(
            presence_matrix.transposed_times(loss_grads) + fairness_grad + l1_penalties,
            bias_grad,
        )

    # Optimize the weights and the log of the bias using Adam with linear learning rate decay.
    parameters = np.append(np.zeros(len(features)), np.log(np.log(2)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(_TRAINING_STEPS if len(labels) else 0):
        grad = compute_gradient(parameters)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        parameters -= (
            0.1
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        parameters[:-1] = parameters[:-1].clip(0)
    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        features[nonzero], parameters[nonzero], float(np.exp(parameters[-1]))
    )


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercase (original, counterfactual) pairs for each sentence with an identity term."""
    term_lookup = {
        term: (group, index)
        for group in identity_terms
        for index, term in enumerate(group)
    }
    if not term_lookup:
        return
    term_pattern = "|".join(map(re.escape, term_lookup))
    term_regex = re.compile(rf"\b(?:{term_pattern})\b")

    def swap_terms(sentence: str, seed: int) -> str:
        def get_replacement(match: re.Match) -> str:
            group, index = term_lookup[match[0]]
            return group[(index + 1 + seed % max(len(group) - 1, 1)) % len(group)]

        return term_regex.sub(get_replacement, sentence)

    for text in texts.filter(
        pc.match_substring_regex(texts, term_pattern, ignore_case=True)
    ):
        for sentence in filter(
            term_regex.search, _SENTENCE_PATTERN.findall(text.as_py().lower())
        ):
            yield sentence, term_regex.sub(_NEUTRAL_TERM, sentence)
            for swap_index in range(_SWAPS_PER_SENTENCE):
                yield sentence, swap_terms(
                    sentence, zlib.crc32(sentence.encode()) + swap_index
                )


def _compute_loss_gradients(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.where(labels, np.exp(-evidence) / np.expm1(-evidence), 1)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every unigram, stem and bigram."""
    flat = Ragged.from_binary(pc.utf8_lower(texts))
    data = flat.values
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Exclude Latin-1 symbols and typographic punctuation and symbols by their UTF-8 lead bytes.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = (
            False
        )
    starts, lengths = find_word_spans(flat, word_mask)
    text_indices = starts.owners
    unigrams = hash_spans(data, starts.values, lengths)
    stem_indices = np.flatnonzero(lengths >= _STEM_BYTES)
    stems = hash_spans(
        data, starts.values[stem_indices], np.full(len(stem_indices), _STEM_BYTES)
    )
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    bigrams = combine_hashes(unigrams[bigram_starts], unigrams[bigram_starts + 1])
    return (
        np.concatenate(
            [text_indices, text_indices[stem_indices], text_indices[bigram_starts]]
        ),
        np.concatenate(
            [
                unigrams & ~_DERIVED_FEATURE_FLAG,
                stems | _DERIVED_FEATURE_FLAG,
                bigrams | _DERIVED_FEATURE_FLAG,
            ]
        ),
    )


def _iter_feature_presence(
    texts: pa.Array, features: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct (text, feature) indices per chunk. ``features`` must be sorted hashes."""
    shift = 64 - _FILTER_BITS
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[features >> shift] = True
    for chunk_slice in iter_chunk_slices(texts):
        text_indices, hashes = _hash_features(texts[chunk_slice])
        candidates = np.flatnonzero(prefix_filter[(hashes >> shift).view(np.int64)])
        columns = np.searchsorted(features, hashes[candidates]).clip(
            max=len(features) - 1
        )
        is_match = features[columns] == hashes[candidates]
        coords = np.sort(
            (chunk_slice.start + text_indices[candidates[is_match]]) << 32
            | columns[is_match]
        )
        coords = coords[np.diff(coords, prepend=-1) > 0]
        yield coords >> 32, coords & 0xFFFFFFFF


def _build_presence_matrix(
    texts: pa.Array, features: np.ndarray
) -> _SparseBinaryMatrix:
    coords = np.hstack(
        [np.empty((2, 0), np.int64), *_iter_feature_presence(texts, features)]
    )
    return _SparseBinaryMatrix(*coords, (len(texts), len(features)))


def _find_recurring_features(texts: pa.Array) -> np.ndarray:
    """Return features seen at least twice, plus a few false positives from hash prefix collisions."""
    seen = np.zeros(1 << _MET_BITS, bool)
    recurring = np.empty(0, np.uint64)
    for chunk_slice in iter_chunk_slices(texts):
        hashes, counts = np.unique(
            _hash_features(texts[chunk_slice])[1], return_counts=True
        )
        slots = hashes >> 64 - _MET_BITS
        recurring = np.sort(np.append(recurring, hashes[seen[slots] | (counts > 1)]))
        recurring = np.delete(
            recurring, np.flatnonzero(recurring[1:] == recurring[:-1])
        )
        seen[slots] = True
    return recurring


def _select_features(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Select the features most overrepresented in toxic texts (G-test) that occur in at least two."""
    features = _find_recurring_features(texts.filter(pa.array(labels == 1)))
    doc_counts = np.zeros((2, len(features)), np.int32)
    for rows, columns in _iter_feature_presence(texts, features):
        np.add.at(doc_counts, (labels[rows], columns), 1)

    class_totals = np.bincount(labels, minlength=2)
    base_rate = doc_counts.sum(axis=0) / max(len(labels), 1)
    g_scores = np.zeros(len(features))
    for total, count in zip(class_totals, doc_counts):
        for observed, expected in (
            (count, total * base_rate),
            (total - count, total * (1 - base_rate)),
        ):
            g_scores += 2 * observed * np.log(observed.clip(1) / expected.clip(1e-9))
    is_overrepresented = (doc_counts[1] > 1) & (
        doc_counts[1] > class_totals[1] * base_rate
    )
    significant = np.flatnonzero(is_overrepresented & (g_scores >= _MIN_FEATURE_SCORE))
    top_indices = significant[
        np.argsort(-g_scores[significant], kind="stable")[:_MAX_FEATURES]
    ]
    return features[np.sort(top_indices)]
