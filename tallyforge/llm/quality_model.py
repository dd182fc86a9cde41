"""A text quality classifier based on learned subword embeddings.

A word's vector is the mean of the embeddings of its hash and its hashed character n-grams. A
document's vector is the mean over its words and one end-of-sequence (EOS) token, whose weight
encodes the length of the text. A softmax layer maps that vector to class probabilities.

Case is preserved and each run of punctuation is a separate token, since both are strong signals of
low-quality text. Mean pooling ignores order, so an immediate repeat of the previous one or two
words is replaced with a special repeat token.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyforge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tallyforge.llm.hashing import combine_hashes, hash_spans
from tallyforge.llm.labelled import SampleLimits, collect_labelled_sample
from tallyforge.llm.tasks import iter_chunk_slices, make_text_udf, sanitize_text

_NUM_CLASSES = 2
_STEP_DAMPING = 1e-4
_EOS_BUCKET = 0
_REPEAT_TOKEN = "\N{DITTO MARK}"


class SubwordConfig(NamedTuple):
    """Character n-gram length range, and the number of hash buckets for n-grams and words."""

    shortest: int = 1
    longest: int = 4
    buckets: int = 1 << 18

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's word index and bucket. Words are first wrapped as ``<word>``."""
        wrapped_words = pc.binary_join_element_wise("<", words, ">", "")
        word_bytes = Ragged.from_binary(wrapped_words)
        code_points = np.frombuffer(
            word_bytes.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.utf8_length(wrapped_words)
        )
        word_indices = [np.arange(len(words), dtype=np.int32)]
        buckets = [
            self._bucket(
                hash_spans(
                    word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
                )
            )
        ]
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, self.longest + 1):
            hashes = combine_hashes(hashes[:-1], code_points[size - 1 :])
            if size >= self.shortest:
                within_word = char_to_word[: len(hashes)] == char_to_word[size - 1 :]
                word_indices.append(char_to_word[size - 1 :][within_word])
                buckets.append(self._bucket(hashes[within_word]))
        return np.concatenate(word_indices), np.concatenate(buckets)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (1 + ((hashes >> 32) * np.uint64(self.buckets - 1) >> 32)).astype(
            np.int32
        )


class QualityModel(NamedTuple):
    """A trained classifier: one embedding per hash bucket and softmax weights per class."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _predict_probabilities(texts, self.subwords, self._margins())

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for a text column, without a shuffle.

        A null, empty or blank text is scored on the EOS token alone, and texts are never truncated.
        Identical texts get identical scores. Other columns, duplicate rows and empty input need no
        special handling.
        """
        subwords, margins = self.subwords, self._margins()
        score_udf = make_text_udf(
            lambda texts: pa.array(_predict_probabilities(texts, subwords, margins)),
            "double",
        )
        return score_udf(sanitize_text(text))

    def _margins(self) -> np.ndarray:
        """Return each bucket's logit difference.

        Mean pooling commutes with the linear output layer, so tasks do not need the embeddings.
        """
        return self.embeddings @ (self.output[1] - self.output[0])


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    bound: SampleLimits = SampleLimits(documents=4_000, text_bytes=12 << 20),
    **settings,
) -> QualityModel:
    """Train on a sample of labelled documents limited by ``bound``, passing ``settings`` to ``fit``.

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
    subwords: SubwordConfig = SubwordConfig(),
    width: int = 16,
    epochs: int = 5,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Minimize cross-entropy by per-document stochastic gradient descent with AdaGrad updates."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((subwords.buckets, width), np.float32)
    output_weights = rng.normal(0, width**-0.5, (_NUM_CLASSES, width)).astype(
        np.float32
    )
    text_chunks = (texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts))
    feature_bags = [
        bag for chunk in text_chunks for bag in _iter_feature_bags(chunk, subwords)
    ]
    # Each embedding's step size decays with its own accumulated gradients, so rare features learn.
    bucket_grad_sq_sums = np.full(subwords.buckets, _STEP_DAMPING, np.float32)
    output_grad_sq_sum = 1.0
    for doc_index in np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(epochs)]
    ):
        buckets, bucket_weights = feature_bags[doc_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = bucket_weights @ vectors
        logits = output_weights @ hidden
        logits_grad = np.exp(logits - np.logaddexp.reduce(logits))
        logits_grad[labels[doc_index]] -= 1
        hidden_grad = logits_grad @ output_weights
        grad_sq_sums = bucket_grad_sq_sums[buckets] + bucket_weights**2 * (
            hidden_grad @ hidden_grad
        )
        bucket_grad_sq_sums[buckets] = grad_sq_sums
        output_grad_sq_sum += (logits_grad @ logits_grad) * (hidden @ hidden)
        embeddings[buckets] = vectors - np.outer(
            learning_rate * bucket_weights / np.sqrt(grad_sq_sums), hidden_grad
        )
        output_weights -= np.outer(
            learning_rate * logits_grad / np.sqrt(output_grad_sq_sum), hidden
        )
    return QualityModel(subwords, embeddings, output_weights)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the vocabulary of ``texts`` and each text encoded as indices into it."""
    text_bytes = Ragged.from_binary(texts)
    class_lookup = np.full(256, 2, np.uint8)
    (
        class_lookup[list(string.whitespace.encode())],
        class_lookup[list(string.punctuation.encode())],
    ) = (0, 1)
    byte_classes = class_lookup.take(text_bytes.values)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bytes.offsets] = True
    runs = Ragged(text_bytes.values, np.flatnonzero(is_boundary))
    is_word = byte_classes[runs.offsets[:-1]] > 0
    encoded = runs.to_binary().filter(pa.array(is_word)).dictionary_encode()
    offsets = np.searchsorted(runs.offsets[:-1][is_word], text_bytes.offsets)
    documents = Ragged(encoded.indices.to_numpy(), offsets)
    word_indices = np.where(
        _find_adjacent_repeats(documents), len(encoded.dictionary), documents.values
    )
    vocabulary = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([_REPEAT_TOKEN])]
    )
    return vocabulary, Ragged(word_indices, offsets)


def _find_adjacent_repeats(documents: Ragged) -> np.ndarray:
    """Return a mask of words that repeat the previous word or end an immediately repeated bigram."""
    word_keys = np.append([-1, -2, -3], documents.owners << 32 | documents.values)
    current = word_keys[3:]
    lag1 = word_keys[2:-1]
    lag2 = word_keys[1:-2]
    lag3 = word_keys[:-3]
    return (current == lag1) | ((current == lag2) & (lag1 == lag3))


def _iter_feature_bags(
    texts: pa.Array, subwords: SubwordConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their mean-pooling weights."""
    vocabulary, documents = _tokenize_words(texts)
    word_indices, buckets = subwords.of_words(vocabulary)
    feature_counts = np.bincount(word_indices, minlength=len(vocabulary))
    word_buckets = Ragged(
        buckets[np.argsort(word_indices, kind="stable")],
        lengths_to_offsets(feature_counts),
    )
    for document in documents.rows():
        unique_words, word_counts = np.unique(document, return_counts=True)
        features = word_buckets.values[
            concat_ranges(
                word_buckets.offsets[unique_words], feature_counts[unique_words]
            )
        ]
        feature_weights = np.repeat(
            word_counts / feature_counts[unique_words], feature_counts[unique_words]
        )
        unique_buckets, inverse_indices = np.unique(
            np.append(features, _EOS_BUCKET), return_inverse=True
        )
        bucket_weights = np.bincount(inverse_indices, np.append(feature_weights, 1)) / (
            len(document) + 1
        )
        yield unique_buckets.astype(np.int32), bucket_weights.astype(np.float32)


def _predict_probabilities(
    texts: pa.Array, subwords: SubwordConfig, margins: np.ndarray
) -> np.ndarray:
    vocabulary, documents = _tokenize_words(texts)
    word_indices, buckets = subwords.of_words(vocabulary)
    word_margins = np.bincount(word_indices, margins[buckets]) / np.bincount(
        word_indices
    )
    margin_sums = np.bincount(
        documents.owners, word_margins[documents.values], documents.count
    )
    return np.exp(
        -np.logaddexp(
            0, -(margin_sums + margins[_EOS_BUCKET]) / (documents.lengths + 1)
        )
    )
