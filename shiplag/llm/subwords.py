"""A fastText-style binary classifier over bags of hashed character n-grams, in NumPy.

Each text is represented by the mean embedding of its words' n-grams and classified by a linear
softmax layer (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016). An
out-of-vocabulary word, such as a misspelling, still shares most of its n-grams with a known word.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
NO_NGRAM = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SubwordHasher:
    """Hashes the character n-grams of lowercased words. Word boundaries count as characters."""

    def __init__(self) -> None:
        categories = (
            unicodedata.category(chr(code_point))[0] for code_point in range(0xFFFF)
        )
        # The last entry covers all higher code points, which are mostly emoji and ideographs.
        self._in_word = np.array(
            [*(category in "LMN" for category in categories), True]
        )

    def buckets(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket (or ``NO_NGRAM``) per n-gram size and position, and text offsets."""
        lowercased = [" " + text.lower() for text in texts]
        offsets = np.cumsum([0, *map(len, lowercased)])
        padded = "".join(lowercased) + " " * NGRAM_SIZES.stop
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        is_word_char = self._in_word.take(code_points, mode="clip")
        code_points = code_points * is_word_char
        num_positions = offsets[-1]

        bucket_ids = np.empty((len(NGRAM_SIZES), num_positions), np.uint32)
        hashes = np.ones(num_positions, np.uint32)
        within_word = np.ones(num_positions, bool)
        for size in range(1, NGRAM_SIZES.stop):
            hashes += code_points[size - 1 :][:num_positions]
            hashes *= HASH_MULTIPLIER
            if size > 2:
                within_word &= is_word_char[size - 2 :][:num_positions]
            if size in NGRAM_SIZES:
                bucket = hashes >> (32 - BUCKET_BITS)
                bucket_ids[size - NGRAM_SIZES.start] = np.where(
                    within_word, bucket, NO_NGRAM
                )
        return bucket_ids, offsets[:-1]

    def bags(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bags of n-grams in sparse COO format: text index, bucket, relative frequency."""
        buckets, offsets = self.buckets(texts)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets, append=buckets.shape[1])
        )
        keys = (text_indices * NO_NGRAM + buckets)[buckets != NO_NGRAM]
        keys, counts = np.unique(keys, return_counts=True)
        rows, buckets = np.divmod(keys, NO_NGRAM)
        return rows, buckets, counts / np.bincount(rows, counts)[rows]


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings for the vocabulary ``buckets``, and a softmax layer. Other buckets embed to 0."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class Scorer:
    """Scores texts with a trained model.

    Mean pooling and the output layer are both linear, so each embedding's margin is precomputed
    and scoring costs one lookup per n-gram.
    """

    def __init__(self, model: SubwordModel) -> None:
        self._hasher = SubwordHasher()
        self._margins = np.zeros(NO_NGRAM + 1, np.float32)
        self._margins[model.buckets] = _margin(model.embeddings @ model.weights)
        self._bias = _margin(model.bias)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's positive-class probability. Text with no words uses only the bias."""
        buckets, offsets = self._hasher.buckets(texts)
        margins = sum(self._margins.take(bucket_row) for bucket_row in buckets)
        margin_sums = np.add.reduceat(margins, offsets, dtype=np.float64)
        ngrams_per_position = (buckets != NO_NGRAM).sum(axis=0, dtype=np.uint8)
        ngram_counts = np.add.reduceat(ngrams_per_position, offsets, dtype=np.int64)
        return _positive_class_probability(
            margin_sums / np.maximum(ngram_counts, 1) + self._bias
        )


def train(
    bags: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    embedding_dim: int = 8,
    epochs: int = 1000,
    l2_penalty: float = 1e-8,
    label_noise: float = 0.02,
    seed: int = 0,
) -> SubwordModel:
    """Jointly train the embeddings and output layer on features from ``SubwordHasher.bags``.

    ``labels`` must contain both classes. The loss is class-balanced cross-entropy, assuming each
    label is wrong with probability ``label_noise``. Each embedding's updates are scaled by how much
    its n-gram's document frequency differs between classes, so that a few discriminative words are
    not diluted by the rest of a long text.
    """
    rows, buckets, term_freqs = bags
    vocabulary, columns = np.unique(buckets, return_inverse=True)
    class_sizes = np.bincount(labels, minlength=2)
    doc_freqs = [
        np.bincount(columns[labels[rows] == label], minlength=len(vocabulary)) / size
        + 1 / len(labels)
        for label, size in enumerate(class_sizes)
    ]
    gains = np.log(doc_freqs[1] / doc_freqs[0]) ** 2 * np.abs(
        doc_freqs[1] - doc_freqs[0]
    )
    norms = np.sqrt(np.bincount(rows, (term_freqs * gains[columns]) ** 2, len(labels)))
    gains /= np.median(norms[labels == 1]) or norms.max() or 1.0
    features = term_freqs * gains[columns]
    sample_weights = 0.5 / class_sizes[labels]
    label_log_odds = (2 * labels - 1) * np.log((1 - label_noise) / label_noise)

    embeddings = np.zeros((len(vocabulary), embedding_dim))
    bias = np.zeros(2)
    weights = np.random.default_rng(seed).normal(
        0, embedding_dim**-0.5, (embedding_dim, 2)
    )
    optimisers = [_Optimiser(values) for values in (embeddings, weights, bias)]
    for epoch in range(epochs):
        logits = embeddings @ weights
        margins = np.bincount(rows, features * _margin(logits)[columns], len(labels))
        margins = margins + _margin(bias)
        errors = (
            _positive_class_probability(margins)
            - _positive_class_probability(margins + label_log_odds)
        ) * sample_weights
        bucket_grads = np.bincount(columns, features * errors[rows], len(vocabulary))
        logit_grads = np.outer(bucket_grads, [-1, 1]) + l2_penalty * logits
        gradients = (
            logit_grads @ weights.T,
            embeddings.T @ logit_grads,
            errors.sum() * np.array([-1, 1]),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient, rate=0.2 * (1 - epoch / epochs))
    return SubwordModel(vocabulary, embeddings * gains[:, None], weights, bias)


class _Optimiser:
    """Normalized gradient descent with momentum. Per-element scaling would amplify noise."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = values
        self._velocity = np.zeros_like(values)

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._velocity = 0.9 * self._velocity + 0.1 * gradient / (
            np.linalg.norm(gradient) or 1.0
        )
        self._values -= rate * self._velocity


def _margin(logits: np.ndarray) -> np.ndarray:
    return logits[..., 1] - logits[..., 0]


def _positive_class_probability(margins: np.ndarray) -> np.ndarray:
    """Return the two-class softmax probability of class 1: the sigmoid of the logit difference."""
    return np.exp(-np.logaddexp(0, -margins))
