"""Text classifier on learned vectors of words, character n-grams and word pairs.

A word's vector is the mean of its own and those of its character n-grams; a
document's is the mean over its words and its pairs of neighbouring words; a
softmax turns that into class probabilities. All vectors live in one hashed table
and are learned together by stochastic gradient descent in numpy. What a trained
model says of a word is then just one number a class, looked up once for each
distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.words import CHARS_SPLIT_AT_ONCE, WordMemory, hash_words, in_slices, letters, mix, sums_by_text

GRAMS = (3, 4, 5)


def word_features(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of each word and its character n-grams, and the word each belongs to."""
    codes, spaces = letters(words)
    own = np.arange(len(words))
    rows, owners = [hash_words(words) % np.uint64(buckets)], [own]
    is_space = np.zeros(len(codes), bool)
    is_space[spaces] = True
    owner = np.cumsum(is_space) - 1
    word_end = spaces[np.minimum(owner + 1, len(spaces) - 1)]
    gram = codes.copy()
    for n in range(2, max(GRAMS) + 1):
        gram = mix(gram[:-1] * np.uint64(31) + codes[n - 1 :])
        if n in GRAMS:
            starts = np.flatnonzero(np.arange(len(gram)) + n - 1 <= word_end[: len(gram)])
            starts = starts[owner[starts] < len(words)]
            rows.append(gram[starts] % np.uint64(buckets))
            owners.append(owner[starts])
    return np.concatenate(rows).astype(np.int64), np.concatenate(owners)


def pair_rows(hashes: np.ndarray, sizes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of neighbouring words of the same text, and their number in each text.

    All pairs of one word repeated share a row, so repetition itself can be learned.
    """
    ends = np.cumsum(sizes)
    inside = np.ones(max(0, len(hashes) - 1), bool)
    inside[ends[(ends > 0) & (ends < len(hashes))] - 1] = False
    pairs = mix(hashes[:-1] * np.uint64(7) + hashes[1:])
    pairs = np.where(hashes[:-1] == hashes[1:], np.uint64(0), pairs)[inside]
    return (pairs % np.uint64(buckets)).astype(np.int64), np.maximum(sizes - 1, 0)


class SubwordClassifier:
    """What a trained model holds: one number for each table row and class, and the offsets."""

    def __init__(self, weights: np.ndarray, offsets: np.ndarray):
        self.weights, self.offsets = weights, offsets

    @classmethod
    def fit(
        cls, texts: list[str], labels: np.ndarray, n_classes: int,
        buckets: int = 1 << 18, dimensions: int = 8, passes: int = 5, rate: float = 1.0, seed: int = 1,
    ) -> SubwordClassifier:
        """Learn from texts and their classes (0 to n_classes - 1)."""
        rng = np.random.default_rng(seed)
        table = rng.uniform(-1, 1, (buckets, dimensions)).astype(np.float32) / dimensions
        output = np.zeros((dimensions, n_classes), np.float32)
        offsets = np.log((np.bincount(labels, minlength=n_classes) + 1) / (len(labels) + n_classes))
        examples = []
        for text in texts:
            words, counts = np.unique(np.array(text.split() or [""], object), return_counts=True)
            rows, owners = word_features(words.tolist(), buckets)
            shares = (counts / np.bincount(owners))[owners]
            split = text.split()
            pairs, _ = pair_rows(hash_words(split), np.array([len(split)]), buckets)
            rows, back = np.unique(np.concatenate((rows, pairs)), return_inverse=True)
            shares = np.bincount(back, np.concatenate((shares, np.ones(len(pairs)))))
            examples.append((rows, (shares / shares.sum()).astype(np.float32)))
        steps, done = passes * len(texts), 0
        for _ in range(passes):
            for i in rng.permutation(len(texts)):
                rows, shares = examples[i]
                hidden = shares @ table[rows]
                scores = hidden @ output + offsets
                error = np.exp(scores - scores.max())
                error /= error.sum()
                error[labels[i]] -= 1
                step = rate * (1 - done / steps)
                back = output @ error
                output -= step * np.outer(hidden, error).astype(np.float32)
                offsets -= 0.1 * step * error
                # Divided by the shares' squares, a step moves long and short texts alike.
                table[rows] -= (step / (shares @ shares)) * np.outer(shares, back).astype(np.float32)
                done += 1
        return cls(table @ output, offsets)

    def describe(self, words: list[str]) -> np.ndarray:
        """Each word's hash and its mean weight for each class."""
        n_classes = self.weights.shape[1]
        kind = np.dtype([("hash", np.uint64), ("weight", np.float32, (n_classes,))])
        out = np.zeros(len(words), kind)
        if words:
            rows, owners = word_features(words, len(self.weights))
            counts = np.bincount(owners)
            out["hash"] = hash_words(words)
            for k in range(n_classes):
                out["weight"][:, k] = np.bincount(owners, self.weights[rows, k]) / counts
        return out

    def probabilities(self, texts: list[str], memory: WordMemory) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities and number of words of each text; an empty text has the offsets alone."""
        words, sizes = memory.look_up(texts)
        pairs, pair_counts = pair_rows(words["hash"], sizes, len(self.weights))
        total = sums_by_text(words["weight"], sizes) + sums_by_text(self.weights[pairs], pair_counts)
        scores = total / np.maximum(sizes + pair_counts, 1)[:, None] + self.offsets
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), sizes

    def in_parts(self, texts: Iterable[str | None], memory: WordMemory) -> list[tuple[np.ndarray, np.ndarray]]:
        """As ``probabilities``, a bounded number of characters at a time; null is the empty text."""
        return [self.probabilities(part, memory) for part in in_slices(texts, CHARS_SPLIT_AT_ONCE)]


def train(
    docs: DataFrame, labels: DataFrame, n_classes: int, sample_rows: int = 4000, longest_text: int = 20_000
) -> SubwordClassifier:
    """Fit a classifier on labelled documents: ``labels`` holds doc_id and an int ``label``.

    It learns from at most ``sample_rows`` labelled rows, those with the smallest
    hashes of their ids, leaving out documents of more than ``longest_text``
    characters. Both bounds hold for learning only.
    """
    sample = labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    texts = docs.select("doc_id", "text").filter(F.length("text") <= longest_text)
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").limit(2 * sample_rows).toPandas()
    rows = rows.sort_values(["doc_id", "label", "text"])
    return SubwordClassifier.fit(rows["text"].tolist(), rows["label"].to_numpy(np.int64), n_classes)


def classify(spark: SparkSession, text: Column, model: SubwordClassifier) -> Column:
    """A struct of the class ``probabilities`` of a whole text and its ``n_words``."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("probabilities array<double>, n_words long")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped.value
        memory = WordMemory(model.describe)
        for batch in batches:
            parts = model.in_parts((text.as_py() for text in batch), memory)
            probabilities = pa.array([row for found, _ in parts for row in found], pa.list_(pa.float64()))
            n_words = pa.array([n for _, sizes in parts for n in sizes], pa.int64())
            yield pa.StructArray.from_arrays([probabilities, n_words], ["probabilities", "n_words"])

    return score(text)
