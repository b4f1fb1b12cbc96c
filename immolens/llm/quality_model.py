"""Quality scores from random-indexing word vectors and a small neural network.

Every term has a fixed random index vector. A term's word vector is the sum of its
neighbours' index vectors over the whole corpus, so terms that are used alike get
similar vectors. A document is the mean of its terms' vectors. A two-layer network
reads it, and a temperature, fitted on rows that the network didn't see, makes its
probabilities fit the observed frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.labels import TRAINING_ROWS, held_out, training_rows
from immolens.llm.words import SPACED, slices, split_words

#: Terms are hashed to so many rows of the vector table, which bounds its size.
BUCKETS = 1 << 14
WIDTH = 32

#: Runs of letters and digits are terms, and so are runs of other characters.
_TERMS = SPACED.copy()
_TERMS[[c for c in range(33, 128) if not chr(c).isalnum()]] = 2


def index_vectors(seed: int = 5) -> np.ndarray:
    """Sparse random vectors: a few entries are 1 or -1, the others 0."""
    return np.random.default_rng(seed).choice([-1.0, 0.0, 1.0], (BUCKETS, WIDTH), p=[0.1, 0.8, 0.1]).astype(np.float32)


def term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vector-table row of every term, and its text."""
    words = split_words(texts, _TERMS)
    return (words.hashes() % np.uint64(BUCKETS)).astype(np.int64), words.text_of_word()


def word_vectors(docs: DataFrame, blocks: int = 16) -> np.ndarray:
    """Word vectors of unit length, from the neighbours of every term in every text."""
    rows = BUCKETS // blocks

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((BUCKETS, WIDTH))
        for part in slices(batches):
            term, text = term_buckets(part["text"])
            near = text[1:] == text[:-1]
            left, right = term[:-1][near], term[1:][near]
            for k in range(WIDTH):
                total[:, k] += np.bincount(left, index[right, k], BUCKETS) + np.bincount(right, index[left, k], BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(
            [block.astype(np.float32).tobytes() for block in np.split(total, blocks)], pa.binary())], names=["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_py(), np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(
            [t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())], names=["block", "sums"])

    schema = "block int, sums binary"
    found = docs.select("text").mapInArrow(contexts, schema).repartition(blocks, "block").mapInArrow(add, schema)
    out = np.zeros((blocks, rows * WIDTH), np.float32)
    for row in found.toLocalIterator():
        out[row.block] = np.frombuffer(row.sums, np.float32)
    out = out.reshape(BUCKETS, WIDTH)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for texts without terms."""
    term, text = term_buckets(texts)
    n = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    return np.stack([np.bincount(text, vectors[term, k], len(texts)) / n for k in range(WIDTH)], 1)


class TwoLayerNetwork:
    """One hidden layer of tanh units and a probability."""

    def __init__(self, inputs: int, hidden: int = 32, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = np.zeros(inputs), np.ones(inputs), 1.0
        self.parts = [draw.normal(0, inputs ** -0.5, (inputs, hidden)), np.zeros(hidden), draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.parts
        hidden = np.tanh(x @ a + b)
        return hidden @ c + d, hidden

    def fit(self, x: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02, penalty: float = 1e-4) -> None:
        """Adam on four fifths of the rows, then the temperature with the least loss on the rest."""
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        x = (x - self.mean) / self.scale
        check = np.arange(len(x)) % 5 == 4
        seen, truth = x[~check], labels[~check]
        first, second = ([np.zeros_like(p) for p in self.parts] for _ in range(2))
        for step in range(1, steps + 1):
            logits, hidden = self._logits(seen)
            error = (_sigmoid(logits) - truth) / len(seen)
            back = np.outer(error, self.parts[2]) * (1 - hidden ** 2)
            for k, slope in enumerate([seen.T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]):
                slope = slope + penalty * self.parts[k]
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope ** 2 - second[k])
                self.parts[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        if check.any():
            logits, truth = self._logits(x[check])[0], labels[check]
            loss = lambda t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t)
            self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits((x - self.mean) / self.scale)[0] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int = TRAINING_ROWS) -> TwoLayerNetwork:
    """Train on at most ``limit`` labelled documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["label"], pa.array(list(pooled(part["text"], shared.value)), pa.list_(pa.float64()))],
                                             names=["label", "x"])

    rows = training_rows(docs, labels, "quality", limit).mapInArrow(pool, "label int, x array<double>").toArrow()
    model = TwoLayerNetwork(WIDTH)
    if rows.num_rows:
        model.fit(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy().astype(float))
    return model


def quality_scores(docs: DataFrame, vectors: np.ndarray, model: TwoLayerNetwork) -> DataFrame:
    """``docs`` with the column quality, from 0 to 1, by ``text``. Null and empty texts are scored as
    texts without terms. Other columns and all rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, model))  # BUCKETS x WIDTH figures

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table, network = shared.value
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
        return pa.array(np.concatenate([np.zeros(0), *(network.probabilities(pooled(p["text"], table)) for p in parts)]))

    return docs.withColumn("quality", score("text"))


def run_quality_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model trained on the labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vectors = word_vectors(docs)
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), vectors)
    return quality_scores(docs, vectors, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))
