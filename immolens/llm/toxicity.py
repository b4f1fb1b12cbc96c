"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its words and the beginnings of its words, which catch
inflected insults. Each term has a weight and a short vector, and the product of two
vectors is the weight of their terms meeting in one text: an insult next to the
mention of a group can so count for more than both on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.labels import TRAINING_ROWS, held_out, training_rows
from immolens.llm.words import ALNUM, SMALL_SLICE_BYTES, hash_ranges, slices, split_words

#: Bytes of the word beginnings that count as terms.
STEMS = (4, 6)
#: Terms of training texts whose slopes are computed at once, about.
FIT_TERMS = 1 << 17


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and the text that each belongs to."""
    words = split_words(texts, ALNUM, lower=True)
    terms = [words.hashes()]
    for n in STEMS:
        terms.append(~hash_ranges(words.data, words.starts, np.minimum(words.ends, words.starts + n)))
    return (np.concatenate(terms) >> np.uint64(32)).astype(np.uint32), np.tile(words.text_of_word(), len(terms))


def distinct_pairs(terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once for each text, in order of text."""
    pairs = np.unique(texts.astype(np.uint64) << np.uint64(32) | terms)
    return pairs.astype(np.uint32), (pairs >> np.uint64(32)).astype(np.int64)


def _sums(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each group."""
    return np.stack([np.bincount(groups, column, n) for column in values.T], 1)


class FactorizationMachine:
    """Logistic model with a weight for every term and for every pair of terms."""

    def __init__(self, terms: np.ndarray, factors: int, seed: int = 7):
        self.terms = terms  # sorted
        self.bias, self.weights = 0.0, np.zeros(len(terms))
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (len(terms), factors))
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[terms & 0xFFFFF] = True

    def known(self, terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's terms among ``terms``, by their place in it, once for each text."""
        maybe = self._maybe[terms & 0xFFFFF]
        terms, texts = terms[maybe], texts[maybe]
        place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        there = self.terms[place] == terms if len(self.terms) else np.zeros(0, bool)
        return distinct_pairs(place[there].astype(np.uint32), texts[there])

    def scores(self, place: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Probability for each of ``n`` texts, and the sums of their terms' vectors."""
        vectors = self.vectors[place]
        sums = _sums(vectors, texts, n)
        pairs = (np.sum(sums ** 2, 1) - np.bincount(texts, np.sum(vectors ** 2, 1), n)) / 2
        logits = self.bias + np.bincount(texts, self.weights[place], n) + pairs
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40))), sums

    def fit(self, place: np.ndarray, texts: np.ndarray, labels: np.ndarray, steps: int, penalty: float) -> None:
        """Adam on all rows at once. Slopes are added up over blocks of texts, which bounds the memory."""
        n, rate = len(labels), 0.05
        share = (labels.sum() + 0.5) / (n + 1)
        self.bias = float(np.log(share / (1 - share)))
        cuts = np.unique([0, *texts[FIT_TERMS::FIT_TERMS], n])
        bounds = np.searchsorted(texts, cuts)
        blocks = [(place[a:b], texts[a:b] - first, labels[first:end]) for a, b, first, end in zip(bounds, bounds[1:], cuts, cuts[1:])]
        state = [np.zeros((len(self.terms), self.vectors.shape[1] + 1)) for _ in range(2)]
        for step in range(1, steps + 1):
            slope, off = np.zeros(state[0].shape), 0.0
            for terms, rows, truth in blocks:
                score, sums = self.scores(terms, rows, len(truth))
                error = (score - truth)[rows, None]
                slope += _sums(np.hstack([error, error * (sums[rows] - self.vectors[terms])]), terms, len(self.terms)) / n
                off += float(np.sum(score - truth)) / n
            now = np.hstack([self.weights[:, None], self.vectors])
            slope += penalty * now
            state[0] += 0.1 * (slope - state[0])
            state[1] += 0.01 * (slope ** 2 - state[1])
            now -= rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
            self.weights, self.vectors = now[:, 0], now[:, 1:]
            self.bias -= rate * off


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS, n_terms: int = 4096, min_docs: int = 4,
          factors: int = 4, steps: int = 150, penalty: float = 1e-6) -> FactorizationMachine:
    """Train on at most ``limit`` labelled documents. Of the terms in ``min_docs`` documents or more, the
    ``n_terms`` whose presence tells most about the label get weights."""

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            terms, texts = distinct_pairs(*hashed_terms(part["text"]))
            bounds = np.searchsorted(texts, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays([part["label"], pa.array(
                [terms[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["label", "terms"])

    rows = training_rows(docs, labels, "toxic", limit).mapInArrow(terms_of, "label int, terms binary").toArrow()
    truth = rows["label"].to_numpy().astype(float)
    share = truth.mean() if len(truth) else 0.0

    def surprise(held: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """How far the toxic documents with a term are from what its frequency lets expect."""
        off = np.abs(toxic - held * share) / np.sqrt(held * share * (1 - share) + 1e-9)
        return np.where(held < min_docs, 0, off)

    # Counts by the first bits of the hashes leave few terms to be counted one by one.
    held, toxic = np.zeros(1 << 22, np.float32), np.zeros(1 << 22, np.float32)
    for label, terms in zip(truth, rows["terms"]):
        group = np.frombuffer(terms.as_py(), np.uint32) >> 10
        np.add.at(held, group, 1)
        np.add.at(toxic, group, label)
    odd = np.concatenate([surprise(*part).astype(np.float32) for part in zip(np.split(held, 64), np.split(toxic, 64))])
    odd = odd > max(np.partition(odd, -4 * n_terms)[-4 * n_terms], 0)
    lists = [t[odd[t >> 10]] for t in (np.frombuffer(t.as_py(), np.uint32) for t in rows["terms"])]
    terms = np.concatenate([np.zeros(0, np.uint32), *lists])
    texts = np.repeat(np.arange(len(lists)), [len(t) for t in lists])
    del rows, held, toxic
    distinct, code, held = np.unique(terms, return_inverse=True, return_counts=True)
    odd = surprise(held, np.bincount(code, truth[texts], len(distinct)))
    best = np.argsort(-odd, kind="stable")[:n_terms]
    model = FactorizationMachine(distinct[np.sort(best[odd[best] > 0])], factors)
    if len(model.terms):
        model.fit(*model.known(terms, texts), truth, steps, penalty)
    return model


def toxicity_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with the column toxicity, from 0 to 1, by ``text``. Null and empty texts get the score of
    a text without known terms. Other columns and all rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # n_terms weights and vectors

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), limit=SMALL_SLICE_BYTES):
            out.append(shared.value.scores(*shared.value.known(*hashed_terms(part["text"])), part.num_rows)[0])
        return pa.array(np.concatenate(out))

    return docs.withColumn("toxicity", score("text"))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
