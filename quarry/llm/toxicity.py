"""Toxicity by a chain of classifiers.

Categories are predicted one after another. Each has a linear model on the words of a text and on
the probabilities of the categories before it. In training these probabilities come from models
that did not see the row, so later models learn how far earlier ones can be trusted. An L1 penalty
leaves weights on few words; scoring looks up only those.

Where only toxicity itself is labelled, the earlier categories are found among the toxic rows: kinds that
share the words which set toxic texts apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.linear import Sparse, fit_logistic, labelled_sample, sigmoid
from quarry.session import read_table

TRAINING_ROWS = 2_000
FOLDS = 4
KINDS = 2
STEMS = (4, 5, 6)
LEAST_ROWS = 8  # of the sample that a word must occur in
COMMON = 0.1  # words in a larger share of the sample are scaled down, so that the fit converges soon
PENALTY = 1e-3
THRESHOLD = 0.15  # the penalty keeps probabilities low; clean texts stay well below
_WORD = re.compile(r"\w+")

def text_words(text: str | None) -> set[str]:
    """The different words of a text, and their beginnings, which inflected forms share."""
    words = set(_WORD.findall(text.lower())) if text else set()
    return words.union(*({w[:n] for w in words} for n in STEMS))


@dataclass
class Chain:
    """For each category in turn: name, weights by word, weights of the probabilities before it, intercept."""

    links: list[tuple[str, dict[str, float], list[float], float]]

    def scorer(self):
        known = frozenset(w for _, weights, _, _ in self.links for w in weights)

        def score(text: str | None) -> list[float]:
            found = text_words(text) & known
            probabilities: list[float] = []
            for _, weights, earlier, level in self.links:
                total = level + sum(weights.get(w, 0.0) for w in sorted(found)) + sum(a * p for a, p in zip(earlier, probabilities))
                probabilities.append(float(sigmoid(total)))
            return probabilities

        return score


def kinds_of(x: Sparse, y: np.ndarray, kinds: int, steps: int = 20) -> np.ndarray:
    """Part the rows with y = 1 into ``kinds`` groups with similar words: a 0/1 column for each. Words count by
    how much more often these rows have them than the others do. Equal rows in equal order give equal groups."""
    found = np.zeros((len(y), kinds))
    if not y.any():
        return found
    often = [(x.take(chosen).dot_rows(np.ones(int(chosen.sum()))) + 0.5) / (chosen.sum() + 1) for chosen in (y > 0, y == 0)]
    telling = np.maximum(np.log(often[0] / often[1]), 0)
    own = x.take(y > 0)
    values = own.values * telling[own.columns]
    size = np.sqrt(np.bincount(own.rows, values**2, own.shape[0]))
    own = Sparse(own.rows, own.columns, values / np.maximum(size, 1e-12)[own.rows], own.shape)
    middle = own.dot(own.dot_rows(np.ones(own.shape[0])))
    likeness = own.dot(own.dot_rows((np.arange(own.shape[0]) == middle.argmax()).astype(float)))[:, None]
    while likeness.shape[1] < kinds:  # begin with rows that are least like each other
        next_row = np.arange(own.shape[0]) == likeness.max(axis=1).argmin()
        likeness = np.column_stack([likeness, own.dot(own.dot_rows(next_row.astype(float)))])
    for _ in range(steps):
        group = likeness.argmax(axis=1)
        centres = [own.dot_rows((group == k).astype(float)) for k in range(kinds)]
        likeness = np.column_stack([own.dot(c / max(float(np.linalg.norm(c)), 1e-12)) for c in centres])
    found[np.flatnonzero(y > 0), likeness.argmax(axis=1)] = 1
    return found


def train_chain(sample: DataFrame, categories: list[str], kinds: int = 0) -> Chain:
    """Fit the chain on a bounded sample: (doc_id, text) and a 0/1 column for each category. With ``kinds``, so
    many groups are found among the rows of the last category and predicted before it (kind_1, kind_2, ...)."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [sorted(text_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.string())), *(batch.column(c) for c in categories)], ["words", *categories])

    rows = sample.select("doc_id", "text", *[F.col(c).cast("int").alias(c) for c in categories]).orderBy("doc_id").mapInArrow(words, ", ".join(["words array<string>", *(f"`{c}` int" for c in categories)])).collect()
    hashed = [np.array([xxhash.xxh64_intdigest(w) for w in r["words"]], np.uint64) for r in rows]
    vocabulary, column, times = np.unique(np.concatenate([*hashed, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
    often = times >= LEAST_ROWS
    scale = np.minimum(1, COMMON * len(rows) / times[often])
    number = np.cumsum(often) - 1
    names = {int(h): w for r, hs in zip(rows, hashed) for h, w in zip(hs.tolist(), r["words"])}
    kept = [names[h] for h in vocabulary[often].tolist()]
    row = np.repeat(np.arange(len(rows)), [len(h) for h in hashed])
    used = often[column] if len(column) else np.empty(0, bool)
    base = Sparse(row[used], number[column[used]] if len(column) else column, scale[number[column[used]]] if len(column) else np.empty(0), (len(rows), len(kept)))
    fold = np.arange(len(rows)) % FOLDS

    truth = {c: np.array([r[c] for r in rows], float) for c in categories}
    if kinds:
        last = categories[-1]
        groups = kinds_of(base, truth[last], kinds)
        truth = {c: truth[c] for c in categories[:-1]} | {f"kind_{k + 1}": groups[:, k] for k in range(kinds)} | {last: truth[last]}

    earlier = np.empty((len(rows), 0))
    links = []
    for name, y in truth.items():
        extra = earlier.shape[1]
        x = Sparse(np.concatenate([base.rows, np.repeat(np.arange(len(rows)), extra)]), np.concatenate([base.columns, np.tile(np.arange(extra) + len(kept), len(rows))]).astype(np.int64), np.concatenate([base.values, earlier.reshape(-1)]), (len(rows), len(kept) + extra))
        if len(set(y.tolist())) < 2:  # nothing to learn: the one class seen, or never without rows
            weights, level = np.zeros(x.shape[1]), 10.0 if y.any() else -10.0
            unseen = np.full(len(rows), sigmoid(level))
        else:
            weights, level = fit_logistic(x, y, l1=PENALTY)
            unseen = np.empty(len(rows))
            for k in range(FOLDS if name != categories[-1] else 0):
                w, b = fit_logistic(x.take(fold != k), y[fold != k], l1=PENALTY)
                unseen[fold == k] = sigmoid(x.take(fold == k).dot(w) + b)
        links.append((name, {kept[i]: float(weights[i] * scale[i]) for i in np.flatnonzero(weights[: len(kept)])}, weights[len(kept) :].tolist(), float(level)))
        earlier = np.column_stack([earlier, unseen])
    return Chain(links)


def toxicity(text: Column | str, chain: Chain) -> Column:
    """Struct with the probability of every category; a null text is scored as an empty one."""
    names = [name for name, *_ in chain.links]

    @F.arrow_udf(", ".join(f"`{n}` double" for n in names))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = chain.scorer()
        for batch in batches:
            found = np.array([scorer(t.as_py()) for t in batch]).reshape(-1, len(names))
            yield pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(names))], names)

    return score.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxic documents, with the probability of every category."""
    documents = read_table(spark, root, "documents")
    sample = labelled_sample(documents, read_table(spark, root, "labels"), "toxic", TRAINING_ROWS).withColumnRenamed("y", "toxic")
    chain = train_chain(sample, ["toxic"], KINDS)
    scored = documents.select("doc_id", toxicity("text", chain).alias("p"))
    return scored.where(F.col("p.toxic") >= THRESHOLD).select("doc_id", F.lit(True).alias("is_toxic"), "p.*")
