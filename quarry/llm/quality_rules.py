"""Document quality: fixed rules on counts, and a calibrated text model.

The model is a logistic regression on hashed words and character 3-grams, averaged over the words
of a text. As it is linear, a word's share of the score depends on the word alone, so tasks keep
the shares of frequent words and score a text by adding them up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.linear import Sparse, calibrate, fit_logistic, labelled_sample, sigmoid
from quarry.llm.memo import Memo
from quarry.session import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 18
LONG_WORD = 40  # bytes; text without spaces counts as one word for each so many
TRAINING_ROWS = 2_000
LEAST_WORDS, MOST_REPEATED, LEAST_PROBABILITY = 50, 0.5, 0.3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of three found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for start, w in enumerate(windows):
        if found[w] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def text_counts(text: str, words: list[bytes]) -> tuple[int, ...]:
    """The COUNTS of a text and its words."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


_CRC = np.array([crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)  # the checksum's table by byte


def word_features(word: bytes) -> list[int] | np.ndarray:
    """Buckets of a word and of its character 3-grams, ends included."""
    edged = b"<" + word + b">"
    if len(word) > LONG_WORD:  # the same buckets, all at once
        data = np.frombuffer(edged, np.uint8)
        sums = np.full(len(data) - 2, 0xFFFFFFFF, np.uint32)
        for i in range(3):
            sums = _CRC[(sums ^ data[i : i + len(sums)]) & 255] ^ (sums >> 8)
        return np.append(crc32(word) % BUCKETS, ~sums % BUCKETS)
    return [crc32(word) % BUCKETS, *(crc32(edged[i : i + 3]) % BUCKETS for i in range(len(edged) - 2))]


def words_to_average(words: list[bytes]) -> int:
    """The number of words, or more if they are so long that the text can't have spaces between
    all of them; at least 1."""
    return max(1, len(words), sum(map(len, words)) // LONG_WORD)


@dataclass
class QualityModel:
    """Weights by bucket, and the calibration; without weights every text passes."""

    weights: np.ndarray | None = None
    slope: float = 1.0
    level: float = 0.0

    def scorer(self):
        """Text's words -> probability of good quality."""
        if self.weights is None:
            return lambda words: 1.0
        weights = self.weights
        share = Memo(lambda word: float(weights[word_features(word)].sum()))
        return lambda words: float(sigmoid(self.slope * sum(map(share.__getitem__, words)) / words_to_average(words) + self.level))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, calibrate on a quarter of them kept apart."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().split()
                found, times = np.unique(np.array([b for w in words for b in word_features(w)], np.int32), return_counts=True)
                buckets.append(found.tobytes())
                shares.append((times / words_to_average(words)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], ["y", "buckets", "shares"])

    sample = labelled_sample(documents, labels, "quality", rows).orderBy("doc_id").mapInArrow(features, "y int, buckets binary, shares binary").collect()
    y = np.array([r["y"] for r in sample], float)
    if len(set(y.tolist())) < 2:
        return QualityModel()
    buckets = [np.frombuffer(r["buckets"], np.int32) for r in sample]
    x = Sparse(np.repeat(np.arange(len(y)), [len(b) for b in buckets]), np.concatenate(buckets), np.concatenate([np.frombuffer(r["shares"], np.float32) for r in sample]), (len(y), BUCKETS))
    held = np.arange(len(y)) % 4 == 3
    weights, level = fit_logistic(x.take(~held), y[~held], l2=1e-5)
    if len(set(y[held].tolist())) < 2:
        return QualityModel(weights.astype(np.float32), 1.0, level)
    slope, shift = calibrate(x.take(held).dot(weights) + level, y[held])
    return QualityModel(weights.astype(np.float32), slope, slope * level + shift)


def quality(text: Column | str, model: QualityModel) -> Column:
    """Struct of COUNTS, base_failed, probability and kept. A null text has no words and fails."""
    names = [*COUNTS, "base_failed", "probability", "kept"]

    @F.arrow_udf(", ".join([*(f"{c} bigint" for c in COUNTS), "base_failed boolean", "probability double", "kept boolean"]))
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.scorer()
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                words = text.encode().split()
                counts = text_counts(text, words)
                failed = counts[0] < LEAST_WORDS or counts[4] > MOST_REPEATED * counts[0]
                probability = score(words)
                rows.append((*counts, failed, probability, not failed and probability >= LEAST_PROBABILITY))
            kinds = [pa.int64()] * len(COUNTS) + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(names), kinds)], names)

    return judge.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    documents = read_table(spark, root, "documents")
    model = train(documents, read_table(spark, root, "labels"))
    return documents.select("doc_id", quality("text", model).alias("q")).select("doc_id", *[f"q.{c}" for c in (*COUNTS, "base_failed", "kept", "probability")])


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass rules and model, with their columns as they are."""
    verdict = quality("text", train(documents, labels))["kept"]
    return documents.where(verdict)
