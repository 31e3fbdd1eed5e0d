"""Ranked lexical search: the documents that best match the terms of each query.

Documents are indexed where they are read, in shards. A shard keeps, for every query term, the
documents that hold it. Once the corpus-wide frequencies are known, each shard orders every
term's documents by impact and searches these lists with the Best Position Algorithm: documents
met in one list are looked up directly in the others, and every list tracks up to which position
all documents are seen. Documents not seen yet stand beyond those positions, so the impacts there bound
their scores; the search stops once that bound is strictly below the k-th best score, when not
even a tie can follow. Shards return at most k documents for a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.session import read_table

QUERY_BYTES = 16 << 20  # text of the queries that are sent to all tasks at a time
SHARD_DOCUMENTS = 1 << 15
SHARD_TERMS = 1 << 24
FIRST_STEP = 128  # positions read from every list in the first step; doubled in each further one
NO_ID = np.iinfo(np.int64).max

# Letters and digits of ASCII, A-Z in lower case, and all bytes of other characters make up terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SHARD = "holding bigint, terms bigint, doc_ids binary, lengths binary, frequencies array<int>, documents binary, occurrences binary"
_SHARD = pa.schema({"holding": pa.int64(), "terms": pa.int64(), "doc_ids": pa.binary(), "lengths": pa.binary(), "frequencies": pa.list_(pa.int32()), "documents": pa.binary(), "occurrences": pa.binary()})
_HITS = pa.schema({"query": pa.int32(), "doc_id": pa.int64(), "score": pa.int64()})


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(_TERM_BYTES).split() if text else []


def index_shards(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of documents (doc_id, text): how many have terms (``holding``), all their terms, ids and
    numbers of terms of each, the number of documents that
    hold each term of the vocabulary, and those documents with the term's occurrences, term after term."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, size = sent.value.get, len(sent.value)
        doc_ids, lengths, found = [], [], []

        def close() -> pa.RecordBatch:
            keys, counts = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(keys % size, kind="stable")
            row = [np.count_nonzero(lengths), total, np.array(doc_ids, np.int64).tobytes(), np.array(lengths, np.int64).tobytes(), np.bincount(keys % size, minlength=size),
                   (keys // size)[order].astype(np.uint16).tobytes(), counts[order].astype(np.int32).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _SHARD)], schema=_SHARD)

        total = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                codes = np.fromiter(map(code, words, repeat(-1)), np.int64, len(words))
                held, counts = np.unique(codes[codes >= 0], return_counts=True)
                found.append((held + len(doc_ids) * size, counts))
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                lengths.append(len(words))
                total += len(words)
                if len(doc_ids) == SHARD_DOCUMENTS or total >= SHARD_TERMS:
                    yield close()
                    doc_ids, lengths, found, total = [], [], [], 0
        if doc_ids:
            yield close()

    return documents.select("doc_id", "text").mapInArrow(build, SHARD)


class ImpactLists:
    """The documents of every term in a shard, by falling impact."""

    def __init__(self, starts: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        term = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        order = np.lexsort((-impacts, term))
        self.starts, self.documents, self.impacts = starts, documents, impacts
        self.by_impact = documents[order]  # a term's documents, highest impact first
        self.falling = impacts[order]
        self.position = np.empty(len(order), np.int64)  # of each entry, in its list by impact
        self.position[order] = np.arange(len(order)) - starts[:-1][term]

    def best(self, query: list[int], k: int, bar: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (numbers below ``size``) and scores among which are the k best of the shard
        that score above 0 and at least ``bar``, ties included."""
        lists = [slice(self.starts[t], self.starts[t + 1]) for t in query if self.starts[t] < self.starts[t + 1]]
        seen = [np.zeros(x.stop - x.start + 1, bool) for x in lists]  # the last position is never seen
        falling = [np.append(self.falling[x], 0) for x in lists]
        reached = np.zeros(len(lists), np.int64)
        known = np.zeros(size, bool)
        documents, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        depth, step, kth = 0, FIRST_STEP, bar
        while lists:
            met = np.zeros(size, bool)
            for x in lists:
                met[self.by_impact[x][depth : depth + step]] = True
            new = np.flatnonzero(met & ~known)
            known |= met
            score = np.zeros(len(new), np.int64)
            for x, seen_here in zip(lists, seen):  # direct access to every list
                own = self.documents[x]
                at = np.minimum(np.searchsorted(own, new), len(own) - 1)
                hit = own[at] == new
                score[hit] += self.impacts[x][at[hit]]
                seen_here[self.position[x][at[hit]]] = True
            documents.append(new)
            scores.append(score)
            every = np.concatenate(scores)
            if len(every) >= k:
                kth = max(bar, int(np.partition(every, len(every) - k)[len(every) - k]))
            for i, seen_here in enumerate(seen):
                reached[i] += np.argmin(seen_here[reached[i] :])
            bound = sum(int(f[r]) for f, r in zip(falling, reached))  # no unseen document scores more
            if bound < kth or bound == 0:
                break
            depth, step = depth + step, 2 * step
        documents, scores = np.concatenate(documents), np.concatenate(scores)
        good = (scores > 0) & (scores >= kth)
        return documents[good], scores[good]


def impacts(weight: np.ndarray, occurrences: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to the score of a document with so many terms: more with each occurrence,
    but ever less, and less in documents that are longer than the average."""
    return weight * (1_000_000_000 * occurrences // (1000 * occurrences + 20 * (50 + 50 * length * documents // total)))


def search_shards(shards: DataFrame, queries: list[list[int]], weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """The k best documents of all shards for each query (a list of terms): query, doc_id, score, rank."""
    sent = shards.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]  # ids and scores
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
                within, occurrences = np.frombuffer(row["documents"], np.uint16), np.frombuffer(row["occurrences"], np.int32).astype(np.int64)
                starts = np.concatenate([[0], np.cumsum(row["frequencies"], dtype=np.int64)])
                weight = np.repeat(weights, row["frequencies"])
                lists = ImpactLists(starts, within, impacts(weight, occurrences, lengths[within], documents, total))
                for q, query in enumerate(queries):
                    ids, scores = best[q]
                    found, score = lists.best(query, k, int(scores[-1]) if len(scores) == k else 0, len(doc_ids))
                    ids, scores = np.concatenate([ids, doc_ids[found]]), np.concatenate([scores, score])
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        number = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])
        columns = [number, *(np.concatenate(x) if x else [] for x in (list(zip(*best)) or ([], [])))]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _HITS)], schema=_HITS)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = shards.mapInArrow(search, "query int, doc_id bigint, score bigint").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.withColumn("doc_id", F.when(F.col("doc_id") < int(NO_ID), F.col("doc_id")))


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k best documents (doc_id, text) for every item (item_id, text): item_id, rank, doc_id,
    score, as far as their scores are above 0.

    Rare terms weigh more. Equal scores go by doc_id, documents without id last; repeated documents
    are ranked one by one. Items that share an id count as one, with the terms of all. Null
    and empty texts have no terms, so such items give no rows."""
    spark = documents.sparkSession
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    parts = []
    for block in range(blocks):
        asked: dict[int | None, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toLocalIterator():
            asked.setdefault(item_id, set()).update(terms(text))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
        if not vocabulary:
            continue
        shards = stored(index_shards(documents, vocabulary))
        count, total = shards.agg(F.sum("holding"), F.sum("terms")).first()
        if not total:
            continue
        holding = shards.select(F.posexplode("frequencies").alias("term", "n")).groupBy("term").agg(F.sum("n")).toPandas().set_index("term").sort_index().iloc[:, 0]
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        found = search_shards(shards, [sorted(vocabulary[t] for t in own) for own in asked.values()], weights, count, total, k)
        names = spark.createDataFrame(list(enumerate(asked)), "query int, item_id bigint")
        parts.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark item, out of the whole documents table."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
