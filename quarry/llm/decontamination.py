"""Benchmark decontamination by templates.

Texts are turned into templates: numbers, names (capitalised words inside a sentence) and units
after numbers become typed placeholders. Windows of template tokens are hash-joined with those of
the benchmark. Windows that match in line with one another must also agree in their slots: what
stands for one benchmark value has to be one value everywhere. So a question is found when it is
copied and when only its numbers, names or units were changed.

Short texts, and those made up mostly of slots, have too few windows that tell them apart. They
also get one key made of all their words, and one that leaves their numbers open, which are joined
with the documents' runs of that length. Many texts hold such a short run by chance ("Paris", "in other
words"), so a run counts only while it is rare among all documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.memo import Memo
from quarry.llm.stored import broadcast_if_small, stored
from quarry.session import read_table

WINDOW = 8
COVERAGE = 0.5
FEWEST_WINDOWS = 2  # the first window alone can be lost by what stands before it in a document
PLAIN = 4  # words besides numbers that a run needs for its numbers to be left open
RARE_TEXTS, RARE_SHARE = 10, 0.001  # a run is rare in at most so many texts, or that share of all documents
FILTER_BITS = 1 << 24
UNITS = frozenset(
    "% mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg oz lb lbs pound pounds ton tons tonne tonnes "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "mph km/h m/s hz khz mhz ghz j kj cal kcal w kw kwh v volt volts a amp amps k c f degree degrees rad "
    "dollar dollars cent cents euro euros usd eur gbp yen percent kb mb gb tb".split()
)

NUMBER, NAME, UNIT, ENDS = 1, 2, 4, 8  # in the low bits of a word's code
_KINDS = np.uint64(15)
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64)
_STEP = 0x9E3779B97F4A7C15
WINDOWS = "doc_id bigint, text_hash bigint, place int, window bigint, slots array<bigint>, windows int, words int"


def word_code(word: str) -> int:
    """60 bits for the word without case and outer punctuation, four for what it may be."""
    bare = word.strip(string.punctuation.replace("%", "")) or word
    kind = NUMBER if any(map(str.isdigit, bare)) else UNIT if bare.lower() in UNITS else 0
    kind |= NAME * bare[:1].isupper() | ENDS * (word.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":"))
    return xxhash.xxh64_intdigest(bare.lower()) & ~15 | kind


def template_windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of template tokens, which windows hold enough plain words to tell
    texts apart, and which words are slots."""
    kinds = codes & _KINDS
    values = codes & ~_KINDS
    number = (kinds & np.uint64(NUMBER)) > 0
    opens = np.append(True, (kinds[:-1] & np.uint64(ENDS)) > 0)
    unit = ((kinds & np.uint64(UNIT)) > 0) & np.append(False, number[:-1])
    name = ((kinds & np.uint64(NAME)) > 0) & ~opens & ~number & ~unit
    tokens = np.select([number, unit, name], [np.uint64(NUMBER), np.uint64(UNIT), np.uint64(NAME)], values)
    slot = number | unit | name
    n = len(codes) - WINDOW + 1
    hashes = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS):
        hashes += (tokens[i : n + i] ^ (tokens[i : n + i] >> np.uint64(29))) * factor
    hashes ^= hashes >> np.uint64(32)
    filled = np.append(0, np.cumsum(slot))
    return hashes, filled[WINDOW:] - filled[:-WINDOW] <= WINDOW // 2, slot


def run_keys(codes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length that fits: the hashes of all runs of so many words, the same with numbers left
    open, and how many numbers each run holds."""
    number = (codes & np.uint64(NUMBER)) > 0
    powers, inverse = (np.cumprod(np.full(len(codes), base, np.uint64)) for base in (_STEP, pow(_STEP, -1, 1 << 64)))
    filled = np.append(0, np.cumsum(number))
    exact, opened = codes & ~_KINDS, np.where(number, np.uint64(NUMBER), codes & ~_KINDS)
    sums = [np.append(np.uint64(0), np.cumsum((values ^ (values >> np.uint64(29))) * powers)) for values in (exact, opened)]
    for length in lengths:
        if length <= len(codes):
            hashes = [(s[length:] - s[:-length]) * inverse[: len(codes) - length + 1] + np.uint64(length) for s in sums]
            yield length, *(h ^ (h >> np.uint64(32)) for h in hashes), filled[length:] - filled[:-length]


def windows_of(texts: DataFrame, wanted: tuple[np.ndarray, list[int]] | None = None) -> DataFrame:
    """Windows of texts (doc_id, text) with their slots' values, and keys of runs with their number
    of ``words``. ``wanted`` is a bitmap and the lengths of runs: what has no bit set is left out in
    the task. Without it, texts with too few windows have one key for all their words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Memo(word_code)

        def among(hashes: np.ndarray) -> np.ndarray:
            at = hashes % np.uint64(FILTER_BITS)
            return (wanted[0][at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                codes = np.fromiter(map(code.__getitem__, text.split()), np.uint64)
                own, total = [], 0
                if len(codes) >= WINDOW:
                    hashes, telling, slot = template_windows(codes)
                    found = telling if wanted is None else telling & among(hashes)
                    total = int(telling.sum())
                    if found.any():
                        signed = (codes & ~_KINDS).astype(np.int64)
                        own = [(i, hashes[i].astype(np.int64).item(), signed[i : i + WINDOW][slot[i : i + WINDOW]].tolist(), None) for i in np.flatnonzero(found).tolist()]
                lengths = wanted[1] if wanted is not None else [len(codes)] if total < FEWEST_WINDOWS else []
                if lengths and len(codes):
                    number, values = (codes & np.uint64(NUMBER)) > 0, (codes & ~_KINDS).astype(np.int64)
                    for length, keys, opened, numbers in run_keys(codes, lengths):
                        held = np.unique(keys if wanted is None else keys[among(keys)])
                        own += [(0, key, [], length) for key in held.astype(np.int64).tolist()]
                        template = (numbers > 0) & (length - numbers >= PLAIN)
                        for i in np.flatnonzero(template if wanted is None else template & among(opened)).tolist():
                            own.append((i, opened[i].astype(np.int64).item(), values[i : i + length][number[i : i + length]].tolist(), length))
                if own:
                    text_hash = np.uint64(xxhash.xxh64_intdigest(text, 42)).astype(np.int64).item()
                    rows += [(doc_id, text_hash, *window, max(1, total), words) for *window, words in own]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], ["doc_id", "text_hash", "place", "window", "slots", "windows", "words"])

    return texts.select("doc_id", "text").mapInArrow(find, WINDOWS)


def window_bitmap(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bitmap of fixed size (2 MB) with the bit of every window set, and the lengths of runs among
    them; the hash join that follows removes what shares a bit by chance."""
    place = F.pmod(F.conv(F.hex("window"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("long") + 1
    chunks = (windows.select(place.alias("place"), "words").groupBy(F.bitmap_bucket_number("place").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"), F.collect_set("words").alias("lengths")).collect())
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for chunk, bits, _ in chunks:
        bitmap[(chunk - 1) * len(bits) : chunk * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap, sorted({length for row in chunks for length in row.lengths})


def without_common_runs(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Leave out the runs (``words`` is not null) that many different texts hold."""
    found = stored(found)
    most = max(RARE_TEXTS, int(documents.count() * RARE_SHARE))
    common = (found.where("words IS NOT NULL").select("window", "text_hash").distinct()
              .groupBy("window").count().where(F.col("count") > most).select("window"))
    return found.where("words IS NULL").unionByName(found.where("words IS NOT NULL").join(common, "window", "left_anti"))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, text_hash, item_id and ``coverage``, the share
    of the item's windows that the document holds in line and with consistent slots.

    Items with too few windows are also found by all their words in a row, with other numbers too if enough
    other words are left, unless many different texts hold that run. Null and empty texts on either side match
    nothing. Repeated documents count once for each id."""
    items = windows_of(benchmark.select(F.col("item_id").alias("doc_id"), "text")).select(F.col("doc_id").alias("item_id"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), "windows", "words").dropna(subset=["item_id"]).dropDuplicates(["item_id", "item_place", "window"])
    wanted = window_bitmap(items)
    found = windows_of(documents, wanted).drop("windows", "words").join(items, "window")
    if wanted[1]:
        found = without_common_runs(found, documents)
    # Both lists are bounded by the item's length.
    lined = found.groupBy("doc_id", "text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("held"),
        F.first("windows").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"),
    )
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.item_slots"))
    # A document may repeat a part of the item; each of the item's windows counts once.
    held = lined.where(consistent).select("doc_id", "text_hash", "item_id", "windows", F.explode("held").alias("item_place"))
    return (held.groupBy("doc_id", "text_hash", "item_id").agg(F.least(F.size(F.collect_set("item_place")) / F.first("windows"), F.lit(1.0)).alias("coverage"))
            .where(F.col("coverage") >= COVERAGE))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. The texts to drop are broadcast if they are few,
    and joined by hash otherwise."""
    dropped = stored(leaks(documents, benchmark).select("text_hash").distinct())
    return documents.join(broadcast_if_small(dropped), F.xxhash64("text") == dropped["text_hash"], "left_anti")


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select("doc_id", "item_id", "coverage")
