"""Exact token counts at every prefix of a text.

For each text a table of steps is built: entry ``i`` is how much the token count changes when
the prefix grows by character ``i`` (it can fall, when characters merge). Its running sum is the
exact number of tokens of every prefix, so "how many tokens are the first n characters" and
"where must this text be cut to fit a budget" are answered from the table, without encoding again.

Inside one pretoken the counts come from dynamic programming over prefixes: a BPE encoding is
right exactly if each two neighbouring tokens encode to themselves, so the encoding of a prefix
is that of a shorter prefix plus the one vocabulary entry that fits its last token.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import PieceMemo, as_characters, pieces, tokenizer_file
from quarry.session import read_table

_SPACES = re.compile(r"[^\S\x1c-\x1f]+")  # white space as the tokenizer sees it
STEM = 7


class PrefixCounter:
    """Builds tables of steps (16-bit integers, one for each character)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.vocabulary = set(self.tokenizer.get_vocab())
        self.longest = max(map(len, self.vocabulary))
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.fits: dict[tuple[str, str], bool] = {}
        self.memo = PieceMemo(self._steps, entries=1_500_000)
        self.stems: dict[str, tuple[list[str], list[int]]] = {}

    def table(self, text: str | None) -> np.ndarray:
        """Steps of the whole text; empty for null or empty texts."""
        return np.frombuffer(b"".join(map(self.memo.__getitem__, pieces(text))) if text else b"", np.int16)

    def _fit(self, key: tuple[str, str]) -> bool:
        """Whether the model keeps the two tokens apart and whole."""
        known = [t.value for t in self.model.tokenize(key[0] + key[1])] == [t for t in key if t]
        if len(self.fits) < 500_000:
            self.fits[key] = known
        return known

    def _within(self, pretoken: str) -> list[int]:
        """Tokens of every prefix of one pretoken, by character."""
        raw = pretoken.encode()
        shown = as_characters(pretoken)
        stem = self.stems.get(shown[:STEM])  # many words share their first characters
        last, count = (stem[0][:], stem[1][:]) if stem else ([""], [0])
        vocabulary, fits, longest = self.vocabulary, self.fits, self.longest
        for end in range(len(last), len(shown) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = shown[start:end]
                if token in vocabulary:
                    key = (last[start], token)
                    known = fits.get(key)
                    if known or known is None and self._fit(key):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
        if not stem and len(shown) > STEM and len(self.stems) < 200_000:
            self.stems[shown[:STEM]] = last[: STEM + 1], count[: STEM + 1]
        if len(raw) == len(pretoken):
            return count[1:]
        return [count[i] for i in range(1, len(raw) + 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]

    def _length(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _plain(self, part: str, base: int) -> tuple[list[int], int, str]:
        """Counts of the prefixes of a part without special strings; the count before its last
        pretoken, and that pretoken."""
        counts: list[int] = []
        before = last = base
        pretoken = ""
        for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
            pretoken, before = part[start:end], last
            if pretoken in ("'re", "'ve", "'ll"):  # its first two characters are two pretokens
                inside = [1, 2, self._within(pretoken)[-1]]
            else:
                inside = self._within(pretoken)
            counts += [before + n for n in inside]
            last = counts[-1]
        for run in _SPACES.finditer(part):  # a prefix that ends in white space holds it as one pretoken
            start, end = run.span()
            if end - start > 1:
                at = counts[start - 1] if start else base
                counts[start:end] = [at + n for n in self._within(run[0])]
        return counts, before, pretoken

    def _steps(self, piece: str) -> bytes:
        if piece.lstrip(" ").isalpha() and not piece.startswith("  "):
            counts = self._within(piece)
        else:
            counts, at, base = [], 0, 0
            for found in self.special.finditer(piece) if self.special else ():
                plain, before, pretoken = self._plain(piece[at:found.start()], base)
                counts += plain
                base = counts[-1] if counts else 0
                for n in range(1, len(found[0])):  # a part of the special string is ordinary text
                    counts.append(before + self._length(pretoken + found[0][:n]))
                base += 1
                counts.append(base)
                at = found.end()
            counts += self._plain(piece[at:], base)[0]
        return array("h", map(sub, counts, [0, *counts])).tobytes()


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of this Python worker, whose memos serve all tasks that run in it."""
    return PrefixCounter(path)


def tokens_of_prefix(steps: np.ndarray, characters: int) -> int:
    """Exact number of tokens of the first ``characters`` characters."""
    return int(steps[:characters].sum(dtype=np.int64))


def characters_within(steps: np.ndarray, budget: int) -> int:
    """Length of the longest prefix that has at most ``budget`` tokens."""
    fitting = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def prefix_tables(texts: DataFrame, tokenizer: str, text: str = "text", into: str = "steps") -> DataFrame:
    """Add the table of steps of every text as a binary column (empty for null texts)."""

    @F.arrow_udf("binary")
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            yield pa.array([counter.table(t).tobytes() for t in batch.to_pylist()], pa.binary())

    return texts.withColumn(into, build(F.col(text)))


def count_tokens(texts: DataFrame, tokenizer: str, budget: int, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add a struct with the answers of every text's table: ``n_tokens`` and ``fit_chars``, the
    length of the longest prefix within ``budget`` tokens. The table itself stays in the task."""

    @F.arrow_udf("struct<n_tokens:bigint,fit_chars:bigint>")
    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            total, fit = [], []
            for t in batch.to_pylist():
                steps = counter.table(t)
                total.append(tokens_of_prefix(steps, len(steps)))
                # No prefix has more tokens than characters' bytes; short texts need no search.
                fit.append(characters_within(steps, budget) if total[-1] > budget else len(steps))
            yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(fit, pa.int64())], ["n_tokens", "fit_chars"])

    return texts.withColumn(into, answer(F.col(text)))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, budget: int = 512) -> DataFrame:
    """Tokens of every whole document, whether it exceeds the budget, and where it has to be cut
    to fit. A null text counts as empty; repeated documents give repeated rows."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer or tokenizer_file("byte_bpe_50k.json"), budget)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("tokens.n_tokens").alias("n_tokens"),
        (F.col("tokens.n_tokens") > budget).alias("over_limit"),
        F.col("tokens.fit_chars").alias("fit_chars"),
    )
