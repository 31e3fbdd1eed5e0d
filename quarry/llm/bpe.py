"""Byte-level BPE helpers for Spark tasks: text pieces that tokenize on their own, and memos of
what each piece gives.

A text may be cut before any space that follows a non-space character: the tokenizer's split
pattern never crosses such a point, so the tokens of the pieces, one after another, are the
tokens of the text. Most pieces of a corpus are frequent words; what the tokenizers library gave
for them is kept, and the library is asked only about new ones.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quarry.llm.memo import Memo


_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
_LONE_NEWLINE = re.compile(r"(?<=\S)\n(?=\S)")
_WORD_AND_SIGNS = re.compile(r"( ?[^\W\d_]+)([^\w\s\x1c-\x1f']+)")
_MARK = b"\xff"  # UTF-8 never uses this byte
STRETCH = 1 << 22  # bytes of text whose words are looked up together
WORDS = 500_000  # kept by an IdEncoder; they take about 50 bytes each


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """The text cut before every space that follows a non-space character."""
    if "\0" in text:
        return [text]
    if _AFTER_SPACE.search(text) is None:
        return text.replace(" ", "\0 ").split("\0")
    return _CUT.sub("\0 ", text).split("\0")


def byte_characters() -> dict[int, str]:
    """Byte -> the printable character that stands for it in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others are numbered from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_CHARACTERS = byte_characters()


def as_characters(text: str) -> str:
    """The text as byte-level vocabularies spell it."""
    if text.isascii() and text.isprintable():  # only the space has another character
        return text.replace(" ", BYTE_CHARACTERS[0x20])
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)


class PieceMemo(Memo):
    """Signs after a word are a pretoken of their own, and so is a newline between two other
    characters. What lies around such cuts is looked up apart."""

    def __missing__(self, piece: str) -> bytes:
        if not piece[1:].isalpha():
            if parts := _WORD_AND_SIGNS.fullmatch(piece):
                return self.keep(piece, self[parts[1]] + self[parts[2]])
            if len(lines := _LONE_NEWLINE.split(piece)) > 1:
                return self["\n"].join(map(self.__getitem__, lines))
        return super().__missing__(piece)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of this Python worker; reading its file anew in every task takes much memory."""
    return Tokenizer.from_file(path)


def id_finder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """A function that asks the tokenizer for the ids of one piece, as little-endian unsigned 32-bit bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    word = tokenizer.model.tokenize

    def find(piece: str) -> bytes:
        if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():  # one pretoken
            return array("I", [t.id for t in word(as_characters(piece))]).tobytes()
        return array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    return find


def word_parts(piece: str) -> list[str]:
    """The parts of a piece that tokenize on their own: lines, and signs after a word."""
    parts = []
    for line in _LONE_NEWLINE.split(piece):
        found = _WORD_AND_SIGNS.fullmatch(line)
        parts += ["\n", *(found.groups() if found else [line])]
    return parts[1:]


def replaced(texts: pa.Array, marked: pa.Array, odd: pa.Array, cut: Callable[[str], list[str]], find: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Each text with its parts replaced by what ``find`` gives for them; it sees each distinct part once.
    ``marked`` has the texts with marks between their parts, but ``cut`` gives the parts of the ``odd`` ones."""
    mended = pa.array((_MARK.join(map(str.encode, cut(t))) for t in texts.filter(odd).to_numpy(zero_copy_only=False)), pa.large_binary())
    parts = pc.split_pattern(pc.replace_with_mask(marked, odd, mended), _MARK)
    coded = parts.values.dictionary_encode()
    found = find(coded.dictionary.cast(pa.large_string())).take(coded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, found), pa.scalar(b"", pa.large_binary()))


class IdEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes, exactly as the tokenizers
    library gives them (no added tokens, special strings handled as its default). The library is
    asked once for each new word. The first WORDS words are kept in Arrow arrays, which take much
    less memory than a dict."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.ask = id_finder(self.tokenizer)
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def find(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        ids = pa.concat_arrays([self.ids, pa.array(map(self.ask, new.to_numpy(zero_copy_only=False)), pa.large_binary())])
        places = at.fill_null(-1).to_numpy().copy()
        places[places < 0] = np.arange(len(self.ids), len(ids))
        if room := min(len(new), WORDS - len(self.words)):
            self.words = pa.concat_arrays([self.words, new[:room]])
            self.ids = pa.concat_arrays([self.ids, ids[len(self.ids) : len(self.words)]])
        return ids.take(pa.array(places))

    def find_pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces."""
        odd = pc.invert(pc.match_substring_regex(pieces, r"^ ?\pL*$"))
        return replaced(pieces, pieces.cast(pa.large_binary()), odd, word_parts, self.find)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        stretch = np.cumsum(pc.binary_length(texts).to_numpy()) // STRETCH
        cuts = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            some = texts[a:b]
            marked = pc.replace_substring(some.cast(pa.large_binary()), b" ", _MARK + b" ")
            odd = pc.match_substring_regex(some, r"[\pZ\t-\r\x1c-\x1f\x{85}] ")  # a space after white space
            yield from replaced(some, marked, odd, pieces, self.find_pieces).to_pylist()

    def encode(self, text: str | None) -> bytes:
        """The ids of a single text."""
        return b"".join(map(self.ask, pieces(text))) if text else b""


@lru_cache(maxsize=1)
def load_encoder(path: str) -> IdEncoder:
    """The encoder of this Python worker, which keeps the words it knows from task to task."""
    return IdEncoder(path)
