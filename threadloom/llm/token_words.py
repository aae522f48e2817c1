"""A byte-pair vocabulary with word ends, and the words that its tokenizer splits texts into.

The vocabulary is a JSON file of the tokenizers library: texts are normalised
to NFC and lower case and split into words, white space is dropped, and pairs
of symbols merge within a word. ``text_units`` splits a text into pieces free of
white space that can be encoded one by one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadloom.llm.textbatch import WORD_BREAK, text_buffers

# Texts of these characters need no normalisation but lower case, and Python's classes agree with the tokenizer's on them.
_PLAIN = re.compile("[\t-\r -ɏ]*")
# The same for Arrow, whose lower case of one capital differs; and pieces that are a single word.
_PLAIN_PIECE = "^[!-\u012f\u0131-\u024f]*$"
_LETTERS = "^[a-z\u00df-\u00f6\u00f8-\u00ff]+$"
_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def token_strings(definition: str) -> list[str]:
    """The token of each id, as the vocabulary writes it."""
    model = json.loads(definition)
    named = {**model["model"]["vocab"], **{t["content"]: t["id"] for t in model["added_tokens"]}}
    tokens = [""] * (max(named.values()) + 1)
    for token, k in named.items():
        tokens[k] = token
    return tokens


class WordVocabulary:
    """Tokens, merge ranks and special strings of a word-level byte-pair vocabulary, from its JSON text."""

    def __init__(self, definition: str):
        self.definition = definition
        model = json.loads(definition)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        model = model["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = special
        self.size = max([*vocabulary.values(), *special.values()]) + 1
        symbols = _byte_symbols()
        self.inner = np.array([vocabulary[x] for x in symbols])
        self.final = np.array([vocabulary[x + end] for x in symbols])
        merges = model["merges"]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self.ranks = np.argsort(pairs)
        self.pairs, self.unranked = pairs[self.ranks], len(merges)
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        # Pairs of single bytes, which are most of those that are looked up, have a table of their own.
        size = int(max(self.inner.max(), self.final.max())) + 1
        first, second = self.pairs >> 32, self.pairs & 0xFFFFFFFF
        small = (first < size) & (second < size)
        self.byte_ranks = np.full((size, size), self.unranked, np.int32)
        self.byte_ranks[first[small], second[small]] = self.ranks[small]
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own tokenizer, which only texts outside plain characters need."""
        return Tokenizer.from_str(self.definition)

    def merge(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words and the words' offsets in them.

        In each round the pair of lowest rank of every word merges wherever it
        stands; a word without such a pair is complete.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, owner = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        last = (np.cumsum(lengths) - 1)[lengths > 0]
        ids[last] = self.final[data[last]]

        def ranks(at: np.ndarray) -> np.ndarray:
            """The rank of the pairs that begin at these places."""
            at, rank = at[at < len(ids) - 1], np.full(len(at), self.unranked)
            pairs = ids[at] << 32 | ids[at + 1]
            found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            rank[:len(at)] = np.where((self.pairs[found] == pairs) & (owner[at + 1] == owner[at]), self.ranks[found], self.unranked)
            return rank

        done, rank = [], np.full(len(ids), self.unranked)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self.byte_ranks[ids[:-1], ids[1:]], self.unranked)
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            size = np.diff(np.append(first, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = best < self.unranked
            done.append((owner[~open_], ids[~open_]))
            ids, owner, hit, rank = ids[open_], owner[open_], (rank == best)[open_], rank[open_]
            if not len(ids):
                break
            # In a run such as a a a the pairs overlap; every second one merges, from the left.
            index = np.arange(len(ids))
            begin = np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), index, 0))
            hit &= (index - begin) % 2 == 0
            ids[hit] = self.merged[rank[hit]]
            kept, changed = ~np.concatenate(([False], hit[:-1])), hit | np.append(hit[1:], False)
            ids, owner, rank = ids[kept], owner[kept], rank[kept]
            changed = np.flatnonzero(changed[kept])
            rank[changed] = ranks(changed)
        owner, ids = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words)))))

    def units(self, text: str) -> list:
        """The normalised text's pieces between white space; a special string is its id."""
        if self.split_special and (parts := self.split_special.split(text))[1:]:
            return [u for part in parts for u in
                    ([self.special[part]] if part in self.special else self._plain_units(part))]
        return self._plain_units(text)

    def _plain_units(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return text.lower().split()
        return [u for u in self.tokenizer.normalizer.normalize_str(text).split(" ") if u]

    def words(self, unit: str) -> list[str]:
        """The words of a piece without white space."""
        if _PLAIN.fullmatch(unit):
            return _WORD.findall(unit)
        return [unit[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(unit)]



def text_pieces(vocabulary: WordVocabulary, texts: pa.Array) -> tuple[list[str | int], np.ndarray, np.ndarray]:
    """The distinct pieces of the texts between white space, the number of each piece in turn, and the texts' bounds in these.

    Texts of plain characters are split by Arrow; the others, and those with
    special strings or unusual white space, one by one.
    """
    texts = pc.fill_null(texts, "")
    data, at = text_buffers(texts)
    split = pc.utf8_split_whitespace(texts)
    found = split.flatten().dictionary_encode()
    bounds = split.offsets.to_numpy().astype(np.int64)
    bounds, order = bounds - bounds[0], found.indices.to_numpy().astype(np.int64)
    raw = found.dictionary
    plain = pc.match_substring_regex(raw, _PLAIN_PIECE)
    if vocabulary.special:
        plain = pc.and_not(plain, pc.match_substring_regex(raw, "|".join(map(re.escape, vocabulary.special))))
    plain = plain.to_numpy(zero_copy_only=False).astype(bool)

    def of_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends])

    sizes = pc.binary_length(found.dictionary).to_numpy(zero_copy_only=False)
    gaps = np.diff(at) - of_text(sizes[order], bounds)
    slow = np.flatnonzero((of_text(~plain[order], bounds) > 0) | (gaps != of_text(WORD_BREAK[data], at)))

    lower = pc.utf8_lower(raw).dictionary_encode()
    order, pieces = lower.indices.to_numpy().astype(np.int64)[order], lower.dictionary.to_pylist()
    if len(slow):
        known = dict(zip(pieces, range(len(pieces))))
        own = {i: [known.setdefault(u, len(known)) for u in vocabulary.units(texts[int(i)].as_py())] for i in slow.tolist()}
        parts = [np.array(own[i], np.int64) if i in own else order[a:b] for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
        order, bounds, pieces = np.concatenate(parts), np.cumsum([0, *map(len, parts)]), list(known)
    return pieces, order, bounds


class IdTable(NamedTuple):
    """Runs of ids: where each begins in ``ids`` and how many it has."""
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def join(self, order: np.ndarray, bounds: np.ndarray) -> IdTable:
        """Runs that are made of runs: ``order`` lists those of all new runs, ``bounds`` is each one's part of it."""
        number = self.sizes[order]
        ends = np.concatenate(([0], np.cumsum(number)))
        place = np.arange(ends[-1]) - np.repeat(ends[:-1] - self.starts[order], number)
        return IdTable(self.ids[place], ends[bounds[:-1]], np.diff(ends[bounds]))


def word_ids(vocabulary: WordVocabulary, words: Sequence[str | int]) -> IdTable:
    """The ids of distinct words, each merged anew; a special string is its id."""
    special = {i: w for i, w in enumerate(words) if isinstance(w, int)}
    ids, bounds = vocabulary.merge([b"" if i in special else w.encode() for i, w in enumerate(words)])
    starts, sizes = bounds[:-1].copy(), np.diff(bounds)
    starts[list(special)], sizes[list(special)] = len(ids) + np.arange(len(special)), 1
    return IdTable(np.concatenate((ids, np.array(list(special.values()), np.int32))), starts, sizes)


class SliceEncoder:
    """Encodes slices of texts; the ids of pieces are kept for later slices until there are ``most_pieces`` of them."""

    def __init__(self, vocabulary: WordVocabulary, look_up: Callable[[WordVocabulary, Sequence[str | int]], IdTable] = word_ids,
                 most_pieces: int = 150_000):
        self.vocabulary, self.look_up, self.most_pieces = vocabulary, look_up, most_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict = {}
        self.table = IdTable(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _learn(self, pieces: list[str | int]) -> None:
        """Work on new pieces: every distinct word of them is looked up once."""
        single = pc.match_substring_regex(pa.array([p if isinstance(p, str) else "" for p in pieces], pa.string()), _LETTERS)
        single = single.to_numpy(zero_copy_only=False).astype(bool)
        words = dict.fromkeys(compress(pieces, single))
        words = dict(zip(words, range(len(words))))
        number, split = words.setdefault, self.vocabulary.words
        parts = [[number(w, len(words)) for w in (split(p) if isinstance(p, str) else (p,))] for p in compress(pieces, ~single)]
        sizes = np.ones(len(pieces), np.int64)
        sizes[~single] = list(map(len, parts))
        order = np.empty(sizes.sum(), np.int64)
        whole = np.repeat(single, sizes)
        order[whole] = np.arange(single.sum())
        order[~whole] = np.fromiter(chain.from_iterable(parts), np.int64, int((~whole).sum()))
        new = self.look_up(self.vocabulary, list(words)).join(order, np.concatenate(([0], np.cumsum(sizes))))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        old = self.table
        self.table = IdTable(np.concatenate((old.ids, new.ids)), np.concatenate((old.starts, new.starts + len(old.ids))),
                             np.concatenate((old.sizes, new.sizes)))

    def encode(self, texts: pa.Array) -> IdTable:
        """The ids of each text; a null text has none."""
        pieces, order, bounds = text_pieces(self.vocabulary, texts)
        if len(self.known) > self.most_pieces:
            self._forget()
        if new := [p for p in pieces if p not in self.known]:
            self._learn(new)
        return self.table.join(np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[order], bounds)
