"""Document fingerprints by winnowing, in DataFrame expressions alone.

The k-gram at every character (blanks included) is hashed; a window slides over
the hashes and keeps the smallest of each position, the rightmost of equal ones.
Each kept hash carries its position. Two texts that share a passage of at least
``window + gram - 1`` characters are sure to share a fingerprint, and its
positions tell where.

A fingerprint entry is one 64-bit integer: the hash in the upper 38 bits, and
below it the position counted down, which makes the rightmost of equal hashes
the smallest entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 6
WINDOW = 32
#: Long texts are winnowed in pieces of so many grams, which bounds the memory that one text takes.
PIECE = 4096
POSITION_BITS = 26
_LAST = 2**POSITION_BITS - 1


def _with(value: Column, compute: Callable[[Column], Column]) -> Column:
    """Compute with a value that is evaluated once, however often ``compute`` mentions it."""
    return F.transform(F.array(value), compute)[0]


def _entries(characters: Column, first: Column, last: Column, gram: int) -> Column:
    """An entry for the gram at each place from ``first`` to ``last``; ``characters`` has four bytes for each."""
    return F.transform(F.sequence(first, last), lambda i: F.xxhash64(
        F.substring(characters, i * 4 + 1, F.lit(4 * gram))).bitwiseOR(F.lit(_LAST)) - i.bitwiseAND(F.lit(_LAST)))


def _of_characters(text: Column, gram: int, compute: Callable[[Column, Column], Column]) -> Column:
    """Compute with the text's characters and the place of its last gram; an empty array for an empty text."""
    found = _with(F.encode(text, "UTF-32"), lambda c: compute(
        c, F.greatest(F.shiftright(F.octet_length(c), 2) - gram, F.lit(0))))
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(found)


def gram_hashes(text: Column, gram: int = GRAM) -> Column:
    """An entry for the gram at each character, in the order of the text.

    A text that is shorter than a gram has one entry, made of the whole text.
    """
    return _of_characters(text, gram, lambda characters, last: _entries(characters, F.lit(0), last, gram))


def winnow(entries: Column, window: int = WINDOW) -> Column:
    """The smallest entry of each full window, once. ``window`` is a power of two."""
    def widen(smallest: Column, width: int) -> Column:
        return _with(smallest, lambda s: F.zip_with(s, F.slice(s, width + 1, F.size(s)), lambda a, b: F.least(a, b)))

    smallest, width = entries, 1
    while width < window:
        smallest, width = widen(smallest, width), 2 * width
    return _with(smallest, lambda s: F.array_distinct(F.slice(s, 1, F.size(s) - (window - 1))))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a whole text; empty for texts that are null or empty.

    The first windows begin before the text, so that a short text keeps
    several entries. Each piece holds the windows that end in it.
    """
    before = F.array_repeat(F.lit(None).cast("long"), window - 1)

    def pieces(characters: Column, last: Column) -> Column:
        def piece(start: Column) -> Column:
            entries = _entries(characters, F.greatest(start - (window - 1), F.lit(0)),
                               F.least(start + (PIECE - 1), last), gram)
            return winnow(F.when(start == 0, F.concat(before, entries)).otherwise(entries), window)

        return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), last, F.lit(PIECE)), piece)))

    return _of_characters(F.coalesce(text, F.lit("")), gram, pieces)


def fingerprint_positions(entries: Column) -> Column:
    """The number of the character (from 0) at which each entry's gram begins."""
    return F.transform(entries, lambda e: F.lit(_LAST) - e.bitwiseAND(F.lit(_LAST)))


def fingerprint_text(entries: Column) -> Column:
    """A fingerprint as text: each entry in hexadecimal digits."""
    return F.array_join(F.transform(entries, lambda e: F.hex(e)), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, wherever they stand; two empty ones are alike."""
    one, other = (F.array_distinct(F.transform(x, lambda e: F.shiftright(e, POSITION_BITS))) for x in (one, other))

    def share(sets: Column) -> Column:
        return _with(F.size(F.array_intersect(sets[0], sets[1])), lambda shared: F.coalesce(
            F.try_divide(shared, F.size(sets[0]) + F.size(sets[1]) - shared), F.lit(1.0)))

    return _with(F.array(one, other), share)
