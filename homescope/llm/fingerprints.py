"""Document fingerprints by winnowing, in built-in SQL functions only.

Every run of GRAM_WORDS words has a hash. Of each WINDOW runs in a row the smallest hash is
kept, the rightmost of equal ones, together with its position. Two texts that share
GRAM_WORDS + WINDOW - 1 words in a row therefore always share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW = 4
_LOW = (1 << 31) - 1


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column) -> Column:
    """The kept runs of a text as an array of 64-bit numbers in the order of the text: the hash
    in the upper half, the position counted down from 2**31 - 1 in the lower.

    Words are separated by spaces and the controls 0x09 to 0x0D. A text with fewer than
    GRAM_WORDS words is one run. Null and empty texts have the same one run of nothing, so a
    fingerprint is never null or empty."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")

    def runs(w: Column) -> Column:
        def run(i: Column) -> Column:
            hashed = F.hash(*[F.get(w, i + k) for k in range(GRAM_WORDS)]).cast("long").bitwiseAND(F.lit(_LOW))
            return F.shiftleft(hashed, 32) + (F.lit(_LOW) - i)

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - GRAM_WORDS, F.lit(0))), run)

    def kept(h: Column) -> Column:
        least = lambda i: F.least(*[F.get(h, i + k) for k in range(WINDOW)])
        return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - WINDOW, F.lit(0))), least))

    return _with(_with(words, runs), kept)


def hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32).cast("int")))


def positions(kept: Column) -> Column:
    """The position in words of each kept run, from 0."""
    return F.transform(kept, lambda x: F.lit(_LOW) - x.bitwiseAND(F.lit(_LOW)))


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes that two sets from ``hashes`` have in common, 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def digest(kept: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits; equal texts have equal digests."""
    return F.lower(F.concat(F.lpad(F.hex(F.xxhash64(kept)), 16, "0"), F.lpad(F.hex(F.xxhash64(F.lit(1), kept)), 16, "0")))
