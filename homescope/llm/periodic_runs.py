"""Stretches of text that repeat with a period, such as looped or pasted passages.

Words become whole numbers. At each scale the text is cut into blocks of 2**k words, and each
block is laid over the words that follow it at every distance from 2**k up to twice that. The
sum of squared differences is 0 exactly where the block occurs again; it is computed for all
distances at once by a number-theoretic transform, which has no rounding. A stretch of three
periods or more always holds a whole block of its scale and the next copy of it, so no stretch
is missed. Each distance found is then followed to both ends of its stretch and confirmed word
by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.llm.phases import few_at_once
from homescope.llm.words import mix, power, slices

SHORTEST = 24
PERIODS = 3
FIRST_BLOCK = 8
CELLS = 1 << 18

#: A prime with roots of unity for all lengths up to 2**27, and a generator of its units.
PRIME = 15 * 2**27 + 1
GENERATOR = 31

_FACTOR = 0x9E3779B97F4A7C15
_roots: dict[tuple[int, bool], np.ndarray] = {}


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


def _folded(x: np.ndarray) -> np.ndarray:
    """``x`` below twice the prime, brought below it: the subtraction wraps around if it is already."""
    return np.minimum(x, x - np.uint64(PRIME))


def _twiddles(half: int, inverse: bool) -> np.ndarray:
    if (half, inverse) not in _roots:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        values = np.ones(1, np.uint64)
        while len(values) < half:
            values = np.concatenate((values, _reduced(values * np.uint64(pow(root, len(values), PRIME)))))
        _roots[half, inverse] = values
    return _roots[half, inverse]


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, a power of two long. The values of a
    transformed row stand in bit-reversed order; the inverse takes them in that order."""
    count, length = rows.shape
    halves = [1 << k for k in range(length.bit_length() - 1)]
    for half in halves if inverse else reversed(halves):
        pairs, turn = rows.reshape(count, -1, 2, half), _twiddles(half, inverse)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        high = _reduced(high * turn) if inverse else high
        total, rest = _folded(low + high), low + np.uint64(PRIME) - high
        rows = np.stack((total, _folded(rest) if inverse else _reduced(rest * turn)), axis=2).reshape(count, length)
    return _reduced(rows * np.uint64(pow(length, -1, PRIME))) if inverse else rows


def _next_at(words: np.ndarray) -> np.ndarray:
    """How far on each word occurs next; beyond the end for a last one."""
    order = np.argsort(words, kind="stable")
    far = np.full(len(words), 2 * len(words))
    same = words[order[1:]] == words[order[:-1]]
    far[order[:-1][same]] = np.diff(order)[same]
    return far


def _recurring_blocks(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each scale the size of its blocks, places of blocks and distances at which they occur again."""
    far, n, block = _next_at(words), len(words), FIRST_BLOCK
    while n >= SHORTEST and PERIODS * block <= n:
        near, reach = (1 if block == FIRST_BLOCK else block), 2 * block - 1
        # A block with a word that does not occur again within reach can't either.
        starts = np.flatnonzero(far[: n // block * block].reshape(-1, block).max(axis=1) <= reach) * block
        width = 4 * block if block == FIRST_BLOCK else 2 * block
        lags = reach - near + 1
        padded = np.concatenate((words, np.zeros(near + width, np.uint64)))
        squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_reduced(padded * padded))))
        for at in range(0, len(starts), max(1, CELLS // width)):
            some = starts[at : at + max(1, CELLS // width)]
            pattern = np.zeros((len(some), width), np.uint64)
            pattern[:, :block] = padded[some[:, None] + np.arange(block - 1, -1, -1)]
            window = padded[some[:, None] + near + np.arange(width)]
            product = _transform(_reduced(_transform(pattern) * _transform(window)), inverse=True)[:, block - 1 : block - 1 + lags]
            copy = np.minimum(some[:, None] + near + np.arange(lags), len(padded) - block)
            both = _reduced(squares[copy + block] - squares[copy] + (squares[some + block] - squares[some])[:, None])
            row, lag = np.nonzero((both == _folded(2 * product)) & (copy + block <= n))
            yield block, some[row], lag + near
        block *= 2


def _stretches(words: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches whose words equal those ``distance`` further on, by
    comparing every word."""
    equal = np.concatenate(([False], words[:-distance] == words[distance:], [False]))
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    return edges[0::2], edges[1::2] + distance


def _first_of(stretches: np.ndarray) -> np.ndarray:
    """The smallest period of each stretch among rows of start, end and period in order."""
    first = np.ones(len(stretches), bool)
    first[1:] = (stretches[1:, :2] != stretches[:-1, :2]).any(axis=1)
    return stretches[first]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a text given as whole numbers from 1: rows of start, length and period, by
    start and then period.

    A run is a stretch with smallest period q, at least SHORTEST words and PERIODS times q long,
    that its neighbours do not continue.
    """
    words = words.astype(np.uint64)
    n, factors = len(words), power(_FACTOR, len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words) * factors[:n])))
    runs = np.empty((0, 3), np.int64)
    for block, place, distance in _recurring_blocks(words):
        if len(runs):  # copies within a known run, a multiple of its period away, show nothing new
            longest = np.maximum.accumulate(runs[:, 1] * len(runs) + np.arange(len(runs)))
            known = runs[longest[np.maximum(np.searchsorted(runs[:, 0], place, "right") - 1, 0)] % len(runs)]
            new = (known[:, 0] > place) | (known[:, 1] < place + distance + block) | (distance % known[:, 2] > 0)
            place, distance = place[new], distance[new]

        def same(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (sums[high] - sums[low]) * factors[distance] == sums[high + distance] - sums[low + distance]

        start, stop = place.copy(), place.copy()
        for step in (1 << k for k in range(n.bit_length(), -1, -1)):
            longer = np.minimum(stop + step, n - distance)
            stop = np.where((stop + step <= n - distance) & same(place, longer), longer, stop)
            earlier = np.maximum(start - step, 0)
            start = np.where((start >= step) & same(earlier, place), earlier, start)
        found = np.stack((start, stop + distance, distance), axis=1)
        found = np.unique(found[found[:, 1] - found[:, 0] >= np.maximum(SHORTEST, PERIODS * distance)], axis=0)
        once = _first_of(found)
        wrong = np.array([not np.array_equal(words[s : e - q], words[s + q : e]) for s, e, q in once], bool)
        if wrong.any():  # sums of different words agree by chance: compare them all
            doubtful = found[np.isin(found[:, 0], once[wrong, 0])]
            exact = [np.stack((s, e, np.full(len(s), q)), axis=1) for q in np.unique(doubtful[:, 2]) for s, e in [_stretches(words, q)]]
            once = np.concatenate((once[~wrong], *exact))
            once = once[once[:, 1] - once[:, 0] >= np.maximum(SHORTEST, PERIODS * once[:, 2])]
        runs = _first_of(np.unique(np.concatenate((runs, once)), axis=0))
    runs = np.stack((runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]), axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _examined(texts: pa.Array) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text of a slice, and each text with every run cut to its first period."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts.to_pylist()]
    codes: dict[bytes, int] = {}
    numbers: list[int] = []
    for k, words in enumerate(split):
        numbers += [codes.setdefault(w, len(codes) + 1) for w in words]
        numbers.append(-k)
    numbers = np.array(numbers, np.int64)
    bounds = np.concatenate(([0], np.cumsum([len(w) + 1 for w in split])))
    numbers[bounds[1:] - 1] = len(codes) + 1 + np.arange(len(split))  # between texts stands a word of its own
    runs = find_runs(numbers)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(change) == 0
    owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
    found: list[list[dict]] = [[] for _ in split]
    for k, (start, length, period) in zip(owner.tolist(), runs.tolist()):
        found[k].append({"start": start - int(bounds[k]), "length": length, "period": period})
    kept = [[w for w, s in zip(words, stays[bounds[k] :]) if s] if found[k] else words for k, words in enumerate(split)]
    return found, [b" ".join(words).decode("utf-8", "surrogatepass") for words in kept]


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs``, an array of ``start``, ``length`` and ``period`` in words by start and
    then period, and ``collapsed``: the words of the text joined by one space, each run cut to its
    first period.

    Words are separated by spaces and the controls 0x09 to 0x0D and differ by case. A null, empty
    or wordless text has no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def examined(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for i, j in slices(texts):
            some = _examined(texts.slice(i, j - i))
            runs += some[0]
            collapsed += some[1]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    # Spark may run a deterministic function again for every use of its result.
    return examined.asNondeterministic()(text)


def with_runs(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed`` of ``periodic_runs`` in place of any columns of
    these names. Every row is judged by its own text, so ids may repeat or be missing."""
    few_at_once(documents.sparkSession)
    others = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("runs", "collapsed")]
    found = documents.select(*others, periodic_runs(F.col(text_col)).alias("runs"))
    return found.select(*others, F.col("runs.runs").alias("runs"), F.col("runs.collapsed").alias("collapsed"))


def run_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the number of its runs, the one with the most periods (of equal ones the
    first, then that of the smallest period; nulls if there is none) and checksums of all."""
    found = with_runs(documents.select(id_col, text_col), text_col)
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("place"), (-r["period"]).alias("order"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(id_col, F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        id_col,
        "n_runs",
        (-F.col("most.place")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.order")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.order")).cast("long").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
