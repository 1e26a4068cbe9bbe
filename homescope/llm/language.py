"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a fixed random vector of +1 and -1. A sequence of three letters, with a blank
between words, binds its letters' vectors: each is rotated by its place and they are multiplied.
A document is the sum of its sequences' vectors, a language the sum of its documents, and the
language whose vector has the largest cosine with the document's wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.phases import few_at_once
from homescope.llm.words import slices

WIDTH = 512
TRAINING_DOCUMENTS = 40_000
BLANK = 32
GRAMS_AT_ONCE = 1_024

_alphabet: list[np.ndarray] = []
_letters: dict[int, np.ndarray] = {}


def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it is none."""
    if not _alphabet:
        table = np.full(0x110000, BLANK, np.uint32)
        for i in range(0x110000):
            if (c := chr(i)).isalpha():
                table[i] = ord(low) if len(low := c.lower()) == 1 else i
        _alphabet.append(table)
    return _alphabet[0]


def _letter(code: int) -> np.ndarray:
    if code not in _letters:
        _letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.float32), WIDTH)
    return _letters[code]


def profiles(texts: pa.Array) -> np.ndarray:
    """One unit vector for each text of a slice; zeros for a text without letters."""
    parts = [" " + (t or "") + " " for t in texts.to_pylist()]
    codes = _lower_letters()[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    keep = np.concatenate(([True], (codes[1:] != BLANK) | (codes[:-1] != BLANK) | (owner[1:] != owner[:-1])))
    codes, owner = codes[keep], owner[keep]
    symbols, codes = np.unique(codes, return_inverse=True)
    if len(codes) < 3:
        return np.zeros((len(parts), WIDTH), np.float32)
    n = len(symbols)
    grams = (codes[:-2].astype(np.int64) * n + codes[1:-1]) * n + codes[2:]
    grams, owner = grams[owner[:-2] == owner[2:]], owner[:-2][owner[:-2] == owner[2:]]
    distinct, column = np.unique(grams, return_inverse=True)
    vectors = np.stack([_letter(int(s)) for s in symbols])
    out = np.zeros((len(parts), WIDTH), np.float32)
    for at in range(0, len(distinct), GRAMS_AT_ONCE):
        block = distinct[at : at + GRAMS_AT_ONCE]
        bound = np.roll(vectors, 2, axis=1)[block // (n * n)] * np.roll(vectors, 1, axis=1)[block // n % n] * vectors[block % n]
        inside = (column >= at) & (column < at + len(block))
        cells = np.bincount(owner[inside] * len(block) + column[inside] - at, minlength=len(parts) * len(block))
        out += cells.reshape(len(parts), len(block)).astype(np.float32) @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=np.zeros_like(out), where=length > 0)


def language_vectors(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """A unit vector for each language of ``labelled`` (``text``, ``lang``), from all rows or, of
    more than ``most``, an even sample of about that many chosen by a hash of the text."""
    few_at_once(labelled.sparkSession)
    labelled = labelled.where("lang is not null").select("text", "lang")
    share = min(1.0, most / max(1, labelled.count()))
    if share < 1:
        labelled = labelled.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for i, j in slices(batch["text"]):
                vectors = profiles(batch["text"].slice(i, j - i))
                for lang, vector in zip(batch["lang"].slice(i, j - i).to_pylist(), vectors):
                    total[lang] = total.get(lang, 0) + vector.astype(float)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([k for k in total for _ in range(WIDTH)], pa.string()), "at": pa.array([*range(WIDTH)] * len(total), pa.int32()), "x": pa.array([float(x) for v in total.values() for x in v], pa.float64())}
        )

    rows = labelled.mapInArrow(sums, "lang string, at int, x double").groupBy("lang", "at").agg(F.sum("x").alias("x")).collect()
    vectors = {lang: np.zeros(WIDTH) for lang in sorted({r["lang"] for r in rows})}
    for r in rows:
        vectors[r["lang"]][r["at"]] = round(r["x"], 6)
    return {lang: v / (np.linalg.norm(v) or 1) for lang, v in vectors.items()}


def identify(text: Column, vectors: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score``: the best language and its cosine, at least 0. A text
    that is null or has no letter is ``und`` with score 0, as is every text if no language is
    known. Equal scores go to the language first in the alphabet."""
    names = [*vectors, "und"]
    known = np.stack([*vectors.values(), np.zeros(WIDTH)]).astype(np.float32).T

    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for i, j in slices(texts):
            documents = profiles(texts.slice(i, j - i))
            cosines = documents @ known
            top = np.where(documents.any(axis=1) & (len(names) > 1), cosines[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            langs += [names[t] for t in top]
            scores += np.clip(cosines[np.arange(len(top)), top], 0, 1).astype(float).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark may run a deterministic function again for every filter on its result.
    return best.asNondeterministic()(text)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    vectors = language_vectors(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), vectors).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
