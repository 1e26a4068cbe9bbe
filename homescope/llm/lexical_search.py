"""Ranked word search over a corpus: exact best matches without scoring every document.

Each task indexes the documents it holds. A term's posting list is cut into blocks of documents
that are alike, and a block stores the largest weight that each term has in any of its documents.
The product of such a summary with a query is at least the score of every document inside, so a
block is opened only if that product reaches the score a document needs to be among the best. That
score is first taken from the documents with each query's rarest terms, then rises as better ones
are found.

A term weighs floor(1000 ln((2N + 2) / (2 df + 1))) for N documents with terms, df of them with this
one. In a document that has it tf times it adds weight * floor(10**9 tf / (1000 tf + 8 m)) to the
score, where m = 25 + floor(75 n N / L) rises with the document's length n against the mean L / N.
All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.llm.phases import few_at_once, finished
from homescope.llm.words import slices, word_spans

BEST = 10
BLOCK = 64
ROUNDING = 1e-4
CELLS = 1 << 22
QUERIES_AT_ONCE = 1_000
WORDS_AT_ONCE = 200_000

#: Letters and digits of ASCII belong to terms, and so does every byte of other characters.
BETWEEN = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])


@dataclass
class Queries:
    """A block of queries: ``terms`` are the hashes of all their words in order, and
    ``counts[t, q]`` is how often query q has term t."""

    ids: list
    terms: np.ndarray
    counts: np.ndarray


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Blocks of at most QUERIES_AT_ONCE queries and about WORDS_AT_ONCE words; one query at least."""
    ids, words = [], []

    def block() -> Queries:
        terms, at = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.zeros((len(terms), len(ids)))
        np.add.at(counts, (at, np.repeat(np.arange(len(ids)), [len(w) for w in words])), 1)
        return Queries(list(ids), terms, counts)

    for row in queries.toLocalIterator():
        found, *_ = word_spans(pa.array([row["text"]], pa.string()), BETWEEN)
        if len(found):
            ids.append(row["id"])
            words.append(found)
        if len(ids) >= QUERIES_AT_ONCE or sum(map(len, words)) >= WORDS_AT_ONCE:
            yield block()
            ids, words = [], []
    if ids:
        yield block()


def _postings(rows: DataFrame, terms: np.ndarray) -> DataFrame:
    """``id``, its number of terms ``n``, and ``at`` and ``tf``: which of ``terms`` it has and how
    often. Texts without terms are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                words, _, _, bounds = word_spans(batch["text"].slice(i, j - i), BETWEEN)
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                owner = np.repeat(np.arange(j - i), np.diff(bounds))
                held, tf = np.unique((owner * len(terms) + at)[terms[at] == words], return_counts=True)
                ends = np.searchsorted(held, np.arange(j - i + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in ((held % len(terms)).astype(np.int32), tf.astype(np.int64))]
                found = pa.RecordBatch.from_arrays([batch["id"].slice(i, j - i), pa.array(np.diff(bounds)), *lists], ["id", "n", "at", "tf"])
                yield found.filter(pa.array(np.diff(bounds) > 0))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n long, at array<int>, tf array<long>")


@dataclass
class _Corpus:
    """Weights of the terms, and how many documents and terms there are."""

    weights: np.ndarray
    documents: int
    length: int

    def scores(self, at: np.ndarray, tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        m = 25 + 75 * n * self.documents // self.length
        return self.weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * m))


def _shards(batches: Iterator[pa.RecordBatch], corpus: _Corpus) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids of some documents and their scores for each term, one row each."""
    for batch in batches:
        step = max(BLOCK, CELLS // len(corpus.weights))
        for i in range(0, len(batch), step):
            some = batch.slice(i, step)
            sizes = some["at"].value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(some)), sizes)
            at = some["at"].flatten().to_numpy()
            held = np.zeros((len(some), len(corpus.weights)))
            held[owner, at] = corpus.scores(at, some["tf"].flatten().to_numpy(), some["n"].to_numpy()[owner])
            yield some["id"], held


def _alike(held: np.ndarray) -> np.ndarray:
    """Groups of documents with similar scores: each joins the one of some evenly spaced documents
    to which it has the largest cosine."""
    unit = (held / np.maximum(np.linalg.norm(held, axis=1, keepdims=True), 1)).astype(np.float32)
    return (unit @ unit[::BLOCK].T).argmax(axis=1)


def _summaries(held: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """For the posting list of each of ``terms`` the largest score that every term has in any of its
    documents."""
    largest = np.zeros((len(terms), held.shape[1]), np.float32)
    listed = held[:, terms] > 0
    for row, own in zip(held, listed):
        has = np.flatnonzero(row)
        place = np.ix_(np.flatnonzero(own), has)
        largest[place] = np.maximum(largest[place], row[has])
    return largest


def _candidates(held: np.ndarray, counts: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which documents (rows) may reach the score ``needed`` of each query (columns).

    A document whose terms in a query all come from those that together stay below the needed
    score can't reach it. So only the posting lists of the other terms are searched.
    """
    found = np.zeros((len(held), counts.shape[1]), bool)
    groups = _alike(held)
    for group in np.unique(groups):
        members = np.flatnonzero(groups == group)
        terms = np.flatnonzero(held[members].any(axis=0))
        own, asked = held[np.ix_(members, terms)], counts[terms]
        shares = own.max(axis=0)[:, None] * asked
        order = np.argsort(shares, axis=0)
        searched = np.zeros(asked.shape, bool)
        np.put_along_axis(searched, order, np.cumsum(np.take_along_axis(shares, order, 0), axis=0) >= needed, 0)
        searched &= shares > 0
        lists = np.flatnonzero(searched.any(axis=1))
        for at in range(0, len(lists), step := max(1, CELLS // max(1, len(terms)))):
            some = lists[at : at + step]
            # Rounding to 32 bits must not take a block below the score it reaches.
            opened = searched[some] & (_summaries(own, some) @ asked.astype(np.float32) >= needed * (1 - ROUNDING))
            found[members] |= (own[:, some] > 0).astype(np.float32) @ opened > 0
    return found


def _exact(held: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    terms = np.flatnonzero(counts)
    return held[np.ix_(rows, terms)].astype(np.int64) @ counts[terms].astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores above 0; equal ones by id."""
    order = np.lexsort((ids, -scores))[:most]
    return order[scores[order] > 0]


def _search(postings: DataFrame, queries: Queries, corpus: _Corpus, needed: np.ndarray, most: int, rare: np.ndarray | None = None) -> DataFrame:
    """``query``, ``id`` and ``score`` of each task's best documents: of all that may reach ``needed``,
    or of those that hold one of the query's ``rare`` terms."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = needed.copy()
        found = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in range(len(queries.ids))}
        for ids, held in _shards(batches, corpus):
            ids = ids.to_numpy(zero_copy_only=False)
            may = _candidates(held, queries.counts, least) if rare is None else (held > 0).astype(np.float32) @ rare > 0
            for q in np.flatnonzero(may.any(axis=0)):
                rows = np.flatnonzero(may[:, q])
                own = np.concatenate((found[q][0], ids[rows]))
                scores = np.concatenate((found[q][1], _exact(held, rows, queries.counts[:, q])))
                top = _best(own, scores, most)
                found[q] = own[top], scores[top]
                if len(top) == most:
                    least[q] = max(least[q], scores[top[-1]])
        for q, (own, scores) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), q, np.int32)), pa.array(own), pa.array(scores)], ["query", "id", "score"])

    return postings.mapInArrow(search, "query int, id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)


def search(documents: DataFrame, queries: DataFrame, most: int = BEST, id_col: str = "doc_id", query_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``id_col`` and ``score`` of the ``most`` best documents of each query.

    Terms are runs of ASCII letters and digits and of any other characters outside ASCII; A-Z count
    as a-z. A query's repeated terms count each time. Only scores above 0 are listed; equal ones
    rank by id. Queries without terms get no rows, null texts have no terms. A query row that
    repeats another counts once; rows that share an id but not a text are joined to one query.
    Document ids are whole numbers; rows without one are counted in the corpus but not listed,
    rows that share one are listed each. Other columns are ignored.

    Queries are answered in blocks of QUERIES_AT_ONCE, each in two passes over the documents'
    counts of the words that these queries use.
    """
    spark = documents.sparkSession
    few_at_once(spark)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(text_col).alias("text")).distinct()
    asked = asked.groupBy("id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")).orderBy("id")
    name = queries.schema[query_id].dataType.simpleString()
    answers = spark.createDataFrame([], f"`{query_id}` {name}, rank int, `{id_col}` long, score long")
    for block in _query_blocks(asked):
        postings = finished(_postings(rows, block.terms))
        total, length = postings.agg(F.count("*"), F.sum("n")).first()
        if not total:
            continue
        held = np.zeros(len(block.terms), np.int64)
        for r in postings.select(F.explode("at").alias("at")).groupBy("at").count().collect():
            held[r["at"]] = r["count"]
        corpus = _Corpus(np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in held.tolist()]), total, length)
        postings = postings.where("id is not null")

        # The rarest terms of each query that together stand in a few times as many documents as wanted.
        present = (block.counts > 0) & (held > 0)[:, None]
        order = np.argsort(np.where(present, held[:, None], np.inf), axis=0)
        in_order = np.take_along_axis(np.where(present, held[:, None], 0), order, 0)
        rare = np.zeros(block.counts.shape, np.float32)
        np.put_along_axis(rare, order, (np.cumsum(in_order, axis=0) - in_order < 4 * most) & (in_order > 0), 0)
        first = _ranked(_search(postings, block, corpus, np.zeros(len(block.ids)), most, rare), most)
        needed = np.ones(len(block.ids))
        for r in first.where(F.col("rank") == most).collect():
            needed[r["query"]] = r["score"]

        names = spark.createDataFrame(list(enumerate(block.ids)), f"query int, `{query_id}` {name}")
        best = _ranked(_search(postings, block, corpus, needed, most), most).join(F.broadcast(names), "query")
        answers = answers.unionByName(best.select(query_id, "rank", F.col("id").alias(id_col), "score"))
    return answers


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item, to find leaked test material."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
