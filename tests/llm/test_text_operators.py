"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, names and vectors here are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from homescope.llm import bpe, chat, fingerprints, language, mixing, near_duplicates, passages, scoring, vector_duplicates, warc
from homescope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, ids string, removed string"


def prose(seed, n, syllables=("ka", "lo", "mi", "tu", "re", "so")):
    r = random.Random(seed)
    return " ".join("".join(r.choice(syllables) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, shared = prose(1, 300), prose(99, 60)
    words = base.split()
    texts = [base, base, " ".join([*words[:-3], "x", "y", "z"]), base.upper(), prose(2, 200), "", None, "one", "one two", " \n\t ", "One", "💡 ünï", "wort " * 400]
    texts += [prose(10 + i, 80) + " " + shared + " " + prose(50 + i, 40) for i in range(4)]
    return [(i, t, ("a", "b", None)[i % 3], ("s", None)[i % 2], "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def word_list(text):
    return (text or "").encode().lower().split()


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    want = roots({i for link in links for i in link}, links)
    assert got == want


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(documents, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = word_list(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = roots(sets, links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(documents, size, percent).collect()}
    assert got == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_all_of_the_largest_region_that_is_no_crowd_meet():
    n = near_duplicates.LARGEST_REGION
    # Made-up signatures that agree in the shortest prefix only.
    keys = [np.array([7] * near_duplicates.SHORTEST_PREFIX + [i] * (near_duplicates.DEPTH - near_duplicates.SHORTEST_PREFIX), ">u2").tobytes() for i in range(n)]
    met = pd.concat(near_duplicates._neighbours(iter([pd.DataFrame({"tree": 0, "key": keys, "id": range(n)})])))
    assert len(met.drop_duplicates()) == n * (n - 1) // 2


def test_repeated_passages_go_once(documents, rows):
    got = {r["doc_id"]: r for r in passages.drop_passages(documents).collect()}
    assert len(got) == len(rows)
    inner = " ".join(prose(99, 60).split()[15:45])
    assert [i for i, r in got.items() if r["text"] and inner in r["text"]] == [13]
    assert got[4]["text"] == rows[4][1] and got[4]["removed"] == [] and got[6]["text"] is None


def test_similar_paragraphs_all_belong_together(spark):
    r = random.Random(8)
    common = "as we have said many times before".split()
    texts = []
    for family in range(250):
        base = prose(5000 + family, 22).split()
        for _ in range(5):
            words = [*common, *base] if r.random() < 0.5 else list(base)
            for _ in range(r.randrange(3)):
                words[r.choice([0, 1, len(words) - 1, len(words) - 2])] = f"w{r.randrange(10**6)}"
            texts.append(" ".join(words))
    found, _ = passages._paragraphs(pa.array(texts))
    sets = {}
    for row, content, start, stop in zip(found["row"], found["content"].view(np.int64).tolist(), found["start"], found["stop"]):
        w = texts[row][start:stop].split()
        sets[content] = {tuple(w[k : k + passages.SHINGLE]) for k in range(len(w) - passages.SHINGLE + 1)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= passages.PERCENT * len(sets[a] | sets[b]) > 0]
    assert len(links) > 100
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    want = roots({i for link in links for i in link}, links)
    assert {r["node"]: r["component"] for r in passages._alike(rows).collect()} == want


def test_few_paragraphs_that_share_a_phrase_are_compared(spark, monkeypatch):
    compared, confirmed = [], passages._confirmed

    def counted(pairs, sets):
        compared.append(pairs.count())
        return confirmed(pairs, sets)

    monkeypatch.setattr(passages, "_confirmed", counted)
    phrase = "as we have said many times before"
    texts = [f"{phrase} w{i} x{i}" for i in range(400)] + [f"{phrase} w7 y7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    passages._alike(rows).collect()
    assert sum(compared) < 2 * len(texts)


def test_similar_sets_have_a_key_in_common():
    r = random.Random(4)
    for _ in range(400):
        n = r.choice([1, 2, 5, 9, 14, 20, 33, 70, 130])
        sets = [set(range(0, 10 * n, 10)) for _ in range(2)]
        for own in sets:
            for _ in range(r.randrange(n // 6 + 2)):
                if len(own) > 1 and r.random() < 0.5:
                    own.discard(r.choice(sorted(own)))
                else:
                    own.add(r.randrange(10 * n))
        if 100 * len(sets[0] & sets[1]) >= passages.PERCENT * len(sets[0] | sets[1]):
            keys = [{(classes, *k) for classes, chosen in passages._choices(len(own)) for k in np.array(sorted(own))[chosen].tolist()} for own in sets]
            assert keys[0] & keys[1]


def test_corpus_passages_do_not_depend_on_how_texts_are_dealt_out(spark):
    texts = []
    for i in range(150):
        words = prose(7000 + i, 24).split()
        texts += [" ".join(words), " ".join([*words[:-1], f"w{i}"]), " ".join([f"v{i}", *words[1:]])]
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    found = [{r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, docs.repartition(n, "doc_id"), "").collect()} for n in (1, 7)]
    assert found[0] == found[1]
    assert len(found[0]) < len(texts)


def test_tokens_match_the_library(documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE)
    library = Tokenizer.from_file(path)
    r = random.Random(3)
    odd = ["ΑΣ İ don'T <|endoftext|>x <|startoftext|>", "é ​\xa0\x85\x1c ½", "a" * 500, "".join(r.choices("abcdefgh", k=200_000)), "".join(r.choices("etaoin", k=257)) + "é"] + ["".join(chr(r.choice([*range(32, 127), *range(160, 600), 0x4E2D, 0x1F600])) for _ in range(40)) for _ in range(300)]
    extra = documents.sparkSession.createDataFrame([(1000 + i, t, None, None, None, None) for i, t in enumerate(odd)], SCHEMA)
    coded = bpe.encode_documents(documents.unionByName(extra), path)
    for row in coded.withColumn("back", bpe.decode(documents.sparkSession, F.col("ids"), path)).withColumn("digest", bpe.ids_digest("ids")).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["back"] == library.decode(ids, skip_special_tokens=False)
        assert row["digest"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_language_of_unseen_texts(spark):
    kinds = {"aa": ("ka", "lo", "mi", "tu"), "bb": ("sch", "ein", "ung", "er")}
    labelled = spark.createDataFrame([(prose(i, 50, s), k) for i in range(20) for k, s in kinds.items()] + [(None, "aa"), ("x", None)], "text string, lang string")
    vectors = language.language_vectors(labelled)
    texts = [(prose(1000 + i, 12, s), k) for i in range(20) for k, s in kinds.items()] + [("", "und"), (None, "und"), ("12 + 3!", "und")]
    found = spark.createDataFrame(texts, "text string, want string").withColumn("found", language.identify(F.col("text"), vectors)).collect()
    assert all(r["found"]["lang"] == r["want"] and 0 <= r["found"]["score"] <= 1 for r in found)


def test_chat_turns_are_recovered(spark):
    def transcript(i):
        turns = [("user", prose(i, 5) + "?"), ("assistant", prose(i + 500, 30) + ".\n" + prose(i + 700, 20) + "."), ("user", prose(i + 900, 4) + "?")]
        text = "\n".join(("Human: " if r == "user" else "Bot: ") + t for r, t in turns)
        return text, ["user+", "assistant+", "assistant", "user+"], turns

    made = [transcript(i) for i in range(60)]
    rows = spark.createDataFrame([(t, labels) for t, labels, _ in made] + [(None, None), ("", ["user+"])], "text string, line_roles array<string>")
    model = chat.learn_turns(rows.limit(40))
    got = {r["text"]: r for r in chat.format_chats(rows, model).collect()}
    assert all([(x["role"], x["text"]) for x in got[t]["turns"]] == turns for t, _, turns in made)
    assert got[None]["turns"] == [] and got[""]["chat"] == ""


@pytest.mark.parametrize("range_bytes", [700, 16 << 20])
def test_archives_round_trip(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(warc, "RANGE_BYTES", range_bytes)
    big = prose(1, 400)
    pages = [(1, "u", big), (2, None, big), (5, "u", big), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (7, "u\r\nX: y", "é\r\n\r\nWARC/1.1")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    got = {int(r["record_id"].split(":")[-1]): r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        raw = (html or "").encode()
        again = i in (1, 2)
        assert (got[i]["payload_bytes"], got[i]["payload_digest"], got[i]["record_type"]) == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response")
        assert bytes(got[i]["payload"]) == (b"" if again else raw) and got[i]["refers_to"] == ("urn:page:5" if again else None)


def katz(texts):
    """A backoff model in plain Python: the chance of a word (None: any unknown one) after another."""
    runs = [["<end>", *word_list(t), "<end>"] for t in texts]
    words = Counter(w for run in runs for w in run[1:])
    pairs = Counter(p for run in runs for p in zip(run, run[1:]))
    kept, pair_kept = (scoring.discounts(Counter(c.values())) for c in (words, pairs))

    def reduced(c, factors):
        return c * factors[c] if c <= scoring.DISCOUNTED else c

    taken = sum(reduced(c, kept) for c in words.values())
    whole = max(words.total(), taken + 0.5)

    def single(w):
        return reduced(words[w], kept) / whole if w in words else 1 - taken / whole

    def after(before):
        own = {w: reduced(c, pair_kept) for (v, w), c in pairs.items() if v == before}
        if not own:
            return single
        room = max(words[before], sum(own.values()) + 0.5)
        rest = (1 - sum(own.values()) / room) / (1 - sum(map(single, own)))
        return lambda w: own[w] / room if w in own else rest * single(w)

    return words, after


def test_scores_match_a_plain_backoff_model_whose_chances_sum_to_one(spark):
    texts = [(i, prose(i % 30, 40)) for i in range(150)] + [(900, None), (901, ""), (902, prose(5, 3000) + " Zebra zebra " + "x" * 100_000)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r for r in scoring.score_documents(table, F.col("doc_id") % 5 != 1, part_bytes=9_000).collect()}
    words, after = katz([t for i, t in texts if i % 5 != 1])
    for before in [*list(words)[:40], "<end>", "never seen"]:
        assert abs(sum(map(after(before), [*words, None])) - 1) < 1e-9
    assert len(got) == len(texts)
    for i, text in texts:
        run = ["<end>", *word_list(text), "<end>"]
        assert got[i]["score"] == pytest.approx(sum(math.log10(after(v)(w)) for v, w in zip(run, run[1:])))
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(run) - 1, sum(w in words for w in run[1:]), words.total())
    held_out = [r for i, r in got.items() if i % 5 == 1 and i < 900]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "LEAF", 40)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 30)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 16))
    points = [(i, (centres[i % 40] + 0.04 * rng.standard_normal(16)).tolist(), i % 2) for i in range(400)]
    points += [(400 + i, points[0][1], 0) for i in range(5)]
    odd = [(500, None, 0), (501, [], 0), (502, [0.0] * 16, 0), (503, [float("nan")] * 16, 0), (504, [None, 1.0], 0), (505, points[0][1], None)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates.near_duplicate_vectors(spark.createDataFrame([*points, *odd], "vec_id long, embedding array<double>, label int"), exact=True).collect()}
    x = np.array([p[1] for p in points])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([p[2] for p in points])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = [p[0] for p in points]
    want = roots(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near)))])
    assert got == {i: (int(near[k].sum()), want[i]) for k, i in enumerate(ids)} | {o[0]: (0, o[0]) for o in odd}


def test_fingerprints_keep_the_least_hash_of_every_window(documents, rows):
    kept = documents.withColumn("own", fingerprints.fingerprint(F.col("text"))).select("doc_id", "own", fingerprints.positions(F.col("own")).alias("at"), fingerprints.digest(F.col("own")).alias("digest"))
    got = {r["doc_id"]: r for r in kept.collect()}
    assert got[0]["digest"] == got[1]["digest"] != got[4]["digest"] and got[5]["digest"] == got[6]["digest"]
    gaps = np.diff(sorted(got[0]["at"]))
    assert gaps.max() <= fingerprints.WINDOW and len(got[12]["at"]) > 90


def test_mix_meets_targets(spark, documents, rows):
    many = spark.createDataFrame([(i, prose(i, 1 + i * 7 % 90), "abc"[i % 7 % 3], None, None, None) for i in range(600)], SCHEMA.replace("lang", "x").replace("source", "lang").replace(" x ", " source "))
    mixed = mixing.mix(many).toPandas()
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    per_source = mixed.groupby("target").agg(taken=("taken", "sum"), own=("source_size", "first")).reset_index()
    assert (abs(per_source["taken"] - per_source["target"]) <= 0.01 * per_source["target"] + 5).all()
    odd = mixing.mix(documents).toPandas()
    assert len(odd) == len(rows) and odd.loc[odd["size"] == 0, "taken"].eq(0).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert passages.drop_passages(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert scoring.score_documents(empty, F.lit(True)).count() == 0
    assert language.language_vectors(empty) == {}
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_documents_that_share_an_id_or_have_none_stay_once(spark):
    texts = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 60)), (2, prose(3, 60)), (None, prose(4, 60)), (None, prose(4, 60)), (None, prose(5, 60)), (3, prose(6, 60))]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    want = sorted({t for _, t in texts})
    assert sorted(r["text"] for r in passages.drop_passages(docs).collect() if r["text"] in want) == want
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == want
    assert sorted(r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, kept, "").collect()) == want
    mixed = corpus_pipeline.mix_sources(spark, kept, "").groupBy("text").count().collect()
    assert sorted(r["text"] for r in mixed) == want and all(r["count"] <= mixing.MOST_COPIES for r in mixed)


def test_near_duplicates_within_a_crowd_of_similar_texts_find_each_other(spark):
    common = prose(1, 800)
    texts = [(i, f"{common} {prose(2 + i // 2, 60)} {prose(5000 + i, 40)}") for i in range(600)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i, _ in texts}


def test_all_links_of_a_tight_family_are_found(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal(32) + 0.14 * rng.standard_normal((6000, 32))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.98).sum(axis=1) - 1
    got = {r["vec_id"]: r["n_links"] for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert want.sum() > 0 and got == dict(enumerate(want.tolist()))


def test_a_forest_splits_long_vectors_and_keeps_their_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = np.repeat(rng.standard_normal((2500, 64)), 4, axis=0) + 0.12 * rng.standard_normal((10_000, 64))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree: dict = {}
    vector_duplicates._grow(x, 10_000, 0.2, False, rng, tree, 1)
    leaves = Counter(leaf for own in vector_duplicates._leaves(tree, x) for leaf in own)
    assert max(leaves.values()) <= 1.2 * vector_duplicates.LEAF and sum(n * n for n in leaves.values()) < 10_000**2 / 4
    want = (x[::100] @ x.T >= 0.98).sum(axis=1) - 1
    got = {r["vec_id"]: r["n_links"] for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    found = np.array([got[i] for i in range(0, 10_000, 100)])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum() > 0
