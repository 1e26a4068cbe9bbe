"""Credentials in texts, also those in several parts, in built-in SQL functions only.

Some strings are secrets by their form alone: assigned passwords and tokens, cloud access keys and
long hexadecimal numbers. Others are too common to report on their own: user names, addresses of
servers, long random strings. These are reported where they complete a credential: parts are joined
by their places in the text, and a weak one counts only if its counterparts stand within SCOPE
characters of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.llm.keys import with_row_keys

SCOPE = 200

_SET = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = r"((?i:password|passwd|secret|token|api_?key))" + _SET + r"([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
IDENTIFIER = r"(?i:user(?:_?name)?|login|account|client_?id|key_?id)" + _SET + r"[A-Za-z0-9._@+-]{3,}"
SECRET = r"(?i:pwd|pass|passphrase|credentials?|private_?key)" + _SET + r"[^\x00-\x20\"']{6,}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ENDPOINT = r"""https?://[^\x00-\x20"'<>]+|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{1,5})?(?![0-9.])"""

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
STRONG = 3
_PART = "array<struct<kind:int,turn:int,gap:int,size:int,good:boolean>>"


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _matches(text: Column, kind: int, pattern: str, good=lambda match: F.lit(True)) -> Column:
    """The leftmost matches that do not overlap, each with the number of characters since the one before."""

    def placed(found: Column) -> Column:
        between = computed_once(F.split(text, pattern, -1), lambda gaps: F.transform(found, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("turn"), F.char_length(F.get(gaps, i)).alias("gap"), F.char_length(m).alias("size"), good(m).alias("good"))))
        return F.when(F.size(found) > 0, between).otherwise(F.array()).cast(_PART)

    return computed_once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _parts(text: Column) -> Column:
    """Matches of all kinds. Without an identifier nothing weak can be complete, so the other weak
    kinds are only looked for beside one."""
    long_value = lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 12
    random = lambda m: m.rlike("[:=]") | (m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]"))
    names = F.concat(_matches(text, 1, ACCESS), _matches(text, 3, IDENTIFIER))
    weak = F.concat(_matches(text, 4, SECRET, random), _matches(text, 5, ENDPOINT))
    named = computed_once(names, lambda found: F.when(F.size(found) > 0, F.concat(found, weak)).otherwise(found))
    return F.concat(_matches(text, 0, ASSIGN, long_value), _matches(text, 2, HEX), named)


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for every row: an array of ``start``, ``place``, ``kind`` and ``end``
    by start and then the order of KINDS (``place``), in characters, ``end`` exclusive.

    Spans of the first STRONG kinds are always reported; they may overlap. An identifier is
    reported with a secret within SCOPE characters, a weak secret with an identifier, an endpoint
    with both. Cloud access keys count as identifiers, assigned values and hexadecimal numbers as
    secrets. Weak spans that overlap a strong one are left out. Null and empty texts have no spans.
    Ids may repeat or be missing: every row is judged by its own text. Other columns are ignored.
    """
    rows = with_row_keys(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "row_key", "id")
    found = rows.select("row_key", F.explode(_parts(F.coalesce("text", F.lit("")))).alias("p")).select("row_key", "p.*").repartition("row_key")
    before = Window.partitionBy("row_key", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before)).withColumn("start", F.col("end") - F.col("size")).where("good")

    # The nearest part of each role on either side, in one sweep forwards and one back.
    role = {"name": F.col("kind").isin(1, 3), "secret": F.col("kind").isin(0, 2, 4), "strong": F.col("kind") < STRONG}
    onwards = Window.partitionBy("row_key").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("row_key").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    for name, is_one in role.items():
        found = found.withColumn(f"{name}_end", F.max(F.when(is_one, F.col("end"))).over(onwards))
    for name, is_one in role.items():
        found = found.withColumn(f"{name}_start", F.min(F.when(is_one, F.col("start"))).over(back))

    def near(name: str) -> Column:
        return F.coalesce(F.col("start") - F.col(f"{name}_end") <= SCOPE, F.lit(False)) | F.coalesce(F.col(f"{name}_start") - F.col("end") <= SCOPE, F.lit(False))

    covered = F.coalesce(F.col("strong_end") > F.col("start"), F.lit(False)) | F.coalesce(F.col("strong_start") < F.col("end"), F.lit(False))
    complete = F.when(F.col("kind") == 3, near("secret")).when(F.col("kind") == 4, near("name")).otherwise(near("name") & near("secret"))
    reported = found.where((F.col("kind") < STRONG) | (complete & ~covered))
    span = F.struct("start", F.col("kind").alias("place"), F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1).alias("kind"), "end")
    spans = reported.groupBy("row_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    nothing = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row_key", "id").join(spans, "row_key", "left").select(F.col("id").alias(id_col), F.coalesce("spans", nothing).alias("spans"))


def secret_digests(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of all documents: their numbers, places and a checksum of those that are secrets by form."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    strong = F.filter("spans", lambda s: s["place"] < STRONG)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda place: F.size(F.filter("spans", lambda s: s["place"] == place)).cast("long")
    return found.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"), F.sha2(listed(strong), 256).alias("base_sha256"), listed("spans").alias("spans"))
