"""Mixing the sources of a corpus to target weights by entropy balancing.

Among all ways to repeat or leave out words that meet every source's target, the one that stays
closest to the corpus in entropy weighs each document by an exponential of its source's dual
variable. Newton steps on the convex dual find these variables. A step needs the gradient and
curvature summed over a source's documents; both depend on its word count alone, which one
distributed aggregate supplies for all steps.

Rates become whole copies from the longest documents to the shortest, in classes of nearly
equal length: what rounding a class leaves over or short is carried to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.session import cut_lineage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 60
CLASSES_PER_DOUBLING = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, the words to take from each.

    Sources in order of their names, null last, weigh ``weights`` in turn and share ``share`` of
    all words. None gets more than ``most`` times its own words; what it can't use goes to the
    others by weight. One row per source is ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    everything = Window.partitionBy()
    # In order of how soon they fill up, a source is full if an even share of the rest exceeds its room.
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    ranked = (
        sources.withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * float(most))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("before", F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("room") * F.col("weights_left") <= F.col("weight") * (F.col("total") - F.col("before")))
    )
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everything)
    weights_open = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    return ranked.withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * rest / weights_open)).select("source", "source_size", "target")


def mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id_col``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` for every row.

    ``size`` is the number of words, 0 for a null text; ``target`` that of the document's source
    by ``source_targets``; ``copies`` how often the mix repeats the document and ``taken`` the
    words this takes. A null source is a source of its own. Wordless documents are not taken.
    The same table always gives the same mix. Other columns are ignored.
    """
    sized = cut_lineage(
        documents.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        ).withColumn("length_class", F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES_PER_DOUBLING)))
    )
    classes = sized.groupBy("source", "length_class").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    totals = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(F.when(F.col("length_class").isNotNull(), F.struct("length_class", "n", "words"))), asc=False).alias("classes"),
    )
    targets = source_targets(totals.select("source", "source_size"))

    newton = f"aggregate(sequence(1, {NEWTON_STEPS}), 0D, (dual, step) -> dual - (source_size * exp(dual) - target) / (source_size * exp(dual)))"
    rate = F.when(F.col("target") > 0, F.exp(F.expr(newton))).otherwise(0.0)
    rounded = f"""
        aggregate(
            classes,
            named_struct('owed', 0D, 'done', cast(array() as array<struct<length_class: bigint, n: bigint, class_copies: bigint>>)),
            (state, c) -> named_struct(
                'owed', state.owed + rate * c.words - least({MOST_COPIES} * c.n, greatest(0, round((state.owed + rate * c.words) * c.n / c.words))) * c.words / c.n,
                'done', concat(state.done, array(named_struct(
                    'length_class', c.length_class, 'n', c.n,
                    'class_copies', cast(least({MOST_COPIES} * c.n, greatest(0, round((state.owed + rate * c.words) * c.n / c.words))) as bigint)
                )))
            ),
            state -> state.done
        )"""
    named = targets.withColumnRenamed("source", "name")
    plan = cut_lineage(totals.drop("source_size").join(named, totals["source"].eqNullSafe(named["name"])).drop("name").withColumn("rate", rate))
    per_class = plan.select("source", F.explode(F.expr(rounded)).alias("c")).select(F.col("source").alias("s"), F.col("c.length_class").alias("k"), "c.n", "c.class_copies")
    per_source = plan.select(F.col("source").alias("name"), "source_size", "target")

    turn = F.row_number().over(Window.partitionBy("source", "length_class").orderBy(F.xxhash64("id"), "id"))
    copies = F.floor(F.col("class_copies") / F.col("n")) + F.when(F.col("turn") <= F.col("class_copies") % F.col("n"), 1).otherwise(0)
    ranked = sized.withColumn("turn", turn)
    return (
        ranked.join(per_class, ranked["source"].eqNullSafe(per_class["s"]) & (ranked["length_class"] == per_class["k"]), "left")
        .join(per_source, ranked["source"].eqNullSafe(per_source["name"]), "left")
        .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long"))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"))
