"""Structured Streaming versions of the incremental jobs.

Each job reads a stored table as a file stream, keeps its running state in
Spark's state store, and appends every micro-batch with ``foreachBatch`` to a
table, marked with the batch id. The checkpoint records which batches are done.
A restarted query may append an unfinished batch again; the final result is one
row of the newest batch for every key, so no row is lost or counted twice.

``run`` drains what is available (``availableNow``) and returns that result;
in production the same queries run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.functions.columns import finite, round_even
from homescope.operators.runs import utc_time
from homescope.operators.vectors import login_outcomes
from homescope.schema import LISTING_DATA_COLUMNS
from homescope.session import new_work_path
from homescope.sources.tables import read_table


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A stored table, one file or a folder of them, as a file stream with the schema of its files."""
    schema = read_table(spark, root, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        # As a pattern, the path may also name a single file.
        .parquet(f"{root.rstrip('/')}/{{{name}}}.parquet")
    )


def run(stream: DataFrame, name: str, keys: Sequence[str], mode: str = "update", work: str | None = None) -> DataFrame:
    """Drain ``stream`` into a table and return the latest row per key."""
    spark = stream.sparkSession
    work = work or new_work_path(spark, f"streams/{name}")
    table = f"{work}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(table)

    query = (
        stream.writeStream.queryName(f"{name}_{work.rsplit('/', 1)[-1]}")
        .foreachBatch(write)
        .outputMode(mode)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest(spark.read.parquet(table), keys)


def latest(written: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the newest batch for every key (a key appears once per batch at most)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return written.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "_batch")


def utc_day(ts, spark: SparkSession):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(ts, zone))


def listing_dedupe(listings: DataFrame) -> DataFrame:
    """Running groups of identical listing content: lowest row_id, earliest load, copies."""
    content = ["dataset_id", *[c for c in LISTING_DATA_COLUMNS if c in listings.columns]]
    return listings.groupBy(*content).agg(
        F.min("row_id").alias("row_id"), F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_copies")
    )


def emit_once(stream: DataFrame, name: str, work: str) -> None:
    """Drain an append-only ``stream`` into the table ``name`` under ``work``. The table keeps a log of its
    finished batches, so a restarted query adds no row twice."""
    query = (
        stream.writeStream.queryName(f"{name}_{work.rsplit('/', 1)[-1]}")
        .format("parquet")
        .option("path", f"{work}/{name}")
        .option("checkpointLocation", f"{work}/{name}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_listing_dedupe(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The lowest row_id and the number of copies of each distinct listing content.

    The first listing of each content goes to the table ``contents`` under ``work`` and later copies never
    do; a second table keeps what changes with them, without the content.
    """
    work = work or new_work_path(spark, "streams/listing_dedupe")
    listings = table_stream(spark, root, "listings")
    content = ["dataset_id", *LISTING_DATA_COLUMNS]
    emit_once(listings.dropDuplicates(content), "contents", work)
    digest = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    counts = listing_dedupe(listings).select(digest.alias("content"), "dataset_id", "row_id", "loaded_at", "n_copies")
    done = run(counts, "listing_dedupe", ["content"], work=work)
    return done.select("row_id", F.col("dataset_id").cast("bigint"), F.col("n_copies").cast("bigint"))


def zone_month_prices(listings: DataFrame) -> DataFrame:
    month = F.trunc(utc_day(F.col("loaded_at"), listings.sparkSession), "month")
    return listings.groupBy("dataset_id", "zone_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count(finite("price")).alias("n_priced"), F.avg(finite("price")).alias("_mean")
    )


def stream_zone_month_prices(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    agg = zone_month_prices(table_stream(spark, root, "listings"))
    done = run(agg, "zone_month_prices", ["dataset_id", "zone_id", "month"], work=work)
    return done.select(
        F.col("dataset_id").cast("bigint"),
        F.col("zone_id").cast("bigint"),
        "month",
        F.col("n").cast("bigint"),
        F.col("n_priced").cast("bigint"),
        round_even("_mean", 2).alias("mean_price"),
    )


def stream_run_status(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    runs = table_stream(spark, root, "run_records")
    ts = utc_time("created_at")
    day = utc_day(ts, spark)
    agg = runs.where(ts.isNotNull()).groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("n"))
    done = run(agg, "run_status", ["day", "status"], work=work)
    return done.select("day", "status", F.col("n").cast("bigint"))


def stream_login_outcomes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Login outcomes appended per capture (a stream-static join with the gallery),
    then counted per UTC day and outcome."""
    captures = table_stream(spark, root, "face_captures")
    gallery = spark.read.parquet(f"{root.rstrip('/')}/face_gallery.parquet")
    outcomes = login_outcomes(captures, gallery).select("capture_id", "user_key", "captured_at", "outcome", "distance")
    done = run(outcomes, "login_outcomes", ["capture_id"], mode="append", work=work)
    day = utc_day(F.col("captured_at"), spark)
    return done.groupBy(day.alias("day"), "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def stream_run_metrics(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-run regression metrics kept current as predictions arrive.

    Retried writes repeat a row; copies share (run_id, row_id), which the
    stream deduplicates in its state before aggregating.
    """
    log = table_stream(spark, root, "run_predictions")
    rows = log.dropDuplicates(["run_id", "row_id"]).where(
        (F.col("task") == "regression") & F.col("predicted").isNotNull() & ~F.isnan("predicted")
    )
    sq = F.pow(F.col("actual") - F.col("predicted"), 2)
    test, train = F.col("split") == "test", F.col("split") == "train"
    agg = rows.groupBy("run_id").agg(
        F.count_if(train).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.avg(F.when(train, sq)).alias("train_mse"),
        F.avg(F.when(test, sq)).alias("test_mse"),
        F.var_pop(F.when(test, F.col("actual"))).alias("_var"),
    )
    done = run(agg, "run_metrics", ["run_id"], work=work)
    r2 = F.when((F.col("n_test") > 0) & (F.col("_var") > 0), F.lit(1.0) - F.col("test_mse") / F.col("_var"))
    return done.select(
        "run_id", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "train_mse", "test_mse", r2.alias("test_r2")
    )

