"""Keep the lookback vocabulary up to date from dated deliveries of patient history.

A delivery is counted like a small history of its own and merged into the vocabulary: known entries keep id and
bounds and add their counts, new ones are numbered after them. After each delivery the whole vocabulary is
stored as a version under its date, so a job that starts again goes on from there. All deliveries that arrive
together are counted in one pass and their versions written by one job, however many they are.
"""

from __future__ import annotations

from itertools import dropwhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronoseq.functions.parse import parse_plain_number
from chronoseq.operators.vocab import merge_vocab
from chronoseq.session import scratch_dir
from chronoseq.sources.tables import SCHEMAS

KEYS, BOUNDS, COUNTS = ["type", "code", "text_res"], ("lower_bound", "upper_bound"), ["event_count", "subjects_count"]
VOCAB_SCHEMA = ("id int, type string, code string, text_res string, lower_bound double, upper_bound double, "
                "event_count bigint, subjects_count bigint")
KINDS = ["diagnoses", "procedures", "labs"]


def delivery_counts(rows: DataFrame) -> DataFrame:
    """Per ``delivery`` the rows and subjects of each diagnosis and procedure code, of each lab code and text result, and
    of each lab code's numbers, with their bounds. Labs without a result are counted apart (``no_result``)."""
    lab = F.col("Kind") == "labs"
    number = F.when(lab, parse_plain_number("Result", trim=True))
    text = F.when(lab & number.isNull(), F.col("Result"))
    return (rows.withColumns({"_number": number, "text_res": text, "no_result": lab & F.col("Result").isNull()})
            .groupBy("delivery", F.col("Kind").alias("type"), F.col("Code").alias("code"), "text_res", "no_result").agg(
                F.min("_number").alias("lower_bound"), F.max("_number").alias("upper_bound"),
                F.count(F.lit(1)).alias("event_count"), F.countDistinct("StudyID").alias("subjects_count")))


def delivery_entries(counts: DataFrame) -> DataFrame:
    """Vocabulary entries of each delivery: a diagnosis or procedure per code, a lab per code and text result,
    and with its bounds each lab code whose results are all numbers. Labs without a result drop out."""
    found = counts.where(~F.col("no_result")).drop("no_result")
    texts = found.where("text_res IS NOT NULL").select("delivery", "code").distinct()
    numbers = (F.col("type") == "labs") & F.col("text_res").isNull()
    return found.where(~numbers).unionByName(
        found.where(numbers).join(texts, ["delivery", "code"], "left_anti").select(found.columns))


def newest_vocab(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The vocabulary after the last merged delivery, and that delivery's date; empty before the first.

    A log names the versions; each is entered after it is stored."""
    try:
        last = spark.read.schema("delivery string").json(f"{folder}/merged").agg(F.max("delivery")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VOCAB_SCHEMA), ""
    return spark.read.schema(VOCAB_SCHEMA).parquet(f"{folder}/delivery={last}"), last


def merge_deliveries(vocab: DataFrame, entries: DataFrame, dates: list[str]) -> DataFrame:
    """The whole vocabulary after each of these deliveries (``delivery``); new entries follow by delivery, kind, code
    and text result."""
    steps = vocab.sparkSession.createDataFrame(list(enumerate(dates, 1)), "step int, delivery string")
    entries = entries.join(F.broadcast(steps), "delivery").drop("delivery")
    kind = F.coalesce(*[F.when(F.col("type") == k, i) for i, k in enumerate(KINDS)], F.lit(len(KINDS)))
    first = F.min_by(F.struct("step", *BOUNDS), "step").alias("first")
    delta = entries.groupBy(*KEYS).agg(first, *[F.sum(c).alias(c) for c in COUNTS]).select(*KEYS, "first.*", *COUNTS)
    known = merge_vocab(vocab.withColumn("step", F.lit(0)), delta, keys=KEYS, keep=("step", *BOUNDS), counts=COUNTS,
                        order_by=["step", kind.asc(), "code", "text_res"])
    # Counts change with the deliveries that have an entry, and hold until the next of these.
    entry = Window.partitionBy(*KEYS).orderBy("step")
    counts = vocab.select(*KEYS, F.lit(0).alias("step"), *COUNTS).unionByName(entries.select(*KEYS, "step", *COUNTS)).select(
        *[F.col(k).alias(f"_{k}") for k in KEYS], F.greatest("step", F.lit(1)).alias("_from"),
        (F.lead("step", 1, len(dates) + 1).over(entry) - 1).alias("_to"), *[F.sum(c).over(entry).alias(c) for c in COUNTS])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
    return (known.drop("step", *COUNTS).join(counts.where("_from <= _to"), same)
            .withColumn("step", F.explode(F.sequence("_from", "_to"))).join(F.broadcast(steps), "step")
            .select("delivery", "id", *KEYS, *BOUNDS, *COUNTS))


def follow_deliveries(spark: SparkSession, inbox: str, folder: str, checkpoint: str) -> StreamingQuery:
    """Read all history files that have arrived in ``inbox`` since the last run and merge their deliveries in order.

    Deliveries are complete when they arrive and come in the order of their dates. One that is not newer than
    the last merged one is a repeat and changes nothing, so a replay after a restart counts once.
    """
    def merge(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        scratch_dir(session)
        vocab, last = newest_vocab(session, folder)
        rows = batch.withColumn("delivery", F.date_format("Delivered", "yyyy-MM-dd'T'HH.mm.ss")).where(F.col("delivery") > last)
        counts = delivery_counts(rows).checkpoint(eager=True)
        arrived = sorted(map(tuple, counts.groupBy("delivery").agg(F.bool_and("no_result")).collect()))
        # Before the first entry there is no vocabulary to store.
        dates = [date for date, _ in (arrived if last else dropwhile(lambda d: d[1], arrived))]
        if dates:
            versions = merge_deliveries(vocab, delivery_entries(counts), dates).hint("rebalance", "delivery")
            versions.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("delivery").parquet(folder)
            session.createDataFrame([(d,) for d in dates], "delivery string").coalesce(1).write.mode("append").json(f"{folder}/merged")

    feed = spark.readStream.schema(SCHEMAS["history_feed"]).parquet(inbox)
    return feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
