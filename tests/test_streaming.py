"""The streaming vocabulary upkeep equals the batch upsert of the same files, in arrival order."""

import os
import tempfile

from pyspark.sql import functions as F

from chronoseq.operators import vocab as vc
from chronoseq.streaming.deliveries import follow_deliveries, newest_vocab
from chronoseq.streaming.vocab_upkeep import latest_vocab, upkeep_code_vocab


def test_stream_of_two_files_matches_batch_upsert(spark):
    base = tempfile.mkdtemp(prefix="chronoseq-stream-")
    inbox = os.path.join(base, "inbox")
    first = spark.createDataFrame([("B", "s1"), ("B", "s2"), ("D", "s1")], "code string, subject string")
    second = spark.createDataFrame([("D", "s3"), ("A", "s3"), ("C", "s4"), ("C", "s4")], "code string, subject string")
    first.coalesce(1).write.parquet(os.path.join(inbox, "part=1"))
    stream = (spark.readStream.schema("code string, subject string").option("maxFilesPerTrigger", 1)
              .parquet(os.path.join(inbox, "part=1")))
    q = upkeep_code_vocab(stream, os.path.join(base, "vocab"), os.path.join(base, "ckpt"), code="code",
                          entity="subject")
    q.awaitTermination(120)
    v1 = latest_vocab(spark, os.path.join(base, "vocab"))
    assert sorted((r.id, r.code) for r in v1.collect()) == [(1, "B"), (2, "D")]

    second.coalesce(1).write.mode("append").parquet(os.path.join(inbox, "part=1"))
    q = upkeep_code_vocab(stream, os.path.join(base, "vocab"), os.path.join(base, "ckpt"), code="code",
                          entity="subject")
    q.awaitTermination(120)
    got = latest_vocab(spark, os.path.join(base, "vocab"))
    want = vc.merge_vocab(v1, vc.code_vocab(second, "code", "subject"), keys=["code"],
                          counts=["event_count", "subjects_count"])
    key = ["id", "code", "event_count", "subjects_count"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(tuple(r) for r in want.select(*key).collect())
    assert got.where(F.col("code") == "D").first().event_count == 2


def test_deliveries_merge_in_order_and_count_once(spark, tmp_path):
    inbox, folder = str(tmp_path / "inbox"), str(tmp_path / "vocab")
    fields = "Delivered string, StudyID string, Kind string, Code string, Result string"

    def arrive(rows):
        df = spark.createDataFrame(rows, fields).selectExpr("cast(Delivered as timestamp_ntz) Delivered", "StudyID", "cast(null as timestamp_ntz) Date",
                                                            "Kind", "Code", "Result")
        df.repartition(3).write.mode("append").parquet(inbox)

    def follow(progress):
        follow_deliveries(spark, inbox, folder, str(tmp_path / progress)).awaitTermination()
        return sorted(map(tuple, newest_vocab(spark, folder)[0].collect()))

    arrive([("2020-07-01", "s1", "labs", "L", "5"), ("2020-07-01", "s2", "labs", "L", "pos"), ("2020-07-01", "s2", "diagnoses", "D", None),
            ("2020-01-01", "s1", "labs", "L", "7"), ("2020-01-01", "s1", "labs", "L", " 9 "), ("2020-01-01", "s1", "labs", "M", None)])
    first = [(1, "labs", "L", None, 7.0, 9.0, 2, 1), (2, "diagnoses", "D", None, None, None, 1, 1), (3, "labs", "L", "pos", None, None, 1, 1)]
    assert follow("a") == first
    arrive([("2021-01-01", "s3", "labs", "L", "1"), ("2021-01-01", "s3", "procedures", "P", None)])
    second = [(1, "labs", "L", None, 7.0, 9.0, 3, 2), *first[1:], (4, "procedures", "P", None, None, None, 1, 1)]
    assert follow("a") == second
    assert follow("b") == second  # progress was lost, so every delivery comes again


def test_deliveries_that_arrive_together_equal_single_ones(spark, tmp_path):
    """Made-up feed of 12 deliveries, the first without any result: merged at once by one write, every version is as if each had come alone."""
    rows = [(f"2020-{m:02}-01", f"s{i % (m + 1)}", kind, f"C{i * m % 7}", result) for m in range(2, 13) for i in range(9)
            for kind, result in (("labs", ["1", "x", None, " 2.5 "][i * m % 4]), ("diagnoses", None))] + [("2020-01-01", "s1", "labs", "C1", None)]
    feed = spark.createDataFrame(rows, "Delivered string, StudyID string, Kind string, Code string, Result string").selectExpr(
        "cast(Delivered as timestamp_ntz) Delivered", "StudyID", "cast(null as timestamp_ntz) Date", "Kind", "Code", "Result")
    versions = {}
    for name, groups in (("together", [range(1, 13)]), ("apart", [[m] for m in range(1, 13)])):
        inbox, folder = str(tmp_path / name / "inbox"), str(tmp_path / name / "vocab")
        for months in groups:
            feed.where(F.month("Delivered").isin(list(months))).coalesce(1).write.mode("append").parquet(inbox)
            follow_deliveries(spark, inbox, folder, str(tmp_path / name / "progress")).awaitTermination()
        stored = sorted(f for f in os.listdir(folder) if f.startswith("delivery="))
        versions[name] = {f: sorted(map(tuple, spark.read.parquet(f"{folder}/{f}").collect())) for f in stored}
        assert sorted(r.delivery for r in spark.read.json(f"{folder}/merged").collect()) == [f.removeprefix("delivery=") for f in stored]
    assert len(versions["together"]) == 11 and versions["together"] == versions["apart"]
    assert len([f for f in os.listdir(tmp_path / "together" / "vocab" / "merged") if f.endswith(".json")]) == 1
