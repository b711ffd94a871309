"""Dataset bundles: the four tables a model job reads (data, target, static and dynamic vocabularies)."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = ("data", "target", "static_vocab", "dynamic_vocab")
DICTIONARY = "code_dictionary"


@dataclass
class DatasetBundle:
    """The tables of one dataset, and where there is one the dictionary that describes its codes. A dataset
    without static tokens has no static vocabulary."""
    data: DataFrame
    target: DataFrame
    static_vocab: DataFrame | None
    dynamic_vocab: DataFrame
    code_dictionary: DataFrame | None = None


def write_dataset(bundle: DatasetBundle, path: str, sort_key: str = "idx", mode: str = "errorifexists") -> None:
    """Write each table of the bundle as a Parquet folder; data and target are range-partitioned and sorted by
    ``sort_key`` so readers can fetch samples by position and prune files by ``idx`` statistics.

    A manifest that names the tables is written last. It publishes them all at once: without it the bundle
    cannot be read, so a job that was cut off leaves nothing that looks complete."""
    base, spark = path.rstrip("/"), bundle.data.sparkSession
    names = [n for n in (*TABLES, DICTIONARY) if getattr(bundle, n) is not None]
    for name in names:
        df = getattr(bundle, name)
        if sort_key in df.columns:
            df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
        df.write.mode(mode).parquet(f"{base}/{name}")
    spark.createDataFrame([(json.dumps({"tables": names}),)], "manifest string").coalesce(1).write.mode(mode).text(f"{base}/manifest")


def read_dataset(spark: SparkSession, path: str) -> DatasetBundle:
    """All tables that the bundle's manifest names, the code dictionary included; a bundle without one is refused."""
    base = path.rstrip("/")
    try:
        manifest = spark.read.text(f"{base}/manifest").first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        manifest = None
    if manifest is None:
        raise ValueError(f"{path} holds no complete dataset: its manifest is missing")
    tables = {n: spark.read.parquet(f"{base}/{n}") for n in json.loads(manifest[0])["tables"]}
    return DatasetBundle(**dict.fromkeys(TABLES) | tables)


def store_dataset(bundle: DatasetBundle, path: str, dictionary: DataFrame | None = None) -> DatasetBundle:
    """Write a bundle, with the dictionary that describes its codes, and read it back."""
    write_dataset(replace(bundle, code_dictionary=dictionary) if dictionary is not None else bundle, path)
    return read_dataset(bundle.data.sparkSession, path)


def export_reports(reports: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write nested reports as JSON lines with the schema beside them (``_schema.json``)."""
    base = path.rstrip("/")
    reports.write.mode(mode).json(f"{base}/reports")
    spark = reports.sparkSession
    spark.createDataFrame([(json.dumps(json.loads(reports.schema.json())),)], "schema string") \
        .coalesce(1).write.mode(mode).text(f"{base}/schema")


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a named stage table for later queries.

    With ``path`` the rows are written as Parquet there and the view reads them back (survives
    executor loss and cuts lineage); without it the frame is checkpointed to the shared folder.
    """
    spark = df.sparkSession
    if path:
        df.write.mode("overwrite").parquet(path)
        out = spark.read.parquet(path)
    else:
        out = df.checkpoint(eager=True)
    out.createOrReplaceTempView(name)
    return out
