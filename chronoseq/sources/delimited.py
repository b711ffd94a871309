"""Delimited text extracts: header files with a declared schema, a pipe or detected delimiter,
malformed-row dropping and legacy single-byte encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIMITERS = ["|", ",", "\t", ";"]
#: Keep blanks; a quoted empty value is an empty text and nothing at all is NULL.
UNCHANGED = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "", "nullValue": "\0"}


def detect_delimiter(spark: SparkSession, path: str, encoding: str = "UTF-8") -> str:
    """The candidate delimiter that occurs most often in the header line (one line is read)."""
    first = spark.read.option("encoding", encoding).option("lineSep", "\n").text(path).first()
    header = first[0] if first else ""
    return max(DELIMITERS, key=header.count)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str | None = None,
                   encoding: str = "UTF-8") -> DataFrame:
    sep = sep or detect_delimiter(spark, path, encoding)
    return spark.read.schema(schema).options(encoding=encoding, escape='"', **UNCHANGED).csv(path, sep=sep, header=True)


def read_dirty_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                         quote: str | None = None) -> DataFrame:
    """Drop rows that do not parse under ``schema``. CSV parsing is lazy per column, so every column is
    touched in the filter; otherwise a count could keep rows that a full read would drop."""
    reader = spark.read.schema(schema).option("mode", "DROPMALFORMED").option("header", True).option("sep", sep)
    if quote is not None:
        reader = reader.option("quote", quote)
    df = reader.csv(path)
    every = F.array(*[F.col(f"`{f.name}`").isNull().cast("int") for f in schema.fields])
    return df.where(F.size(every) >= 0)


def load_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType, folder: str,
                   sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """Convert a text extract to Parquet under ``folder``: its rows, and the lines that don't fit the schema.

    The text is parsed once with the declared types; jobs then read columns instead of lines.
    """
    lines = T.StructType(schema.fields + [T.StructField("_line", T.StringType())])
    parsed = (spark.read.schema(lines).options(**UNCHANGED, escape='"', columnNameOfCorruptRecord="_line", columnPruning=False)
              .csv(paths, sep=sep, header=True))
    parsed.withColumn("_rejected", F.col("_line").isNotNull()).write.partitionBy("_rejected").parquet(folder)
    stored = spark.read.schema(T.StructType(lines.fields + [T.StructField("_rejected", T.BooleanType())])).parquet(folder)
    return (stored.where(~F.col("_rejected")).select(*schema.names),
            stored.where(F.col("_rejected")).select(F.col("_line").alias("line")))


def read_legacy_encoded(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                        encoding: str = "windows-1252") -> DataFrame:
    """Decode a single-byte legacy extract into Unicode text.

    Spark only accepts charsets outside its standard list with ``spark.sql.legacy.javaCharsets``,
    which is set on the live session here.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return read_delimited(spark, path, schema, sep=sep, encoding=encoding)


def write_delimited(df: DataFrame, path: str, sep: str = "|", encoding: str = "UTF-8") -> None:
    """Write text extracts that ``read_delimited`` reads back unchanged.

    Blanks around values are kept, an empty text is written in quotes and NULL as nothing.
    """
    df.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    df.write.options(encoding=encoding, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue='""',
                     nullValue="", escape='"').csv(path, sep=sep, header=True)
