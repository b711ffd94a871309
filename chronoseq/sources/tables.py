"""Declared schemas of the input extracts and a reader that applies them.

Reading with a declared schema keeps column types stable across files and lets the Parquet
reader prune columns and push filters down to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoseq.session import new_output_dir
from chronoseq.sources.delimited import load_delimited

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "outcomes": _schema(
        ("StudyID", _S), ("IndexDate", _TS), ("InitialA1c", _D), ("A1cGreaterThan7", _I), ("Female", _I),
        ("Married", _I), ("GovIns", _I), ("English", _I), ("AgeYears", _D), ("SDI_score", _D), ("Veteran", _I),
        ("DaysFromIndexToInitialA1cDate", _I), ("DaysFromIndexToA1cDateAfter12Months", _I),
        ("DaysFromIndexToFirstEncounterDate", _I), ("DaysFromIndexToLastEncounterDate", _I),
        ("DaysFromIndexToLatestDate", _I), ("DaysFromIndexToPatientTurns18", _I)),
    "dx_history": _schema(("StudyID", _S), ("Date", _TS), ("IndexDate", _TS), ("Code", _S), ("Code_Type", _S),
                          ("CodeWithType", _S)),
    "px_history": _schema(("StudyID", _S), ("Date", _TS), ("IndexDate", _TS), ("Code", _S), ("Code_Type", _S),
                          ("CodeWithType", _S)),
    "lab_history": _schema(("StudyID", _S), ("Date", _TS), ("Code", _S), ("Result", _S), ("Source", _S)),
    "index_visits": _schema(("StudyID", _S), ("IndexDate", _TS), ("InitialA1c", _D), ("A1cGreaterThan7", _I)),
    "history_feed": _schema(("Delivered", _TS), ("StudyID", _S), ("Date", _TS), ("Kind", _S), ("Code", _S), ("Result", _S)),
    "stays": _schema(
        ("StudyID", _S), ("PatientEncounterID", _L), ("HospitalAdmitDTS", _TS), ("HospitalDischargeDTS", _TS),
        ("HospitalServiceCD", _I), ("HospitalServiceDSC", _S), ("DischargeCategory", _S), ("MeansOfArrivalCD", _I),
        ("MeansOfArrivalDSC", _S), ("IsFemale", _I), ("Age", _D), ("RaceEthnicity", _S), ("IsMarried", _I),
        ("SpeaksEnglish", _I), ("HasAtLeastSomeCollege", _I), ("SDI_score", _D), ("HasSmoked", _I),
        ("CurrentlyDrinks", _I), ("DaysFromLastHospitalization", _D), ("Within30", _I), ("AnyICU", _I),
        ("LastDepartment", _S), ("EmergencyAdmitDTS", _S)),
    "stay_labs": _schema(("StudyID", _S), ("EncounterID", _L), ("componentCommonNM", _S), ("NVal", _D),
                         ("HoursSinceAdmit", _D)),
    "vitals": _schema(("StudyID", _S), ("EncounterID", _L), ("VitalType", _S), ("MeasureTXT", _S),
                      ("HoursSinceAdmit", _D)),
    "stay_diagnoses": _schema(("StudyID", _S), ("EncounterID", _L), ("HoursSinceAdmit", _D), ("ICD10CD", _S)),
    "stay_procedures": _schema(("EncounterID", _L), ("HoursSinceAdmit_order", _D), ("ProcedureCD", _S),
                               ("ProcedureDSC", _S)),
    "stay_medications": _schema(("StudyID", _S), ("EncounterID", _L), ("HoursSinceAdmit", _D),
                                ("PharmaceuticalSubclassCD", _S), ("PharmaceuticalSubclassDSC", _S)),
    "device_map": _schema(("description", _S), ("category", _S)),
    "code_dictionary": _schema(("type", _S), ("code", _S), ("description", _S)),
    "network_weights": _schema(("source", _S), ("target", _S), ("weight", _D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract from ``root`` with its declared schema (Parquet).

    Columns stored in another type are converted; a row with a value that does not convert is skipped.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    other = [f for f in schema.fields if df.schema[f.name].dataType != f.dataType]
    for f in other:
        df = df.where(F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull())
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f in other else F.col(f.name)
                       for f in schema.fields])


def load_extracts(spark: SparkSession, files: dict[str, str | list[str]], sep: str = "|") -> tuple[Tables, DataFrame]:
    """Extracts delivered as delimited text, loaded into the shared folder; and the lines set aside.

    ``files`` names the text files or folders of each extract. Lines that do not fit an extract's
    declared schema are returned with its name.
    """
    folder = new_output_dir(spark, "extracts")
    loaded, rejected = {}, []
    for name, paths in files.items():
        loaded[name], lines = load_delimited(spark, paths, SCHEMAS[name], table_path(folder, name), sep)
        rejected.append(lines.select(F.lit(name).alias("extract"), "line"))
    return Tables(spark, folder).replaced(**loaded), reduce(DataFrame.unionByName, rejected)


class Tables:
    """Lazy, cached-by-name access to the extracts under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self._cache = spark, root, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same extracts with some of them replaced; derived stages are built anew."""
        out = Tables(self.spark, self.root)
        out._cache = {k: v for k, v in self._cache.items() if isinstance(k, str)} | tables
        return out

    def derived(self, name, build):
        """A frame (or scalar) built once from these tables and shared by every step that asks.

        Steps of one job reuse the same stage (for example the stay intervals that every in-stay
        join needs) instead of planning and computing it again for each source.
        """
        key = ("derived", name)
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]
