"""Episode (hospital stay) operators: conforming raw rows, bounds, consolidation, overlaps, ordinals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Source column -> engine column for the raw inpatient extract.
STAY_COLUMNS = {
    "StudyID": "patient_id", "PatientEncounterID": "encounter_id", "HospitalAdmitDTS": "admitted",
    "HospitalDischargeDTS": "discharged", "HospitalServiceCD": "service_id", "HospitalServiceDSC": "service_name",
    "DischargeCategory": "discharge_category", "MeansOfArrivalCD": "ma_id", "MeansOfArrivalDSC": "ma_name",
    "IsFemale": "is_female", "Age": "age", "RaceEthnicity": "race", "IsMarried": "is_married",
    "SpeaksEnglish": "is_speak_english", "HasAtLeastSomeCollege": "is_graduated", "SDI_score": "sdi",
    "HasSmoked": "is_smoked", "CurrentlyDrinks": "is_drunk", "DaysFromLastHospitalization": "days_from_last",
    "Within30": "in_30", "AnyICU": "was_in_icu", "LastDepartment": "last_department",
    "EmergencyAdmitDTS": "emergency_admitted",
}

FLAG_FEATURES = ["is_married", "is_speak_english", "is_graduated", "is_smoked", "is_drunk", "was_in_icu"]
MAX_FEATURES = ["is_female", "age", "is_married", "is_speak_english", "is_graduated", "is_smoked", "is_drunk",
                "in_30", "was_in_icu"]
EPISODE_KEYS = ["patient_id", "encounter_id"]


def conform(df: DataFrame, mapping: dict[str, str], casts: dict[str, str] | None = None,
            constants: dict | None = None) -> DataFrame:
    """Select and rename source columns, cast where asked, and add constant columns."""
    casts = casts or {}
    cols = [(F.col(src).cast(casts[dst]) if dst in casts else F.col(src)).alias(dst) for src, dst in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def conform_stays(stays: DataFrame) -> DataFrame:
    return conform(stays, STAY_COLUMNS, casts={"emergency_admitted": "string"})


def consolidate_episodes(raw: DataFrame, keys=EPISODE_KEYS) -> DataFrame:
    """Merge the raw rows of each episode into one row with fixed rules per attribute."""
    return raw.groupBy(*keys).agg(
        F.min("admitted").alias("admitted"),
        F.max("discharged").alias("discharged"),
        F.array_sort(F.collect_set(F.coalesce(F.col("service_id"), F.lit(0)))).alias("service_ids"),
        F.array_sort(F.collect_set(F.coalesce(F.col("ma_id"), F.lit(0)))).alias("ma_ids"),
        F.max("is_female").alias("is_female"),
        F.max("age").alias("age"),
        F.min(F.coalesce(F.col("race"), F.lit("Unknown"))).alias("race"),
        F.max("is_married").alias("is_married"),
        F.max("is_speak_english").alias("is_speak_english"),
        F.max("is_graduated").alias("is_graduated"),
        F.coalesce(F.avg("sdi"), F.lit(0.0)).alias("sdi"),
        F.max("is_smoked").alias("is_smoked"),
        F.max("is_drunk").alias("is_drunk"),
        F.max(F.coalesce(F.col("days_from_last"), F.lit(0.0))).alias("days_from_last"),
        F.max("in_30").alias("in_30"),
        F.max("was_in_icu").alias("was_in_icu"),
    )


def flag_overlaps(episodes: DataFrame, partition_by=("patient_id",), start: str = "admitted",
                  end: str = "discharged", tiebreak=("encounter_id",), out_col: str = "intersects_prev") -> DataFrame:
    """True when an episode starts or ends inside the previous episode of the same entity.

    NULL for an entity's first episode; three-valued logic for NULL ends. ``partition_by=()`` compares
    each episode with the previous one in the whole table.
    """
    w = Window.partitionBy(*partition_by).orderBy(start, *tiebreak)
    ps, pe = F.lag(start).over(w), F.lag(end).over(w)
    inside = F.col(start).between(ps, pe) | F.col(end).between(ps, pe)
    return episodes.withColumn(out_col, F.when(ps.isNull(), F.lit(None).cast("boolean")).otherwise(inside))


def episode_ordinal(episodes: DataFrame, entity: str = "patient_id", start: str = "admitted",
                    out_col: str = "encounter_num") -> DataFrame:
    """Running count of an entity's episodes by start time; equal starts share the higher number."""
    w = Window.partitionBy(entity).orderBy(start).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return episodes.withColumn(out_col, F.count(F.lit(1)).over(w))


def neighbour_stays(stays: DataFrame, patient: str = "patient_id", stay: str = "encounter_id") -> DataFrame:
    """Add the patient's next admission at or after each discharge and the latest discharge at or before each
    admission (``next_admitted``, ``last_discharged``), NULL if there is none. The stay itself does not count.

    Admissions and discharges are stacked in time order, so each patient's stays pass once as running extremes
    instead of being joined with each other. A stay can only meet itself if it has no length; then the one
    beyond it in the same order is taken.
    """
    def nearest(event: str, at: str, *, later: bool, out: str) -> DataFrame:
        order = [F.col(event).asc(), F.col(stay).asc()] if later else [F.col(event).desc(), F.col(stay).desc()]
        known = stays.where(F.col(event).isNotNull()).select(
            patient, stay, F.col(event).alias("_t"), F.lead(event).over(Window.partitionBy(patient).orderBy(*order)).alias("_beyond"))
        found = known.select(patient, "_t", F.lit(0).alias("_asks"), F.struct("_t", stay, "_beyond").alias("_found"), F.lit(None).cast("long").alias(stay))
        asked = stays.where(F.col(at).isNotNull()).select(
            patient, F.col(at).alias("_t"), F.lit(1).alias("_asks"), F.lit(None).cast(found.schema["_found"].dataType).alias("_found"), stay)
        time = F.col("_t").desc() if later else F.col("_t").asc()
        so_far = Window.partitionBy(patient).orderBy(time, "_asks").rowsBetween(Window.unboundedPreceding, 0)
        best = (F.min if later else F.max)("_found").over(so_far)
        own = F.col("_best")[stay] == F.col(stay)
        return (found.unionByName(asked).withColumn("_best", best).where("_asks = 1")
                .select(patient, stay, F.when(own, F.col("_best._beyond")).otherwise(F.col("_best._t")).alias(out)))

    keys = [patient, stay]
    return (stays.join(nearest("admitted", "discharged", later=True, out="next_admitted"), keys, "left")
            .join(nearest("discharged", "admitted", later=False, out="last_discharged"), keys, "left"))
