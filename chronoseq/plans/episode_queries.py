"""Named queries over the episode extracts. Each takes (spark, folder) and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the extracts registered as
views under their table names; the tests compare each query with its statement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.operators import episodes as ep
from chronoseq.plans import episode as E
from chronoseq.session import new_output_dir
from chronoseq.sources.tables import Tables

KEYS = E.KEYS

_BOUNDS = """bounds AS (
  SELECT StudyID, PatientEncounterID, min(HospitalAdmitDTS) AS admitted, max(HospitalDischargeDTS) AS discharged
  FROM stays GROUP BY StudyID, PatientEncounterID)"""


def _in_stay(alias: str, hours: str) -> str:
    return (f"{alias}.admitted + to_hours(CAST(round_even({hours}, 0) AS BIGINT)) "
            f"BETWEEN {alias}.admitted AND {alias}.discharged")


def stays_conformed_load(spark: SparkSession, root: str) -> DataFrame:
    return E.conformed_stays(Tables(spark, root))


STAYS_CONFORMED_LOAD_SQL = """
SELECT StudyID AS patient_id, PatientEncounterID AS encounter_id, HospitalAdmitDTS AS admitted,
  HospitalDischargeDTS AS discharged, HospitalServiceCD AS service_id, HospitalServiceDSC AS service_name,
  DischargeCategory AS discharge_category, MeansOfArrivalCD AS ma_id, MeansOfArrivalDSC AS ma_name,
  IsFemale AS is_female, Age AS age, RaceEthnicity AS race, IsMarried AS is_married,
  SpeaksEnglish AS is_speak_english, HasAtLeastSomeCollege AS is_graduated, SDI_score AS sdi,
  HasSmoked AS is_smoked, CurrentlyDrinks AS is_drunk, DaysFromLastHospitalization AS days_from_last,
  Within30 AS in_30, AnyICU AS was_in_icu, LastDepartment AS last_department,
  CAST(EmergencyAdmitDTS AS VARCHAR) AS emergency_admitted
FROM stays"""


def episode_bounds(spark: SparkSession, root: str) -> DataFrame:
    b = E.numbered_stays(Tables(spark, root))
    return b.select("id", "patient_id", "encounter_id", "admitted", "discharged")


EPISODE_BOUNDS_SQL = f"""WITH {_BOUNDS}
SELECT row_number() OVER (ORDER BY admitted, StudyID, PatientEncounterID) AS id, StudyID AS patient_id,
  PatientEncounterID AS encounter_id, admitted, discharged FROM bounds"""


def stay_labs_in_stay(spark: SparkSession, root: str) -> DataFrame:
    return E.in_stay_labs(Tables(spark, root))


_LABS_IN_STAY = f"""{_BOUNDS},
labs_in AS (
  SELECT l.StudyID, l.EncounterID, l.componentCommonNM AS code, l.NVal AS value, l.HoursSinceAdmit,
    b.admitted + to_hours(CAST(round_even(l.HoursSinceAdmit, 0) AS BIGINT)) AS lab_time, b.discharged,
    CAST(floor(l.HoursSinceAdmit / 6) AS INTEGER) AS period
  FROM stay_labs l JOIN bounds b ON l.StudyID = b.StudyID AND l.EncounterID = b.PatientEncounterID
  WHERE {_in_stay('b', 'l.HoursSinceAdmit')})"""

STAY_LABS_IN_STAY_SQL = f"""WITH {_LABS_IN_STAY}
SELECT StudyID, EncounterID, code, value, HoursSinceAdmit, lab_time,
  CAST((floor((epoch_us(discharged) - epoch_us(lab_time)) / 3600000000)::BIGINT) % 24 AS INTEGER) AS hours_to_discharge,
  period
FROM labs_in"""


def stay_lab_share_filter(spark: SparkSession, root: str) -> DataFrame:
    return E.lab_share_filter(E.lab_readings(Tables(spark, root)), E.EpisodeConfig().labs_share)


_LAB_SHARE = f"""{_LABS_IN_STAY},
lab_share AS (
  SELECT code, count(DISTINCT EncounterID) AS encounters,
    count(DISTINCT EncounterID)::DOUBLE / (SELECT count(DISTINCT EncounterID) FROM labs_in) AS share
  FROM labs_in GROUP BY code)"""

STAY_LAB_SHARE_FILTER_SQL = f"""WITH {_LAB_SHARE}
SELECT code, encounters, share FROM lab_share WHERE share >= 0.01"""


def stay_lab_decile_vocab(spark: SparkSession, root: str) -> DataFrame:
    return E.lab_decile_vocab(E.tiled_labs(Tables(spark, root)))


_LAB_TILES = f"""{_LAB_SHARE},
lab_tiles AS (
  SELECT *, ntile(10) OVER (PARTITION BY code ORDER BY value ASC NULLS LAST, StudyID, EncounterID, HoursSinceAdmit)
    AS value_group
  FROM labs_in WHERE code IN (SELECT code FROM lab_share WHERE share >= 0.01))"""

STAY_LAB_DECILE_VOCAB_SQL = f"""WITH {_LAB_TILES}
SELECT code, value_group, min(value) AS lower_value, max(value) AS upper_value, count(DISTINCT EncounterID) AS encounters
FROM lab_tiles GROUP BY code, value_group"""


def stay_lab_lowest_decile(spark: SparkSession, root: str) -> DataFrame:
    tl = E.tiled_labs(Tables(spark, root))
    return E.lowest_tile(tl, ["StudyID", "EncounterID", "code", "period"], "value_group", "value_group")


STAY_LAB_LOWEST_DECILE_SQL = f"""WITH {_LAB_TILES}
SELECT StudyID, EncounterID, code, period, min(value_group) AS value_group
FROM lab_tiles GROUP BY StudyID, EncounterID, code, period"""


def o2_device_mapping(spark: SparkSession, root: str) -> DataFrame:
    return E.o2_device_readings(Tables(spark, root))


O2_DEVICE_MAPPING_SQL = """
SELECT v.StudyID, v.EncounterID, v.HoursSinceAdmit, m.category AS code, 0.0::DOUBLE AS value
FROM vitals v JOIN device_map m ON v.MeasureTXT = m.description
WHERE v.VitalType = 'O2Device'"""


def vitals_decile_vocab(spark: SparkSession, root: str) -> DataFrame:
    return E.vitals_decile_vocab(E.tiled_vitals(Tables(spark, root)))


_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

_VITALS_IN = f"""{_BOUNDS},
readings AS (
  SELECT StudyID, EncounterID, HoursSinceAdmit, VitalType AS type, VitalType AS code,
    CASE WHEN regexp_matches(MeasureTXT, {_PLAIN}) THEN CAST(MeasureTXT AS DOUBLE) END AS value
  FROM vitals WHERE VitalType <> 'O2Device'
  UNION ALL
  SELECT v.StudyID, v.EncounterID, v.HoursSinceAdmit, 'O2Device', m.category, 0.0
  FROM vitals v JOIN device_map m ON v.MeasureTXT = m.description WHERE v.VitalType = 'O2Device'),
vitals_in AS (
  SELECT r.*, CAST(floor(r.HoursSinceAdmit / 6) AS INTEGER) AS period
  FROM readings r JOIN bounds b ON r.StudyID = b.StudyID AND r.EncounterID = b.PatientEncounterID
  WHERE {_in_stay('b', 'r.HoursSinceAdmit')}),
vitals_tiles AS (
  SELECT *, CASE WHEN type = 'O2Device' THEN 1 ELSE ntile(10) OVER (PARTITION BY type, code
    ORDER BY value ASC NULLS LAST, StudyID, EncounterID, HoursSinceAdmit) END AS value_group
  FROM vitals_in)"""

VITALS_DECILE_VOCAB_SQL = f"""WITH {_VITALS_IN}
SELECT type, code, value_group, min(value) AS lower_value, max(value) AS upper_value,
  count(DISTINCT EncounterID) AS encounters
FROM vitals_tiles GROUP BY type, code, value_group"""


def episode_vitals_lowest_decile(spark: SparkSession, root: str) -> DataFrame:
    tv = E.tiled_vitals(Tables(spark, root)).where(F.col("type") != E.O2_TYPE)
    return E.lowest_tile(tv.withColumnRenamed("type", "VitalType"), ["StudyID", "EncounterID", "VitalType", "period"],
                         "value_group", "decile")


EPISODE_VITALS_LOWEST_DECILE_SQL = f"""WITH {_VITALS_IN}
SELECT StudyID, EncounterID, type AS VitalType, period, min(value_group) AS decile
FROM vitals_tiles WHERE type <> 'O2Device' GROUP BY StudyID, EncounterID, type, period"""


def vitals_decile_bounds_approx(spark: SparkSession, root: str) -> DataFrame:
    return E.vitals_decile_bounds_approx(Tables(spark, root))


def stay_diagnosis_vocab(spark: SparkSession, root: str) -> DataFrame:
    return E.coded_vocab(Tables(spark, root), "diagnoses")


_PREVALENT = """
SELECT code, description, count(DISTINCT (patient_id, encounter_id)) AS encounters
FROM ev WHERE code IS NOT NULL GROUP BY code, description
HAVING count(DISTINCT patient_id)::DOUBLE / (SELECT count(DISTINCT StudyID) FROM stays) >= 0.01"""

STAY_DIAGNOSIS_VOCAB_SQL = f"""WITH {_BOUNDS},
ev AS (
  SELECT d.StudyID AS patient_id, d.EncounterID AS encounter_id, d.ICD10CD AS code, coalesce(c.description, '') AS description
  FROM stay_diagnoses d JOIN bounds b ON d.StudyID = b.StudyID AND d.EncounterID = b.PatientEncounterID
  LEFT JOIN code_dictionary c ON c.type = 'ICD10' AND c.code = d.ICD10CD
  WHERE {_in_stay('b', 'd.HoursSinceAdmit')})
{_PREVALENT}"""


def stay_procedure_vocab(spark: SparkSession, root: str) -> DataFrame:
    return E.coded_vocab(Tables(spark, root), "procedures")


_PROC_IN = f"""{_BOUNDS},
proc_in AS (
  SELECT min(b.StudyID) AS patient_id, p.EncounterID AS encounter_id, p.HoursSinceAdmit_order AS hours_since_admit,
    p.ProcedureCD AS code, min(p.ProcedureDSC) AS description
  FROM stay_procedures p JOIN bounds b ON p.EncounterID = b.PatientEncounterID
  WHERE {_in_stay('b', 'p.HoursSinceAdmit_order')}
  GROUP BY p.EncounterID, p.HoursSinceAdmit_order, p.ProcedureCD)"""

STAY_PROCEDURE_VOCAB_SQL = f"""WITH {_PROC_IN},
ev AS (SELECT patient_id, encounter_id, code, coalesce(description, '') AS description FROM proc_in)
{_PREVALENT}"""


def stay_medication_vocab(spark: SparkSession, root: str) -> DataFrame:
    return E.coded_vocab(Tables(spark, root), "medications")


STAY_MEDICATION_VOCAB_SQL = f"""WITH {_BOUNDS},
med_in AS (
  SELECT m.StudyID AS patient_id, m.EncounterID AS encounter_id, m.HoursSinceAdmit, m.PharmaceuticalSubclassCD AS code,
    min(m.PharmaceuticalSubclassDSC) AS description
  FROM stay_medications m JOIN bounds b ON m.StudyID = b.StudyID AND m.EncounterID = b.PatientEncounterID
  WHERE {_in_stay('b', 'm.HoursSinceAdmit')}
  GROUP BY m.StudyID, m.EncounterID, m.HoursSinceAdmit, m.PharmaceuticalSubclassCD),
ev AS (SELECT patient_id, encounter_id, code, coalesce(description, '') AS description FROM med_in)
{_PREVALENT}"""


def procedure_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    return E.procedure_events(Tables(spark, root)).select("patient_id", "encounter_id", "hours_since_admit", "code",
                                                          "description")


PROCEDURE_EVENT_DEDUP_SQL = f"""WITH {_PROC_IN}
SELECT patient_id, encounter_id, hours_since_admit, code, description FROM proc_in"""


def stay_static_category_vocab(spark: SparkSession, root: str) -> DataFrame:
    return E.static_category_vocab(Tables(spark, root))


STAY_STATIC_CATEGORY_VOCAB_SQL = """
SELECT 'service' AS type, coalesce(CAST(HospitalServiceCD AS VARCHAR), '0') AS code,
  coalesce(max(HospitalServiceDSC), 'Unknown') AS description, count(*) AS encounters
FROM stays GROUP BY 2
UNION ALL
SELECT 'disposition', coalesce(DischargeCategory, 'Unknown'), coalesce(DischargeCategory, 'Unknown'), count(*)
FROM stays GROUP BY 2
UNION ALL
SELECT 'means_of_arrival', coalesce(CAST(MeansOfArrivalCD AS VARCHAR), '0'), coalesce(max(MeansOfArrivalDSC), 'Unknown'),
  count(*)
FROM stays GROUP BY 2
UNION ALL
SELECT 'race', coalesce(RaceEthnicity, 'Unknown'), coalesce(RaceEthnicity, 'Unknown'), count(*)
FROM stays GROUP BY 2"""


def stay_flag_vocab(spark: SparkSession, root: str) -> DataFrame:
    return E.stay_flag_vocab(Tables(spark, root))


STAY_FLAG_VOCAB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS type, '{f}' AS description, '1' AS code, count(DISTINCT PatientEncounterID) AS encounters "
    f"FROM stays WHERE {src} = 1 HAVING count(*) > 0"
    for f, src in [("is_married", "IsMarried"), ("is_speak_english", "SpeaksEnglish"),
                   ("is_graduated", "HasAtLeastSomeCollege"), ("is_smoked", "HasSmoked"),
                   ("is_drunk", "CurrentlyDrinks"), ("was_in_icu", "AnyICU")])


def stay_numeric_bins(spark: SparkSession, root: str) -> DataFrame:
    return E.stay_numeric_bins(Tables(spark, root))


_NUM_BINS = """num_rows AS (
  SELECT DISTINCT * FROM (
    SELECT 'age' AS type, Age AS value, PatientEncounterID AS encounter_id FROM stays WHERE Age IS NOT NULL
    UNION ALL SELECT 'sdi', SDI_score, PatientEncounterID FROM stays WHERE SDI_score IS NOT NULL
    UNION ALL SELECT 'days_from_last', DaysFromLastHospitalization, PatientEncounterID FROM stays
      WHERE DaysFromLastHospitalization IS NOT NULL)),
num_tiles AS (
  SELECT *, ntile(CASE WHEN type = 'age' THEN 15 ELSE 10 END) OVER (PARTITION BY type ORDER BY value, encounter_id)
    AS value_group FROM num_rows),
num_bins AS (
  SELECT type, value_group, min(value) AS lower_value, max(value) AS upper_value,
    count(DISTINCT encounter_id) AS encounters FROM num_tiles GROUP BY type, value_group)"""

STAY_NUMERIC_BINS_SQL = f"""WITH {_NUM_BINS}
SELECT type, value_group, lower_value, upper_value, encounters FROM num_bins"""


def stay_static_bin_lookup(spark: SparkSession, root: str) -> DataFrame:
    return E.stay_static_bin_lookup(Tables(spark, root))


STAY_STATIC_BIN_LOOKUP_SQL = f"""WITH {_NUM_BINS},
per_stay AS (
  SELECT StudyID, PatientEncounterID, max(Age) AS age, max(SDI_score) AS sdi,
    max(DaysFromLastHospitalization) AS days_from_last
  FROM stays GROUP BY StudyID, PatientEncounterID),
vals AS (
  SELECT StudyID, PatientEncounterID, 'age' AS type, age AS value FROM per_stay WHERE age IS NOT NULL
  UNION ALL SELECT StudyID, PatientEncounterID, 'sdi', sdi FROM per_stay WHERE sdi IS NOT NULL
  UNION ALL SELECT StudyID, PatientEncounterID, 'days_from_last', days_from_last FROM per_stay
    WHERE days_from_last IS NOT NULL),
hits AS (
  SELECT v.*, n.value_group,
    row_number() OVER (PARTITION BY v.StudyID, v.PatientEncounterID, v.type
                       ORDER BY n.lower_value DESC, n.value_group DESC) AS r
  FROM vals v JOIN num_bins n ON n.type = v.type AND n.lower_value <= v.value)
SELECT StudyID AS patient_id, PatientEncounterID AS encounter_id, type, value, value_group FROM hits WHERE r = 1"""


def stay_consolidation(spark: SparkSession, root: str) -> DataFrame:
    return ep.consolidate_episodes(E.conformed_stays(Tables(spark, root)))


STAY_CONSOLIDATION_SQL = """
SELECT StudyID AS patient_id, PatientEncounterID AS encounter_id, min(HospitalAdmitDTS) AS admitted,
  max(HospitalDischargeDTS) AS discharged,
  list_sort(list_distinct(list(coalesce(HospitalServiceCD, 0)))) AS service_ids,
  list_sort(list_distinct(list(coalesce(MeansOfArrivalCD, 0)))) AS ma_ids,
  max(IsFemale) AS is_female, max(Age) AS age, min(coalesce(RaceEthnicity, 'Unknown')) AS race,
  max(IsMarried) AS is_married, max(SpeaksEnglish) AS is_speak_english, max(HasAtLeastSomeCollege) AS is_graduated,
  coalesce(avg(SDI_score), 0) AS sdi, max(HasSmoked) AS is_smoked, max(CurrentlyDrinks) AS is_drunk,
  max(coalesce(DaysFromLastHospitalization, 0)) AS days_from_last, max(Within30) AS in_30, max(AnyICU) AS was_in_icu
FROM stays GROUP BY StudyID, PatientEncounterID"""


def stay_overlap_flags(spark: SparkSession, root: str) -> DataFrame:
    iv = E.stay_intervals(Tables(spark, root))
    return ep.flag_overlaps(iv).select(*KEYS, "admitted", "discharged", "intersects_prev")


STAY_OVERLAP_FLAGS_SQL = f"""WITH {_BOUNDS},
lagged AS (
  SELECT *, lag(admitted) OVER w AS pa, lag(discharged) OVER w AS pd,
    row_number() OVER w AS rn
  FROM bounds WINDOW w AS (PARTITION BY StudyID ORDER BY admitted, PatientEncounterID))
SELECT StudyID AS patient_id, PatientEncounterID AS encounter_id, admitted, discharged,
  CASE WHEN rn = 1 THEN NULL ELSE (admitted BETWEEN pa AND pd) OR (discharged BETWEEN pa AND pd) END AS intersects_prev
FROM lagged"""


def stay_ordinal(spark: SparkSession, root: str) -> DataFrame:
    iv = E.stay_intervals(Tables(spark, root))
    return ep.episode_ordinal(iv).select(*KEYS, "admitted", "encounter_num")


STAY_ORDINAL_SQL = f"""WITH {_BOUNDS}
SELECT StudyID AS patient_id, PatientEncounterID AS encounter_id, admitted,
  count(*) OVER (PARTITION BY StudyID ORDER BY admitted RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS encounter_num
FROM bounds"""


def readmission_class_balance(spark: SparkSession, root: str) -> DataFrame:
    from chronoseq.operators.quality import class_balance
    per = E.conformed_stays(Tables(spark, root)).groupBy(*KEYS).agg(F.max("in_30").alias("target"))
    return class_balance(per, "target", count_col="stays")


READMISSION_CLASS_BALANCE_SQL = """
SELECT target, count(*) AS stays FROM (
  SELECT StudyID, PatientEncounterID, max(Within30) AS target FROM stays GROUP BY StudyID, PatientEncounterID)
GROUP BY target"""


def stay_duration_periods(spark: SparkSession, root: str) -> DataFrame:
    return E.stay_durations(Tables(spark, root))


STAY_DURATION_PERIODS_SQL = f"""WITH {_BOUNDS}
SELECT StudyID AS patient_id, PatientEncounterID AS encounter_id,
  CAST(floor((epoch_us(discharged) - epoch_us(admitted)) / 3600000000) AS BIGINT) AS hours,
  CAST(floor(floor((epoch_us(discharged) - epoch_us(admitted)) / 3600000000) / 6) AS INTEGER) AS duration
FROM bounds"""


def episode_event_stack(spark: SparkSession, root: str) -> DataFrame:
    return E.event_stack(Tables(spark, root))


EPISODE_EVENT_STACK_SQL = f"""WITH {_BOUNDS},
readings AS (
  SELECT StudyID, EncounterID, HoursSinceAdmit, VitalType AS code,
    CASE WHEN regexp_matches(MeasureTXT, {_PLAIN}) THEN CAST(MeasureTXT AS DOUBLE) END AS value
  FROM vitals WHERE VitalType <> 'O2Device'
  UNION ALL
  SELECT v.StudyID, v.EncounterID, v.HoursSinceAdmit, m.category, 0.0
  FROM vitals v JOIN device_map m ON v.MeasureTXT = m.description WHERE v.VitalType = 'O2Device')
SELECT 'labs' AS source, l.StudyID AS patient_id, l.EncounterID AS encounter_id, l.HoursSinceAdmit AS hours_since_admit,
  l.componentCommonNM AS code, l.NVal AS value
FROM stay_labs l JOIN bounds b ON l.StudyID = b.StudyID AND l.EncounterID = b.PatientEncounterID
WHERE {_in_stay('b', 'l.HoursSinceAdmit')}
UNION ALL
SELECT 'vitals', r.StudyID, r.EncounterID, r.HoursSinceAdmit, r.code, r.value
FROM readings r JOIN bounds b ON r.StudyID = b.StudyID AND r.EncounterID = b.PatientEncounterID
WHERE {_in_stay('b', 'r.HoursSinceAdmit')}
UNION ALL
SELECT 'diagnoses', d.StudyID, d.EncounterID, d.HoursSinceAdmit, d.ICD10CD, NULL
FROM stay_diagnoses d JOIN bounds b ON d.StudyID = b.StudyID AND d.EncounterID = b.PatientEncounterID
WHERE {_in_stay('b', 'd.HoursSinceAdmit')}
UNION ALL
SELECT 'procedures', b.StudyID, p.EncounterID, p.HoursSinceAdmit_order, p.ProcedureCD, NULL
FROM stay_procedures p JOIN bounds b ON p.EncounterID = b.PatientEncounterID
WHERE {_in_stay('b', 'p.HoursSinceAdmit_order')}
UNION ALL
SELECT 'medications', m.StudyID, m.EncounterID, m.HoursSinceAdmit, m.PharmaceuticalSubclassCD, NULL
FROM stay_medications m JOIN bounds b ON m.StudyID = b.StudyID AND m.EncounterID = b.PatientEncounterID
WHERE {_in_stay('b', 'm.HoursSinceAdmit')}"""


def episode_static_tokens(spark: SparkSession, root: str) -> DataFrame:
    return E.episode_static_tokens(Tables(spark, root))


def episode_sparse_sequences(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cfg = E.EpisodeConfig()
    parts = E.dynamic_parts(t, cfg)
    vocab = E.dynamic_vocab(parts).checkpoint(eager=True)
    seqs = E.token_sequences(parts, vocab)
    dur = E.stay_durations(t, cfg).select(*KEYS, "duration")
    return seqs.join(dur, KEYS, "inner")


def episode_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the bundle, write it under the shared scratch folder and return its data table."""
    from chronoseq.sources.bundle import read_dataset, write_dataset
    b = E.build_episode_dataset(Tables(spark, root))
    out = new_output_dir(spark, "episode-bundle")
    write_dataset(b, out)
    return read_dataset(spark, out).data



# ---------------------------------------------------------------- model inputs and audits of the bundle

def _bundle(spark: SparkSession, root: str, cfg: E.EpisodeConfig | None = None):
    return E.build_episode_dataset(Tables(spark, root), cfg)


def dataset_dims(spark: SparkSession, root: str) -> DataFrame:
    """Sample count and the static and dynamic widths of the episode bundle."""
    from chronoseq.operators.tensors import dataset_dims as dims
    b = _bundle(spark, root)
    return dims(b.data, b.static_vocab, b.dynamic_vocab)


def episode_period_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each stay's (duration + 1) x width multi-hot period matrix, periods without events included."""
    from chronoseq.operators.tensors import period_matrix
    b = _bundle(spark, root)
    width = int(b.dynamic_vocab.agg(F.max("id")).first()[0] or 0)
    return period_matrix(b.data, ["idx", *KEYS], width=width)


def stay_pad_and_mask(spark: SparkSession, root: str) -> DataFrame:
    """Stays with a discharge, numbered without gaps, in batches of 32: padded length and step mask."""
    from chronoseq.operators.ranking import dense_ids
    from chronoseq.operators.tensors import pad_and_mask
    t = Tables(spark, root)
    b = E.numbered_stays(t).where(F.col("discharged").isNotNull())
    nums = dense_ids(b, ["id"], id_col="number")
    dur = E.stay_durations(t).select(*KEYS, "duration")
    s = nums.join(dur, KEYS, "inner").select(
        *KEYS, F.floor((F.col("number") - 1) / 32).cast("long").alias("batch"),
        (F.col("duration") + 1).cast("int").alias("length"))
    return pad_and_mask(s, length="length", batch="batch").select(*KEYS, "batch", "length", "padded", "mask")


STAY_PAD_AND_MASK_SQL = f"""WITH {_BOUNDS},
num AS (
  SELECT StudyID, PatientEncounterID, row_number() OVER (ORDER BY admitted, StudyID, PatientEncounterID) AS number,
    CAST(floor(floor((epoch_us(discharged) - epoch_us(admitted)) / 3600000000) / 6) AS INTEGER) + 1 AS length
  FROM bounds WHERE discharged IS NOT NULL),
b AS (SELECT *, CAST((number - 1) // 32 AS BIGINT) AS batch FROM num),
p AS (SELECT *, max(length) OVER (PARTITION BY batch) AS padded FROM b)
SELECT StudyID AS patient_id, PatientEncounterID AS encounter_id, batch, CAST(length AS INTEGER) AS length,
  CAST(padded AS INTEGER) AS padded, list_concat(list_transform(range(length), lambda x: 1),
  list_transform(range(padded - length), lambda x: 0)) AS mask
FROM p"""


def sample_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` samples of the bundle by index, with sequence length and length of stay."""
    b = _bundle(spark, root)
    return (b.data.orderBy("idx").limit(n)
            .select("idx", *KEYS, F.size("periods").alias("sequence_length"),
                    (F.col("duration") + 1).alias("length_of_stay_periods"), "static_features", "periods"))


def episode_dataset_audit(spark: SparkSession, root: str) -> DataFrame:
    from chronoseq.operators.quality import audit_episode_bundle
    b = _bundle(spark, root)
    return audit_episode_bundle(b.data, b.static_vocab, b.dynamic_vocab)


# Variants built over the same extracts: the default, one without vitals at a stricter support, and
# one on a 12-hour grain.
VARIANTS = [
    E.EpisodeConfig(name="default"),
    E.EpisodeConfig(name="no_vitals_strict", sources=("labs", "diagnoses", "procedures", "medications"),
                    labs_share=0.05, diagnoses_share=0.05, procedures_share=0.05, medications_share=0.05),
    E.EpisodeConfig(name="twelve_hours", aggregation_hours=12),
]


def dataset_variants_build(spark: SparkSession, root: str, variants: list | None = None) -> DataFrame:
    """Build and write one bundle per configuration; one row per variant with its folder and sizes."""
    from chronoseq.operators.tensors import dataset_dims as dims
    from chronoseq.sources.bundle import read_dataset, write_dataset
    t = Tables(spark, root)
    out = None
    for cfg in variants or VARIANTS:
        path = new_output_dir(spark, f"episode-{cfg.name}")
        write_dataset(E.build_episode_dataset(t, cfg), path)
        b = read_dataset(spark, path)
        row = dims(b.data, b.static_vocab, b.dynamic_vocab).select(
            F.lit(cfg.name).alias("variant"), F.lit(path).alias("path"), F.lit(cfg.aggregation_hours).alias("hours"),
            F.lit(",".join(cfg.sources)).alias("sources"), "samples", "static_width", "dynamic_width")
        out = row if out is None else out.unionByName(row)
    return out


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the raw stays extract in one aggregation pass."""
    from chronoseq.operators.quality import profile_columns
    return profile_columns(Tables(spark, root)["stays"], relative_error=0.001)


def episode_zscore_labs(spark: SparkSession, root: str) -> DataFrame:
    """Mean result per stay, lab component and 6-hour period as a z-score of that component."""
    return E.lab_period_zscores(Tables(spark, root))


EPISODE_ZSCORE_LABS_SQL = f"""WITH {_LAB_SHARE},
means AS (
  SELECT StudyID, EncounterID, code, period, avg(value) AS mean_value FROM labs_in
  WHERE isfinite(value) AND code IN (SELECT code FROM lab_share WHERE share >= 0.01) GROUP BY ALL),
moments AS (
  SELECT code, avg(mean_value) AS m, stddev_samp(mean_value) AS s,
    max(mean_value) - min(mean_value) <= 1e-12 * greatest(abs(max(mean_value)), abs(min(mean_value))) AS flat
  FROM means GROUP BY code)
SELECT StudyID, EncounterID, code, period, mean_value, CASE WHEN flat THEN 0.0 ELSE (mean_value - m) / s END AS z
FROM means JOIN moments USING (code)"""


def episode_event_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per event extract: rows without a stay, without a time, outside their stay, or repeated."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [E.event_losses(t, source) for source in E.EVENT_HOURS])


def _losses_sql(source: str, hours: str, key: str) -> str:
    return f"""SELECT '{source}' AS source, count(*) AS events, count(*) FILTER (WHERE reason = 0) AS no_stay,
  count(*) FILTER (WHERE reason = 1) AS no_time, count(*) FILTER (WHERE reason = 2) AS in_stay,
  count(*) FILTER (WHERE reason = 3) AS before_admission, count(*) FILTER (WHERE reason = 4) AS after_discharge,
  (SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS repeated
FROM (
  SELECT e.r, CASE WHEN count(b.admitted) = 0 THEN 0 WHEN any_value(e.{hours}) IS NULL OR count(b.discharged) = 0 THEN 1
    WHEN bool_or(coalesce({_in_stay('b', f'e.{hours}')}, false)) THEN 2
    WHEN round_even(any_value(e.{hours}), 0) < 0 THEN 3 ELSE 4 END AS reason
  FROM (SELECT row_number() OVER () AS r, * FROM {source}) e LEFT JOIN bounds b ON {key} GROUP BY e.r)"""


EPISODE_EVENT_LOSSES_SQL = f"WITH {_BOUNDS}\n" + "\nUNION ALL\n".join(
    _losses_sql(source, hours, "b.PatientEncounterID = e.EncounterID" + (
        "" if source == "stay_procedures" else " AND b.StudyID = e.StudyID")) for source, hours in E.EVENT_HOURS.items())


def episode_encode_new_stays(spark: SparkSession, root: str, cut: str = "2023-01-01") -> DataFrame:
    """Encode the stays admitted from a date on with the vocabulary of the stays before it, which is
    written under the shared folder for later encodings."""
    past, new = E.stays_by_admission(Tables(spark, root), cut)
    out = new_output_dir(spark, "past-vocabulary")
    E.bin_vocab(past).write.parquet(out)
    return E.encode_events(new, spark.read.parquet(out))


def episode_padded_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every stay as a dense period sequence, padded and masked per batch of 32."""
    return E.padded_batches(Tables(spark, root))


def readmission_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check the delivered readmission label and days since the last stay against the stays."""
    return E.label_audit(Tables(spark, root))


READMISSION_LABEL_AUDIT_SQL = """WITH b AS (
  SELECT StudyID AS p, PatientEncounterID AS e, min(HospitalAdmitDTS) AS a, max(HospitalDischargeDTS) AS d,
    max(Within30) AS delivered, max(DaysFromLastHospitalization) AS delivered_days FROM stays GROUP BY 1, 2),
n AS (SELECT b.*, (SELECT min(o.a) FROM b o WHERE o.p = b.p AND o.e <> b.e AND o.a >= b.d) AS next_admitted,
    (SELECT max(o.d) FROM b o WHERE o.p = b.p AND o.e <> b.e AND o.d <= b.a) AS last FROM b),
r AS (SELECT *, CASE WHEN d IS NULL THEN NULL WHEN next_admitted <= d + INTERVAL 30 DAY THEN 1 ELSE 0 END AS readmitted FROM n)
SELECT p AS patient_id, e AS encounter_id, next_admitted, readmitted, delivered, readmitted = delivered AS agrees,
  (epoch_us(a) - epoch_us(last)) / 86400e6 AS days_since_last, delivered_days FROM r"""
