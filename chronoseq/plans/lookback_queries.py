"""Named queries over the lookback extracts. Each takes (spark, folder) and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the extracts registered as
views under their table names; the tests compare each query with its statement.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.operators import sequences as sq
from chronoseq.operators import tensors as tn
from chronoseq.operators import vocab as vc
from chronoseq.operators.model import decide
from chronoseq.operators.recurrent import score_recurrent
from chronoseq.plans import lookback as L
from chronoseq.plans.visits import build_visit_dataset
from chronoseq.session import new_output_dir
from chronoseq.sources.bundle import DatasetBundle, materialize, read_dataset, store_dataset, write_dataset
from chronoseq.sources.settings import read_settings
from chronoseq.sources.tables import Tables

DAY_US = 86_400_000_000


def _window(table: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT *, 12 * (year(IndexDate) - year(Date)) + month(IndexDate) - month(Date) AS month FROM {table}
  WHERE (epoch_us(IndexDate) - epoch_us(Date)) BETWEEN {30 * DAY_US} AND {1080 * DAY_US})"""


def _codes(src: str, alias: str, fraction: float) -> str:
    return f"""{alias} AS (
  SELECT CodeWithType AS code, count(*) AS event_count, count(DISTINCT StudyID) AS subjects_count FROM {src}
  GROUP BY CodeWithType HAVING count(DISTINCT StudyID) >= (SELECT count(*) FROM outcomes)::DOUBLE * {fraction})"""


_COHORT = f"""{_window('dx_history', 'dxw')},
{_window('px_history', 'pxw')},
{_codes('dxw', 'dx_codes', 0.04)},
{_codes('pxw', 'px_codes', 0.05)},
cohort AS (
  SELECT DISTINCT StudyID, IndexDate, A1cGreaterThan7 FROM outcomes
  WHERE StudyID IN (SELECT StudyID FROM dxw WHERE CodeWithType IN (SELECT code FROM dx_codes))
    AND StudyID IN (SELECT StudyID FROM pxw WHERE CodeWithType IN (SELECT code FROM px_codes)))"""

_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

_ROLLUP = f"""{_COHORT},
labw AS (
  SELECT l.*, c.IndexDate, 12 * (year(c.IndexDate) - year(l.Date)) + month(c.IndexDate) - month(l.Date) AS month
  FROM lab_history l JOIN cohort c ON l.StudyID = c.StudyID
  WHERE (epoch_us(c.IndexDate) - epoch_us(l.Date)) BETWEEN {30 * DAY_US} AND {1080 * DAY_US}),
lab_sup AS (
  SELECT Code, Source, count(DISTINCT StudyID) AS subjects FROM labw GROUP BY Code, Source
  HAVING count(DISTINCT StudyID) > (SELECT count(*) FROM outcomes)::DOUBLE * 0.05),
labp AS (
  SELECT w.*, CASE WHEN regexp_matches(trim(w.Result), {_PLAIN}) THEN CAST(trim(w.Result) AS DOUBLE) END AS num_res
  FROM labw w JOIN lab_sup s ON w.Code = s.Code AND w.Source = s.Source),
text_last AS (
  SELECT *, row_number() OVER (PARTITION BY StudyID, month, Code, Source ORDER BY Date DESC, Result DESC NULLS LAST) AS r
  FROM labp WHERE num_res IS NULL),
rollup AS (
  SELECT StudyID, any_value(IndexDate) AS IndexDate, month, Code, Source, true AS is_numeric, max(Date) AS event_date,
    printf('%.6f', avg(num_res)) AS result, avg(num_res) AS num_res
  FROM labp WHERE num_res IS NOT NULL GROUP BY StudyID, month, Code, Source
  UNION ALL
  SELECT StudyID, IndexDate, month, Code, Source, false, Date, Result, NULL::DOUBLE FROM text_last WHERE r = 1),
mixed AS (SELECT DISTINCT Code FROM rollup WHERE NOT is_numeric AND result IS NOT NULL AND Code IS NOT NULL),
numroll AS (SELECT * FROM rollup WHERE is_numeric AND Code NOT IN (SELECT Code FROM mixed)),
lab_tiles AS (
  SELECT *, ntile(10) OVER (PARTITION BY Code ORDER BY num_res, StudyID, month, Source) AS tile FROM numroll),
lab_dec AS (
  SELECT Code AS code, tile, min(num_res) AS lower_bound, max(num_res) AS upper_bound, count(*) AS event_count,
    count(DISTINCT StudyID) AS subjects_count FROM lab_tiles GROUP BY Code, tile)"""

_DYN = f"""{_ROLLUP},
dyn_parts AS (
  SELECT 1 AS part, 'diagnoses' AS type, code, NULL::INTEGER AS tile, NULL::DOUBLE AS lower_bound,
    NULL::DOUBLE AS upper_bound, event_count, subjects_count FROM dx_codes
  UNION ALL SELECT 2, 'procedures', code, NULL, NULL, NULL, event_count, subjects_count FROM px_codes
  UNION ALL SELECT 3, 'labs', code, tile, lower_bound, upper_bound, event_count, subjects_count FROM lab_dec),
dyn AS (
  SELECT CAST(row_number() OVER (ORDER BY part, code, tile) AS INTEGER) AS id, type, code, tile, lower_bound,
    upper_bound, event_count, subjects_count FROM dyn_parts)"""

_MELT = f"""{_COHORT},
co AS (SELECT * FROM outcomes WHERE StudyID IN (SELECT StudyID FROM cohort)),
melt AS (
  SELECT StudyID, 'initial_a1c' AS feature, CAST(InitialA1c AS DOUBLE) AS value FROM co WHERE InitialA1c IS NOT NULL
  UNION ALL SELECT StudyID, 'female', CAST(Female AS DOUBLE) FROM co WHERE Female IS NOT NULL
  UNION ALL SELECT StudyID, 'married', CAST(Married AS DOUBLE) FROM co WHERE Married IS NOT NULL
  UNION ALL SELECT StudyID, 'gov_ins', CAST(GovIns AS DOUBLE) FROM co WHERE GovIns IS NOT NULL
  UNION ALL SELECT StudyID, 'english', CAST(English AS DOUBLE) FROM co WHERE English IS NOT NULL
  UNION ALL SELECT StudyID, 'age_years', CAST(AgeYears AS DOUBLE) FROM co WHERE AgeYears IS NOT NULL
  UNION ALL SELECT StudyID, 'sdi_score', CAST(SDI_score AS DOUBLE) FROM co WHERE SDI_score IS NOT NULL
  UNION ALL SELECT StudyID, 'veteran', CAST(Veteran AS DOUBLE) FROM co WHERE Veteran IS NOT NULL),
flag_voc AS (
  SELECT feature AS type, CAST(CAST(value AS INTEGER) AS VARCHAR) AS value, value AS lower_bound, value AS upper_bound,
    count(*) AS subjects_count
  FROM melt WHERE feature IN ('female', 'married', 'gov_ins', 'english', 'veteran') GROUP BY feature, melt.value),
num_tiles AS (
  SELECT *, ntile(10) OVER (PARTITION BY feature ORDER BY value, StudyID) AS tile
  FROM melt WHERE feature IN ('initial_a1c', 'age_years', 'sdi_score')),
num_voc AS (
  SELECT feature AS type, tile, min(value) AS lower_bound, max(value) AS upper_bound, count(*) AS subjects_count
  FROM num_tiles GROUP BY feature, tile),
svoc AS (
  SELECT CAST(row_number() OVER (ORDER BY type, lower_bound, tile NULLS FIRST) AS INTEGER) AS id, * FROM (
    SELECT type, NULL::INTEGER AS tile, lower_bound, upper_bound, subjects_count FROM flag_voc
    UNION ALL SELECT type, tile, lower_bound, upper_bound, subjects_count FROM num_voc)),
hits AS (
  SELECT m.StudyID, m.feature, m.value, s.id,
    row_number() OVER (PARTITION BY m.StudyID, m.feature, m.value ORDER BY s.lower_bound DESC, s.tile DESC NULLS LAST) AS r
  FROM melt m JOIN svoc s ON s.type = m.feature AND s.lower_bound <= m.value),
static_ids AS (SELECT StudyID, list_sort(list_distinct(list(id))) AS static_data FROM hits WHERE r = 1 GROUP BY StudyID)"""


def _width(vocab: DataFrame) -> int:
    """A vocabulary's largest id: the fixed width of its vectors (one number to the driver)."""
    return int(vocab.agg(F.max("id")).first()[0] or 0)


def lookback_cohort(spark: SparkSession, root: str) -> DataFrame:
    return L.cohort(Tables(spark, root))


LOOKBACK_COHORT_SQL = f"WITH {_COHORT}\nSELECT StudyID, IndexDate, A1cGreaterThan7 FROM cohort"


def dx_lookback_window(spark: SparkSession, root: str) -> DataFrame:
    w = L.window_with_support(Tables(spark, root), "diagnoses", L.LookbackConfig())
    return w.select("StudyID", "Date", "IndexDate", "month", "CodeWithType", "subject_count")


DX_LOOKBACK_WINDOW_SQL = f"""WITH {_window('dx_history', 'dxw')}
SELECT StudyID, Date, IndexDate, CAST(month AS INTEGER) AS month, CodeWithType,
  count(DISTINCT StudyID) OVER (PARTITION BY CodeWithType) AS subject_count FROM dxw"""


def dx_code_vocab(spark: SparkSession, root: str) -> DataFrame:
    return L.code_vocab_part(Tables(spark, root), "diagnoses", L.LookbackConfig())


DX_CODE_VOCAB_SQL = f"""WITH {_window('dx_history', 'dxw')}, {_codes('dxw', 'dx_codes', 0.04)}
SELECT code, event_count, subjects_count FROM dx_codes"""


def px_code_vocab(spark: SparkSession, root: str) -> DataFrame:
    return L.code_vocab_part(Tables(spark, root), "procedures", L.LookbackConfig())


PX_CODE_VOCAB_SQL = f"""WITH {_window('px_history', 'pxw')}, {_codes('pxw', 'px_codes', 0.05)}
SELECT code, event_count, subjects_count FROM px_codes"""


def lab_result_parse(spark: SparkSession, root: str) -> DataFrame:
    p = L.parsed_results(Tables(spark, root)["lab_history"])
    return p.select("StudyID", "Date", "Code", "Source", "Result", "num_res", "is_text")


LAB_RESULT_PARSE_SQL = f"""
SELECT StudyID, Date, Code, Source, Result, num_res, (Result IS NOT NULL AND num_res IS NULL) AS is_text FROM (
  SELECT *, CASE WHEN regexp_matches(trim(Result), {_PLAIN}) THEN CAST(trim(Result) AS DOUBLE) END AS num_res
  FROM lab_history)"""


def lab_support_filter(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = Tables(spark, root), L.LookbackConfig()
    return L.lab_support(L.lab_rows(t, cfg), t, cfg)


LAB_SUPPORT_FILTER_SQL = f"WITH {_ROLLUP}\nSELECT Code, Source, subjects FROM lab_sup"


def lab_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return L.lab_rollup(Tables(spark, root))


LAB_MONTHLY_ROLLUP_SQL = f"""WITH {_ROLLUP}
SELECT StudyID, IndexDate, CAST(month AS INTEGER) AS month, Code, Source, is_numeric, event_date, result, num_res
FROM rollup"""


def lab_text_vocab(spark: SparkSession, root: str) -> DataFrame:
    return L.lab_text_vocab(L.lab_rollup(Tables(spark, root)))


LAB_TEXT_VOCAB_SQL = f"""WITH {_ROLLUP}
SELECT Code AS code, result AS text_res, count(*) AS event_count, count(DISTINCT StudyID) AS subjects_count
FROM rollup WHERE NOT is_numeric AND result IS NOT NULL GROUP BY Code, result"""


def lab_mixed_codes(spark: SparkSession, root: str) -> DataFrame:
    return L.mixed_codes(L.lab_rollup(Tables(spark, root)))


LAB_MIXED_CODES_SQL = f"WITH {_ROLLUP}\nSELECT Code FROM mixed"


def lab_moment_vocab(spark: SparkSession, root: str) -> DataFrame:
    return L.lab_moment_vocab(L.lab_rollup(Tables(spark, root)))


LAB_MOMENT_VOCAB_SQL = f"""WITH {_ROLLUP}
SELECT Code AS code, min(num_res) AS lower_bound, max(num_res) AS upper_bound, avg(num_res) AS avg_value,
  stddev_samp(num_res) AS stddev, count(*) AS event_count, count(DISTINCT StudyID) AS subjects_count
FROM numroll GROUP BY Code"""


def lab_decile_vocab(spark: SparkSession, root: str) -> DataFrame:
    return L.lab_deciles(L.lab_rollup(Tables(spark, root)), L.LookbackConfig())


LAB_DECILE_VOCAB_SQL = f"""WITH {_ROLLUP}
SELECT code, tile, lower_bound, upper_bound, event_count, subjects_count FROM lab_dec"""


def lab_zscores(spark: SparkSession, root: str) -> DataFrame:
    return L.lab_zscores(L.lab_rollup(Tables(spark, root)))


LAB_ZSCORES_SQL = f"""WITH {_ROLLUP},
mom AS (SELECT Code, avg(num_res) AS m, stddev_samp(num_res) AS sd FROM numroll GROUP BY Code)
SELECT r.StudyID, CAST(r.month AS INTEGER) AS month, r.Code, r.Source,
  CASE WHEN mom.sd IS NULL OR mom.sd = 0 THEN 0.0 ELSE (r.num_res - mom.m) / mom.sd END AS z
FROM rollup r JOIN mom ON r.Code = mom.Code WHERE r.is_numeric"""


def subject_attribute_melt(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.attribute_melt(t, L.cohort(t))


SUBJECT_ATTRIBUTE_MELT_SQL = f"WITH {_MELT}\nSELECT StudyID, feature, value FROM melt"


def subject_flag_vocab(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.subject_flag_vocab(L.attribute_melt(t, L.cohort(t)))


SUBJECT_FLAG_VOCAB_SQL = f"WITH {_MELT}\nSELECT type, value, lower_bound, upper_bound, subjects_count FROM flag_voc"


def subject_numeric_deciles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.subject_numeric_deciles(L.attribute_melt(t, L.cohort(t)), L.LookbackConfig())


SUBJECT_NUMERIC_DECILES_SQL = f"WITH {_MELT}\nSELECT type, tile, lower_bound, upper_bound, subjects_count FROM num_voc"


def _static(spark, root, t=None):
    t, cfg = t or Tables(spark, root), L.LookbackConfig()
    melted = L.attribute_melt(t, L.cohort(t, cfg))
    return t, cfg, melted, L.static_vocab(melted, cfg)


def lookback_static_vocab(spark: SparkSession, root: str) -> DataFrame:
    return _static(spark, root)[3].select("id", "type", "tile", "lower_bound", "upper_bound", "subjects_count")


LOOKBACK_STATIC_VOCAB_SQL = f"WITH {_MELT}\nSELECT id, type, tile, lower_bound, upper_bound, subjects_count FROM svoc"


def subject_static_bin_lookup(spark: SparkSession, root: str) -> DataFrame:
    _, _, melted, voc = _static(spark, root)
    return L.static_tokens(melted, voc)


SUBJECT_STATIC_BIN_LOOKUP_SQL = f"WITH {_MELT}\nSELECT StudyID, static_data FROM static_ids"


def static_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    _, _, melted, voc = _static(spark, root)
    width = _width(voc)
    toks = L.static_tokens(melted, voc)
    return tn.multi_hot(toks, "static_data", width).select("StudyID", "width", "vector")


def _dyn(spark, root, t=None):
    t, cfg = t or Tables(spark, root), L.LookbackConfig()
    return t, cfg, L.cohort(t, cfg), L.dynamic_vocab(t, cfg, L.lab_rollup(t, cfg))


def lookback_dynamic_vocab(spark: SparkSession, root: str) -> DataFrame:
    v = _dyn(spark, root)[3]
    return v.select("id", "type", "code", "tile", "lower_bound", "upper_bound", "event_count", "subjects_count")


LOOKBACK_DYNAMIC_VOCAB_SQL = f"""WITH {_DYN}
SELECT id, type, code, tile, lower_bound, upper_bound, event_count, subjects_count FROM dyn"""


def dynamic_vocab_subset(spark: SparkSession, root: str) -> DataFrame:
    v = _dyn(spark, root)[3]
    top = vc.top_codes(v, 10, types=["diagnoses", "procedures"])
    out = vc.filter_vocab(v, types=["diagnoses", "procedures"], exclude=top)
    return out.select("id", "type", "code", "event_count", "subjects_count")


DYNAMIC_VOCAB_SUBSET_SQL = f"""WITH {_DYN},
top AS (SELECT code FROM dyn WHERE type IN ('diagnoses', 'procedures') ORDER BY event_count DESC, code LIMIT 10)
SELECT id, type, code, event_count, subjects_count FROM dyn
WHERE type IN ('diagnoses', 'procedures') AND code NOT IN (SELECT code FROM top)"""


def _bags(spark, root, t=None):
    """Monthly bags of coded events and the vocabulary of their codes. Codes are numbered before labs,
    so their ids are those of the whole vocabulary and no lab is read."""
    t, cfg = t or Tables(spark, root), L.LookbackConfig(use_labs=False)
    v = L.dynamic_vocab(t, cfg)
    return L.month_bags(L.coded_tokens(t, cfg, L.cohort(t, cfg), v)), v


def lookback_month_bags(spark: SparkSession, root: str) -> DataFrame:
    return _bags(spark, root)[0]


_BAGS = f"""{_DYN},
tok AS (
  SELECT w.StudyID, CAST(w.month AS INTEGER) AS month, 'diagnoses' AS source, d.id FROM dxw w
  JOIN dyn d ON d.type = 'diagnoses' AND d.code = w.CodeWithType
  WHERE w.month BETWEEN 1 AND 36 AND w.StudyID IN (SELECT StudyID FROM cohort)
  UNION ALL
  SELECT w.StudyID, CAST(w.month AS INTEGER), 'procedures', d.id FROM pxw w
  JOIN dyn d ON d.type = 'procedures' AND d.code = w.CodeWithType
  WHERE w.month BETWEEN 1 AND 36 AND w.StudyID IN (SELECT StudyID FROM cohort)),
bags AS (
  SELECT StudyID, month, source, list_sort(list(id)) AS ids, list_transform(list(id), lambda x: 1.0::DOUBLE) AS "values"
  FROM tok GROUP BY StudyID, month, source)"""

LOOKBACK_MONTH_BAGS_SQL = f'WITH {_BAGS}\nSELECT StudyID, month, source, ids, "values" FROM bags'


def month_bag_explode(spark: SparkSession, root: str) -> DataFrame:
    return sq.explode_bags(_bags(spark, root)[0], ["StudyID", "month", "source"])


MONTH_BAG_EXPLODE_SQL = f"""WITH {_BAGS}
SELECT StudyID, month, source, CAST(unnest(ids) AS INTEGER) AS id, unnest("values") AS value FROM bags"""


def month_valued_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bags, _ = _bags(spark, root, t)
    width = _width(_dyn(spark, root, t)[3])
    return tn.valued_matrix(bags, ["StudyID"], step="month", ids="ids", values="values", width=width)


MONTH_VALUED_MATRIX_SQL = f"""WITH {_BAGS}
SELECT StudyID, month - 1 AS step, id - 1 AS "column", max(1.0) AS value, (SELECT max(id) FROM dyn) AS width
FROM tok GROUP BY StudyID, month, id"""


def _written(spark: SparkSession, t: Tables, cfg: L.LookbackConfig) -> DatasetBundle:
    """Build one bundle, write it under the shared folder and read it back."""
    out = new_output_dir(spark, f"lookback-{cfg.name}")
    write_dataset(L.build_lookback_dataset(t, cfg), out)
    return read_dataset(spark, out)


def lookback_dataset_targets(spark: SparkSession, root: str) -> DataFrame:
    """The target table of the coded-events bundle, written beside its data table."""
    b = _written(spark, Tables(spark, root), L.LookbackConfig(use_labs=False, lab_mode="none", name="targets"))
    return b.target.select("idx", F.col("id").alias("StudyID"), "a1_greater_7")


LOOKBACK_DATASET_TARGETS_SQL = f"""WITH {_MELT},
{_window('dx_history', 'dxw2')},
subj AS (
  SELECT StudyID FROM static_ids WHERE len(static_data) > 0
  INTERSECT SELECT StudyID FROM (SELECT StudyID FROM dxw WHERE CodeWithType IN (SELECT code FROM dx_codes)
    AND month BETWEEN 1 AND 36 UNION ALL SELECT StudyID FROM pxw WHERE CodeWithType IN (SELECT code FROM px_codes)
    AND month BETWEEN 1 AND 36))
SELECT row_number() OVER (ORDER BY c.StudyID) AS idx, c.StudyID, c.A1cGreaterThan7 AS a1_greater_7
FROM cohort c WHERE c.StudyID IN (SELECT StudyID FROM subj)"""


def lookback_dense_sequences(spark: SparkSession, root: str) -> DataFrame:
    return L.build_lookback_dataset(Tables(spark, root)).data


def lookback_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the bundle, write it under the shared scratch folder and return its data table."""
    return _written(spark, Tables(spark, root), L.LookbackConfig()).data


def cohort_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded split of the cohort; the split is stored with its seed."""
    coh = L.cohort(Tables(spark, root))
    out = new_output_dir(spark, "cohort-split")
    tn.split_dataset(coh.select("StudyID"), key="StudyID", seed=42).write.parquet(out)
    return spark.read.parquet(out).select("StudyID", "split")


def history_code_descriptions(spark: SparkSession, root: str, t: Tables | None = None) -> DataFrame:
    from chronoseq.operators.joins import describe_codes
    t = t or Tables(spark, root)
    codes = (t["dx_history"].select("CodeWithType", "Code", "Code_Type")
             .unionByName(t["px_history"].select("CodeWithType", "Code", "Code_Type"))
             .groupBy("CodeWithType").agg(F.min(F.struct("Code", "Code_Type")).alias("_c"))
             .select(F.col("CodeWithType").alias("code_with_type"), F.col("_c.Code").alias("code"),
                     F.col("_c.Code_Type").alias("code_type")))
    return describe_codes(codes, t["code_dictionary"], code="code", system="code_type", default="")


HISTORY_CODE_DESCRIPTIONS_SQL = """
WITH codes AS (
  SELECT CodeWithType, min(struct_pack(Code := Code, Code_Type := Code_Type)) AS cc FROM (
    SELECT CodeWithType, Code, Code_Type FROM dx_history UNION ALL SELECT CodeWithType, Code, Code_Type FROM px_history)
  GROUP BY CodeWithType),
flat AS (SELECT CodeWithType, struct_extract(cc, 'Code') AS code, struct_extract(cc, 'Code_Type') AS code_type FROM codes)
SELECT CodeWithType AS code_with_type, f.code, f.code_type, coalesce(d.description, '') AS description
FROM flat f LEFT JOIN code_dictionary d ON d.type = f.code_type AND d.code = f.code"""


def lookback_classifier_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the two-class model on the lookback bundle (static tokens, window tokens, last-year
    tokens) using training samples only, and score every sample (the model is saved)."""
    from chronoseq.plans import lookback_model as LM
    return LM.predictions(LM.fit_lookback_classifier(spark, root))


def _held_out(spark: SparkSession, root: str, t: Tables) -> DataFrame:
    """Held-out predictions of the lookback classifier, fitted on the same loaded tables."""
    from chronoseq.plans import lookback_model as LM
    return LM.predictions(LM.fit_lookback_classifier(spark, root, t=t)).where(F.col("split") == "test")


def lookback_case_reports(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Nested reports of the lookback classifier's ``n`` most confident correct held-out cases of each
    class: described static features and monthly coded events, written as
    JSON with their schema under the shared folder and read back."""
    from chronoseq.operators import reports as rp
    from chronoseq.sources.bundle import export_reports
    t = Tables(spark, root)
    pred = _held_out(spark, root, t)
    samples = pred.select("idx", F.col("id").alias("StudyID"))
    _, _, melted, svoc = _static(spark, root, t)
    bags, dvoc = _bags(spark, root, t)
    reports = rp.case_reports(rp.top_per_class(pred, n), samples, L.static_tokens(melted, svoc), svoc, bags, dvoc,
                              history_code_descriptions(spark, root, t))
    out = new_output_dir(spark, "lookback-case-reports")
    export_reports(reports, out)
    return spark.read.schema(reports.schema).json(f"{out}/reports")


def lookback_token_contrast(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Which diagnosis and procedure tokens separate the classes among the lookback classifier's
    ``n`` most confident correct held-out cases: per source, report month (last 12 months) and
    code, counts by class, class shares and their differences."""
    from chronoseq.operators import reports as rp
    t = Tables(spark, root)
    pred = _held_out(spark, root, t)
    top = rp.top_ranked(pred, n)
    samples = pred.select("idx", F.col("id").alias("StudyID"))
    bags, dvoc = _bags(spark, root, t)
    parts = [rp.token_contrast(top, samples, bags, dvoc, source=src).select(F.lit(src).alias("source"), "*")
             for src in L.CODED]
    return parts[0].unionByName(parts[1])


def lookback_lab_bin_grid(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Lab bins that separate the classes among the lookback classifier's ``n`` most confident
    correct held-out cases: per class, lab code, decile and report month the zero-filled token
    count and the (class, code) total."""
    from chronoseq.operators import reports as rp
    t, cfg = Tables(spark, root), L.LookbackConfig()
    pred = _held_out(spark, root, t)
    samples = pred.select("idx", F.col("id").alias("StudyID"))
    rollup = L.lab_rollup(t, cfg)
    deciles = L.lab_deciles(rollup, cfg).checkpoint(eager=True)
    toks = rp.top_lab_tokens(rp.top_ranked(pred, n), samples, L.lab_bin_tokens(rollup, deciles, cfg),
                             months=cfg.months)
    return rp.lab_bin_month_grid(toks, deciles, months=cfg.months)


def lookback_static_distribution(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Static token counts per class among the lookback classifier's ``n`` most confident correct
    held-out cases, side by side and zero-filled."""
    from chronoseq.operators import reports as rp
    t = Tables(spark, root)
    pred = _held_out(spark, root, t)
    samples = pred.select("idx", F.col("id").alias("StudyID"))
    _, _, melted, svoc = _static(spark, root, t)
    return rp.static_class_distribution(rp.top_ranked(pred, n), samples, L.static_tokens(melted, svoc), svoc)


def lookback_value_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The whole job in value mode: numeric labs enter the months as z-scores, text results as tokens."""
    cfg = L.LookbackConfig(diagnoses_limit=0.01, procedures_limit=0.01, labs_limit=0.01, lab_mode="zscore",
                           use_text_labs=True, need_labs=True, name="values")
    b = _written(spark, Tables(spark, root), cfg)
    return b.data.join(b.target.select("idx", "a1_greater_7"), "idx").select(
        "idx", F.col("id").alias("StudyID"), "a1_greater_7", "dynamic_data", "dynamic_values")


def lookback_cohort_flow(spark: SparkSession, root: str) -> DataFrame:
    """How many subjects remain after each selection step of the study, and how many have the outcome."""
    t = Tables(spark, root)
    b = L.build_lookback_dataset(t, L.LookbackConfig(use_labs=False, lab_mode="none"))
    return L.cohort_flow(t, b.target.select(F.col("id").alias("StudyID")))


_FLOW_SETS = ("SELECT StudyID FROM outcomes", "SELECT StudyID FROM dxw",
              "SELECT StudyID FROM dxw WHERE CodeWithType IN (SELECT code FROM dx_codes)", "SELECT StudyID FROM pxw",
              "SELECT StudyID FROM pxw WHERE CodeWithType IN (SELECT code FROM px_codes)",
              f"SELECT StudyID FROM ({LOOKBACK_DATASET_TARGETS_SQL})", "SELECT StudyID FROM rollup")

LOOKBACK_COHORT_FLOW_SQL = f"WITH {_ROLLUP},\n" + ",\n".join(
    f"s{k} AS ({q}{f' INTERSECT SELECT StudyID FROM s{k - 1}' if k else ''})" for k, q in enumerate(_FLOW_SETS)) + "\n" + (
    "\nUNION ALL\n".join(
        f"""SELECT {k + 1} AS step, '{name}' AS name, count(DISTINCT StudyID) AS subjects,
  count(DISTINCT StudyID) FILTER (WHERE StudyID IN (SELECT StudyID FROM outcomes WHERE A1cGreaterThan7 = 1)) AS positives,
  (SELECT count(DISTINCT StudyID) FROM s{max(k - 1, 0)}) - count(DISTINCT StudyID) AS lost FROM s{k}"""
        for k, name in enumerate(L.FLOW_STEPS)))


NETWORK_VIEW = "lookback_network_predictions"


def lookback_network_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every sample with the delivered sequence network; the predictions are kept as a named table."""
    t, cfg = Tables(spark, root), L.LookbackConfig(use_labs=False, lab_mode="none", name="network")
    samples = _written(spark, t, cfg).target.select("idx", F.col("id").alias("StudyID"), F.col("a1_greater_7").alias("target"))
    codes = [L.in_window(t, s, cfg).select("StudyID", "month", F.col("CodeWithType").alias("code")) for s in L.CODED]
    scored = score_recurrent(samples, codes[0].unionByName(codes[1]), t["network_weights"], key="StudyID", months=cfg.months)
    out = decide(scored).select("idx", "target", "prediction", "logit", "result", "res")
    return materialize(out, NETWORK_VIEW, new_output_dir(spark, NETWORK_VIEW))


def lookback_code_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What each code token of every configured dataset means, and how often samples of either class carry it.

    The datasets are those of ``lookback_datasets.yaml``. Each is written as a bundle and read back."""
    configs = read_settings(str(Path(__file__).with_name("lookback_datasets.yaml")), L.LookbackConfig)
    bundles = L.build_lookback_datasets(Tables(spark, root), configs, new_output_dir(spark, "code-outcomes"))
    parts = [L.code_outcomes(b).select(F.lit(name).alias("dataset"), "*") for name, b in bundles.items()]
    return reduce(DataFrame.unionByName, parts)


def _code_outcomes_sql(name: str, diagnoses: float, procedures: float, months: int) -> str:
    """One dataset's part, from the statements of the cohort, targets and bags with its settings."""
    def set_to(sql: str) -> str:
        return (sql.replace("DOUBLE * 0.04", f"DOUBLE * {diagnoses}").replace("DOUBLE * 0.05", f"DOUBLE * {procedures}")
                .replace(f"AND {1080 * DAY_US}", f"AND {30 * months * DAY_US}").replace("BETWEEN 1 AND 36", f"BETWEEN 1 AND {months}"))
    return set_to(f"""SELECT * FROM (WITH {_COHORT},
  s AS ({LOOKBACK_DATASET_TARGETS_SQL}),
  n AS (SELECT count(*) FILTER (a1_greater_7 = 1) AS n1, count(*) FILTER (a1_greater_7 = 0) AS n0 FROM s),
  v AS (SELECT 'diagnoses' AS source, code FROM dx_codes UNION ALL SELECT 'procedures', code FROM px_codes),
  e AS (SELECT DISTINCT 'diagnoses' AS source, CodeWithType AS code, StudyID FROM dxw WHERE month BETWEEN 1 AND 36
    UNION SELECT DISTINCT 'procedures', CodeWithType, StudyID FROM pxw WHERE month BETWEEN 1 AND 36),
  c AS (SELECT v.source, v.code, count(*) FILTER (s.a1_greater_7 = 1) AS samples_1, count(*) FILTER (s.a1_greater_7 = 0) AS samples_0
    FROM v LEFT JOIN e ON e.source = v.source AND e.code = v.code LEFT JOIN s ON s.StudyID = e.StudyID GROUP BY 1, 2)
SELECT '{name}' AS dataset, source, code,
  coalesce((SELECT min(description) FROM code_dictionary d WHERE d.code || '_' || d.type = c.code), 'none') AS description,
  samples_1, samples_0, samples_1 / nullif(n1, 0) AS share_1, samples_0 / nullif(n0, 0) AS share_0,
  samples_1 / nullif(n1, 0) - samples_0 / nullif(n0, 0) AS share_diff FROM c, n)""")


LOOKBACK_CODE_OUTCOMES_SQL = "\nUNION ALL\n".join(
    _code_outcomes_sql(*s) for s in (("shipped", 0.01, 0.01, 36), ("strict", 0.04, 0.05, 36), ("year", 0.04, 0.05, 12)))


def lookback_visit_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The whole job for subjects with several index dates: one encoded sample per visit."""
    bundle = store_dataset(build_visit_dataset(Tables(spark, root)), new_output_dir(spark, "lookback-visits"))
    return bundle.data.join(bundle.target, "idx").select("idx", "StudyID", "IndexDate", "a1_greater_7", "dynamic_data")


LOOKBACK_VISIT_DATASET_SQL = f"""WITH v AS (SELECT StudyID, IndexDate, max(A1cGreaterThan7) AS y FROM index_visits GROUP BY 1, 2),
h AS (SELECT v.StudyID, v.IndexDate, f.Kind, f.Code, 12 * (year(v.IndexDate) - year(f.Date)) + month(v.IndexDate) - month(f.Date) AS month,
    f.Result IS NOT NULL AND Kind = 'labs' AS shown,
    CASE WHEN Kind = 'labs' AND regexp_matches(trim(f.Result), {_PLAIN}) THEN CAST(trim(f.Result) AS DOUBLE) END AS num
  FROM v JOIN history_feed f ON f.StudyID = v.StudyID
  WHERE (epoch_us(v.IndexDate) - epoch_us(f.Date)) BETWEEN {30 * DAY_US} AND {1080 * DAY_US}),
sup AS (SELECT Kind, Code, bool_or(shown AND num IS NULL) AS has_text FROM h GROUP BY 1, 2
  HAVING CASE WHEN Kind = 'labs' THEN count(DISTINCT StudyID) > (SELECT count(*) FROM index_visits)::DOUBLE * 0.01
    ELSE count(DISTINCT StudyID) >= (SELECT count(*) FROM index_visits)::DOUBLE * 0.01 END),
r AS (SELECT h.*, has_text FROM h JOIN sup ON sup.Kind = h.Kind AND sup.Code = h.Code),
m AS (SELECT StudyID, IndexDate, month, Code, round(avg(num), 6) AS mean FROM r
  WHERE Kind = 'labs' AND NOT has_text AND num IS NOT NULL GROUP BY ALL),
t AS (SELECT *, ntile(10) OVER (PARTITION BY Code ORDER BY mean, StudyID, IndexDate, month) AS tile FROM m),
b AS (SELECT Code, tile, min(mean) AS low FROM t GROUP BY 1, 2),
voc AS (SELECT row_number() OVER (ORDER BY part, Code, tile NULLS FIRST) AS id, * FROM (
  SELECT CASE Kind WHEN 'diagnoses' THEN 0 ELSE 1 END AS part, Kind, Code, NULL AS tile, NULL AS low FROM sup WHERE Kind <> 'labs'
  UNION ALL SELECT 2, 'labs', Code, tile, low FROM b)),
tok AS (SELECT r.StudyID, r.IndexDate, r.month, id FROM r JOIN voc ON voc.Kind = r.Kind AND voc.Code = r.Code WHERE r.Kind <> 'labs'
  UNION ALL SELECT StudyID, IndexDate, month, (SELECT arg_max(id, tile) FROM voc WHERE voc.Kind = 'labs' AND voc.Code = m.Code
    AND voc.low <= m.mean AND voc.low = (SELECT max(w.low) FROM voc w WHERE w.Kind = 'labs' AND w.Code = m.Code AND w.low <= m.mean)) FROM m),
lists AS (SELECT StudyID, IndexDate, month, list_sort(list(CAST(id AS INTEGER))) AS ids FROM tok WHERE month BETWEEN 1 AND 36 GROUP BY 1, 2, 3),
s AS (SELECT StudyID, IndexDate FROM r GROUP BY 1, 2 HAVING count(DISTINCT Kind) = 3),
grid AS (SELECT s.*, g.month, coalesce(l.ids, []) AS ids FROM s CROSS JOIN (SELECT unnest(range(1, 37)) AS month) g
  LEFT JOIN lists l ON l.StudyID = s.StudyID AND l.IndexDate = s.IndexDate AND l.month = g.month)
SELECT row_number() OVER (ORDER BY g.StudyID, g.IndexDate) AS idx, g.StudyID, g.IndexDate, max(v.y) AS a1_greater_7,
  list(g.ids ORDER BY g.month) AS dynamic_data
FROM grid g JOIN v ON v.StudyID = g.StudyID AND v.IndexDate = g.IndexDate GROUP BY g.StudyID, g.IndexDate"""
