"""Episode dataset job: hospital stays and their in-stay events to 6-hour period token sets.

The job reads the raw inpatient rows, merges them per stay, fits a static vocabulary (categories,
yes/no flags, equal-count bins of numbers) and a dynamic vocabulary (lab and vital deciles,
prevalent diagnosis, procedure and medication codes), encodes each stay's events per period and
nests them into a sparse sequence. Each step is a function of the loaded tables so that the
named queries can expose any stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoseq.functions.labels import bin_label
from chronoseq.functions.parse import parse_plain_number
from chronoseq.functions.time import duration_periods, hours_to_end, offset_to_time, period_bucket, whole_hours
from chronoseq.operators import episodes as ep
from chronoseq.operators import sequences as sq
from chronoseq.operators import vocab as vc
from chronoseq.operators.joins import asof_bin_lookup, describe_codes, events_in_episode, map_categories, small_side
from chronoseq.operators.ranking import dense_ids, key_ids, quantile_tiles
from chronoseq.operators.tensors import dense_steps, pad_and_mask
from chronoseq.sources.bundle import DatasetBundle, store_dataset
from chronoseq.sources.tables import Tables

KEYS = ep.EPISODE_KEYS
EVENT_KEYS = ["StudyID", "EncounterID"]
NUMERIC_TILES = {"age": 15, "sdi": 10, "days_from_last": 10}
NUMERIC_SOURCES = {"age": "age", "sdi": "sdi", "days_from_last": "days_from_last"}
CATEGORY_ORDER = ["service", "disposition", "means_of_arrival", "race"]
O2_TYPE = "O2Device"


@dataclass
class EpisodeConfig:
    """Settings of one episode dataset: support shares, period width and enabled sources."""
    labs_share: float = 0.01
    diagnoses_share: float = 0.01
    procedures_share: float = 0.01
    medications_share: float = 0.01
    aggregation_hours: int = 6
    sources: tuple = ("labs", "vitals", "diagnoses", "procedures", "medications")
    vital_types: tuple | None = None  # None: every type that the extract holds
    static_categories: tuple = ("service", "disposition", "means_of_arrival")
    name: str = "episode"


# ---------------------------------------------------------------- stays

def conformed_stays(t: Tables) -> DataFrame:
    return t.derived("conformed_stays", lambda: ep.conform_stays(t["stays"]))


def stay_intervals(t: Tables) -> DataFrame:
    """(patient_id, encounter_id, admitted, discharged) per stay, without numbering.

    Every in-stay join of the job needs these intervals, so they are computed once and written to
    the shared checkpoint folder; the joins read that table instead of regrouping the raw rows.
    """
    def build() -> DataFrame:
        return conformed_stays(t).groupBy(*KEYS).agg(F.min("admitted").alias("admitted"),
                                                     F.max("discharged").alias("discharged")).checkpoint(eager=True)
    return t.derived("stay_intervals", build)


def numbered_stays(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    cfg = cfg or EpisodeConfig()
    return dense_ids(stay_intervals(t), ["admitted"] + KEYS)


def in_stay(t: Tables, events: DataFrame, hours: str, *, by_encounter_only: bool = False) -> DataFrame:
    """Events inside their stay; ``by_encounter_only`` joins on the encounter and takes the stay's patient."""
    iv = stay_intervals(t)
    if by_encounter_only:
        return events_in_episode(events, iv, hours=hours, event_keys=["EncounterID"], episode_keys=["encounter_id"],
                                 carry=["patient_id"])
    return events_in_episode(events, iv, hours=hours, event_keys=EVENT_KEYS, episode_keys=KEYS)


# ---------------------------------------------------------------- labs

def in_stay_labs(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    cfg = cfg or EpisodeConfig()
    j = in_stay(t, t["stay_labs"], "HoursSinceAdmit")
    return j.select("StudyID", "EncounterID", F.col("componentCommonNM").alias("code"), F.col("NVal").alias("value"),
                    "HoursSinceAdmit", F.col("event_time").alias("lab_time"),
                    hours_to_end("event_time", "discharged").alias("hours_to_discharge"),
                    period_bucket("HoursSinceAdmit", cfg.aggregation_hours).alias("period"))


def lab_readings(t: Tables) -> DataFrame:
    """In-stay lab readings, joined with their stays and stored once per job: shares, bins, tokens and z-scores
    all read them."""
    def build() -> DataFrame:
        return in_stay(t, t["stay_labs"], "HoursSinceAdmit").select(
            *EVENT_KEYS, "HoursSinceAdmit", F.col("componentCommonNM").alias("code"), F.col("NVal").alias("value")).checkpoint(eager=True)
    return t.derived("lab_readings", build)


def lab_share_filter(labs: DataFrame, share: float) -> DataFrame:
    """Codes present in at least ``share`` of the encounters that have any in-stay lab.

    Grouping sets count the encounters of each code and of all in one pass over the readings."""
    sets = labs.groupingSets([["code"], []], "code").agg(
        F.countDistinct("EncounterID").alias("encounters"), F.grouping("code").alias("_all")).checkpoint(eager=True)
    total = sets.where("_all = 1").select(F.max("encounters").cast("double")).scalar()
    return (sets.where("_all = 0").select("code", "encounters", (F.col("encounters") / total).alias("share"))
            .where(F.col("share") >= F.lit(share)))


def frequent_labs(t: Tables, cfg: EpisodeConfig) -> DataFrame:
    """Lab readings of the codes that enough encounters have, with their period."""
    keep = t.derived(("frequent_labs", cfg.labs_share), lambda: small_side(lab_share_filter(lab_readings(t), cfg.labs_share).select("code")))
    return lab_readings(t).join(keep, "code", "left_semi").withColumn("period", period_bucket("HoursSinceAdmit", cfg.aggregation_hours))


def tiled_labs(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    """In-stay readings of frequent labs with their bin, stored once: the vocabulary and the tokens both read them."""
    cfg = cfg or EpisodeConfig()
    tiled = t.derived(("tiled_labs", cfg.labs_share), lambda: quantile_tiles(
        frequent_labs(t, cfg).drop("period"), ["code"], "value", 10, [*EVENT_KEYS, "HoursSinceAdmit"], tile_col="value_group").checkpoint(eager=True))
    return tiled.withColumn("period", period_bucket("HoursSinceAdmit", cfg.aggregation_hours))


def lab_decile_vocab(tiled: DataFrame) -> DataFrame:
    v = vc.measurement_quantile_vocab(tiled, ["code"], value="value", tile_col="value_group", entity="EncounterID")
    return v.select("code", "value_group", F.col("lower_bound").alias("lower_value"),
                    F.col("upper_bound").alias("upper_value"), "encounters")


def lab_period_zscores(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    """Mean finite result per stay, frequent lab component and period, and its z-score in that component."""
    cfg = cfg or EpisodeConfig()
    finite = F.abs("value") < float("inf")  # NaN counts as larger than infinity
    means = frequent_labs(t, cfg).where(finite).groupBy(*EVENT_KEYS, "code", "period").agg(F.avg("value").alias("mean_value"))
    return sq.standardize_within(means, by="code", value="mean_value").select(*EVENT_KEYS, "code", "period", "mean_value", "z")


EVENT_HOURS = {"stay_labs": "HoursSinceAdmit", "vitals": "HoursSinceAdmit", "stay_diagnoses": "HoursSinceAdmit",
               "stay_procedures": "HoursSinceAdmit_order", "stay_medications": "HoursSinceAdmit"}


def event_losses(t: Tables, source: str) -> DataFrame:
    """One row: how many events of an extract fall in their stay, and why the others don't.

    Equal events are counted once and weighted. The stays of a key are gathered in one list: a patient's
    encounter has one, an encounter id as many as patients share it.
    """
    hours = EVENT_HOURS[source]
    columns = t[source].columns
    events = t[source].groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    by_encounter = "StudyID" not in columns
    keys = {"EncounterID": "encounter_id"} if by_encounter else {"StudyID": "patient_id", "EncounterID": "encounter_id"}
    stays = stay_intervals(t).groupBy(*[F.col(v).alias(k) for k, v in keys.items()]).agg(
        F.collect_list(F.struct("admitted", "discharged")).alias("_stays"))
    j = events.join(stays, list(keys), "left")
    ends = F.exists("_stays", lambda s: s["discharged"].isNotNull())
    inside = F.exists("_stays", lambda s: F.coalesce(
        offset_to_time(s["admitted"], F.col(hours)).between(s["admitted"], s["discharged"]), F.lit(False)))
    reason = (F.when(F.col("_stays").isNull(), "no_stay").when(F.col(hours).isNull() | ~ends, "no_time")
              .when(inside, "in_stay").when(F.bround(hours, 0) < 0, "before_admission").otherwise("after_discharge"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    n = F.col("_n")
    return j.withColumn("_r", reason).agg(
        F.lit(source).alias("source"), total(n).alias("events"),
        *[total(F.when(F.col("_r") == r, n)).alias(r) for r in
          ("no_stay", "no_time", "in_stay", "before_admission", "after_discharge")],
        total(n - 1).alias("repeated"))


def lowest_tile(tiled: DataFrame, keys: list[str], tile_col: str, out_col: str) -> DataFrame:
    return tiled.groupBy(*keys).agg(F.min(tile_col).alias(out_col))


# ---------------------------------------------------------------- vitals

def o2_device_readings(t: Tables) -> DataFrame:
    o2 = t["vitals"].where(F.col("VitalType") == O2_TYPE)
    m = map_categories(o2, t["device_map"], on="MeasureTXT")
    return m.select("StudyID", "EncounterID", "HoursSinceAdmit", "code", F.lit(0.0).alias("value"))


def vital_readings(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    """Numeric vitals (type = code = VitalType, value parsed strictly) and mapped oxygen devices."""
    cfg = cfg or EpisodeConfig()
    v = t["vitals"]
    numeric = F.col("VitalType") != O2_TYPE
    if cfg.vital_types is not None:
        numeric &= F.col("VitalType").isin(list(cfg.vital_types))
    num = v.where(numeric).select(
        "StudyID", "EncounterID", "HoursSinceAdmit", F.col("VitalType").alias("type"),
        F.col("VitalType").alias("code"), parse_plain_number("MeasureTXT").alias("value"))
    if cfg.vital_types is not None and O2_TYPE not in cfg.vital_types:
        return num
    o2 = o2_device_readings(t).select("StudyID", "EncounterID", "HoursSinceAdmit", F.lit(O2_TYPE).alias("type"),
                                      "code", "value")
    return num.unionByName(o2)


def tiled_vitals(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    """In-stay vital readings with their bin. Bins don't depend on the period width, so all settings of a
    job share the readings, which are joined with their stays, binned and stored once."""
    cfg = cfg or EpisodeConfig()
    tiled = t.derived(("tiled_vitals", cfg.vital_types), lambda: _tiled_vitals(t, cfg))
    return tiled.withColumn("period", period_bucket("HoursSinceAdmit", cfg.aggregation_hours))


def _tiled_vitals(t: Tables, cfg: EpisodeConfig) -> DataFrame:
    rows = in_stay(t, vital_readings(t, cfg), "HoursSinceAdmit").drop(
        "admitted", "discharged", "event_time").checkpoint(eager=True)
    num = rows.where(F.col("type") != O2_TYPE)
    tiled = quantile_tiles(num, ["type", "code"], "value", 10, ["StudyID", "EncounterID", "HoursSinceAdmit"],
                           tile_col="value_group")
    # Each device category is a single bin, so its rows need no ranking.
    o2 = rows.where(F.col("type") == O2_TYPE).withColumn("value_group", F.lit(1))
    return tiled.unionByName(o2).checkpoint(eager=True)


def vitals_decile_vocab(tiled: DataFrame) -> DataFrame:
    v = vc.measurement_quantile_vocab(tiled, ["type", "code"], value="value", tile_col="value_group",
                                      entity="EncounterID")
    return v.select("type", "code", "value_group", F.col("lower_bound").alias("lower_value"),
                    F.col("upper_bound").alias("upper_value"), "encounters")


def vitals_decile_bounds_approx(t: Tables, cfg: EpisodeConfig | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate decile cut points per numeric vital type (one pass, bounded memory per group)."""
    cfg = cfg or EpisodeConfig()
    rows = in_stay(t, vital_readings(t, cfg), "HoursSinceAdmit").where(
        (F.col("type") != O2_TYPE) & F.col("value").isNotNull())
    qs = [i / 10 for i in range(1, 10)]
    g = rows.groupBy(F.col("type").alias("VitalType")).agg(F.percentile_approx("value", qs, accuracy).alias("_c"))
    return g.select("VitalType", F.posexplode("_c").alias("_i", "cut")).select(
        "VitalType", (F.col("_i") + 1).cast("int").alias("q"), "cut")


# ---------------------------------------------------------------- coded sources

def in_stay_diagnoses(t: Tables) -> DataFrame:
    j = in_stay(t, t["stay_diagnoses"], "HoursSinceAdmit")
    j = j.select(F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id"),
                 F.col("HoursSinceAdmit").alias("hours_since_admit"), F.col("ICD10CD").alias("code"))
    return describe_codes(j, t["code_dictionary"], code="code", system="ICD10", default="")


def procedure_events(t: Tables, default_description: str | None = None, per_stay: bool = False) -> DataFrame:
    """In-stay procedures, one per (encounter, hour offset, code), keeping the smallest description.

    The extract has no patient column; where patients share an encounter id, the smallest counts, or
    each with ``per_stay``. The procedures of each stay are stored once per job for both forms."""
    def build() -> DataFrame:
        j = in_stay(t, t["stay_procedures"], "HoursSinceAdmit_order", by_encounter_only=True)
        return j.groupBy("patient_id", F.col("EncounterID").alias("encounter_id"), F.col("HoursSinceAdmit_order").alias("hours_since_admit"),
                         F.col("ProcedureCD").alias("code")).agg(F.min("ProcedureDSC").alias("description")).checkpoint(eager=True)
    g = t.derived("procedure_events", build)
    if not per_stay:
        g = g.groupBy("encounter_id", "hours_since_admit", "code").agg(
            F.min("description").alias("description"), F.min("patient_id").alias("patient_id"))
    if default_description is not None:
        g = g.withColumn("description", F.coalesce("description", F.lit(default_description)))
    return g


def medication_events(t: Tables, default_description: str | None = "") -> DataFrame:
    j = in_stay(t, t["stay_medications"], "HoursSinceAdmit")
    g = j.groupBy(F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id"),
                  F.col("HoursSinceAdmit").alias("hours_since_admit"),
                  F.col("PharmaceuticalSubclassCD").alias("code")
                  ).agg(F.min("PharmaceuticalSubclassDSC").alias("description"))
    if default_description is not None:
        g = g.withColumn("description", F.coalesce("description", F.lit(default_description)))
    return g


def prevalent_codes(t: Tables, events: DataFrame, share: float) -> DataFrame:
    pop = t["stays"].select("StudyID")
    e = events.withColumn("_stay", F.struct(*KEYS))
    return vc.prevalent_code_vocab(e, ["code", "description"], entity="patient_id", episode="_stay",
                                   population=pop, fraction=share)


def coded_events(t: Tables, source: str) -> DataFrame:
    """In-stay events of a coded source, stored once per job: vocabularies and tokens of all settings read them."""
    return t.derived(("coded_events", source), lambda: _coded_events(t, source).checkpoint(eager=True))


def _coded_events(t: Tables, source: str) -> DataFrame:
    if source == "diagnoses":
        return in_stay_diagnoses(t)
    if source == "procedures":
        return procedure_events(t, default_description="")
    if source == "medications":
        return medication_events(t, default_description="")
    raise ValueError(source)


def coded_vocab(t: Tables, source: str, cfg: EpisodeConfig | None = None) -> DataFrame:
    cfg = cfg or EpisodeConfig()
    return prevalent_codes(t, coded_events(t, source), getattr(cfg, f"{source}_share"))


# ---------------------------------------------------------------- static side

def static_category_vocab(t: Tables) -> DataFrame:
    specs = [
        {"type": "service", "code": "service_id", "code_default": "0", "description": "service_name",
         "description_default": "Unknown"},
        {"type": "disposition", "code": "discharge_category", "code_default": "Unknown"},
        {"type": "means_of_arrival", "code": "ma_id", "code_default": "0", "description": "ma_name",
         "description_default": "Unknown"},
        {"type": "race", "code": "race", "code_default": "Unknown"},
    ]
    return vc.categorical_vocab(conformed_stays(t), specs)


def stay_flag_vocab(t: Tables) -> DataFrame:
    raw = conformed_stays(t)
    m = vc.melt(raw, ["encounter_id"], {f: f for f in ep.FLAG_FEATURES}, value_type="int")
    v = vc.flag_vocab(m, entity="encounter_id", positive_only=True, count_col="encounters")
    return v.select(F.col("feature").alias("type"), F.col("feature").alias("description"), F.lit("1").alias("code"),
                    "encounters")


def stay_numeric_bins(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    """Equal-count bins of the stay numbers. Both the static vocabulary and the per-stay bin lookup
    read them, so they are fitted once per job and checkpointed (a few dozen rows)."""
    cfg = cfg or EpisodeConfig()
    return t.derived("stay_numeric_bins",
                     lambda: _stay_numeric_bins(t, cfg).checkpoint(eager=True))


def _stay_numeric_bins(t: Tables, cfg: EpisodeConfig) -> DataFrame:
    m = vc.melt(conformed_stays(t), ["encounter_id"], NUMERIC_SOURCES)
    v = vc.attribute_quantile_vocab(m, NUMERIC_TILES, tiebreak=["encounter_id"], entity="encounter_id",
                                    distinct_rows=True, tile_col="value_group", count_col="encounters")
    return v.select(F.col("feature").alias("type"), "value_group", F.col("lower_bound").alias("lower_value"),
                    F.col("upper_bound").alias("upper_value"), "encounters",
                    bin_label("value_group", "lower_bound", "upper_bound", name="feature").alias("label"))


def stay_static_bin_lookup(t: Tables, cfg: EpisodeConfig | None = None, bins: DataFrame | None = None) -> DataFrame:
    """Each stay's numbers in their bins, those of the same stays unless others are given."""
    cfg = cfg or EpisodeConfig()
    per_stay = conformed_stays(t).groupBy(*KEYS).agg(*[F.max(c).alias(f) for f, c in NUMERIC_SOURCES.items()])
    m = vc.melt(per_stay, KEYS, {f: f for f in NUMERIC_SOURCES}, feature_col="type")
    bins = stay_numeric_bins(t, cfg) if bins is None else bins
    return asof_bin_lookup(m, bins, keys=["type"], value="value", lower="lower_value", tile="value_group",
                           out_col="value_group").select(*KEYS, "type", "value", "value_group")


def static_vocab(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    """The episode static vocabulary: categories, flags, numeric bins in one id space."""
    cfg = cfg or EpisodeConfig()
    cats = static_category_vocab(t).where(F.col("type").isin(list(cfg.static_categories)))
    rank = F.coalesce(*[F.when(F.col("type") == c, F.lit(i)) for i, c in enumerate(CATEGORY_ORDER)])
    cats = cats.withColumn("_o", rank)
    flags = stay_flag_vocab(t).withColumn("_o", F.lit(0))
    nums = stay_numeric_bins(t, cfg).select(
        "type", F.col("label").alias("description"), F.col("value_group").cast("string").alias("code"),
        "lower_value", "upper_value", "encounters", F.col("value_group").alias("_vg"))
    v = vc.combine_vocabs([cats, flags, nums], ["_o", "type", "_vg", "code"])
    return v.select("id", "type", "description", "code", F.col("lower_value").cast("double"),
                    F.col("upper_value").cast("double"), F.col("encounters").cast("long"))


def stay_category_codes(t: Tables, cfg: EpisodeConfig) -> DataFrame:
    raw = conformed_stays(t)
    items = {
        "service": F.coalesce(F.col("service_id").cast("string"), F.lit("0")),
        "disposition": F.coalesce(F.col("discharge_category"), F.lit("Unknown")),
        "means_of_arrival": F.coalesce(F.col("ma_id").cast("string"), F.lit("0")),
        "race": F.coalesce(F.col("race"), F.lit("Unknown")),
    }
    arr = F.array(*[F.struct(F.lit(k).alias("type"), items[k].alias("code")) for k in cfg.static_categories])
    return raw.select(*KEYS, F.inline(arr)).distinct()


def episode_static_tokens(t: Tables, cfg: EpisodeConfig | None = None, vocab: DataFrame | None = None) -> DataFrame:
    """Sorted static token ids per stay: categories seen, flags that are ever 1, numeric bins."""
    cfg = cfg or EpisodeConfig()
    vocab = vocab if vocab is not None else static_vocab(t, cfg)
    cons = ep.consolidate_episodes(conformed_stays(t))
    flags = vc.melt(cons, KEYS, {f: f for f in ep.FLAG_FEATURES}, value_type="int", feature_col="type").where(
        F.col("value") == 1).select(*KEYS, "type", F.lit("1").alias("code"))
    nums = stay_static_bin_lookup(t, cfg).select(*KEYS, "type", F.col("value_group").cast("string").alias("code"))
    pairs = stay_category_codes(t, cfg).unionByName(flags).unionByName(nums)
    v = small_side(vocab.select("type", "code", "id"))
    enc = pairs.join(v, ["type", "code"], "inner")
    return sq.token_sets(enc, KEYS[::-1], token="id", out_col="static_features").select(*KEYS, "static_features")


# ---------------------------------------------------------------- dynamic side

def dynamic_parts(t: Tables, cfg: EpisodeConfig) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per enabled source: (token-ready rows, vocabulary part). Settings that agree on a source share its part."""
    def fitted(source: str, setting, build) -> DataFrame:
        return t.derived(("vocabulary", source, setting), lambda: build().checkpoint(eager=True))
    parts = {}
    if "labs" in cfg.sources:
        tl = tiled_labs(t, cfg).select(F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id"),
                                       F.lit("labs").alias("type"), "code", "value_group", "period")
        lv = fitted("labs", cfg.labs_share, lambda: lab_decile_vocab(tiled_labs(t, cfg))).select(F.lit("labs").alias("type"), F.col("code").alias("description"),
                                                         "code", "value_group", "lower_value", "upper_value", "encounters")
        parts["labs"] = (tl, lv)
    if "vitals" in cfg.sources:
        tv = tiled_vitals(t, cfg)
        rows = tv.select(F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id"), "type",
                         "code", "value_group", "period")
        vv = fitted("vitals", cfg.vital_types, lambda: vitals_decile_vocab(tv)).select("type", F.col("code").alias("description"), "code", "value_group",
                                            "lower_value", "upper_value", "encounters")
        parts["vitals"] = (rows, vv)
    for src in ("diagnoses", "procedures", "medications"):
        if src in cfg.sources:
            ev = coded_events(t, src)
            # Where patients share an encounter id, a procedure is an event of each stay that it falls into.
            each = procedure_events(t, default_description="", per_stay=True) if src == "procedures" else ev
            rows = each.select(*KEYS, F.lit(src).alias("type"), "code", "description",
                             period_bucket("hours_since_admit", cfg.aggregation_hours).alias("period"))
            share = getattr(cfg, f"{src}_share")
            voc = fitted(src, share, lambda: prevalent_codes(t, ev, share)).select(
                F.lit(src).alias("type"), "description", "code", F.lit(None).cast("int").alias("value_group"),
                F.lit(None).cast("double").alias("lower_value"), F.lit(None).cast("double").alias("upper_value"),
                "encounters")
            parts[src] = (rows, voc)
    return parts


def dynamic_vocab(parts: dict) -> DataFrame:
    v = vc.combine_vocabs([p[1] for p in parts.values()], ["type", "code", "value_group", "description"])
    return v.select("id", "type", "description", "code", F.col("value_group").cast("int"), "lower_value",
                    "upper_value", F.col("encounters").cast("long"))


def token_sequences(parts: dict, vocab: DataFrame, first_period: int | None = None) -> DataFrame:
    """Each stay's tokens as a sparse sequence: the smallest token per period and code for every source.

    A coded event takes the first entry of its code, however its description is spelled. Codes are numbered, so
    that no text but the stay's key is gathered."""
    same_code = Window.partitionBy("code")
    v = small_side(vocab.select("id", "type", "code", "value_group", F.min("id").over(same_code).cast("long").alias("_code")))
    out = None
    for i, (src, (rows, _)) in enumerate(parts.items()):
        if src in ("labs", "vitals"):
            enc = rows.join(v, ["type", "code", "value_group"], "inner")
        else:
            first = v.where(F.col("type") == src).groupBy("type", "code").agg(F.min("id").alias("id"), F.min("_code").alias("_code"))
            enc = rows.join(first, ["type", "code"])
        enc = enc.select(*KEYS, "period", (F.col("_code") * len(parts) + i).alias("_code"), "id")
        out = enc if out is None else out.unionByName(enc)
    # The stay's number comes first: texts that begin alike are slow to compare.
    return sq.sparse_sequences(out, KEYS[::-1], period="period", code="_code", token="id", first_period=first_period).select(
        *KEYS, "dynamic_features", "periods")


def build_episode_dataset(t: Tables, cfg: EpisodeConfig | None = None) -> DatasetBundle:
    """The whole episode job as lazy frames (vocabularies are checkpointed when first encoded)."""
    cfg = cfg or EpisodeConfig()
    # The static side depends on the categories alone, so settings that agree on them share it.
    chosen = tuple(cfg.static_categories)
    svocab = t.derived(("static_vocab", chosen), lambda: static_vocab(t, cfg).checkpoint(eager=True))
    static = t.derived(("static_tokens", chosen), lambda: episode_static_tokens(t, cfg, svocab).checkpoint(eager=True))
    parts = dynamic_parts(t, cfg)
    dvocab = dynamic_vocab(parts).checkpoint(eager=True)
    seqs = token_sequences(parts, dvocab)
    cons = ep.consolidate_episodes(conformed_stays(t)).select(
        *KEYS, "admitted", "in_30", duration_periods("admitted", "discharged", cfg.aggregation_hours).alias("duration"))
    samples = static.join(seqs, KEYS, "inner").join(cons, KEYS, "inner")
    samples = key_ids(samples.checkpoint(eager=True), KEYS, ["admitted"] + KEYS)
    data = samples.select("idx", *KEYS, "static_features", "dynamic_features", "periods", "duration", "in_30")
    target = data.select("idx", F.col("in_30").alias("target"))
    return DatasetBundle(data.drop("in_30"), target, svocab, dvocab)


def padded_batches(t: Tables, cfg: EpisodeConfig | None = None, size: int = 32) -> DataFrame:
    """Stays with any token as a model reads them: in batches of ``size`` by admission, one token list per period
    up to the batch's longest stay, and a mask of the stay's own periods. Period -1 counts as 0."""
    cfg = cfg or EpisodeConfig()
    parts = dynamic_parts(t, cfg)
    vocab = dynamic_vocab(parts).checkpoint(eager=True)
    stays = ep.consolidate_episodes(conformed_stays(t)).select(
        *KEYS, "admitted", F.col("in_30").cast("int").alias("target"),
        (duration_periods("admitted", "discharged", cfg.aggregation_hours) + 1).cast("int").alias("length"))
    samples = token_sequences(parts, vocab, first_period=0).join(stays, KEYS).checkpoint(eager=True)
    numbered = key_ids(samples, KEYS, ["admitted"] + KEYS).withColumn("batch", F.floor((F.col("idx") - 1) / size).cast("long"))
    return pad_and_mask(numbered, length="length", batch="batch").select(
        "idx", *KEYS, "batch", "target", "length", dense_steps("periods", "dynamic_features", "padded").alias("steps"), "mask")


def event_stack(t: Tables) -> DataFrame:
    """All in-stay events of the five sources in one long table with a source tag.

    Nothing is merged here: a procedure whose encounter id belongs to several patients' stays is an
    event of each stay that it falls into."""
    labs = in_stay(t, t["stay_labs"], "HoursSinceAdmit").select(
        F.lit("labs").alias("source"), F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id"),
        F.col("HoursSinceAdmit").alias("hours_since_admit"), F.col("componentCommonNM").alias("code"),
        F.col("NVal").alias("value"))
    vit = in_stay(t, vital_readings(t), "HoursSinceAdmit").select(
        F.lit("vitals").alias("source"), F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id"),
        F.col("HoursSinceAdmit").alias("hours_since_admit"), "code", "value")
    dx = in_stay(t, t["stay_diagnoses"], "HoursSinceAdmit").select(
        F.lit("diagnoses").alias("source"), F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id"),
        F.col("HoursSinceAdmit").alias("hours_since_admit"), F.col("ICD10CD").alias("code"),
        F.lit(None).cast("double").alias("value"))
    px = in_stay(t, t["stay_procedures"], "HoursSinceAdmit_order", by_encounter_only=True).select(
        F.lit("procedures").alias("source"), "patient_id", F.col("EncounterID").alias("encounter_id"),
        F.col("HoursSinceAdmit_order").alias("hours_since_admit"), F.col("ProcedureCD").alias("code"),
        F.lit(None).cast("double").alias("value"))
    md = in_stay(t, t["stay_medications"], "HoursSinceAdmit").select(
        F.lit("medications").alias("source"), F.col("StudyID").alias("patient_id"),
        F.col("EncounterID").alias("encounter_id"), F.col("HoursSinceAdmit").alias("hours_since_admit"),
        F.col("PharmaceuticalSubclassCD").alias("code"), F.lit(None).cast("double").alias("value"))
    return labs.unionByName(vit).unionByName(dx).unionByName(px).unionByName(md)


def stay_durations(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    cfg = cfg or EpisodeConfig()
    return stay_intervals(t).select(*KEYS, whole_hours("admitted", "discharged").alias("hours"),
                                    duration_periods("admitted", "discharged", cfg.aggregation_hours).alias("duration"))


def label_audit(t: Tables, days: int = 30) -> DataFrame:
    """Per stay, the readmission label and the days since the last stay as the stays themselves give them,
    beside the delivered ones."""
    stays = conformed_stays(t).groupBy(*KEYS).agg(
        F.min("admitted").alias("admitted"), F.max("discharged").alias("discharged"), F.max("in_30").cast("int").alias("delivered"),
        F.max("days_from_last").alias("delivered_days"))
    s = ep.neighbour_stays(stays)
    soon = F.col("next_admitted") <= F.col("discharged") + F.make_dt_interval(F.lit(days))
    readmitted = F.when(F.col("discharged").isNotNull(), F.coalesce(soon, F.lit(False)).cast("int"))
    since = F.timestamp_diff("MICROSECOND", F.col("last_discharged"), F.col("admitted")) / F.lit(86400e6)
    return s.select(*KEYS, "next_admitted", readmitted.alias("readmitted"), "delivered", (readmitted == F.col("delivered")).alias("agrees"),
                    since.alias("days_since_last"), "delivered_days")


# ---------------------------------------------------------------- stays after a cut-off date

def stays_by_admission(t: Tables, cut: str) -> tuple[Tables, Tables]:
    """The tables with the stays admitted before a date only, and with the others only."""
    old = stay_intervals(t).where(F.col("admitted") < F.lit(cut).cast("timestamp_ntz")).select(
        F.col("patient_id").alias("StudyID"), F.col("encounter_id").alias("PatientEncounterID"))
    keys = ["StudyID", "PatientEncounterID"]
    return (t.replaced(stays=t["stays"].join(old, keys, "left_semi")),
            t.replaced(stays=t["stays"].join(old, keys, "left_anti")))


def bin_vocab(t: Tables, cfg: EpisodeConfig | None = None) -> DataFrame:
    """Every code that the stays' events can be encoded with: the bins of labs and vitals, one bin else."""
    cfg = cfg or EpisodeConfig()
    bins = lambda df, source: df.select(F.lit(source).alias("source"), "code", "value_group", "lower_value")
    parts = bins(lab_decile_vocab(tiled_labs(t, cfg)), "labs").unionByName(bins(vitals_decile_vocab(tiled_vitals(t, cfg)), "vitals"))
    for source in ("diagnoses", "procedures", "medications"):
        codes = coded_vocab(t, source, cfg).select("code").distinct()
        parts = parts.unionByName(codes.select(F.lit(source).alias("source"), "code", F.lit(1).alias("value_group"),
                                               F.lit(0.0).alias("lower_value")))
    return parts


def encode_events(t: Tables, vocab: DataFrame, cfg: EpisodeConfig | None = None) -> DataFrame:
    """Lowest bin per stay, source, code and period of all in-stay events, by a fitted ``bin_vocab``.

    Events without an entry drop out, as do measurements below every bin."""
    cfg = cfg or EpisodeConfig()
    measured = F.col("source").isin("labs", "vitals")
    events = event_stack(t).withColumn("value", F.when(measured, F.col("value")).otherwise(0.0))
    hit = asof_bin_lookup(events, vocab, keys=["source", "code"], value="value", lower="lower_value", tile="value_group",
                          out_col="value_group")
    return hit.groupBy(*KEYS, "source", "code", period_bucket("hours_since_admit", cfg.aggregation_hours).alias("period")).agg(
        F.min("value_group").alias("value_group"))


def build_episode_datasets(t: Tables, configs: list[EpisodeConfig], folder: str) -> dict[str, DatasetBundle]:
    """Build one bundle per configuration over shared extracts and write each under its name, with the
    code dictionary beside it; the bundles are returned as read back."""
    return {cfg.name: store_dataset(build_episode_dataset(t, cfg), f"{folder}/{cfg.name}", t["code_dictionary"])
            for cfg in configs}
