"""The stored cohort-flag table, kept current by merging instead of rebuilding.

Each stored row carries a fingerprint of the inputs its flags were computed
from: the stay row, its scores, therapy episodes and orders, its
admission's cultures and its subject's blood-gas results. A refresh
computes fingerprints over the current tables (one cheap aggregate per
table), recomputes flags only for stays whose fingerprint changed or that
are new, and merges them by ``icustay_id``; stays that disappeared are
removed and all others keep their stored rows untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans import constants as K
from vitalspark.plans.study import Study
from vitalspark.sources.tables import SCHEMAS, Tables
from vitalspark.streaming.upsert import create_table, read_table, table_exists, upsert

FLAG_COLUMNS = ["icustay_id", "flag_include", "flag_infection", "flag_sepsis", "flag_shock"]


def _digest(df: DataFrame, key: str, name: str) -> DataFrame:
    cols = [F.col(c) for c in df.columns]
    h = F.pmod(F.xxhash64(*cols), F.lit(2_147_483_647))
    return df.groupBy(key).agg(F.sum(h).alias(f"{name}_h"), F.count(F.lit(1)).alias(f"{name}_n"))


def input_fingerprints(t: Tables) -> DataFrame:
    """One fingerprint per stay over every input its flags read."""
    stays = t.icustays
    base = stays.select("icustay_id", "subject_id", "hadm_id",
                        F.xxhash64(*[F.col(c) for c in stays.columns]).alias("stay_h"))
    labs = t.labevents.where(F.col("itemid").between(*K.GAS_ITEM_RANGE))
    parts = [
        (_digest(t.stay_scores, "icustay_id", "scores"), "icustay_id"),
        (_digest(t.therapy_episodes, "icustay_id", "therapy"), "icustay_id"),
        (_digest(t.prescriptions.where(F.col("icustay_id").isNotNull()), "icustay_id", "orders"), "icustay_id"),
        (_digest(t.microbiologyevents, "hadm_id", "cultures"), "hadm_id"),
        (_digest(labs, "subject_id", "labs"), "subject_id"),
    ]
    out = base
    names = ["stay_h"]
    for df, key in parts:
        out = out.join(df, key, "left")
        names += [c for c in df.columns if c != key]
    fp = F.xxhash64(*[F.coalesce(F.col(c).cast("long"), F.lit(-1)) for c in names])
    return out.select("icustay_id", "subject_id", "hadm_id", fp.alias("fingerprint"))


class _Shuffled(Tables):
    """The tables of a folder, whole or cut to the inputs of some stays.

    All of them grow with the number of stays. So their joins shuffle both
    sides, and none is collected on the driver to be copied to every executor.
    """

    def __init__(self, spark: SparkSession, base: str, stays: DataFrame | None = None):
        super().__init__(spark, base)
        self._stays = stays

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = super().__getattr__(name)
        keys = {"icustays": "icustay_id", "stay_scores": "icustay_id", "therapy_episodes": "icustay_id",
                "prescriptions": "icustay_id", "microbiologyevents": "hadm_id", "labevents": "subject_id"}
        key = keys.get(name)
        if key is not None and self._stays is not None:
            df = df.join(self._stays.select(key).distinct().hint("merge"), key, "left_semi")
        return df.hint("merge")


def flags_for(spark: SparkSession, base: str, stays: DataFrame | None = None) -> DataFrame:
    """Cohort flags with input fingerprints, for all stays or only ``stays``, which have theirs already."""
    s = Study(spark, base)
    s.t = _Shuffled(spark, base, stays)
    for name in ("infection", "gas_extremes", "vasopressors"):
        setattr(s, name, getattr(s, name).hint("merge"))
    fps = input_fingerprints(s.t) if stays is None else stays
    return s.cohort_flags.join(fps.select("icustay_id", "fingerprint").hint("merge"), "icustay_id", "inner")


def build_flag_table(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write the flag table of the tables in ``base`` from scratch."""
    create_table(flags_for(spark, base), path, ["icustay_id"])
    return read_table(spark, path)


def refresh_flag_table(spark: SparkSession, base: str, path: str) -> dict:
    """Merge the flags of new and changed stays into the stored table; drop vanished stays."""
    if not table_exists(spark, path):
        build_flag_table(spark, base, path)
        return {"recomputed": -1, "removed": 0}
    now = input_fingerprints(_Shuffled(spark, base))
    stored = read_table(spark, path).select("icustay_id", F.col("fingerprint").alias("_stored"))
    cmp = now.join(stored.hint("merge"), "icustay_id", "left")
    changed = cmp.where(F.col("_stored").isNull() | (F.col("_stored") != F.col("fingerprint"))) \
        .select("icustay_id", "subject_id", "hadm_id", "fingerprint").persist()
    removed = stored.join(now.select("icustay_id").hint("merge"), "icustay_id", "left_anti").select("icustay_id").persist()
    n_changed, n_removed = changed.count(), removed.count()
    if n_changed or n_removed:
        fresh = flags_for(spark, base, changed) if n_changed else None
        if fresh is None:
            fresh = read_table(spark, path).limit(0)
        upsert(spark, path, fresh.select(*FLAG_COLUMNS, "fingerprint"), ["icustay_id"],
               deletes=removed if n_removed else None)
    changed.unpersist()
    removed.unpersist()
    return {"recomputed": n_changed, "removed": n_removed}


def read_flags(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*FLAG_COLUMNS)
