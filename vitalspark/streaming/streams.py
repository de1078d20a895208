"""Incremental stage tables fed by Structured Streaming.

Each stream reads new result files as they land, and ``foreachBatch``
upserts the affected keys into a keyed Parquet table (``upsert``). The
table itself is the state: results may arrive arbitrarily late, so no
watermark could ever drop a panel, and keeping it in Spark's state store
would tie its size to executor memory. Source offsets live in the query's
checkpoint folder, and every merge is idempotent, so a restart neither
loses nor repeats input.

* ``run_gas_panel_stream``: lab results -> wide gas panels per (subject, time).
* ``run_exposure_stream``: the same panels, then the time-weighted first-day
  pO2 of every stay of a subject whose panels changed.
* ``run_infection_stream``: cultures and orders -> per-stay infection state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans import constants as K
from vitalspark.plans.study import PANEL_KEY, arterial_panels, gas_panels
from vitalspark.operators import temporal
from vitalspark.functions.columns import flag, non_empty, plus_hours, contains_any
from vitalspark.sources.tables import SCHEMAS
from vitalspark.streaming.upsert import create_table, read_table, upsert

PANEL_MERGE = {c: "max" for c in K.PANEL_COLUMNS}


def lab_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["labevents"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query_df: DataFrame, handler, checkpoint: str, name: str):
    q = (query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def merge_panels(spark: SparkSession, batch: DataFrame, panel_table: str) -> DataFrame:
    """Upsert the batch's partial panels (column-wise maximum); returns the batch's panel keys."""
    partial = gas_panels(batch)
    upsert(spark, panel_table, partial, PANEL_KEY, combine=PANEL_MERGE)
    return partial.select(*PANEL_KEY)


def run_gas_panel_stream(spark: SparkSession, source: str, panel_table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process every lab-result file available under ``source``; return the panel table."""
    def handle(batch: DataFrame, epoch: int) -> None:
        merge_panels(spark, batch, panel_table)

    _run(lab_stream(spark, source, files_per_batch), handle, checkpoint, "gas_panels")
    return read_table(spark, panel_table)


def init_exposure_table(spark: SparkSession, stays: DataFrame, exposure_table: str) -> None:
    """Every stay starts with no readings."""
    create_table(stays.select("icustay_id", F.lit(0).cast("bigint").alias("n_readings"),
                              F.lit(None).cast("double").alias("twavg_po2")),
                 exposure_table, ["icustay_id"])


def recompute_exposure(spark: SparkSession, subjects: DataFrame, stays: DataFrame,
                       panel_table: str, tail: str = "drop") -> DataFrame:
    """Time-weighted first-day pO2 of the stays of ``subjects``, from the stored panels."""
    subs = subjects.select("subject_id").distinct()
    panels = read_table(spark, panel_table).join(subs, "subject_id", "left_semi")
    their_stays = stays.join(subs, "subject_id", "left_semi")
    readings = arterial_panels(panels, their_stays).select("icustay_id", "charttime", "po2")
    return temporal.time_weighted_average(
        readings, their_stays.select("icustay_id", "intime"), "icustay_id", "intime", "charttime",
        "po2", horizon_hours=K.FIRST_DAY_HOURS, tail=tail, out="twavg_po2")


def run_exposure_stream(spark: SparkSession, source: str, stays: DataFrame, panel_table: str,
                        exposure_table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep each stay's time-weighted first-day pO2 current as lab results land.

    A late reading before earlier ones changes that stay's weights, so the
    stays of every subject touched by a batch are recomputed from the
    stored panels and replaced.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        keys = merge_panels(spark, batch, panel_table)
        fresh = recompute_exposure(spark, keys, stays, panel_table)
        upsert(spark, exposure_table, fresh, ["icustay_id"])

    _run(lab_stream(spark, source, files_per_batch), handle, checkpoint, "exposure")
    return read_table(spark, exposure_table)


INFECTION_MERGE = {"culture": "max", "culture_time": "min", "culture_positive": "max",
                   "atb_time": "min"}


def init_infection_table(spark: SparkSession, stays: DataFrame, infection_state: str) -> None:
    create_table(stays.select("icustay_id", F.lit(0).alias("culture"),
                              F.lit(None).cast("timestamp_ntz").alias("culture_time"),
                              F.lit(0).alias("culture_positive"),
                              F.lit(None).cast("timestamp_ntz").alias("atb_time")),
                 infection_state, ["icustay_id"])


def _event_stream(spark: SparkSession, micro_source: str, order_source: str,
                  files_per_batch: int | None) -> DataFrame:
    def reader(name):
        r = spark.readStream.schema(SCHEMAS[name])
        return r.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else r
    micro = reader("microbiologyevents").parquet(micro_source).select(
        F.lit("culture").alias("kind"), "hadm_id", F.lit(None).cast("long").alias("icustay_id"),
        "charttime", "chartdate", "org_name", F.lit(None).cast("timestamp_ntz").alias("startdate"),
        F.lit(None).cast("string").alias("drug_type"), F.lit(None).cast("string").alias("route"),
        F.lit(None).cast("string").alias("drug"))
    orders = reader("prescriptions").parquet(order_source).select(
        F.lit("order").alias("kind"), "hadm_id", "icustay_id",
        F.lit(None).cast("timestamp_ntz").alias("charttime"),
        F.lit(None).cast("timestamp_ntz").alias("chartdate"), F.lit(None).cast("string").alias("org_name"),
        "startdate", "drug_type", "route", "drug")
    return micro.unionByName(orders)


def infection_partials(batch: DataFrame, stays: DataFrame, matching_only: bool = False) -> DataFrame:
    """Per-stay partial culture and order aggregates of one batch."""
    s = stays.select("icustay_id", "hadm_id", "intime")
    cultures = batch.where(F.col("kind") == "culture").select("hadm_id", "charttime", "chartdate", "org_name")
    lo, hi = plus_hours("intime", -K.CULTURE_WINDOW_HOURS), plus_hours("intime", K.CULTURE_WINDOW_HOURS)
    near = cultures.join(s, "hadm_id", "inner").where(
        F.col("charttime").between(lo, hi) | F.col("chartdate").between(lo, hi))
    c = near.groupBy("icustay_id").agg(
        F.lit(1).alias("culture"), F.min(F.coalesce("charttime", "chartdate")).alias("culture_time"),
        F.max(flag(non_empty("org_name"))).alias("culture_positive"),
        F.lit(None).cast("timestamp_ntz").alias("atb_time"))
    orders = batch.where((F.col("kind") == "order") & F.col("drug_type").isin(K.ORDER_TYPES)
                         & F.col("route").isin(K.ORDER_ROUTES))
    if matching_only:
        orders = orders.where(contains_any("drug", K.ANTI_INFECTIVE_TERMS))
    o = orders.join(s.select("icustay_id"), "icustay_id", "left_semi").groupBy("icustay_id").agg(
        F.lit(None).cast("int").alias("culture"), F.lit(None).cast("timestamp_ntz").alias("culture_time"),
        F.lit(None).cast("int").alias("culture_positive"), F.min("startdate").alias("atb_time"))
    # One row per stay, as the upsert requires.
    return c.unionByName(o).groupBy("icustay_id").agg(
        F.max("culture").alias("culture"), F.min("culture_time").alias("culture_time"),
        F.max("culture_positive").alias("culture_positive"), F.min("atb_time").alias("atb_time"))


def infection_flags(state: DataFrame) -> DataFrame:
    """Derive order timing and the infection flag from the per-stay state."""
    ct, at = F.col("culture_time"), F.col("atb_time")
    ontime = ((at > ct) & (at <= plus_hours(ct, K.ORDER_AFTER_CULTURE_HOURS))) | \
             ((at < ct) & (ct <= plus_hours(at, K.ORDER_BEFORE_CULTURE_HOURS)))
    return state.select("icustay_id", F.col("culture").cast("int"), "culture_time",
                        F.col("culture_positive").cast("int"), flag(ontime).alias("atb_ontime"),
                        flag((F.col("culture") == 1) & ontime).alias("infection"))


def run_infection_stream(spark: SparkSession, micro_source: str, order_source: str, stays: DataFrame,
                         infection_state: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep each stay's suspected-infection status current as cultures and orders land."""
    def handle(batch: DataFrame, epoch: int) -> None:
        upsert(spark, infection_state, infection_partials(batch, stays), ["icustay_id"],
               combine=INFECTION_MERGE)

    _run(_event_stream(spark, micro_source, order_source, files_per_batch), handle, checkpoint, "infection")
    return infection_flags(read_table(spark, infection_state))
