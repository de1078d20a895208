"""Typed readers for the intensive-care tables.

Every table is read under an explicit schema so that codes stay strings,
times stay zone-less timestamps and a drifting file fails loudly instead of
being re-inferred. Parquet is the default layout; any table can also come
from a catalog name or a JDBC source through ``scan_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The seventeen comorbidity flags of an admission, in stored order.
COMORBIDITY_FLAGS = [
    "congestive_heart_failure", "cardiac_arrhythmias", "valvular_disease",
    "pulmonary_circulation", "peripheral_vascular", "hypertension", "paralysis",
    "other_neurological", "chronic_pulmonary", "diabetes_uncomplicated",
    "diabetes_complicated", "hypothyroidism", "renal_failure", "liver_disease",
    "lymphoma", "metastatic_cancer", "solid_tumor",
]

# First-day laboratory extremes kept per stay.
FIRST_DAY_LABS = [
    "albumin_min", "bicarbonate_min", "bilirubin_max", "creatinine_max",
    "chloride_max", "hematocrit_min", "hemoglobin_min", "platelet_min",
    "potassium_max", "ptt_min", "sodium_max",
]

# Infection-source flags entered by hand after chart review.
SOURCE_FLAGS = [
    "source_pulm", "source_urogyn", "source_neuro", "source_dig", "source_ost",
    "source_ent", "source_card", "source_skin", "source_other",
]

SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", L), ("gender", S), ("dob", TS), ("dod", TS),
                        ("expire_flag", I)),
    "admissions": _schema(("hadm_id", L), ("subject_id", L), ("admittime", TS),
                          ("dischtime", TS), ("admission_type", S),
                          *[(c, I) for c in COMORBIDITY_FLAGS]),
    "icustays": _schema(("icustay_id", L), ("subject_id", L), ("hadm_id", L),
                        ("first_careunit", S), ("first_wardid", I), ("intime", TS),
                        ("outtime", TS), ("age", D), ("icustay_seq", I), ("los_icu", D),
                        ("los_hospital", D)),
    "labevents": _schema(("row_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", I),
                         ("charttime", TS), ("storetime", TS), ("value", S),
                         ("valuenum", D), ("valueuom", S)),
    "microbiologyevents": _schema(("row_id", L), ("subject_id", L), ("hadm_id", L),
                                  ("chartdate", TS), ("charttime", TS),
                                  ("spec_type_desc", S), ("org_name", S), ("ab_name", S),
                                  ("interpretation", S)),
    "prescriptions": _schema(("row_id", L), ("subject_id", L), ("hadm_id", L),
                             ("icustay_id", L), ("startdate", TS), ("enddate", TS),
                             ("drug_type", S), ("drug", S), ("route", S)),
    "diagnoses_icd": _schema(("row_id", L), ("subject_id", L), ("hadm_id", L),
                             ("seq_num", I), ("icd9_code", S)),
    "d_icd_diagnoses": _schema(("icd9_code", S), ("short_title", S), ("long_title", S)),
    "therapy_episodes": _schema(("episode_id", L), ("icustay_id", L), ("therapy", S),
                                ("episode_num", I), ("starttime", TS), ("endtime", TS),
                                ("duration_hours", D), ("rate", D)),
    "stay_scores": _schema(("icustay_id", L), ("sofa", I), ("sapsii", I), ("apsiii", I),
                           ("rrt", I), ("weight", D), ("height", D),
                           *[(c, D) for c in FIRST_DAY_LABS]),
    "source_labels": _schema(("icustay_id", L), *[(c, I) for c in SOURCE_FLAGS]),
    "review_exclusions": _schema(("line", S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def scan_table(spark: SparkSession, source: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a table from a folder, the catalog or a JDBC source.

    ``fmt="parquet"`` reads ``source/name.parquet``; ``fmt="catalog"`` reads
    the catalog table ``name``; ``fmt="jdbc"`` reads table ``name`` at the URL
    ``source`` (pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``options`` for a parallel read). Columns are cast to
    ``schema`` when one is given.
    """
    schema = schema or SCHEMAS.get(name)
    if fmt == "catalog":
        df = spark.table(name)
    elif fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", name)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load()
    else:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(table_path(source, name))
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).icustays``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.base, name)
        raise AttributeError(name)
