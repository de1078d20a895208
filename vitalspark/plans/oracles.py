"""Plain-SQL statements of the results that SQL can state.

Each constant is a complete DuckDB query over the tables registered as
views under their own names. They are written independently of the Spark
jobs and serve as their cross-checks: same rows, same columns.
"""

from __future__ import annotations

from vitalspark.plans import constants as K

_NUM = ",\n  ".join(
    f"max(CASE WHEN itemid = {item} AND NOT isnan(valuenum) THEN valuenum END) AS {name}"
    for item, name in K.GAS_NUMERIC_ITEMS.items())
_TXT = ",\n  ".join(f"max(CASE WHEN itemid = {item} THEN value END) AS {name}"
                    for item, name in K.GAS_TEXT_ITEMS.items())
_PANEL_COLS = ", ".join(K.PANEL_COLUMNS)
_PANEL_COLS_G = ", ".join(f"g.{c}" for c in K.PANEL_COLUMNS)

GAS_PANELS_CTE = f"""
gas AS (
  SELECT subject_id, charttime,
  {_TXT},
  {_NUM}
  FROM labevents
  WHERE itemid BETWEEN {K.GAS_ITEM_RANGE[0]} AND {K.GAS_ITEM_RANGE[1]}
  GROUP BY subject_id, charttime
),
art AS (
  SELECT g.subject_id, i.icustay_id, g.charttime, {_PANEL_COLS_G}
  FROM gas g JOIN icustays i ON i.subject_id = g.subject_id
  WHERE g.specimen = '{K.ARTERIAL_SPECIMEN}'
)"""

ARTERIAL_GAS_PANELS_SQL = f"WITH {GAS_PANELS_CTE}\nSELECT * FROM art"

BOUNDED_GAS_PANELS_SQL = f"""WITH {GAS_PANELS_CTE}
SELECT a.* FROM art a JOIN icustays i ON i.icustay_id = a.icustay_id
WHERE a.charttime >= i.intime - INTERVAL 6 HOUR
  AND (i.outtime IS NULL OR a.charttime <= i.outtime)"""

EXTREMES_CTE = """
extremes AS (
  SELECT i.icustay_id, x.abg_count, x.lactate_max_firstday, x.pco2_max_firstday, x.ph_min_firstday
  FROM icustays i LEFT JOIN (
    SELECT a.icustay_id, count(*) AS abg_count,
      max(CASE WHEN a.charttime BETWEEN s.intime - INTERVAL 6 HOUR AND s.intime + INTERVAL 1 DAY
               THEN a.lactate END) AS lactate_max_firstday,
      max(CASE WHEN a.charttime BETWEEN s.intime - INTERVAL 6 HOUR AND s.intime + INTERVAL 1 DAY
               THEN a.pco2 END) AS pco2_max_firstday,
      min(CASE WHEN a.charttime BETWEEN s.intime - INTERVAL 6 HOUR AND s.intime + INTERVAL 1 DAY
               THEN a.ph END) AS ph_min_firstday
    FROM art a JOIN icustays s ON s.icustay_id = a.icustay_id
    GROUP BY a.icustay_id) x ON x.icustay_id = i.icustay_id
)"""

FIRST_DAY_GAS_EXTREMES_SQL = f"WITH {GAS_PANELS_CTE},{EXTREMES_CTE}\nSELECT * FROM extremes"

_ROUTES = ", ".join(f"'{r}'" for r in K.ORDER_ROUTES)
_TYPES = ", ".join(f"'{t}'" for t in K.ORDER_TYPES)
_TERMS = " OR ".join(f"lower(drug) LIKE '%{t}%'" for t in K.ANTI_INFECTIVE_TERMS)


def _infection_cte(matching_only: bool) -> str:
    atb_filter = f" AND ({_TERMS})" if matching_only else ""
    return f"""
cult AS (
  SELECT i.icustay_id, 1 AS culture,
    min(coalesce(m.charttime, m.chartdate)) AS culture_time,
    max(CASE WHEN m.org_name IS NOT NULL AND m.org_name <> '' THEN 1 ELSE 0 END) AS culture_positive
  FROM icustays i JOIN microbiologyevents m ON m.hadm_id = i.hadm_id
   AND (m.charttime BETWEEN i.intime - INTERVAL 1 DAY AND i.intime + INTERVAL 1 DAY
        OR m.chartdate BETWEEN i.intime - INTERVAL 1 DAY AND i.intime + INTERVAL 1 DAY)
  GROUP BY i.icustay_id
),
atb AS (
  SELECT icustay_id, min(startdate) AS atb_time FROM prescriptions
  WHERE drug_type IN ({_TYPES}) AND route IN ({_ROUTES}){atb_filter}
  GROUP BY icustay_id
),
infection AS (
  SELECT i.icustay_id,
    coalesce(c.culture, 0) AS culture, c.culture_time,
    coalesce(c.culture_positive, 0) AS culture_positive,
    CASE WHEN (a.atb_time > c.culture_time AND a.atb_time <= c.culture_time + INTERVAL 72 HOUR)
           OR (a.atb_time < c.culture_time AND c.culture_time <= a.atb_time + INTERVAL 24 HOUR)
         THEN 1 ELSE 0 END AS atb_ontime
  FROM icustays i LEFT JOIN cult c ON c.icustay_id = i.icustay_id
  LEFT JOIN atb a ON a.icustay_id = i.icustay_id
)"""


SUSPECTED_INFECTION_SQL = f"""WITH {_infection_cte(False)}
SELECT icustay_id, culture, culture_time, culture_positive, atb_ontime,
  CASE WHEN culture = 1 AND atb_ontime = 1 THEN 1 ELSE 0 END AS infection FROM infection"""

SUSPECTED_INFECTION_MATCHING_SQL = f"""WITH {_infection_cte(True)}
SELECT icustay_id, culture, culture_time, culture_positive, atb_ontime,
  CASE WHEN culture = 1 AND atb_ontime = 1 THEN 1 ELSE 0 END AS infection FROM infection"""

VASO_CTE = """
vaso AS (
  SELECT i.icustay_id,
    coalesce(max(CASE WHEN e.therapy <> 'ventilation'
                       AND e.starttime BETWEEN i.intime AND i.intime + INTERVAL 1 DAY
                       AND e.starttime <= i.outtime THEN 1 ELSE 0 END), 0) AS vaso_firstday,
    coalesce(sum(CASE WHEN e.therapy = 'norepinephrine' THEN e.duration_hours END), 0)
      AS norepinephrine_duration,
    coalesce(max(CASE WHEN e.therapy = 'norepinephrine' THEN e.rate END), 0)
      AS norepinephrine_max_dose,
    max(CASE WHEN e.therapy = 'ventilation' AND e.episode_num = 1 THEN e.duration_hours END)
      AS vent_first_duration
  FROM icustays i LEFT JOIN therapy_episodes e ON e.icustay_id = i.icustay_id
  GROUP BY i.icustay_id
)"""

VASOPRESSOR_SUMMARY_SQL = f"WITH {VASO_CTE}\nSELECT * FROM vaso"

NOSOCOMIAL_FLAGS_SQL = """
SELECT i.icustay_id, n.noso_vap, n.noso_urinary, n.noso_cvc, n.noso_cvc_other
FROM icustays i LEFT JOIN (
  SELECT hadm_id,
    max(CASE WHEN icd9_code = '99731' THEN 1 ELSE 0 END) AS noso_vap,
    max(CASE WHEN icd9_code = '99664' THEN 1 ELSE 0 END) AS noso_urinary,
    max(CASE WHEN icd9_code = '99932' THEN 1 ELSE 0 END) AS noso_cvc,
    max(CASE WHEN icd9_code = '99931' THEN 1 ELSE 0 END) AS noso_cvc_other
  FROM diagnoses_icd GROUP BY hadm_id) n ON n.hadm_id = i.hadm_id"""


def _group(flags: list[str]) -> str:
    return "CASE WHEN " + " OR ".join(f"coalesce({f} = 1, false)" for f in flags) + " THEN 1 ELSE 0 END"


_ALL_NULL = " AND ".join(f"a.{c} IS NULL" for c in [
    "congestive_heart_failure", "cardiac_arrhythmias", "valvular_disease", "pulmonary_circulation",
    "peripheral_vascular", "hypertension", "paralysis", "other_neurological", "chronic_pulmonary",
    "diabetes_uncomplicated", "diabetes_complicated", "hypothyroidism", "renal_failure",
    "liver_disease", "lymphoma", "metastatic_cancer", "solid_tumor"])

COMORBIDITY_GROUPS_SQL = "SELECT i.icustay_id,\n" + ",\n".join(
    [f"  CASE WHEN {_ALL_NULL} THEN NULL ELSE {_group(v)} END AS {k}"
     for k, v in K.COMORBIDITY_GROUPS.items() if k not in ("comorbidity_cancer",)]
    + ["  a.renal_failure AS comorbidity_renal", "  a.liver_disease AS comorbidity_liver",
       f"  CASE WHEN {_ALL_NULL} THEN NULL ELSE {_group(K.COMORBIDITY_GROUPS['comorbidity_cancer'])} END"
       " AS comorbidity_cancer"]) + \
    "\nFROM icustays i LEFT JOIN admissions a ON a.hadm_id = i.hadm_id"

STAY_OUTCOMES_SQL = """
SELECT i.icustay_id,
  CASE WHEN p.dod <= i.outtime THEN 1 ELSE 0 END AS death_icu,
  CASE WHEN p.dod <= a.dischtime THEN 1 ELSE 0 END AS death_hosp,
  CASE WHEN p.dod <= a.admittime + INTERVAL 30 DAY THEN 1 ELSE 0 END AS death_thirtydays,
  round(s.height::DECIMAL(18, 6), 2)::DOUBLE AS height_firstday,
  round(s.weight::DECIMAL(18, 6), 2)::DOUBLE AS weight_firstday,
  CASE WHEN s.height IS NULL OR s.height = 0 THEN NULL
       ELSE round((s.weight / ((s.height / 100) * (s.height / 100)))::DECIMAL(18, 6), 2)::DOUBLE
  END AS bmi_firstday
FROM icustays i
LEFT JOIN patients p ON p.subject_id = i.subject_id
LEFT JOIN admissions a ON a.hadm_id = i.hadm_id
LEFT JOIN stay_scores s ON s.icustay_id = i.icustay_id"""

FLAGS_CTE = f"""{GAS_PANELS_CTE},{EXTREMES_CTE},{VASO_CTE},{_infection_cte(False)},
flags AS (
  SELECT i.icustay_id, i.subject_id, i.hadm_id, i.intime,
    CASE WHEN coalesce(i.age >= 18, false) AND coalesce(i.icustay_seq = 1, false)
          AND coalesce(i.los_icu >= 1, false)
          AND coalesce(i.first_careunit NOT IN ('CSRU', 'CCU', 'TSICU'), false)
          AND coalesce(x.abg_count >= 1, false) AND coalesce(v.vent_first_duration >= 24, false)
         THEN 1 ELSE 0 END AS flag_include,
    CASE WHEN f.culture = 1 AND f.atb_ontime = 1 THEN 1 ELSE 0 END AS flag_infection,
    CASE WHEN f.culture = 1 AND f.atb_ontime = 1 AND coalesce(s.sofa >= 2, false) THEN 1 ELSE 0 END
      AS flag_sepsis,
    CASE WHEN f.culture = 1 AND f.atb_ontime = 1 AND coalesce(s.sofa >= 2, false)
          AND coalesce(x.lactate_max_firstday >= 2, false) AND v.vaso_firstday = 1 THEN 1 ELSE 0 END
      AS flag_shock
  FROM icustays i
  LEFT JOIN extremes x ON x.icustay_id = i.icustay_id
  LEFT JOIN vaso v ON v.icustay_id = i.icustay_id
  LEFT JOIN infection f ON f.icustay_id = i.icustay_id
  LEFT JOIN stay_scores s ON s.icustay_id = i.icustay_id
)"""

COHORT_FLAGS_SQL = f"""WITH {FLAGS_CTE}
SELECT icustay_id, flag_include, flag_infection, flag_sepsis, flag_shock FROM flags"""

SEPSIS_GAS_PANELS_SQL = f"""WITH {FLAGS_CTE}
SELECT a.*, f.flag_shock FROM art a JOIN flags f ON f.icustay_id = a.icustay_id
WHERE f.flag_include = 1 AND f.flag_sepsis = 1"""

EXCLUSION_CTE = """
excluded AS (
  SELECT DISTINCT CAST(t AS BIGINT) AS subject_id FROM (
    SELECT regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t FROM review_exclusions)
  WHERE regexp_full_match(t, '[0-9]+') AND length(t) <= 18
)"""

EXCLUSION_IDS_SQL = f"WITH {EXCLUSION_CTE}\nSELECT subject_id FROM excluded"

SHOCK_CTE = f"""{FLAGS_CTE},{EXCLUSION_CTE},
shock AS (
  SELECT icustay_id, subject_id, hadm_id, intime FROM flags
  WHERE flag_include = 1 AND flag_sepsis = 1 AND flag_shock = 1
    AND subject_id NOT IN (SELECT subject_id FROM excluded)
)"""

SHOCK_COHORT_EXPORT_SQL = f"WITH {SHOCK_CTE}\nSELECT * FROM shock"

SOURCE_LABEL_TEMPLATE_SQL = f"""WITH {FLAGS_CTE}
SELECT subject_id, icustay_id, hadm_id, """ + ", ".join(
    f"CAST(NULL AS INTEGER) AS {c}" for c in
    ["source_pulm", "source_urogyn", "source_neuro", "source_dig", "source_ost", "source_ent",
     "source_card", "source_skin", "source_other"]) + """
FROM flags WHERE flag_include = 1 AND flag_sepsis = 1 AND flag_shock = 1 ORDER BY subject_id"""

PO2_SERIES_SUMMARY_SQL = f"""WITH {FLAGS_CTE},
sp AS (
  SELECT a.icustay_id, a.charttime, a.po2, i.intime FROM art a
  JOIN flags f ON f.icustay_id = a.icustay_id AND f.flag_include = 1 AND f.flag_sepsis = 1
  JOIN icustays i ON i.icustay_id = a.icustay_id
  WHERE a.po2 IS NOT NULL
)
SELECT icustay_id,
  arg_min(po2, charttime) AS first_po2,
  round(avg(CASE WHEN charttime <= intime + INTERVAL 1 DAY THEN po2 END)::DECIMAL(18, 6), 2)::DOUBLE
    AS avg_24_po2,
  min(CASE WHEN charttime <= intime + INTERVAL 1 DAY THEN po2 END) AS min_24_po2,
  max(CASE WHEN charttime <= intime + INTERVAL 1 DAY THEN po2 END) AS max_24_po2,
  round(avg(po2)::DECIMAL(18, 6), 2)::DOUBLE AS avg_whole_po2,
  min(po2) AS min_whole_po2, max(po2) AS max_whole_po2
FROM sp GROUP BY icustay_id"""

FIRST_PO2_TIES_SQL = f"""WITH {FLAGS_CTE},
sp AS (
  SELECT a.icustay_id, a.charttime, a.po2 FROM art a
  JOIN flags f ON f.icustay_id = a.icustay_id AND f.flag_include = 1 AND f.flag_sepsis = 1
  WHERE a.po2 IS NOT NULL
)
SELECT icustay_id, charttime, po2 FROM (
  SELECT *, dense_rank() OVER (PARTITION BY icustay_id ORDER BY charttime) AS r FROM sp) WHERE r = 1"""


def _twa_sql(close: bool) -> str:
    closing = """
         WHEN t >= h AND tp < h AND rn > 1 THEN date_diff('microsecond', tp, h) / 3.6e9""" if close else ""
    return f"""WITH {GAS_PANELS_CTE},
r AS (
  SELECT a.icustay_id, a.charttime AS t, a.po2 AS v, i.intime AS t0, i.intime + INTERVAL 24 HOUR AS h
  FROM art a JOIN icustays i ON i.icustay_id = a.icustay_id
  WHERE a.po2 IS NOT NULL AND a.charttime >= i.intime
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY icustay_id ORDER BY t) AS rn,
    lag(t) OVER (PARTITION BY icustay_id ORDER BY t) AS tp FROM r
),
w AS (
  SELECT icustay_id, v,
    CASE WHEN rn = 1 THEN date_diff('microsecond', t0, t) / 3.6e9
         WHEN t < h THEN date_diff('microsecond', tp, t) / 3.6e9{closing}
         ELSE 0 END AS w
  FROM o
),
s AS (
  SELECT icustay_id, count(*) AS n, sum(w * v) AS num, sum(w) AS den FROM w GROUP BY icustay_id
)
SELECT i.icustay_id, coalesce(s.n, 0) AS n_readings,
  CASE WHEN s.den > 0 THEN round_even(s.num / s.den, 2) END AS twavg_po2
FROM icustays i LEFT JOIN s ON s.icustay_id = i.icustay_id"""


TWA_PO2_ALL_STAYS_SQL = _twa_sql(False)
TWA_PO2_CLOSED_WINDOW_SQL = _twa_sql(True)

DIAGNOSES_WITH_TITLES_SQL = """
SELECT d.row_id, d.subject_id, d.hadm_id, d.seq_num, d.icd9_code, t.short_title
FROM diagnoses_icd d LEFT JOIN d_icd_diagnoses t ON t.icd9_code = d.icd9_code"""

CORRECTED_LAB_RESULTS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (row_id) * REPLACE (CASE WHEN NOT isnan(valuenum) THEN valuenum END AS valuenum)
  FROM labevents
),
r AS (
  SELECT *,
    row_number() OVER (w ORDER BY storetime DESC, row_id DESC) AS k,
    count(*) OVER w AS n_versions,
    first_value(valuenum) OVER (w ORDER BY storetime, row_id) AS first_valuenum
  FROM v WINDOW w AS (PARTITION BY subject_id, itemid, charttime)
)
SELECT subject_id, itemid, charttime, row_id, hadm_id, storetime, value, valuenum, valueuom,
  n_versions, first_valuenum
FROM r WHERE k = 1"""

FIRST_DAY_LABS_SQL = """
SELECT i.icustay_id,
  min(valuenum) FILTER (itemid = 50862) AS albumin_min,
  min(valuenum) FILTER (itemid = 50882) AS bicarbonate_min,
  max(valuenum) FILTER (itemid = 50885) AS bilirubin_max,
  max(valuenum) FILTER (itemid = 50912) AS creatinine_max,
  max(valuenum) FILTER (itemid IN (50806, 50902)) AS chloride_max,
  min(valuenum) FILTER (itemid IN (50810, 51221)) AS hematocrit_min,
  min(valuenum) FILTER (itemid IN (50811, 51222)) AS hemoglobin_min,
  min(valuenum) FILTER (itemid = 51265) AS platelet_min,
  max(valuenum) FILTER (itemid IN (50822, 50971)) AS potassium_max,
  min(valuenum) FILTER (itemid = 51275) AS ptt_min,
  max(valuenum) FILTER (itemid IN (50824, 50983)) AS sodium_max
FROM icustays i LEFT JOIN labevents l ON l.subject_id = i.subject_id AND l.valuenum > 0
  AND NOT isnan(l.valuenum)
  AND l.charttime BETWEEN i.intime - INTERVAL 6 HOUR AND i.intime + INTERVAL 1 DAY
GROUP BY i.icustay_id"""

# An infusion begins a period if no other one of the stay runs at or up to its start.
VASOPRESSOR_PERIODS_SQL = """
WITH e AS (
  SELECT icustay_id, therapy, starttime,
    CASE WHEN endtime IS NULL THEN 'infinity'::TIMESTAMP ELSE greatest(starttime, endtime) END AS stop
  FROM therapy_episodes WHERE therapy <> 'ventilation'
),
heads AS (
  SELECT DISTINCT icustay_id, starttime FROM e
  WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.icustay_id = e.icustay_id
                    AND p.starttime < e.starttime AND p.stop >= e.starttime)
),
spans AS (
  SELECT icustay_id, starttime,
    lead(starttime) OVER (PARTITION BY icustay_id ORDER BY starttime) AS following,
    row_number() OVER (PARTITION BY icustay_id ORDER BY starttime) AS period_num
  FROM heads
)
SELECT s.icustay_id, CAST(s.period_num AS INTEGER) AS period_num, s.starttime,
  CASE WHEN isfinite(max(e.stop)) THEN max(e.stop) END AS endtime,
  CASE WHEN isfinite(max(e.stop))
    THEN date_diff('microsecond', s.starttime, max(e.stop)) / 3600000000.0 END AS duration_hours,
  CAST(count(DISTINCT e.therapy) AS INTEGER) AS n_drugs
FROM spans s JOIN e ON e.icustay_id = s.icustay_id AND e.starttime >= s.starttime
  AND (s.following IS NULL OR e.starttime < s.following)
GROUP BY s.icustay_id, s.period_num, s.starttime"""

# For every hour the latest value of each gas is looked up by itself.
_LATEST = ", ".join(
    f"""(SELECT {c} FROM art a WHERE a.icustay_id = h.icustay_id AND {c} IS NOT NULL AND a.charttime >= h.intime - INTERVAL 6 HOUR
      AND a.charttime < h.hour_start + INTERVAL 1 HOUR ORDER BY a.charttime DESC LIMIT 1) AS {c}"""
    for c in ("po2", "pco2", "ph", "lactate"))
HOURLY_STAY_GRID_SQL = f"""WITH {GAS_PANELS_CTE},
h AS (
  SELECT icustay_id, subject_id, intime, outtime, hour_start,
    row_number() OVER (PARTITION BY icustay_id ORDER BY hour_start) - 1 AS hour,
    hour_start + INTERVAL 1 HOUR >= outtime AS is_last
  FROM (SELECT *, unnest(range(intime, outtime, INTERVAL 1 HOUR)) AS hour_start FROM icustays WHERE outtime IS NOT NULL)
),
running AS (
  SELECT h.icustay_id, h.hour, max(CAST(therapy = 'ventilation' AS INTEGER)) AS ventilated,
    max(CAST(therapy <> 'ventilation' AS INTEGER)) AS vasopressor,
    max(rate) FILTER (therapy = 'norepinephrine' AND NOT isnan(rate)) AS rate
  FROM h JOIN therapy_episodes e ON e.icustay_id = h.icustay_id AND e.starttime < h.hour_start + INTERVAL 1 HOUR
    AND (e.endtime IS NULL OR e.endtime > h.hour_start)
  GROUP BY h.icustay_id, h.hour
)
SELECT h.icustay_id, CAST(h.hour AS INTEGER) AS hour, h.hour_start,
  g.po2, date_diff('microsecond', (SELECT max(charttime) FROM art a WHERE a.icustay_id = h.icustay_id AND a.po2 IS NOT NULL
    AND a.charttime >= h.intime - INTERVAL 6 HOUR AND a.charttime < h.hour_start + INTERVAL 1 HOUR),
    h.hour_start + INTERVAL 1 HOUR) / 3600000000.0 AS po2_age, g.pco2, g.ph, g.lactate,
  coalesce(r.ventilated, 0) AS ventilated, coalesce(r.vasopressor, 0) AS vasopressor,
  coalesce(r.rate, 0.0) AS norepinephrine_rate,
  CAST(coalesce(h.is_last AND p.dod <= h.outtime, false) AS INTEGER) AS died
FROM h JOIN (SELECT h.icustay_id, h.hour, {_LATEST} FROM h) g ON g.icustay_id = h.icustay_id AND g.hour = h.hour
LEFT JOIN running r ON r.icustay_id = h.icustay_id AND r.hour = h.hour
LEFT JOIN patients p ON p.subject_id = h.subject_id"""

STAY_TIMELINE_SQL = f"""
WITH labs AS ({CORRECTED_LAB_RESULTS_SQL}),
events AS (
  SELECT subject_id, charttime AS event_time, 0 AS date_only, 'lab' AS source, row_id AS record_id,
    CAST(itemid AS VARCHAR) AS item, value FROM labs
  UNION ALL SELECT subject_id, coalesce(charttime, chartdate), CAST(charttime IS NULL AS INTEGER), 'culture', row_id,
    spec_type_desc, org_name FROM microbiologyevents
  UNION ALL SELECT subject_id, startdate, 1, 'order', row_id, drug, route FROM prescriptions
  UNION ALL SELECT subject_id, dod, 1, 'death', subject_id, NULL, NULL FROM patients WHERE dod IS NOT NULL
),
placed AS (
  SELECT i.icustay_id, e.* EXCLUDE (subject_id) FROM icustays i JOIN events e ON e.subject_id = i.subject_id
  WHERE CASE WHEN date_only = 1 THEN date_trunc('day', event_time) >= date_trunc('day', intime)
      AND (outtime IS NULL OR date_trunc('day', event_time) <= date_trunc('day', outtime))
    ELSE event_time >= intime AND (outtime IS NULL OR event_time <= outtime) END
  UNION ALL SELECT icustay_id, starttime, 0, 'therapy_start', episode_id, therapy, NULL
  FROM therapy_episodes SEMI JOIN icustays USING (icustay_id)
  UNION ALL SELECT icustay_id, endtime, 0, 'therapy_end', episode_id, therapy, NULL
  FROM therapy_episodes SEMI JOIN icustays USING (icustay_id) WHERE endtime IS NOT NULL
)
SELECT icustay_id, row_number() OVER (PARTITION BY icustay_id ORDER BY event_time, source, record_id) AS position,
  event_time, date_only, source, record_id, item, value FROM placed"""

EFFECTIVE_ANTIBIOTIC_DELAY_SQL = f"""
WITH isolates AS (
  SELECT DISTINCT hadm_id, chartdate, spec_type_desc, org_name FROM microbiologyevents WHERE org_name <> ''
),
verdicts AS (
  SELECT hadm_id, chartdate, spec_type_desc, org_name, ab_name FROM microbiologyevents
  WHERE org_name <> '' AND ab_name IS NOT NULL GROUP BY ALL
  HAVING bool_or(interpretation = 'S') AND NOT coalesce(bool_or(interpretation IN ('R', 'I')), false)
),
hits AS (
  SELECT v.* EXCLUDE (ab_name), min(p.startdate) AS effective_date
  FROM verdicts v JOIN prescriptions p ON p.hadm_id = v.hadm_id
  WHERE p.drug_type IN ({_TYPES}) AND p.route IN ({_ROUTES}) AND (p.enddate IS NULL OR p.enddate >= v.chartdate)
    AND trim(split_part(v.ab_name, '/', 1), ' ') <> ''
    AND contains(lower(p.drug), lower(trim(split_part(v.ab_name, '/', 1), ' ')))
  GROUP BY ALL
)
SELECT i.*, (SELECT count(*) FROM verdicts v WHERE v.hadm_id = i.hadm_id AND v.chartdate = i.chartdate
    AND v.spec_type_desc = i.spec_type_desc AND v.org_name = i.org_name) AS n_susceptible,
  h.effective_date, CAST(greatest(date_diff('day', i.chartdate, h.effective_date), 0)
    + CASE WHEN h.effective_date IS NULL THEN NULL ELSE 0 END AS INTEGER) AS delay_days
FROM isolates i LEFT JOIN hits h USING (hadm_id, chartdate, spec_type_desc, org_name)"""

ORACLE_SQL: dict[str, str] = {
    "arterial_gas_panels": ARTERIAL_GAS_PANELS_SQL,
    "bounded_gas_panels": BOUNDED_GAS_PANELS_SQL,
    "first_day_gas_extremes": FIRST_DAY_GAS_EXTREMES_SQL,
    "suspected_infection": SUSPECTED_INFECTION_SQL,
    "suspected_infection_matching": SUSPECTED_INFECTION_MATCHING_SQL,
    "vasopressor_summary": VASOPRESSOR_SUMMARY_SQL,
    "nosocomial_flags": NOSOCOMIAL_FLAGS_SQL,
    "comorbidity_groups": COMORBIDITY_GROUPS_SQL,
    "stay_outcomes": STAY_OUTCOMES_SQL,
    "cohort_flags": COHORT_FLAGS_SQL,
    "sepsis_gas_panels": SEPSIS_GAS_PANELS_SQL,
    "exclusion_ids": EXCLUSION_IDS_SQL,
    "shock_cohort_export": SHOCK_COHORT_EXPORT_SQL,
    "source_label_template": SOURCE_LABEL_TEMPLATE_SQL,
    "po2_series_summary": PO2_SERIES_SUMMARY_SQL,
    "first_po2_ties": FIRST_PO2_TIES_SQL,
    "twa_po2_all_stays": TWA_PO2_ALL_STAYS_SQL,
    "twa_po2_closed_window": TWA_PO2_CLOSED_WINDOW_SQL,
    "diagnoses_with_titles": DIAGNOSES_WITH_TITLES_SQL,
    "corrected_lab_results": CORRECTED_LAB_RESULTS_SQL,
    "first_day_labs": FIRST_DAY_LABS_SQL,
    "vasopressor_periods": VASOPRESSOR_PERIODS_SQL,
    "hourly_stay_grid": HOURLY_STAY_GRID_SQL,
    "stay_timeline": STAY_TIMELINE_SQL,
    "effective_antibiotic_delay": EFFECTIVE_ANTIBIOTIC_DELAY_SQL,
}
