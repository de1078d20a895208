"""Worked cases for the operators, on small frames built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.functions.distributions import chi_square_sf, f_sf
from vitalspark.operators import compare, derive, joins, profile, reshape, survival, temporal
from vitalspark.operators.windows import quartiles, running_sums
from vitalspark.plans.study import exposure_arm, suspected_infection
from vitalspark.sources import files
from vitalspark.streaming.upsert import create_table, read_table, upsert

T0 = dt.datetime(2150, 1, 1, 0, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def twa(spark, readings, tail="drop"):
    spine = spark.createDataFrame([(1, T0)], "icustay_id long, intime timestamp_ntz")
    r = spark.createDataFrame([(1, at(h), float(v)) for h, v in readings],
                              "icustay_id long, charttime timestamp_ntz, po2 double")
    out = temporal.time_weighted_average(r, spine, "icustay_id", "intime", "charttime", "po2",
                                         tail=tail, out="twavg_po2").collect()
    return out[0]["twavg_po2"], out[0]["n_readings"]


@pytest.mark.parametrize("readings,tail,expected", [
    ([(2, 100), (8, 150), (20, 90), (30, 200)], "drop", 109.00),
    ([(2, 100), (8, 150), (20, 90), (30, 200)], "close", 124.17),
    ([(30, 200)], "drop", 200.00),
    ([(0, 100)], "drop", None),
    ([], "drop", None),
    ([(6, 100), (24, 200)], "drop", 100.00),
    ([(6, 100), (24, 200)], "close", 175.00),
    ([(-3, 500), (6, 100), (24, 200)], "drop", 100.00),
])
def test_time_weighted_average(spark, readings, tail, expected):
    value, n = twa(spark, readings, tail)
    assert value == expected
    assert n == len([h for h, _ in readings if h >= 0])


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 70.0, 70.01, 120.0, 120.01, None, -1.0]],
                               "twavg_po2 double")
    got = [r["hypero2"] for r in exposure_arm()(df).collect()]
    assert got == ["hypo", "hypo", "normo", "normo", "hyper", None, None]


def test_paired_events(spark):
    a = spark.createDataFrame([(i, T0) for i in range(5)], "k long, ct timestamp_ntz")
    b = spark.createDataFrame([(i, at(h)) for i, h in enumerate([-25, -24, 0, 72, 73])],
                              "k long, at timestamp_ntz")
    out = temporal.paired_events(a, b, "k", "ct", "at", 72, 24).orderBy("k").collect()
    assert [r["paired"] for r in out] == [0, 1, 0, 1, 0]


def test_window_join_closed_ends(spark):
    spine = spark.createDataFrame([(1, T0)], "id long, intime timestamp_ntz")
    sec = 1 / 3600
    ev = spark.createDataFrame([(1, at(h)) for h in [-6, 24, -6 - sec, 24 + sec]],
                               "id long, charttime timestamp_ntz")
    out = temporal.window_join(spine, ev, "id", "intime", "charttime", 6, 24, how="inner")
    assert sorted(r["charttime"] for r in out.collect()) == [at(-6), at(24)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_window_join_with_one_long_history(spark, how):
    stays = [(1, k, at(40.0 * k)) for k in range(25)] + [(1, 3, at(120)), (2, 50, at(0)), (3, 51, None), (None, 52, at(1))]
    readings = [(1, at(h / 3), h) for h in range(3000)] + [(2, at(30), -1), (2, at(-5), -2), (2, None, -3), (None, at(1), -4)]
    spine = spark.createDataFrame(stays, "id long, stay int, intime timestamp_ntz")
    events = spark.createDataFrame(readings, "id long, time timestamp_ntz, value int")
    found = temporal.window_join(spine, events, "id", "intime", "time", 6, 24, how=how).collect()
    expected = []
    for i, stay, t in stays:
        near = [(i, stay, t, at_, v) for j, at_, v in readings if i is not None and i == j and t and at_
                and t - dt.timedelta(hours=6) <= at_ <= t + dt.timedelta(hours=24)]
        expected += near or ([(i, stay, t, None, None)] if how == "left" else [])
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_panels_pair_with_every_stay_of_subject(spark):
    stays = spark.createDataFrame([(1, 10, T0, at(48)), (1, 11, at(100), at(148))],
                                  "subject_id long, icustay_id long, intime timestamp_ntz, outtime timestamp_ntz")
    panels = spark.createDataFrame([(1, at(5), 80.0)], "subject_id long, charttime timestamp_ntz, po2 double")
    assert joins.attach_measurements(stays, panels).count() == 2
    assert joins.attach_measurements(stays, panels, bounded=True).count() == 1


def test_culture_with_only_saline(spark):
    stays = spark.createDataFrame([(1, 100, T0)], "icustay_id long, hadm_id long, intime timestamp_ntz")
    micro = spark.createDataFrame([(100, 1, T0, T0, "")],
                                  "hadm_id long, row_id long, charttime timestamp_ntz, "
                                  "chartdate timestamp_ntz, org_name string")
    # Made up for the test: one saline order an hour after the culture.
    orders = spark.createDataFrame([(1, at(1), "MAIN", "IV", "Sodium Chloride 0.9%")],
                                   "icustay_id long, startdate timestamp_ntz, drug_type string, "
                                   "route string, drug string")
    any_drug = suspected_infection(stays, micro, orders).first()
    matching = suspected_infection(stays, micro, orders, matching_only=True).first()
    assert (any_drug["infection"], matching["infection"]) == (1, 0)
    assert any_drug["culture_positive"] == 0


def test_anti_infective_terms_match_inside_names(spark):
    from vitalspark.functions.columns import contains_any
    from vitalspark.plans.constants import ANTI_INFECTIVE_TERMS
    df = spark.createDataFrame([("Vancomycin  HCl",), ("PIPERACILLIN-tazo",), ("Ciprofloxacin",),
                                ("Saline",)], "drug string")
    got = [r[0] for r in df.select(contains_any("drug", ANTI_INFECTIVE_TERMS)).collect()]
    assert got == [True, True, True, False]
    assert len(ANTI_INFECTIVE_TERMS) == 58


def test_body_mass_index(spark):
    df = spark.createDataFrame([(80.0, 180.0), (80.0, 0.0), (80.0, None)], "w double, h double")
    got = [r["bmi"] for r in derive.body_mass_index(df, "w", "h").collect()]
    assert got == [24.69, None, None]


def test_masked_ages(spark):
    df = spark.createDataFrame([(300.0,), (300.5,), (45.0,)], "age double")
    got = [r[0] for r in derive.replace_sentinel(df, "age", 300, 89).collect()]
    assert got == [300.0, 89.0, 45.0]


def test_attrition_counts_never_rise(spark):
    # Rows failing at each step as in the published flowchart, scaled down by 100.
    fails = [82, 36, 76, 188, 98, 91, 15, 22, 1, 0]
    rows, step = [], 0
    for i, f in enumerate(fails):
        rows += [(i,)] * f
    rows += [(len(fails),)] * 5
    df = spark.createDataFrame(rows, "fail_at int")
    crit = [(f"c{i}", F.col("fail_at") > i) for i in range(len(fails))]
    out = reshape.attrition(df, crit).orderBy("step").collect()
    remaining = [r["remaining"] for r in out]
    assert remaining[0] == len(rows)
    assert all(a >= b for a, b in zip(remaining, remaining[1:]))
    assert [r["excluded"] for r in out[1:]] == fails


def test_odds_ratio_and_yates(spark):
    rows = [(1, 1)] * 20 + [(1, 0)] * 80 + [(0, 1)] * 10 + [(0, 0)] * 90
    df = spark.createDataFrame(rows, "x int, y int")
    r = compare.odds_ratios(df, None, F.col("x"), F.col("y")).first()
    assert round(r["odds_ratio"], 4) == 2.25
    assert round(r["ci_low"], 4) == 0.9943 and round(r["ci_high"], 4) == 5.0915
    assert round(r["p_value"], 4) == 0.0516
    t = compare.table_one(df.withColumn("g", F.col("x").cast("string")), "g", ["1", "0"], flags=["y"])
    p = t.select("p_value").distinct().collect()
    assert len(p) == 1 and round(p[0][0], 4) == 0.0747
    smd = compare.standardized_difference(df.withColumn("g", F.col("x").cast("string")), "g", "1", "0",
                                          [], ["y"]).first()["smd"]
    assert round(smd, 4) == 0.2828


def test_distance_between_level_shares(spark):
    def distances(**levels):
        rows = [(arm, *[x[i] if i < len(x) else None for x in (arms[k] for arms in levels.values())])
                for k, arm in enumerate("ab") for i in range(10)]
        df = spark.createDataFrame(rows, "g string, " + ", ".join(f"{name} string" for name in levels))
        found = compare.standardized_difference(df, "g", "a", "b", [], [], list(levels)).collect()
        return {r["variable"]: r["smd"] for r in found}

    found = distances(two=("xxyyyyyyyy", "xyyyyyyyyy"), three=("xxxxxyyyzz", "xxxxyyyyzz"), same=("xyz", "xyz"),
                      apart=("xxy", "zzz"), one=("xx", "xxx"), empty=("", "xy"))
    assert found.pop("two") == pytest.approx(0.2828, abs=5e-5)
    assert found.pop("three") == pytest.approx(0.2268, abs=5e-5)
    assert found.pop("same") == pytest.approx(0, abs=1e-7)
    assert set(found.values()) == {None}

    p, q = np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.1, 0.2, 0.3, 0.4])
    spread = (np.diag(p) - np.outer(p, p) + np.diag(q) - np.outer(q, q))[1:, 1:] / 2
    gap = (p - q)[1:]
    assert distances(four=("wwwwxxxyyz", "wxxyyyzzzz"))["four"] == pytest.approx(math.sqrt(gap @ np.linalg.solve(spread, gap)))


def test_published_table_is_replaced_without_deleting(spark, tmp_path):
    table = f"{tmp_path}/sheet"
    first = files.publish(spark.range(3), table)
    assert files.publish(spark.range(5), table).count() == 5
    assert files.published(spark, table).count() == 5
    assert first.count() == 3


def test_kruskal_wallis(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), ("b", 4.0)],
                               "g string, v double")
    long = df.select(F.lit("v").alias("variable"), F.col("g").alias("stratum"), F.col("v").alias("value"))
    r = compare.kruskal_wallis(long, ["a", "b"]).first()
    assert round(r["statistic"], 4) == 2.6344
    assert abs(r["p_value"] - chi_square_sf(2.6344, 1)) < 1e-4


def test_kaplan_meier_reaches_zero(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 0), (3.0, 1), (5.0, 1)], "t double, e int")
    out = survival.kaplan_meier(df, "t", "e").orderBy("time").collect()
    assert [round(r["survival"], 4) for r in out] == [0.75, 0.75, 0.375, 0.0]
    assert out[-1]["ci_low"] is None
    assert [r["n_risk"] for r in out] == [4, 3, 2, 1]


def test_log_rank(spark):
    rows = [(1.0, 1, "a"), (2.0, 0, "a"), (3.0, 1, "a"), (5.0, 1, "a"),
            (2.0, 1, "b"), (4.0, 1, "b"), (6.0, 0, "b"), (7.0, 0, "b")]
    df = spark.createDataFrame(rows, "t double, e int, g string")
    out = {r["stratum"]: r for r in survival.log_rank(df, "t", "e", "g", ["a", "b"], focus="a").collect()}
    a = out["a"]
    assert a["observed"] == 3
    assert round(a["expected"], 4) == 1.9119
    assert round(a["variance"], 4) == 1.1446
    assert round(a["chi_square"], 4) == 1.0344


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (3.0, 5.0), (None, None)], "x double, c double")
    out = profile.histogram(df, ["x", "c"], bins=3)
    rows = {(r["variable"], r["bin"]): r["n"] for r in out.collect()}
    assert [rows[("x", i)] for i in (1, 2, 3)] == [1, 1, 1]
    assert [rows[("c", i)] for i in (1, 2, 3)] == [3, 0, 0]


def test_categorical_profile_counts_null_level(spark):
    df = spark.createDataFrame([("M",), ("F",), (None,), ("M",)], "gender string")
    got = {r["level"]: (r["n"], r["pct"]) for r in profile.categorical_profile(df, ["gender"]).collect()}
    assert got == {"M": (2, 50.0), "F": (1, 25.0), None: (1, 25.0)}


def test_exclusion_lines(spark):
    from vitalspark.sources.files import parse_id_lines
    # Made up for the test: a raw hand-kept list with a header, blanks and junk.
    lines = spark.createDataFrame([("subject_id",), (" 12\t",), ("12",), ("",), ("n/a",), ("7\r",),
                                   ("1 2",), ("-3",)], "line string")
    assert sorted(r[0] for r in parse_id_lines(lines).collect()) == [7, 12]


def test_running_sums_match_plain_cumsum(spark):
    import random
    rnd = random.Random(3)
    rows = [(g, float(i), rnd.randint(0, 5)) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t double, v int")
    from vitalspark.operators.windows import quartiles, running_sums
    got = {(r["g"], r["t"]): (r["v_cum"], r["v_from"]) for r in running_sums(df, ["g"], "t", ["v"], buckets=7).collect()}
    for g in ("a", "b"):
        vals = [v for gg, _, v in rows if gg == g]
        total = sum(vals)
        cum = 0
        for i, v in enumerate(vals):
            cum += v
            assert got[(g, float(i))] == (cum, total - cum + v)


def test_chi_square_of_larger_table(spark):
    cells = spark.createDataFrame(
        [("v", l, s, c) for (l, s, c) in [("x", "a", 10), ("y", "a", 20), ("z", "a", 30),
                                          ("x", "b", 20), ("y", "b", 20), ("z", "b", 10)]],
        "variable string, level string, stratum string, count long")
    r = compare.chi_square(cells).first()
    obs = {("x", "a"): 10, ("y", "a"): 20, ("z", "a"): 30, ("x", "b"): 20, ("y", "b"): 20, ("z", "b"): 10}
    n = sum(obs.values())
    row = {l: sum(o for (ll, _), o in obs.items() if ll == l) for l in "xyz"}
    col = {c: sum(o for (_, cc), o in obs.items() if cc == c) for c in "ab"}
    x2 = sum((o - row[l] * col[c] / n) ** 2 / (row[l] * col[c] / n) for (l, c), o in obs.items())
    assert math.isclose(r["statistic"], x2) and r["df"] == 2


def test_display_cells(spark):
    from vitalspark.functions.format import count_percent, estimate_interval, median_quartiles
    df = spark.createDataFrame([(2.25, 0.9943, 5.0915, 20, 10.0), (None, None, None, None, None)],
                               "e double, lo double, hi double, n long, pct double")
    got = df.select(estimate_interval(F.col("e"), F.col("lo"), F.col("hi")).alias("a"),
                    count_percent(F.col("n"), F.col("pct")).alias("b"),
                    median_quartiles(F.col("e"), F.col("lo"), F.col("hi")).alias("c")).collect()
    assert (got[0]["a"], got[0]["b"], got[0]["c"]) == ("2.25 [0.99-5.09]", "20 (10.0)", "2.25 [0.99, 5.09]")
    assert (got[1]["a"], got[1]["b"], got[1]["c"]) == (None, None, None)


def test_widen_crosstab_and_factors(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0), (2, "a", 5.0)],
                               "k int, name string, v double")
    wide = {r["k"]: (r["a"], r["b"]) for r in reshape.widen(df, ["k"], "name", "v", ["a", "b"]).collect()}
    assert wide == {1: (1.0, 2.0), 2: (5.0, None)}
    ct = {(r["k"], r["name"]): r["n"] for r in
          reshape.crosstab(df, "k", "name", [1, 2, 3], ["a", "b"]).collect()}
    assert ct == {(1, "a"): 1, (1, "b"): 1, (2, "a"): 2, (2, "b"): 0, (3, "a"): 0, (3, "b"): 0}
    enc = derive.encode_factors(df, "name", ["a", "b"]).select("name_b").collect()
    assert [r[0] for r in enc] == [0, 1, 0, 0]
    thr = derive.threshold_flags(df, "v", [2, 4], "above_").orderBy("v").collect()
    assert [(r["above_2"], r["above_4"]) for r in thr] == [(0, 0), (0, 0), (1, 0), (1, 1)]


def test_recode_complete_cases_and_top_k(spark):
    df = spark.createDataFrame([("EMERGENCY", 1.0), ("URGENT", float("nan")), ("NEWBORN", None),
                                ("ELECTIVE", 2.0)], "t string, x double")
    mapping = {"EMERGENCY": "Emergency/Urgent", "URGENT": "Emergency/Urgent", "ELECTIVE": "Elective"}
    got = [r["g"] for r in derive.recode_levels(df, "t", mapping, out="g").collect()]
    assert got == ["Emergency/Urgent", "Emergency/Urgent", "NEWBORN", "Elective"]
    assert derive.complete_cases(df, ["x"]).count() == 2
    codes = spark.createDataFrame([("b", 3), ("a", 3), (None, 3), ("c", 1)], "code string, n long")
    top = reshape.top_k(codes, [F.col("n").desc(), F.col("code").asc_nulls_last()], 3).orderBy("rank").collect()
    assert [(r["rank"], r["code"]) for r in top] == [(1, "a"), (2, "b"), (3, None)]


def test_shares_and_melt(spark):
    counts = spark.createDataFrame([("a", "x", 1), ("a", "y", 3), ("b", "x", 2)], "g string, lv string, n long")
    got = {(r["g"], r["lv"]): r["pct"] for r in reshape.share_within_group(counts, "g").collect()}
    assert got == {("a", "x"): 25.0, ("a", "y"): 75.0, ("b", "x"): 100.0}
    wide = spark.createDataFrame([(1, 2, 3.5)], "id long, a int, b double")
    long = {r["variable"]: r["value"] for r in reshape.melt(wide, ["id"], ["a", "b"]).collect()}
    assert long == {"a": 2.0, "b": 3.5}


def test_csv_round_trip_and_snapshot_levels(spark, tmp_path):
    from pyspark.sql import types as T
    from vitalspark.sources.files import load_snapshot, read_csv, snapshot, snapshot_levels, write_csv
    df = spark.createDataFrame([(1, "normo", None), (2, "hyper", 1.5)], "id long, arm string, x double")
    path = write_csv(df, str(tmp_path / "csv"), na="NA")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("arm", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    back = sorted(map(tuple, read_csv(spark, path, schema)[0].collect()))
    assert back == [(1, "normo", None), (2, "hyper", 1.5)]
    snap = snapshot(df, {"arm": ["normo", "hypo", "hyper"]}, str(tmp_path / "snap"))
    assert snapshot_levels(load_snapshot(spark, str(tmp_path / "snap"))) == {"arm": ["normo", "hypo", "hyper"]}
    assert snap.count() == 2


def test_csv_columns_are_found_by_name(spark, tmp_path):
    # Made up: row names first, columns in another order, times as text, and one row with a broken number.
    (tmp_path / "rows.csv").write_text('"","at","arm","id","a.b"\n"1",2150-01-02 03:04:05.678,normo, 7 ,x\n'
                                       '"2",NA,"",8,NA\n"3",2150-01-02 00:00:00,hyper,n/a,y\n')
    schema = spark.createDataFrame([], "id long, arm string, at timestamp_ntz, `a.b` string, later double").schema
    rows, broken = files.read_csv(spark, str(tmp_path), schema)
    assert rows.schema.simpleString() == schema.simpleString()
    assert sorted(map(tuple, rows.collect())) == [
        (7, "normo", dt.datetime(2150, 1, 2, 3, 4, 5, 678000), "x", None), (8, None, None, None, None)]
    assert [(r["id"], r["arm"]) for r in broken.collect()] == [("n/a", "hyper")]
    empty = files.write_csv(rows.limit(0), str(tmp_path / "none"))
    assert files.read_csv(spark, empty, schema)[0].collect() == []


def test_lab_ingest_resumes_without_duplicates(spark, sf0001, tmp_path):
    from vitalspark.sources.ingest import ingest_lab_results
    from vitalspark.sources.tables import table_path
    src = table_path(sf0001, "labevents")
    table, quarantine = str(tmp_path / "labs"), str(tmp_path / "quarantine")
    first = ingest_lab_results(spark, src, table, quarantine).count()
    again = ingest_lab_results(spark, src, table, quarantine)
    assert again.count() == first
    assert again.select("row_id").distinct().count() == first
    assert again.where(F.isnan("valuenum")).count() == 0


def test_keyed_upsert_merges_and_deletes(spark, tmp_path):
    from vitalspark.streaming.upsert import bucket_of, create_table, read_table, upsert
    path = str(tmp_path / "t")
    create_table(spark.createDataFrame([(i, i) for i in range(100)], "k long, v long"), path, ["k"])
    upsert(spark, path, spark.createDataFrame([(5, 500), (200, 2)], "k long, v long"), ["k"], combine={"v": "max"})
    upsert(spark, path, spark.createDataFrame([(6, 1)], "k long, v long"), ["k"], combine={"v": "max"},
           deletes=spark.createDataFrame([(7,)], "k long"))
    t = {r["k"]: r["v"] for r in read_table(spark, path).collect()}
    assert len(t) == 100 and t[5] == 500 and t[6] == 6 and t[200] == 2 and 7 not in t
    # Deleting every key of one bucket empties it.
    keys = spark.createDataFrame([(i,) for i in range(201)], "k long")
    victims = keys.where(bucket_of(["k"], 16) == 3)
    upsert(spark, path, spark.createDataFrame([(999, 9)], "k long, v long"), ["k"], deletes=victims)
    left = read_table(spark, path)
    assert left.join(victims, "k", "left_semi").count() == 0
    assert left.where("k = 999").count() == 1


def test_tail_probabilities_match_published_tables():
    # Upper 5 % and 1 % points of chi-square and F, from the usual printed tables.
    for x, df, p in ((3.841459, 1, 0.05), (18.307038, 10, 0.05), (135.806723, 100, 0.01), (0.003932, 1, 0.95)):
        assert chi_square_sf(x, df) == pytest.approx(p, rel=1e-4)
    for f, a, b, p in ((4.964603, 1, 10, 0.05), (3.325835, 5, 10, 0.05), (1.391720, 100, 100, 0.05), (0.2, 1, 10, 0.664279)):
        assert f_sf(f, a, b) == pytest.approx(p, rel=1e-4)


def test_running_sums_do_not_depend_on_the_number_of_buckets(spark):
    df = spark.createDataFrame([(i % 2, i * 0.5, i % 7) for i in range(900)], "g int, t double, v int")
    one, many = (running_sums(df, ["g"], "t", ["v"], buckets=n).orderBy("t").collect() for n in (1, 300))
    assert one == many


def test_deleted_key_that_returns_takes_its_new_value(spark, tmp_path):
    path, table = f"file://{tmp_path}/keyed", lambda *rows: spark.createDataFrame(rows, "k long, v long")
    create_table(table(*[(i, 900) for i in range(100)]), path, ["k"])
    upsert(spark, path, table((5, 1)), ["k"], {"v": "max"}, deletes=table((7, 0)))
    upsert(spark, path, table((7, 5)), ["k"], {"v": "max"})
    found = {r.k: r.v for r in read_table(spark, path).collect()}
    assert len(found) == 100 and found[5] == 900 and found[7] == 5
    create_table(table((1, 1)), path, ["k"])
    assert read_table(spark, path).count() == 1


@pytest.fixture
def small_tasks(spark):
    """Let tasks read some 32 KB each."""
    sizes = [f"spark.sql.adaptive.{x}" for x in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    for size in sizes:
        spark.conf.set(size, "32k")
    yield
    for size in sizes:
        spark.conf.unset(size)


def test_large_bucket_is_rewritten_by_several_tasks(spark, small_tasks, tmp_path):
    path = f"file://{tmp_path}/keyed"
    rows = spark.range(40_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("v"))
    create_table(rows.where("k < 10"), path, ["k"], buckets=1)
    upsert(spark, path, rows, ["k"], buckets=1)
    assert len(spark.read.parquet(path).inputFiles()) > 1
    assert sorted(read_table(spark, path).collect()) == sorted(rows.collect())


def test_large_bucket_is_first_written_by_several_tasks(spark, small_tasks, tmp_path):
    path = f"file://{tmp_path}/keyed"
    rows = spark.range(40_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("v"))
    create_table(rows, path, ["k"], buckets=1)
    assert len(spark.read.parquet(path).inputFiles()) > 1
    assert sorted(read_table(spark, path).collect()) == sorted(rows.collect())


def test_numeric_variable_without_values_in_a_stratum_shows_zero(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "arm string, x double")
    rows = {r.stratum: r for r in compare.table_one(df, "arm", ["a", "b"], numeric=["x"]).collect()}
    assert (rows["a"].n, rows["b"].n, rows["overall"].n) == (2, 0, 2) and rows["b"].mean is None


def test_merged_intervals(spark):
    rows = [(1, 0, 9, "a"), (1, 1, 2, "b"), (1, 5, 6, "a"), (1, 9, 10, "c"), (1, 12, 13, "a"),
            (2, 20, 30, "a"), (2, 30, 80, "a"), (2, 75, 10, "b"), (2, 81, None, "a"), (2, 200, 210, "b")]
    df = spark.createDataFrame([(k, at(s), None if e is None else at(e), d) for k, s, e, d in rows],
                               "k long, s timestamp_ntz, e timestamp_ntz, drug string")
    got = temporal.merge_intervals(df, "k", "s", "e", "drug").orderBy("k", "period").collect()
    assert [(r["k"], r["period"], r["start"], r["end"], sorted(r["labels"])) for r in got] == [
        (1, 1, at(0), at(10), ["a", "b", "c"]), (1, 2, at(12), at(13), ["a"]),
        (2, 1, at(20), at(80), ["a", "b"]), (2, 2, at(81), None, ["a", "b"])]


@pytest.mark.parametrize("buckets", [1, 40])
def test_quartiles_from_running_counts(spark, buckets):
    draw = np.random.default_rng(buckets)
    values = {"a": np.round(draw.normal(0, 10, 501), 1), "b": np.round(draw.normal(5, 3, 230)), "c": np.array([4.5])}
    df = spark.createDataFrame([(k, float(x)) for k, v in values.items() for x in v], "k string, x double")
    counts = df.groupBy("k", "x").agg(F.count("*").alias("n"), F.count_if(F.col("x") > 100).alias("none"))
    ranked = running_sums(counts, ["k"], "x", ["n", "none"], buckets=buckets)
    found = {(r["k"], r["stratum"]): r for r in quartiles(ranked, "k", "x", {"all": "n", "above": "none"}).collect()}
    for k, v in values.items():
        assert [found[k, "all"][q] for q in ("q1", "median", "q3")] == pytest.approx(list(np.quantile(v, [0.25, 0.5, 0.75])))
        assert found[k, "above"]["median"] is None


def test_numeric_profile(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None), (float("nan"), None)], "a double, b double")
    found = {r["variable"]: tuple(r)[1:] for r in profile.numeric_profile(df, ["a", "b"]).collect()}
    assert found == {"a": (1, 1.0, 1.5, 2.0, pytest.approx(7 / 3), 3.0, 4.0), "b": (4, *[None] * 6)}
