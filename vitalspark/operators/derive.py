"""Row-level derivations: flags, rollups, recodes, bins, cleaning.

Each takes and returns a DataFrame and adds or replaces columns with
built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import flag


def select_variables(df: DataFrame, names: Sequence[str] | None = None,
                     renames: Mapping[str, str] | None = None,
                     prefix: str | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep columns by name or prefix, drop some, and rename others."""
    cols = [c for c in df.columns
            if (names is None or c in names) and (prefix is None or c.startswith(prefix))
            and c not in drop]
    out = df.select(*cols)
    return out.withColumnsRenamed(dict(renames)) if renames else out


def filter_cohort(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Conjunction of predicates; a NULL predicate drops the row."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & F.coalesce(p, F.lit(False))
    return df.where(cond)


def eligibility_flag(df: DataFrame, criteria: Sequence[Column], out: str = "flag_include") -> DataFrame:
    """1 when every criterion holds, else 0; a NULL criterion fails."""
    cond = F.lit(True)
    for c in criteria:
        cond = cond & F.coalesce(c, F.lit(False))
    return df.withColumn(out, F.when(cond, 1).otherwise(0))


def phenotype_flags(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Named 0/1 flags, each from a condition (later rules may use earlier flags)."""
    for name, cond in rules.items():
        df = df.withColumn(name, flag(cond))
    return df


def outcome_flags(df: DataFrame, event_time: str, horizons: Mapping[str, Column]) -> DataFrame:
    """1 when the event happened at or before each horizon; no event gives 0."""
    return df.withColumns({name: flag(F.col(event_time) <= h) for name, h in horizons.items()})


def rollup_flags(df: DataFrame, groups: Mapping[str, Sequence[str]],
                 passthrough: Mapping[str, str] | None = None,
                 all_null_source: Sequence[str] | None = None) -> DataFrame:
    """OR flags into groups; a group is 1 if any member is 1, else 0.

    ``passthrough`` copies single flags as stored (keeping NULL). When every
    column of ``all_null_source`` is NULL (a record never coded), all outputs
    are NULL.
    """
    out: dict[str, Column] = {}
    for name, members in groups.items():
        any_one = F.lit(False)
        for m in members:
            any_one = any_one | F.coalesce(F.col(m) == 1, F.lit(False))
        out[name] = F.when(any_one, 1).otherwise(0)
    for name, src in (passthrough or {}).items():
        out[name] = F.col(src).cast("int")
    if all_null_source:
        never = F.lit(True)
        for c in all_null_source:
            never = never & F.col(c).isNull()
        out = {k: F.when(never, F.lit(None).cast("int")).otherwise(v) for k, v in out.items()}
    return df.withColumns(out)


def fill_absent(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Missing values become ``value`` (no record means none given)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def body_mass_index(df: DataFrame, kg: str, cm: str, out: str = "bmi",
                    kg_out: str | None = None, cm_out: str | None = None,
                    places: int = 2) -> DataFrame:
    """kg / (cm / 100)^2 from the unrounded inputs; all three rounded half away from zero.

    A zero or missing height gives NULL.
    """
    h = F.col(cm) / 100.0
    bmi = F.when((F.col(cm).isNotNull()) & (F.col(cm) != 0), F.col(kg) / (h * h))
    cols = {out: F.round(bmi, places)}
    if kg_out:
        cols[kg_out] = F.round(F.col(kg), places)
    if cm_out:
        cols[cm_out] = F.round(F.col(cm), places)
    return df.withColumns(cols)


def replace_sentinel(df: DataFrame, col: str, above: float, value: float) -> DataFrame:
    """Values above a masking threshold become a fixed value."""
    return df.withColumn(col, F.when(F.col(col) > above, F.lit(value)).otherwise(F.col(col)))


def bin_exposure(df: DataFrame, col: str, breaks: Sequence[float], labels: Sequence[str],
                 out: str) -> DataFrame:
    """Right-closed bins with the lowest edge included; values outside get NULL."""
    if len(labels) != len(breaks) - 1:
        raise ValueError("need one label per bin")
    c = F.col(col)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = breaks[i], breaks[i + 1]
        cond = (c >= lo) if i == 0 else (c > lo)
        if hi != float("inf"):
            cond = cond & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, expr)


def recode_levels(df: DataFrame, col: str, mapping: Mapping[str, str], out: str | None = None,
                  keep_unmapped: bool = True) -> DataFrame:
    """Map levels by name; unmapped levels are kept as they are or become NULL."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    mapped = F.try_element_at(m, F.col(col))
    value = F.coalesce(mapped, F.col(col)) if keep_unmapped else mapped
    return df.withColumn(out or col, value)


def level_flags(col: str, levels: Sequence[str]) -> dict[str, Column]:
    """For each level whether a row has it, as 0/1; NULL stays NULL."""
    return {lv: (F.col(col) == lv).cast("int") for lv in levels}


def encode_factors(df: DataFrame, col: str, levels: Sequence[str], baseline: str | None = None,
                   prefix: str | None = None) -> DataFrame:
    """0/1 indicators for every level but the baseline (first level by default)."""
    base = baseline or levels[0]
    p = prefix or f"{col}_"
    return df.withColumns({f"{p}{lv}": has for lv, has in level_flags(col, levels).items() if lv != base})


def threshold_flags(df: DataFrame, col: str, cutoffs: Sequence[float], prefix: str) -> DataFrame:
    """Strict ``>`` indicators per cutoff; NULL stays NULL."""
    return df.withColumns({f"{prefix}{int(t) if float(t).is_integer() else t}":
                           (F.col(col) > t).cast("int") for t in cutoffs})


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Listwise deletion over ``cols``; NaN counts as missing for doubles."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)
