"""Cleaning steps for a raw sales table: names, roles, duplicates, time parsing, numeric
promotion, text standardisation, imputation and outlier clipping.

Whole-column statistics (medians, quartiles) are used as a scalar subquery, so each step stays
a single lazy plan: no statistics pass through Python, and the subquery runs once however many
columns read it. Exact quantiles interpolate linearly between order statistics and take two
passes over the columns; pass ``approx_accuracy`` to make do with one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.calendar import parse_utc_timestamp
from shelfcast.functions.text import (decimal_or_null, is_decimal_literal, normalize_name,
                                      null_missing_tokens, standardize_text)

# Name fragments that identify each role, checked against normalised column names; the
# first column in table order containing any fragment takes the role.
ROLE_KEYWORDS = {
    "time": ("date", "time", "day", "month"),
    "target": ("sales", "demand", "quantity_sold", "qty", "units"),
    "product": ("product", "item", "sku"),
    "category": ("category", "segment", "dept"),
}

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


# --------------------------------------------------------------------------- names, roles

def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to lower snake case; fail when names collide or become empty."""
    names = [normalize_name(c) for c in df.columns]
    if any(n == "" for n in names):
        raise ValueError(f"a column name becomes empty when normalised: {df.columns}")
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


@dataclass(frozen=True)
class Roles:
    time: str
    target: str
    product: str | None = None
    category: str | None = None

    def bound(self) -> list[str]:
        return [c for c in (self.time, self.target, self.product, self.category) if c]


def detect_roles(columns: Sequence[str], **explicit: str | None) -> Roles:
    """Find the time, target, product and category columns by name. Explicit roles win.
    Fails when no time or target column is found or when both are the same column."""
    found = {}
    for role, words in ROLE_KEYWORDS.items():
        if explicit.get(role):
            found[role] = explicit[role]
            continue
        found[role] = next((c for c in columns if any(w in c for w in words)), None)
    if not found["time"] or not found["target"]:
        raise ValueError(f"no time or target column among {list(columns)}")
    if found["time"] == found["target"]:
        raise ValueError(f"time and target resolve to the same column {found['time']!r}")
    return Roles(**found)


def bind_roles(df: DataFrame, roles: Roles) -> DataFrame:
    """Project the table onto its roles: time_value, target_value, product, category."""
    def pick(c):
        return F.col(c) if c else F.lit(None).cast("string")
    return df.select(pick(roles.time).alias("time_value"),
                     pick(roles.target).alias("target_value"),
                     pick(roles.product).alias("product"),
                     pick(roles.category).alias("category"))


# --------------------------------------------------------------------------- rows

def null_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Empty text and the standard missing-value tokens become null."""
    cols = columns if columns is not None else _string_columns(df)
    return df.withColumns({c: null_missing_tokens(c) for c in cols})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (null equal to null) kept once. A hash aggregate on all
    columns, combined map-side, so repeated rows shrink before the shuffle."""
    return df.dropDuplicates()


def parse_time(df: DataFrame, column: str, formats=("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
               ) -> DataFrame:
    """Replace ``column`` by its parsed UTC timestamp and drop rows that do not parse."""
    parsed = df.withColumn(column, parse_utc_timestamp(F.col(column), formats))
    return parsed.where(F.col(column).isNotNull())


# --------------------------------------------------------------------------- numbers

def numeric_parse_stats(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """One row per candidate text column: n_rows, parsed (decimal literals), ratio and
    nulled (non-null values that do not parse). One aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in candidates:
        aggs.append(F.count_if(is_decimal_literal(c)).alias(f"p_{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~is_decimal_literal(c)).alias(f"x_{c}"))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"),
                 F.col(f"p_{c}").alias("parsed"), F.col(f"x_{c}").alias("nulled"))
        for c in candidates
    ])).alias("s")).select(
        "s.column_name", "s.n_rows", "s.parsed",
        F.when(F.col("s.n_rows") > 0, F.col("s.parsed") / F.col("s.n_rows")).alias("ratio"),
        "s.nulled",
    )


def promote_numeric(df: DataFrame, candidates: Sequence[str], threshold: float = 0.9
                    ) -> tuple[DataFrame, DataFrame]:
    """Convert to double every candidate whose parsing values are strictly more than
    ``threshold`` of all rows (nulls count against); non-parsing values become null.
    Returns the converted table and the per-column decision. The output schema depends on
    the data, so the (one-row-per-column) decision is computed before the table is built."""
    stats = numeric_parse_stats(df, candidates).withColumn(
        "promoted", F.coalesce(F.col("ratio") > F.lit(threshold), F.lit(False)))
    decided = stats.collect()
    promoted = [r["column_name"] for r in decided if r["promoted"]]
    out = df.withColumns({c: decimal_or_null(c) for c in promoted})
    decision = df.sparkSession.createDataFrame(
        [tuple(r) for r in decided],
        "column_name string, n_rows bigint, parsed bigint, ratio double, nulled bigint, "
        "promoted boolean")
    return out, decision.select("column_name", "n_rows", "parsed", "ratio", "promoted", "nulled")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
               approx_accuracy: int | None) -> Column:
    """A scalar subquery: struct of one array of quantiles per column."""
    if not approx_accuracy:
        return exact_quantiles(df, columns, probs).scalar()
    return df.select(F.struct(*[
        F.percentile_approx(F.col(c).cast("double"), list(probs), approx_accuracy).alias(c)
        for c in columns]).alias("q")).scalar()


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    accuracy: int = 10_000) -> DataFrame:
    """One row with a struct of one array of exact quantiles per column, interpolated linearly.

    A sketch first brackets each quantile between two values close to it. The second pass counts
    the values in between one by one, and all those below and above as two groups. So a task
    sorts at most about six in ``accuracy`` of a column's values, and can spill them."""
    slack = 2 / accuracy
    ends = [x for p in probs for x in (max(p - slack, 0.0), min(p + slack, 1.0))]
    values = {c: F.col(c).cast("double") for c in columns}
    near = df.select(F.struct(*[F.struct(
        F.percentile_approx(v, ends, accuracy).alias("ends"), F.count(v).alias("n")).alias(c)
        for c, v in values.items()]).alias("near"))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.lit(j).alias("p"), v.alias("v"),
                 F.col("_near")[c]["ends"][2 * j].alias("low"),
                 F.col("_near")[c]["ends"][2 * j + 1].alias("high"),
                 (F.lit(p) * (F.col("_near")[c]["n"] - 1)).alias("rank"))
        for i, (c, v) in enumerate(values.items()) for j, p in enumerate(probs)]))
    side = F.when(F.col("v") < F.col("low"), -1).when(F.col("v") > F.col("high"), 1).otherwise(0)
    counted = (df.withColumn("_near", near.scalar()).select(wanted.alias("x")).select("x.*")
               .where("v is not null")
               .groupBy("c", "p", "rank", side.alias("side"),
                        F.when(side == 0, F.col("v")).alias("between"))
               .agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most")))
    # The two order statistics around a quantile lie between the ends or right next to them.
    value = F.when(F.col("side") < 0, F.col("most")).otherwise(F.col("least"))
    order = Window.partitionBy("c", "p").orderBy("side", "between")
    upto = counted.select("c", "p", "rank", value.alias("v"), F.sum("n").over(order).alias("upto"))

    def at(k):
        return F.min(F.when(F.col("upto") > k, F.col("v")))

    below, above = at(F.floor("rank")), at(F.ceil("rank"))
    part = F.first("rank") - F.floor(F.first("rank"))
    found = upto.groupBy("c", "p").agg((below + part * (above - below)).alias("q"))
    return found.agg(F.struct(*[F.array(*[
        F.max(F.when((F.col("c") == i) & (F.col("p") == j), F.col("q")))
        for j in range(len(probs))]).alias(c) for i, c in enumerate(columns)]).alias("q"))


def impute_median(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None
                  ) -> DataFrame:
    """Nulls take the column median (mean of the two middle values for an even count);
    every listed column becomes double. An all-null column stays null."""
    # Bind the statistics subquery once as a column: every later reference is then a plain
    # attribute, so the subquery is planned and run once.
    out = df.withColumn("_median", _quantiles(df, columns, [0.5], approx_accuracy))
    q = F.col("_median")
    return out.withColumns({
        c: F.coalesce(F.col(c).cast("double"), q.getField(c)[0]) for c in columns
    }).drop("_median")


def impute_unknown(df: DataFrame, columns: Sequence[str], word: str = "Unknown") -> DataFrame:
    """Nulls in the listed text columns become ``word``; other values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(word)) for c in columns})


def iqr_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def clip_outliers_iqr(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None,
                      flag_prefix: str | None = None) -> DataFrame:
    """Clip each listed column to ``[q1 - 1.5 IQR, q3 + 1.5 IQR]`` (as double); a column
    whose IQR is 0 is left unchanged; nulls stay null; no row is dropped. With
    ``flag_prefix``, add a boolean column per listed column telling whether it changed."""
    df = df.withColumn("_quartiles", _quantiles(df, columns, [0.25, 0.75], approx_accuracy))
    q = F.col("_quartiles")
    exprs, flags = {}, {}
    for c in columns:
        v = F.col(c).cast("double")
        q1, q3 = q.getField(c)[0], q.getField(c)[1]
        lo, hi = iqr_fences(q1, q3)
        active = (q3 - q1) != 0
        clipped = F.when(active & (v < lo), lo).when(active & (v > hi), hi).otherwise(v)
        exprs[c] = clipped
        if flag_prefix:
            flags[f"{flag_prefix}{c}"] = F.coalesce(active & ((v < lo) | (v > hi)), F.lit(False))
    out = df.withColumns(flags).withColumns(exprs) if flags else df.withColumns(exprs)
    return out.drop("_quartiles")


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and title-case the listed text columns; null stays null."""
    return df.withColumns({c: standardize_text(c) for c in columns})
