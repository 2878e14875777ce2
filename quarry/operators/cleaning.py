"""Generic cleaning operators: projection and renaming, marker filters, bulk
casts, marker replacement, null filling, clamping and median imputation.
Each is one projection or filter, so Catalyst folds chains of them together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(
    df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None, drop: list[str] | None = None
) -> DataFrame:
    """Keep, rename (old -> new) and drop columns."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(rename)
    if drop:
        out = out.drop(*drop)
    return out


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (exact characters, case-sensitive)."""
    return df.filter(F.col(col).contains(text))


def filter_marker(df: DataFrame, col: str, marker: str, keep: bool = True) -> DataFrame:
    """Rows equal to a missing-value marker (``keep``) or all others."""
    cond = F.col(col) == F.lit(marker)
    return df.filter(cond if keep else ~cond)


def cast_columns(df: DataFrame, cols: list[str], type_name: str) -> DataFrame:
    """Cast many columns in one projection; unparsable text becomes null."""
    return df.withColumns({c: F.col(c).try_cast(type_name) for c in cols})


def replace_marker(df: DataFrame, cols: list[str], marker: str = "?", value: float = 0.0) -> DataFrame:
    """The marker becomes ``value``; other text is read as a double (unreadable: null).
    The marker is tested before the cast, so it never depends on cast failure."""
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(marker), F.lit(value)).otherwise(F.col(c).try_cast("double")) for c in cols}
    )


def fill_nulls(df: DataFrame, value) -> DataFrame:
    """Fill nulls with one constant (numeric columns) or per-column constants."""
    return df.fillna(value)


def clamp_negative(df: DataFrame, cols: list[str]) -> DataFrame:
    """Negative values become 0; null stays null (``greatest`` would turn it into 0)."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in cols})


def impute_median(df: DataFrame, col: str, sentinel: int, flag: str | None = None) -> DataFrame:
    """Replace ``sentinel`` in ``col`` by the exact median of the other values
    (mean of the two middle values truncated toward zero for an even count).
    The median is a scalar subquery; with no other value nothing changes."""
    median = df.filter(F.col(col) != sentinel).agg(F.median(col).cast("long")).scalar()
    impute = (F.col(col) == sentinel) & median.isNotNull()
    replaced = F.when(impute, median).otherwise(F.col(col)).cast(df.schema[col].dataType)
    return df.withColumns({col: replaced, flag: impute}) if flag else df.withColumn(col, replaced)


def approx_median(df: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median from a mergeable sketch, for domains too large to hold exactly."""
    return df.agg(F.percentile_approx(col, 0.5, accuracy).alias("median_approx"), F.count(col).alias("n"))
