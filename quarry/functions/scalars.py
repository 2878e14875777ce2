"""Scalar column expressions.  Every function returns a native ``Column``, so
plans stay inside whole-stage code generation with no Python in the hot path."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- numbers from text -------------------------------------------------------

#: A decimal number with an optional sign, fraction and exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def whole_number(text: ColumnOrName) -> Column:
    """Text with surrounding spaces removed, read as a whole number with an
    optional minus sign; anything else (or a value beyond int) gives null."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))


def int_or_default(text: ColumnOrName, default: int = 0) -> Column:
    """Null gives ``default``; other text is read by :func:`whole_number` (unreadable gives null)."""
    c = _c(text)
    return F.when(c.isNull(), F.lit(default)).otherwise(whole_number(c))


def int_or_zero(text: ColumnOrName) -> Column:
    return int_or_default(text, 0)


def number_or_zero(text: ColumnOrName) -> Column:
    """Trimmed text read as a double; the marker ``?``, unreadable text, null,
    NaN and infinities all give 0.0."""
    t = F.trim(_c(text))
    v = F.when(t.rlike(NUMBER), t.try_cast("double"))
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)


def plain_decimal(text: ColumnOrName) -> Column:
    """True when the text is digits, an optional point and at most two decimals."""
    return _c(text).rlike(r"^[0-9]+(\.[0-9]{0,2})?\z")


# -- coding of categories ----------------------------------------------------

def binary_flag(c: ColumnOrName, positive: str = "M") -> Column:
    """1 on an exact match, otherwise 0 (null included)."""
    return F.when(_c(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def category_code(c: ColumnOrName, mapping: dict[str, int], default: int) -> Column:
    """Code from ``mapping`` on an exact match; anything else, null included, gives ``default``."""
    col = _c(c)
    chain = reduce(
        lambda acc, kv: acc.when(col == F.lit(kv[0]), F.lit(kv[1])),
        list(mapping.items())[1:],
        F.when(col == F.lit(next(iter(mapping))), F.lit(mapping[next(iter(mapping))])),
    )
    return chain.otherwise(F.lit(default))


def range_midpoint(text: ColumnOrName) -> Column:
    """``a-b`` gives (a+b) div 2 and ``n+`` gives n; numbers may carry
    surrounding spaces.  Anything else gives null."""
    t = _c(text)
    pair = r"^ *([0-9]+) *- *([0-9]+) *\z"
    plus = r"^ *([0-9]+) *\+ *\z"
    lo = F.regexp_extract(t, pair, 1).try_cast("long")
    hi = F.regexp_extract(t, pair, 2).try_cast("long")
    return (
        F.when(t.rlike(pair), F.try_divide(F.try_add(lo, hi), F.lit(2)).cast("long").try_cast("int"))
        .when(t.rlike(plus), F.regexp_extract(t, plus, 1).try_cast("int"))
    )


def strip_affix_int(text: ColumnOrName, prefix: str = "P", suffix: str = "+", null_value: int = 0) -> Column:
    """Drop a leading ``prefix``, or else a trailing ``suffix`` (never both),
    and read the rest as a whole number.  Null gives ``null_value``;
    unreadable text gives null."""
    t = F.trim(_c(text))
    rest = (
        F.when(t.startswith(prefix), t.substr(F.lit(len(prefix) + 1), F.length(t)))
        .when(t.endswith(suffix), t.substr(F.lit(1), F.length(t) - len(suffix)))
        .otherwise(t)
    )
    return F.when(_c(text).isNull(), F.lit(null_value)).otherwise(whole_number(rest))


# -- dates and times ---------------------------------------------------------

def year_from_suffix(text: ColumnOrName, default: int = 1900) -> Column:
    """The last four characters read as a year when all four are digits;
    null, shorter text or any non-digit gives ``default``."""
    t = _c(text)
    tail = F.substring(t, -4, 4)
    ok = (F.length(t) >= 4) & tail.rlike(r"^[0-9]{4}$")
    return F.when(ok, tail.cast("int")).otherwise(F.lit(default))


def hour_of_day(epoch: ColumnOrName, unit: str = "s") -> Column:
    """UTC hour 0-23 of an epoch value, whatever the session time zone; null gives 0."""
    e = _c(epoch)
    seconds = F.floor(e / 1000) if unit == "ms" else e
    return F.coalesce((F.pmod(seconds, F.lit(86400)) / 3600).cast("int"), F.lit(0))


def time_of_day(hour: ColumnOrName) -> Column:
    """morning 7-11, lunch 12-13, afternoon 14-17, evening 18-22, night otherwise; null stays null."""
    h = _c(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h >= 7) & (h <= 11), "morning")
        .when((h >= 12) & (h <= 13), "lunch")
        .when((h >= 14) & (h <= 17), "afternoon")
        .when((h >= 18) & (h <= 22), "evening")
        .otherwise("night")
    )


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    return F.timestamp_seconds(_c(epoch))


def interval_start(ts: ColumnOrName, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the epoch, that holds ``ts``.

    Plain epoch arithmetic, so it is the same in every session time zone."""
    micros = F.unix_micros(_c(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


# -- hashing, keyed buckets --------------------------------------------------

def keyed_bucket(seed: int | str, *keys: ColumnOrName, buckets: int = 10000) -> Column:
    """Repeatable bucket of a key: the first eight hex digits of
    md5('<seed>:<key>[:<key>...]') read as an integer, modulo ``buckets``.

    It depends only on the key, never on row order or partitioning."""
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(_c(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


# -- JSON --------------------------------------------------------------------

def json_encode(*cols: ColumnOrName) -> Column:
    """Compact JSON object of the given columns, in order; null fields are omitted."""
    return F.to_json(F.struct(*[_c(c) for c in cols]))


# -- vectors held as arrays --------------------------------------------------

def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dot product of two equal-length double arrays, computed in the JVM."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def dot_literal(a: ColumnOrName, weights: list[float]) -> Column:
    """Dot product of an array column with fixed weights."""
    return dot(a, F.array(*[F.lit(float(w)) for w in weights]))


def array_sum_agg(col: ColumnOrName, width: int) -> Column:
    """Aggregate: element-wise sum of the equal-length double arrays of a group,
    computed in the JVM.  The arrays of a group are gathered first, so use it on
    pre-aggregated partials (a bounded number per group), not on raw rows."""
    zero = F.array_repeat(F.lit(0.0), width)
    return F.aggregate(F.collect_list(_c(col)), zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))
