"""Parsers for the raw text feeds: purchase lines, labelled points, feed
payloads, basket lines and free text.  All are column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.scalars import NUMBER, plain_decimal


def purchase_fields(line: Column) -> Column:
    """Struct (valid, user, product, price, reason) for a ``user,product,price`` line.

    Valid when the line splits at commas into exactly three fields, the trimmed
    user and product are non-empty and the trimmed price is a plain decimal with
    at most two places.  Invalid lines carry null fields and a reason."""
    parts = F.split(F.coalesce(line, F.lit("")), ",", -1)
    n = F.size(parts)
    user = F.trim(F.get(parts, 0))
    product = F.trim(F.get(parts, 1))
    price_text = F.trim(F.get(parts, 2))
    price = price_text.try_cast("decimal(10,2)")
    reason = (
        F.when(n != 3, F.lit("field_count"))
        .when((user == "") | (product == ""), F.lit("empty_field"))
        .when(~plain_decimal(price_text) | price.isNull(), F.lit("bad_price"))
    )
    valid = reason.isNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, user).alias("user"),
        F.when(valid, product).alias("product"),
        F.when(valid, price).alias("price"),
        reason.alias("reason"),
    )


def point_fields(line: Column, dim: int = 100) -> Column:
    """Struct (valid, label, features) for a ``y<TAB>x1,...,xd`` line.

    Valid when there is exactly one tab, y is a finite number and the text after
    the tab splits at commas into exactly ``dim`` finite numbers."""
    halves = F.split(line, "\t", -1)
    label = _finite(F.get(halves, 0))
    xs = F.split(F.get(halves, 1), ",", -1)
    feats = F.transform(xs, _finite)
    valid = (
        (F.size(halves) == 2)
        & label.isNotNull()
        & (F.size(xs) == dim)
        & F.forall(feats, lambda v: v.isNotNull())
    )
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, label).alias("label"),
        F.when(valid, feats).alias("features"),
    )


def _finite(text: Column) -> Column:
    """A decimal number as a double, or null when unreadable, NaN or infinite."""
    t = F.trim(text)
    v = F.when(t.rlike(NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)


def feed_payload(payload: Column) -> Column:
    """Struct (corrupt, topic, value_text, seq, int_value) from a JSON payload.

    ``corrupt`` is true when the payload is not one valid JSON object and nothing
    more.  Fields with the wrong JSON type are null, and a number keeps the text it was written with.  ``int_value`` is set only when ``value`` is a
    JSON number without fraction or exponent."""
    v = F.try_parse_json(payload)
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))  # unreadable if anything follows the object
    is_object = F.coalesce(
        F.schema_of_variant(v).startswith("OBJECT") & F.try_variant_get(listed, "$[0]", "variant").isNotNull()
        & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.lit(False)
    )
    topic_v = F.try_variant_get(v, "$.topic", "variant")
    value_v = F.try_variant_get(v, "$.value", "variant")
    seq_v = F.try_variant_get(v, "$.seq", "variant")
    topic_t = F.schema_of_variant(topic_v)
    value_t = F.schema_of_variant(value_v)
    seq_t = F.schema_of_variant(seq_v)
    value_text = (
        F.when(value_t == "STRING", F.try_variant_get(value_v, "$", "string"))
        .when(_is_number_type(value_t), F.from_json(_quoted_numbers(payload), "value string")["value"])
    )
    # A decimal literal such as 12 with no point is stored as an integer type;
    # 12.0 becomes DECIMAL and 1e3 DOUBLE, so only the integer types qualify.
    int_value = F.when(_is_int_type(value_t), F.try_variant_get(value_v, "$", "bigint"))
    return F.struct(
        (~is_object).alias("corrupt"),
        F.when(is_object & (topic_t == "STRING"), F.try_variant_get(topic_v, "$", "string")).alias("topic"),
        F.when(is_object, value_text).alias("value_text"),
        F.when(is_object & _is_int_type(seq_t), F.try_variant_get(seq_v, "$", "bigint")).alias("seq"),
        F.when(is_object, int_value).alias("int_value"),
    )


def _quoted_numbers(json: Column) -> Column:
    """The JSON text with every number as a string, since parsers rewrite numbers; strings are stepped over whole."""
    return F.regexp_replace(json, r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')


def _is_int_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_number_type(t: Column) -> Column:
    return _is_int_type(t) | t.startswith("DECIMAL") | t.isin("FLOAT", "DOUBLE")


def basket_items(line: Column) -> Column:
    """Distinct items of a space-separated basket line, in ascending byte order.

    Empty pieces (doubled, leading or trailing spaces) are dropped; case matters."""
    pieces = F.split(F.coalesce(line, F.lit("")), " ", -1)
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda s: s != "")))


def word_tokens(text: Column) -> Column:
    """Lower-case (Unicode, locale-independent), split at every whitespace
    character, drop the empty tokens at the end and keep all others."""
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, r"[\t\n\x0B\f\r ]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\t\n\x0B\f\r ]", -1)
    )
