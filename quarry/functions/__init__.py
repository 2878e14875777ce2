from quarry.functions.parsing import basket_items, feed_payload, point_fields, purchase_fields, word_tokens
from quarry.functions.scalars import (
    binary_flag, category_code, dot, dot_literal, epoch_to_timestamp, hour_of_day, int_or_default,
    int_or_zero, interval_start, json_encode, keyed_bucket, number_or_zero, plain_decimal,
    range_midpoint, strip_affix_int, time_of_day, whole_number, year_from_suffix,
)

__all__ = [
    "basket_items", "binary_flag", "category_code", "dot", "dot_literal", "epoch_to_timestamp",
    "feed_payload", "hour_of_day", "int_or_default", "int_or_zero", "interval_start", "json_encode",
    "keyed_bucket", "number_or_zero", "plain_decimal", "point_fields", "purchase_fields",
    "range_midpoint", "strip_affix_int", "time_of_day", "whole_number", "word_tokens",
    "year_from_suffix",
]
