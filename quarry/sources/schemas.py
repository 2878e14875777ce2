"""Declared schemas of the raw inputs.  Reading with a declared schema skips
inference, fixes column types across files and lets a streaming read start
before any file exists."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 21 page-statistics feature columns, in table order.
PAGE_FEATURES = [
    "avglinksize", "commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3",
    "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased", "frametagratio",
    "hasdomainlink", "html_ratio", "image_ratio", "is_news", "lengthylinkdomain",
    "linkwordscore", "news_front_page", "non_markup_alphanum_characters", "numberoflinks",
    "numwords_in_url", "parametrizedlinkratio", "spelling_errors_ratio",
]

RETAIL_COLUMNS = [
    "user_id", "product_id", "gender", "age", "occupation", "city_category",
    "stay_in_current_city_years", "marital_status", "product_category_1",
    "product_category_2", "product_category_3", "purchase",
]

SCHEMAS: dict[str, T.StructType] = {
    "purchase_lines": _schema(("line_id", _L), ("emitted_at", _TS), ("arrived_at", _TS), ("line", _S)),
    "app_users": _schema(("user_id", _L), ("age", _S), ("gender", _S), ("occupation", _S), ("zip_code", _S)),
    "films": _schema(
        ("movie_id", _L), ("title", _S), ("release_date", _S), ("video_release_date", _S),
        ("url", _S), ("genre_flags", T.ArrayType(_I)),
    ),
    "film_ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _I), ("rated_epoch", _L)),
    "retail_records": _schema(*[(c, _S) for c in RETAIL_COLUMNS]),
    "credit_profiles": _schema(
        ("user_id", _L), ("income", _D), ("credit_limit", _I), ("rating", _I), ("cards", _I),
        ("age", _I), ("education", _I), ("gender", _S), ("student", _S), ("married", _S),
        ("ethnicity", _S), ("balance", _I),
    ),
    "page_stats": _schema(
        ("urlid", _L), ("url", _S), ("boilerplate", _S), ("alchemy_category", _S),
        ("alchemy_category_score", _S), *[(c, _S) for c in PAGE_FEATURES], ("label", _I),
    ),
    "text_snippets": _schema(("snippet_id", _L), ("text", _S), ("label", _D)),
    "basket_lines": _schema(("basket_id", _L), ("line", _S)),
    "point_lines": _schema(("line_id", _L), ("arrived_at", _TS), ("line", _S)),
    "feed_messages": _schema(("msg_id", _L), ("received_at", _TS), ("topic", _S), ("payload", _S)),
    "sensor_readings": _schema(
        ("reading_id", _L), ("well_id", _S), ("read_at", _TS), ("speed", _D), ("flow", _D),
    ),
}
