"""Personal data by typed patterns and by the contexts that such data appears in.

Typed patterns find e-mail and IP addresses, card and phone numbers.  Those,
and strings that look like keys, are the seeds of a search for identifiers
without a known form: the words before the seeds are lexical patterns, a
pattern is trusted by the share of seeds and believed identifiers among all
that follows it, and an identifier by the best pattern that it follows.  A few
rounds over this graph settle both, and whatever follows a trusted pattern and
is shaped like an identifier counts as found.

Everything is DataFrame and column functions.  Patterns are written so that no
text, however long, makes them scan a run of characters twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus_table, stored, whole_text

KINDS = ("email", "ip", "card", "phone", "id")

_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TOKEN = "A-Za-z0-9@_-"
#: At least eight letters, digits, dashes or at signs with a digit or at sign among them.
IDENTIFIER = rf"(?<![{_TOKEN}])(?=[A-Za-z_-]*+[0-9@])[{_TOKEN}]{{8,}}+"
#: Letters and digits mixed over at least 16 characters, as in access keys.
KEY_LIKE = r"^(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}$"
#: The last word before an identifier with all that stands between.
CONTEXT = r"(\p{L}++[^\p{L}0-9]*+)$"

_NO_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def pattern_spans(text: Column, pattern: str) -> Column:
    """All matches, left to right: start, end (in code points), value, and the 40 characters before."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = lambda s, p: s["at"] + F.length(p["gap"])
    span = lambda s, p: F.struct(
        start(s, p).alias("start"), (start(s, p) + F.length(p["value"])).alias("end"), p["value"].alias("value"),
        F.right(p["gap"], F.lit(40)).alias("before"),
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("found"))
    step = lambda s, p: F.struct(
        (start(s, p) + F.length(p["value"])).alias("at"), F.concat(s["found"], F.array(span(s, p))).cast(_NO_SPANS).alias("found")
    )
    matched = F.filter(parts, lambda p: p["value"].isNotNull())
    return F.aggregate(matched, begin, step, lambda s: s["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and summed by digits, completes a multiple of ten."""
    def worth(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda s, x: s + x)
    return total % 10 == 0


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)


def typed_spans(text: Column) -> Column:
    """A struct with the valid spans of each typed kind; a match that fails its check is dropped for good."""
    def spans(might: Column, pattern: str, valid) -> Column:
        return F.when(might, F.filter(pattern_spans(text, pattern), lambda s: valid(s["value"]))).otherwise(F.array().cast(_NO_SPANS))

    small = lambda value: ~F.exists(F.split(value, "[.]"), lambda p: F.length(F.regexp_replace(p, "^0+", "")).__gt__(3) | (F.right(F.concat(F.lit("000"), p), F.lit(3)) > "255"))
    return F.struct(
        spans(text.contains("@"), EMAIL, lambda v: F.lit(True)).alias("email"),
        spans(text.rlike(IP), IP, small).alias("ip"),
        spans(text.rlike("[0-9]{2}|[0-9][\\x20-][0-9]"), CARD, _valid_card).alias("card"),
        spans(text.rlike(r"\+[0-9]"), PHONE, lambda v: F.length(_digits(v)).between(9, 15)).alias("phone"),
    )


def identifier_spans(text: Column) -> Column:
    """Spans shaped like identifiers, with the context that each follows."""
    found = F.when(text.rlike("[0-9@]"), pattern_spans(text, IDENTIFIER)).otherwise(F.array().cast(_NO_SPANS))
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.lower(F.regexp_extract(s["before"], CONTEXT, 1)).alias("context"),
    ))


def trusted_contexts(found: DataFrame, rounds: int = 3, least_trust: float = 0.8, least_instances: int = 5) -> DataFrame:
    """Contexts after which identifiers are personal data, with their trust.

    ``found`` has ``context``, ``value`` and ``seed``.  Trust is the believed
    part of a context's distinct values, with one disbelieved value added.
    Repeated texts add nothing."""
    graph = found.where("context <> ''").groupBy("context", "value").agg(F.max("seed").alias("seed"))
    graph = stored(graph, "context-graph")
    beliefs = graph.select("context", "value", F.col("seed").cast("double").alias("belief"))
    for last in [False] * (rounds - 1) + [True]:
        trust = beliefs.groupBy("context").agg((F.sum("belief") / (F.count(F.lit(1)) + 1)).alias("trust"), F.count(F.lit(1)).alias("n"))
        if not last:
            best = graph.join(trust, "context").groupBy("value").agg(F.max("trust").alias("best"))
            belief = F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("belief")
            beliefs = stored(graph.join(best, "value").select("context", "value", belief), "beliefs")
    return trust.where((F.col("trust") >= least_trust) & (F.col("n") >= least_instances)).select("context", "trust")


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _all_typed(typed: Column) -> Column:
    """The typed spans in one array of (start, kind number, end)."""
    return F.concat(*(
        F.transform(typed[kind], lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end")))
        for k, kind in enumerate(KINDS[:-1])
    ))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per distinct text of ``docs``.

    Columns: ``text_key`` (the text's md5), ``typed`` and ``spans``, arrays of
    (start, kind number in KINDS, end) by start.  ``spans`` also has what was
    found by context.  Texts without any span or identifier are left out."""
    text = whole_text()
    rows = docs.select(F.md5(text.cast("binary")).alias("text_key"), text.alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = rows.select("text_key", _all_typed(typed_spans(F.col("text"))).alias("typed"), identifier_spans(F.col("text")).alias("ids"))
    rows = stored(rows.where((F.size("typed") > 0) | (F.size("ids") > 0)), "typed-spans")
    rows = rows.groupBy("text_key").agg(F.first("typed").alias("typed"), F.first("ids").alias("ids"))
    each = rows.select("text_key", "typed", F.explode("ids").alias("id"))
    typed = F.exists("typed", lambda t: _overlaps(t, F.col("id")))
    each = each.select("text_key", "id.*", typed.alias("typed"), (typed | F.col("id.value").rlike(KEY_LIKE)).alias("seed"))
    each = stored(each, "identifiers")
    found = each.where("not typed").join(trusted_contexts(each), "context")
    span = F.struct("start", F.lit(KINDS.index("id")).alias("kind"), "end")
    found = found.groupBy("text_key").agg(F.collect_list(span).alias("found"))
    spans = F.array_sort(F.concat("typed", F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return rows.join(found, "text_key", "left").select("text_key", F.array_sort("typed").alias("typed"), spans.alias("spans"))


def _as_text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def list_personal_data(docs: DataFrame) -> DataFrame:
    """Every row's counts per kind and its spans as text, kind:start:end by start.

    Null and empty texts have none.  Repeated rows are listed each time; columns
    other than ``doc_id`` and ``text`` are ignored."""
    found = stored(find_personal_data(docs), "personal-data")
    rows = docs.select("doc_id", F.md5(whole_text().cast("binary")).alias("text_key")).join(found, "text_key", "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    typed, spans = F.coalesce("typed", none), F.coalesce("spans", none)
    count = lambda k: F.size(F.filter(typed, lambda s: s["kind"] == k)).cast("long")
    return rows.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:-1])),
        F.sha2(_as_text(typed).cast("binary"), 256).alias("base_sha256"),
        _as_text(spans).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as [email]; other columns stay.

    Of overlapping spans the first names the mask, which covers them all.  A
    column ``n_chars`` follows the new text's length."""
    found = find_personal_data(docs).select("text_key", "spans").where(F.size("spans") > 0)
    names, text = F.array(*map(F.lit, KINDS)), F.col("row.text")

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > s["start"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    merged = F.aggregate("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>"), merge)
    rows = docs.select(F.struct("*").alias("row"), F.md5(whole_text().cast("binary")).alias("text_key"))
    rows = rows.join(found.select("text_key", merged.alias("masked")), "text_key", "left")
    before = lambda i: F.coalesce(F.get(F.col("masked"), i - 1)["end"], F.lit(0))
    parts = F.transform("masked", lambda s, i: F.concat(
        F.substring(text, before(i) + 1, s["start"] - before(i)), F.lit("["), F.get(names, s["kind"]), F.lit("]")
    ))
    rest = F.substring(text, F.element_at("masked", -1)["end"] + 1, F.length(text))
    new_text = F.when(F.col("masked").isNull(), text).otherwise(F.concat(F.array_join(parts, ""), rest))
    masked = rows.select("row.*", new_text.alias("_masked_text"))
    changed = {"text": F.col("_masked_text")} | ({"n_chars": F.length("_masked_text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return masked.withColumns(changed).select(docs.columns)


def corpus_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document of the corpus."""
    return list_personal_data(read_corpus_table(spark, sf_dir, "documents"))
