"""Text-snippet jobs: tokens, hashed term counts, a bag-of-words logistic
classifier, and saving and reloading that classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import word_tokens
from quarry.sources.tables import read_table

NUM_BUCKETS = 1000

# Tokenizing step of the classifier, as SQL so the pipeline saves and reloads
# with it: lower-case, drop trailing whitespace, split at each whitespace character.
TOKENS_SQL = (
    "SELECT *, CASE WHEN regexp_replace(lower(text), '[\\\\t\\\\n\\\\x0B\\\\f\\\\r ]+$', '') = '' "
    "THEN CAST(array() AS array<string>) "
    "ELSE split(regexp_replace(lower(text), '[\\\\t\\\\n\\\\x0B\\\\f\\\\r ]+$', ''), '[\\\\t\\\\n\\\\x0B\\\\f\\\\r ]', -1) "
    "END AS tokens FROM __THIS__"
)


def text_tokens(spark: SparkSession, root: str) -> DataFrame:
    snippets = read_table(spark, root, "text_snippets")
    tokens = word_tokens(F.col("text"))
    return snippets.select("snippet_id", tokens.alias("tokens"), F.size(tokens).alias("n_tokens"))


def text_hashed_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts in 1,000 buckets of the standard 32-bit MurmurHash3 (seed
    42) of each token's UTF-8 bytes, as aligned bucket and count arrays."""
    tokens = text_tokens(spark, root)
    hashed = HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=NUM_BUCKETS).transform(tokens)
    dense = hashed.select("snippet_id", vector_to_array("_tf").alias("_d"))
    # One pass over each array: positions of the non-zero counts, and the counts.
    positions = F.transform("_d", lambda v, i: F.when(v != 0, i).otherwise(F.lit(-1)))
    return dense.select(
        "snippet_id",
        F.filter(positions, lambda i: i >= 0).alias("buckets"),
        F.filter("_d", lambda v: v != 0).alias("counts"),
    )


def text_pipeline() -> Pipeline:
    """Tokens, 1,000 hashed buckets, logistic regression (10 iterations, penalty 0.001)."""
    return Pipeline(
        stages=[
            SQLTransformer(statement=TOKENS_SQL),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_BUCKETS),
            LogisticRegression(maxIter=10, regParam=0.001),
        ]
    )


def _labelled_and_unlabelled(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    snippets = read_table(spark, root, "text_snippets")
    return snippets.filter(F.col("label").isNotNull()), snippets.filter(F.col("label").isNull())


def _scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "snippet_id",
        F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on labelled snippets, score the unlabelled ones."""
    labelled, unlabelled = _labelled_and_unlabelled(spark, root)
    return _scores(text_pipeline().fit(labelled), unlabelled)


def write_text_predictions(spark: SparkSession, root: str, out_path: str) -> str:
    text_classifier(spark, root).write.mode("overwrite").parquet(out_path)
    return out_path


def persist_text_classifier(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Save the unfitted and the fitted pipeline (overwriting), reload the
    fitted one and score the unlabelled snippets with it."""
    labelled, unlabelled = _labelled_and_unlabelled(spark, root)
    pipeline = text_pipeline()
    pipeline.write().overwrite().save(f"{folder}/unfitted")
    pipeline.fit(labelled).write().overwrite().save(f"{folder}/fitted")
    return _scores(PipelineModel.load(f"{folder}/fitted"), unlabelled)


def text_model_persist(spark: SparkSession, root: str) -> DataFrame:
    from quarry.session import work_dir

    return persist_text_classifier(spark, root, work_dir(spark, "text-model"))


# SQL stating the same result (DuckDB dialect), used by the tests to check tokenizing.
SNIPPET_TOKENS_SQL = """
WITH t AS (SELECT snippet_id, regexp_replace(lower(text), '[\\t\\n\\x0B\\f\\r ]+$', '') AS s FROM text_snippets)
SELECT snippet_id, CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[\\t\\n\\x0B\\f\\r ]') END AS tokens,
       CAST(CASE WHEN s = '' THEN 0 ELSE len(regexp_split_to_array(s, '[\\t\\n\\x0B\\f\\r ]')) END AS INTEGER) AS n_tokens
FROM t"""


def _mul32(a: str, c: int) -> str:
    return f"((CAST({a} AS HUGEINT) * {c}) % 4294967296)"


def _rotl32(a: str, r: int) -> str:
    return f"(((({a}) << {r}) | (({a}) >> {32 - r})) & 4294967295)"


def _mix_k(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, 0xCC9E2D51), 15), 0x1B873593)


# 32-bit MurmurHash3 (x86, seed 42) of each token's UTF-8 bytes, step by step:
# 4-byte little-endian blocks mixed into the state, the tail block, then the
# final avalanche; 128-bit integers keep the 32-bit products exact.
HASHED_TERM_COUNTS_SQL = f"""
WITH t AS ({SNIPPET_TOKENS_SQL}),
tok AS (SELECT snippet_id, unnest(tokens) AS w FROM t),
b AS (SELECT snippet_id, octet_length(encode(w)) AS n,
             list_transform(range(0, octet_length(encode(w))),
                            lambda i: ('0x' || substr(hex(encode(w)), 2 * i + 1, 2))::BIGINT) AS bytes
      FROM tok),
body AS (SELECT snippet_id, n, bytes,
                list_reduce(
                  list_prepend(CAST(42 AS HUGEINT), list_transform(range(0, n // 4), lambda i: CAST({_mix_k(
                      "bytes[4*i+1] + bytes[4*i+2] * 256 + bytes[4*i+3] * 65536 + bytes[4*i+4] * 16777216")} AS HUGEINT))),
                  lambda h, k: CAST(({_rotl32("xor(h, k)", 13)} * 5 + 3864292196) % 4294967296 AS HUGEINT)) AS h
         FROM b),
tail AS (SELECT snippet_id, n, h,
                list_reduce(list_prepend(0, list_transform(range(0, n % 4),
                            lambda i: bytes[(n // 4) * 4 + i + 1] << (8 * i))), lambda a, x: a | x) AS tk
         FROM body),
f0 AS (SELECT snippet_id, xor(CASE WHEN n % 4 > 0 THEN xor(h, {_mix_k("tk")}) ELSE h END, n) AS h FROM tail),
f1 AS (SELECT snippet_id, {_mul32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM f0),
f2 AS (SELECT snippet_id, {_mul32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM f1),
f3 AS (SELECT snippet_id, xor(h, h >> 16) AS h FROM f2),
signed AS (SELECT snippet_id, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS h FROM f3),
counts AS (SELECT snippet_id, CAST(((h % {NUM_BUCKETS}) + {NUM_BUCKETS}) % {NUM_BUCKETS} AS INTEGER) AS bucket,
                  CAST(count(*) AS DOUBLE) AS c
           FROM signed GROUP BY ALL)
SELECT t.snippet_id,
       coalesce(list(c.bucket ORDER BY c.bucket) FILTER (WHERE c.bucket IS NOT NULL), []::INTEGER[]) AS buckets,
       coalesce(list(c.c ORDER BY c.bucket) FILTER (WHERE c.bucket IS NOT NULL), []::DOUBLE[]) AS counts
FROM t LEFT JOIN counts c ON t.snippet_id = c.snippet_id
GROUP BY t.snippet_id"""
