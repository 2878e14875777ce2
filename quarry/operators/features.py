"""Feature preparation: indexing, one-hot and one-of-k coding, assembling,
formulas, tokens, hashed term frequencies and repeatable splits."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, OneHotEncoder, RFormula, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import word_tokens
from quarry.functions.scalars import keyed_bucket


def string_index(df: DataFrame, cols: list[str], invalid: str = "error", order: str = "frequencyDesc"):
    """Index categories (most frequent first by default, ties by value).
    ``invalid='keep'`` gives unseen values their own index.  Returns (model, indexed)."""
    indexer = StringIndexer(
        inputCols=cols, outputCols=[f"{c}_idx" for c in cols], handleInvalid=invalid, stringOrderType=order
    )
    model = indexer.fit(df)
    return model, model.transform(df)


def one_hot(df: DataFrame, cols: list[str], drop_last: bool = True, invalid: str = "error"):
    """Sparse indicator vectors of index columns; width k-1 with ``drop_last``."""
    encoder = OneHotEncoder(
        inputCols=cols, outputCols=[f"{c}_vec" for c in cols], dropLast=drop_last, handleInvalid=invalid
    )
    model = encoder.fit(df)
    return model, model.transform(df)


def one_of_k(df: DataFrame, col: str) -> DataFrame:
    """Alphabetical code of each distinct value and a full-width 0/1 indicator array."""
    _, coded = string_index(df, [col], order="alphabetAsc")
    _, encoded = one_hot(coded, [f"{col}_idx"], drop_last=False)
    return encoded.withColumn("code", F.col(f"{col}_idx").cast("int")).withColumn(
        "indicator", vector_to_array(f"{col}_idx_vec").cast("array<int>")
    ).drop(f"{col}_idx", f"{col}_idx_vec")


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Concatenate numeric, vector and array<double> columns, in order, into one vector."""
    prepared = df
    inputs = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.ArrayType):
            prepared = prepared.withColumn(f"_{c}_vec", array_to_vector(F.col(c)))
            inputs.append(f"_{c}_vec")
        else:
            inputs.append(c)
    assembled = VectorAssembler(inputCols=inputs, outputCol=out).transform(prepared)
    return assembled.drop(*[i for i in inputs if i.startswith("_") and i.endswith("_vec")])


def formula_features(df: DataFrame, formula: str):
    """Features and label from an R-style formula such as ``y ~ a + b``.
    Returns (model, transformed); the fitted model also accepts unlabelled rows."""
    model = RFormula(formula=formula).fit(df)
    return model, model.transform(df)


def tokenize(df: DataFrame, col: str, out: str = "words") -> DataFrame:
    """Lower-case and split at each whitespace character; trailing empty tokens dropped."""
    return df.withColumn(out, word_tokens(F.col(col)))


def hashing_tf(df: DataFrame, col: str, n: int = 1000, out: str = "tf") -> DataFrame:
    """Term counts in ``n`` buckets of the 32-bit MurmurHash3 of each term."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=n).transform(df)


def random_split(df: DataFrame, weights: list[float], seed: int = 12345, key: list[str] | None = None) -> list[DataFrame]:
    """Disjoint parts in proportion to ``weights``.  With ``key`` the part of a
    row is a hash of seed and key, so it does not depend on partitioning."""
    if key is None:
        return df.randomSplit(weights, seed)
    total = float(sum(weights))
    bucket = keyed_bucket(seed, *key)
    parts, low = [], 0
    for i, w in enumerate(weights):
        high = 10000 if i == len(weights) - 1 else low + int(round(10000 * w / total))
        parts.append(df.filter((bucket >= low) & (bucket < high)))
        low = high
    return parts
