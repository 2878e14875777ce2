"""Web-page classification jobs: feature cleaning, the missing-category list,
tree ensembles, naive Bayes, a logistic grid search, a linear SVM, a report
comparing all six, and per-fit parameter overrides."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import dot_literal, keyed_bucket, number_or_zero
from quarry.operators.classification import subgradient_svm
from quarry.operators.evaluation import accuracy
from quarry.sources.schemas import PAGE_FEATURES
from quarry.sources.tables import read_table

SPLIT_SEED = 12345
TREE_LIMITS = dict(maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0)


def clean_page_features(df: DataFrame) -> DataFrame:
    """urlid, the 21 features as doubles ('?' or unreadable text gives 0.0,
    negatives kept) and the label as a double, in one projection."""
    return df.select(
        "urlid", *[number_or_zero(c).alias(c) for c in PAGE_FEATURES], F.col("label").cast("double").alias("label")
    )


def page_feature_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return clean_page_features(read_table(spark, root, "page_stats"))


def write_page_features(spark: SparkSession, root: str, out_path: str) -> str:
    page_feature_cleaning(spark, root).write.mode("overwrite").parquet(out_path)
    return out_path


def page_missing_category(spark: SparkSession, root: str, marker: str = "?", keep: bool = True) -> DataFrame:
    """Pages whose category equals ``marker`` exactly (``keep=False``: all others)."""
    pages = read_table(spark, root, "page_stats")
    cond = F.col("alchemy_category") == F.lit(marker)
    return pages.filter(cond if keep else ~cond).select("urlid", "url")


def page_vectors(spark: SparkSession, root: str, clamp: bool = False) -> DataFrame:
    """urlid, label, features vector and the keyed split bucket."""
    cleaned = page_feature_cleaning(spark, root)
    if clamp:
        cleaned = cleaned.select(
            "urlid", *[F.greatest(F.col(c), F.lit(0.0)).alias(c) for c in PAGE_FEATURES], "label"
        )
    vec = VectorAssembler(inputCols=PAGE_FEATURES, outputCol="features").transform(cleaned)
    return vec.select("urlid", "label", "features", keyed_bucket(SPLIT_SEED, "urlid").alias("bucket"))


def _split(df: DataFrame, cut: int) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("bucket") < cut), df.filter(F.col("bucket") >= cut)


def _predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select(
        "urlid", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )


def _fit_and_classify(spark: SparkSession, root: str, estimator, cut: int = 9000, clamp: bool = False):
    train, test = _split(page_vectors(spark, root, clamp), cut)
    model = estimator.fit(train)
    return model, _predictions(model, test)


def random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=20, seed=SPLIT_SEED, **TREE_LIMITS)


def page_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """20-tree forest (depth 5, 32 bins) fitted on the keyed 90% of pages."""
    return _fit_and_classify(spark, root, random_forest())[1]


def run_page_random_forest(spark: SparkSession, root: str, model_path: str) -> dict[str, float]:
    """Fit, save the fitted forest and report test accuracy."""
    model, predictions = _fit_and_classify(spark, root, random_forest())
    model.write().overwrite().save(model_path)
    return accuracy(predictions, "label", "prediction").first().asDict()


def page_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return _fit_and_classify(spark, root, DecisionTreeClassifier(**TREE_LIMITS))[1]


def page_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return _fit_and_classify(spark, root, GBTClassifier(maxIter=10, seed=SPLIT_SEED))[1]


def report_test_accuracy(predictions: DataFrame) -> dict[str, float]:
    """n, correct and accuracy of held-out predictions, as a small dict."""
    return accuracy(predictions, "label", "prediction").first().asDict()


def naive_bayes_model(spark: SparkSession, root: str):
    """Multinomial naive Bayes (smoothing 1) on all pages, negatives clamped to 0."""
    data = page_vectors(spark, root, clamp=True)
    return NaiveBayes(smoothing=1.0, modelType="multinomial").fit(data), data


def page_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Log prior and log conditional probability per label and feature."""
    model, _ = naive_bayes_model(spark, root)
    pi, theta = model.pi.toArray(), model.theta.toArray()
    rows = [
        (label, feature, float(pi[label]), float(theta[label][j]))
        for label in range(len(pi))
        for j, feature in enumerate(PAGE_FEATURES)
    ]
    return spark.createDataFrame(rows, "label int, feature string, log_prior double, log_theta double")


def run_page_naive_bayes(spark: SparkSession, root: str) -> dict[str, float]:
    """Accuracy of the fitted model on the pages it was fitted on."""
    model, data = naive_bayes_model(spark, root)
    return accuracy(model.transform(data), "label", "prediction").first().asDict()


def logistic_grid() -> tuple[LogisticRegression, list[dict]]:
    lr = LogisticRegression()
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, [0.1, 0.01])
        .addGrid(lr.fitIntercept, [True, False])
        .addGrid(lr.elasticNetParam, [0.0, 0.25, 0.5, 0.75, 1.0])
        .build()
    )
    return lr, grid


def best_logistic(train: DataFrame, buckets: int, parallelism: int = 4):
    """Fit the 20 candidates on the first four fifths of the ``buckets`` of ``train``, take the one with the
    highest accuracy on the rest and refit it on all.

    Returns the model and each candidate's settings, accuracy and whether it was chosen."""
    split = buckets * 4 // 5
    inner, valid = train.filter(F.col("bucket") < split), train.filter(F.col("bucket") >= split)
    lr, grid = logistic_grid()

    def score(params: dict) -> float:
        model = lr.copy(params).fit(inner)
        return float(accuracy(model.transform(valid), "label", "prediction").first()["accuracy"] or 0.0)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(score, grid))
    best = max(range(len(grid)), key=lambda i: (scores[i], -i))
    report = [({p.name: v for p, v in params.items()}, s, i == best) for i, (params, s) in enumerate(zip(grid, scores))]
    return lr.copy(grid[best]).fit(train), report


def grid_search(spark: SparkSession, root: str):
    """Choose and refit a logistic model on 80% of the pages; also its predictions for the others and the candidates' scores."""
    # The cleaned vectors are read by 21 fits; keep them instead of re-deriving them each time.
    data = page_vectors(spark, root).persist()
    train, test = _split(data, 8000)
    try:
        model, report = best_logistic(train, 8000)
    finally:
        data.unpersist()
    return model, _predictions(model, test), report


def page_logistic_grid_search(spark: SparkSession, root: str) -> DataFrame:
    return grid_search(spark, root)[1]


def run_page_logistic_grid_search(spark: SparkSession, root: str, csv_path: str) -> list:
    """Write the held-out predictions as CSV with a header and return each
    candidate's validation accuracy with the winner marked."""
    _, predictions, report = grid_search(spark, root)
    predictions.write.mode("overwrite").option("header", True).csv(csv_path)
    return report


def svm_points(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    pages = read_table(spark, root, "page_stats")
    return pages.select(
        "urlid",
        F.col("label"),
        keyed_bucket(SPLIT_SEED, "urlid").alias("bucket"),
        F.array(*[number_or_zero(c) for c in columns]).alias("x"),
        (F.col("label") * 2 - 1).cast("double").alias("z"),
    )


def page_linear_svm(spark: SparkSession, root: str, iters: int = 10) -> DataFrame:
    """Linear SVM by ten subgradient steps over all pages on 22 features
    (category score first); margin and 0/1 prediction per page."""
    columns = ["alchemy_category_score"] + PAGE_FEATURES
    points = svm_points(spark, root, columns)
    w = subgradient_svm(points, "x", "z", len(columns), iters)
    margin = dot_literal("x", w)
    return points.select("urlid", margin.alias("margin"), (margin > 0).cast("int").alias("prediction"))


ALGORITHMS = ["lr", "dt", "rf", "gbt", "nb", "svm"]


def page_classifier_report(spark: SparkSession, root: str, algorithms: list[str] | None = None) -> DataFrame:
    """Test accuracy of six classifiers trained on the same keyed 90% split."""
    algorithms = algorithms or ALGORITHMS
    # Several fits read the same cleaned vectors; keep them for the duration of the report.
    data = page_vectors(spark, root).persist()
    clamped = page_vectors(spark, root, clamp=True).persist()
    estimators = {
        "lr": (None, data),
        "dt": (DecisionTreeClassifier(**TREE_LIMITS), data),
        "rf": (random_forest(), data),
        "gbt": (GBTClassifier(maxIter=10, seed=SPLIT_SEED), data),
        "nb": (NaiveBayes(smoothing=1.0, modelType="multinomial"), clamped),
    }
    results = []
    for name, (est, source) in estimators.items():
        if name not in algorithms:
            continue
        tr, te = _split(source, 9000)
        scored = _predictions(est.fit(tr) if est else best_logistic(tr, 9000)[0], te)
        results.append(accuracy(scored, "label", "prediction").select(F.lit(name).alias("algorithm"), "*"))
    if "svm" in algorithms:
        points = svm_points(spark, root, PAGE_FEATURES)
        w = subgradient_svm(points.filter(F.col("bucket") < 9000), "x", "z", len(PAGE_FEATURES))
        svm_scored = points.filter(F.col("bucket") >= 9000).select(
            "label", (dot_literal("x", w) > 0).cast("int").alias("prediction")
        )
        results.append(accuracy(svm_scored, "label", "prediction").select(F.lit("svm").alias("algorithm"), "*"))
    rows = [r.first() for r in results]
    data.unpersist()
    clamped.unpersist()
    return spark.createDataFrame(
        [(r["algorithm"], int(r["n"]), int(r["correct"]), r["accuracy"]) for r in rows],
        "algorithm string, n_test bigint, correct bigint, accuracy double",
    )


def logistic_param_override(spark: SparkSession, root: str) -> DataFrame:
    """Estimator settings (10 iterations, penalty 0.01) overridden at fit time
    by 30 iterations, penalty 0.1, threshold 0.55 and a renamed probability."""
    train, test = _split(page_vectors(spark, root), 8000)
    lr = LogisticRegression(maxIter=10, regParam=0.01)
    override = {lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: 0.55, lr.probabilityCol: "my_probability"}
    model = lr.fit(train, override)
    scored = model.transform(test)
    return scored.select(
        "urlid",
        F.get(vector_to_array("my_probability"), 1).alias("my_probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )



# SQL stating the same result (DuckDB dialect), used by the tests to check the jobs above.

def _number_sql(col: str) -> str:
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN 0.0 ELSE {v} END"


PAGE_CLEANING_SQL = (
    "SELECT urlid, "
    + ", ".join(f"{_number_sql(c)} AS {c}" for c in PAGE_FEATURES)
    + ", CAST(label AS DOUBLE) AS label FROM page_stats"
)

MISSING_CATEGORY_SQL = "SELECT urlid, url FROM page_stats WHERE alchemy_category = '?'"

_CLAMPED = ", ".join(f"greatest({_number_sql(c)}, 0.0) AS {c}" for c in PAGE_FEATURES)
_FEATURE_SUMS = " UNION ALL ".join(
    f"SELECT label, '{c}' AS feature, sum({c}) AS s FROM clamped GROUP BY label" for c in PAGE_FEATURES
)
NAIVE_BAYES_SQL = f"""
WITH clamped AS (SELECT label, {_CLAMPED} FROM page_stats),
n AS (SELECT count(*) AS n FROM clamped),
pri AS (SELECT label, ln((count(*) + 1) / ((SELECT n FROM n) + 2)) AS log_prior FROM clamped GROUP BY label),
sums AS ({_FEATURE_SUMS}),
tot AS (SELECT label, sum(s) AS total FROM sums GROUP BY label)
SELECT CAST(sums.label AS INTEGER) AS label, sums.feature, pri.log_prior,
       ln((sums.s + 1) / (tot.total + {len(PAGE_FEATURES)})) AS log_theta
FROM sums JOIN tot ON sums.label = tot.label JOIN pri ON sums.label = pri.label"""


def classify_pages(spark: SparkSession, root: str, algorithm: str = "rf") -> DataFrame:
    """Clean, split (keyed 90/10) and classify pages with one algorithm:
    lr, dt, rf, gbt, nb or svm.  Returns the test accuracy row."""
    return page_classifier_report(spark, root, [algorithm])


def _svm_steps_sql(steps: int, dim: int) -> str:
    ctes = [f"w0 AS (SELECT range + 1 AS j, 0.0 AS w FROM range(0, {dim}))"]
    for t in range(1, steps + 1):
        eta = f"(1 / sqrt({t}))"
        ctes.append(
            f"m{t} AS (SELECT p.rid, p.z, sum(w.w * p.x[w.j]) AS margin FROM p, w{t - 1} w GROUP BY p.rid, p.z)"
        )
        ctes.append(
            f"w{t} AS (SELECT w.j, (1 - 0.01 * {eta}) * w.w + {eta} * "
            f"sum(CASE WHEN m.z * m.margin < 1 THEN m.z * p.x[w.j] ELSE 0 END) / (SELECT count(*) FROM p) AS w "
            f"FROM w{t - 1} w, m{t} m JOIN p ON m.rid = p.rid GROUP BY w.j, w.w)"
        )
    return ",\n".join(ctes)


_SVM_COLUMNS = ["alchemy_category_score"] + PAGE_FEATURES
LINEAR_SVM_SQL = f"""
WITH p AS (SELECT urlid AS rid, 2.0 * label - 1 AS z,
                  [{', '.join(_number_sql(c) for c in _SVM_COLUMNS)}] AS x FROM page_stats),
{_svm_steps_sql(10, len(_SVM_COLUMNS))},
scored AS (SELECT p.rid, sum(w.w * p.x[w.j]) AS margin FROM p, w10 w GROUP BY p.rid)
SELECT rid AS urlid, margin, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS prediction FROM scored"""
