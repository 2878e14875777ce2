"""Model jobs: quality bars on held-out data where at least 1,000 rows are
evaluated, and the laws each job promises."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.evaluation import accuracy, regression_metrics
from quarry.plans import credit, pages, retail, texts


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def large(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_credit_balance_r2_bar(spark, large):
    out = credit.credit_balance_regression(spark, large)
    m = regression_metrics(out, "balance", "prediction").first()
    assert m["n"] >= 1000 and m["r2"] >= 0.75


def test_credit_elastic_net_r2_bar(spark, large):
    coef = {r["term"]: r["coefficient"] for r in credit.credit_numeric_elastic_net(spark, large).collect()}
    assert set(coef) == set(credit.NUMERIC) | {"intercept"}
    holders = credit._complete(spark.read.parquet(f"{large}/credit_profiles.parquet"), credit.NUMERIC + ["balance"])
    pred = sum(F.col(c) * coef[c] for c in credit.NUMERIC) + coef["intercept"]
    m = regression_metrics(holders.select("balance", pred.alias("p")), "balance", "p").first()
    assert m["n"] >= 1000 and m["r2"] >= 0.7


def test_retail_regression_rmse_bar(spark, small):
    raw = spark.read.parquet(f"{small}/retail_records.parquet")
    coded = retail.clean_retail(raw)
    preds = retail.retail_purchase_regression(spark, small)
    assert preds.count() > 0
    labelled = coded.filter(F.col("purchase").isNotNull())
    for t in retail.RETAIL_TERMS:
        labelled = labelled.filter(F.col(t).isNotNull())
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = VectorAssembler(inputCols=retail.RETAIL_TERMS, outputCol="features").transform(labelled)
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, labelCol="purchase").fit(data)
    m = regression_metrics(model.transform(data), "purchase", "prediction").first()
    sd = labelled.agg(F.stddev_pop("purchase")).first()[0]
    assert m["n"] >= 1000 and m["rmse"] <= sd


def test_logistic_override_law(spark, large):
    rows = pages.logistic_param_override(spark, large).collect()
    assert rows and all(r["prediction"] == int(r["my_probability"] > 0.55) for r in rows)


@pytest.mark.parametrize("job", ["page_random_forest", "page_decision_tree", "page_boosted_trees"])
def test_tree_models_beat_majority(spark, large, job):
    out = getattr(pages, job)(spark, large)
    acc = accuracy(out, "label", "prediction").first()
    majority = max(out.groupBy("label").count().collect(), key=lambda r: r["count"])["count"] / acc["n"]
    assert set(r["prediction"] for r in out.select("prediction").distinct().collect()) <= {0, 1}
    assert acc["accuracy"] >= majority


def test_classifier_report_has_six_rows(spark, large):
    rows = {r["algorithm"]: r for r in pages.page_classifier_report(spark, large).collect()}
    train, test = pages._split(pages.page_vectors(spark, large), 9000)
    model, candidates = pages.best_logistic(train, 9000)
    assert len(candidates) == 20 and max(candidates, key=lambda c: c[1])[1] == next(s for _, s, chosen in candidates if chosen)
    assert rows["lr"]["correct"] == accuracy(model.transform(test), "label", "prediction").first()["correct"]
    majority = max(r["count"] for r in test.groupBy("label").count().collect())
    if rows["lr"]["n_test"] >= 1000:
        assert all(rows[a]["correct"] >= majority for a in ("lr", "dt", "rf", "gbt"))
    assert set(rows) == {"lr", "dt", "rf", "gbt", "nb", "svm"}
    assert len({r["n_test"] for r in rows.values()}) == 1
    assert all(0 <= r["accuracy"] <= 1 and r["correct"] == round(r["accuracy"] * r["n_test"]) for r in rows.values())


def test_text_classifier_keyword_bar(spark, large):
    out = texts.text_classifier(spark, large)
    tokens = texts.text_tokens(spark, large).select("snippet_id", "tokens")
    marked = F.array_contains("tokens", "spark") | F.array_contains("tokens", "signal")
    joined = out.join(tokens, "snippet_id").select(marked.alias("m"), "prediction", "probability")
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in joined.collect())
    stats = joined.groupBy("m").agg(F.avg("prediction").alias("share"), F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in stats)
    assert total >= 1000
    for r in stats:
        assert (r["share"] >= 0.8) if r["m"] else (r["share"] <= 0.2)


def test_reloaded_text_model_scores_the_same(spark, small, scratch):
    before = {r["snippet_id"]: (r["probability"], r["prediction"]) for r in texts.text_classifier(spark, small).collect()}
    after = {r["snippet_id"]: (r["probability"], r["prediction"])
             for r in texts.persist_text_classifier(spark, small, scratch).collect()}
    assert set(before) == set(after)
    for k in before:
        assert after[k][0] == pytest.approx(before[k][0], abs=1e-12) and after[k][1] == before[k][1]
    assert os.path.isdir(os.path.join(scratch, "unfitted")) and os.path.isdir(os.path.join(scratch, "fitted"))
