"""Generic operators on small hand-built tables with awkward rows."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import cleaning, features, models, profiling, splits
from quarry.operators.dedup import counted_ratings
from quarry.operators.evaluation import accuracy, regression_metrics
from quarry.sources import text


def test_projection_filters_and_casts(spark):
    df = spark.createDataFrame([("a", "1.5", "?"), ("b", "x", "2"), (None, None, "?")], "k string, v string, m string")
    out = cleaning.project_columns(df, keep=["k", "v", "m"], rename={"m": "label"}, drop=["k"])
    assert out.columns == ["v", "label"]
    assert cleaning.filter_marker(df, "m", "?").count() == 2
    assert cleaning.filter_marker(df, "m", "?", keep=False).count() == 1
    assert [r.v for r in cleaning.cast_columns(df, ["v"], "double").collect()] == [1.5, None, None]
    assert [r.m for r in cleaning.replace_marker(df, ["m"]).collect()] == [0.0, 2.0, 0.0]
    assert cleaning.filter_contains(df, "k", "a").count() == 1


def test_fill_and_clamp_keep_nulls_apart(spark):
    df = spark.createDataFrame([(-1.0, "x"), (None, None), (2.0, "y")], "a double, s string")
    assert [r.a for r in cleaning.clamp_negative(df, ["a"]).collect()] == [0.0, None, 2.0]
    filled = cleaning.fill_nulls(df, {"a": 0.0, "s": "?"}).collect()
    assert filled[1].a == 0.0 and filled[1].s == "?"


@pytest.mark.parametrize(
    "years,want",
    [([1995, 1900, 2001, 1999], 1999), ([1995, 1900, 2001, 1998, 2000], 1999), ([1900, 1900], 1900)],
)
def test_impute_median_odd_even_and_all_sentinel(spark, years, want):
    df = spark.createDataFrame([(i, y) for i, y in enumerate(years)], "id long, year int")
    out = cleaning.impute_median(df, "year", 1900, flag="imputed").orderBy("id").collect()
    assert all(r.year == want for r, y in zip(out, years) if y == 1900)
    assert all(r.imputed == (y == 1900 and want != 1900) for r, y in zip(out, years))


def test_mean_median_truncates(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    row = profiling.mean_median(df, "v").first()
    assert (row.total, row.n, row.mean, row.median) == (17, 4, 4, 3)
    empty = profiling.mean_median(df.filter("v > 100"), "v").first()
    assert (empty.total, empty.n, empty.mean, empty.median) == (0, 0, None, None)


def test_histogram_bounds_and_empty_bins(spark):
    ages = spark.createDataFrame([(a,) for a in [-1, 0, 4, 5, 84, 85, None]], "age int")
    out = {r.bin_start: r.n for r in profiling.histogram(spark, ages, "age").collect()}
    assert len(out) == 17 and out[0] == 2 and out[5] == 1 and out[80] == 1 and sum(out.values()) == 4


def test_purchase_summary_ties_and_empty(spark):
    ev = spark.createDataFrame(
        [("u1", "b", 1.0), ("u2", "a", 2.0), ("u1", "a", 3.0), ("u3", "b", 4.0)], "u string, p string, x double"
    ).withColumn("x", F.col("x").cast("decimal(10,2)"))
    row = profiling.purchase_summary(ev, "u", "p", "x").first()
    assert (row.purchases, row.unique_users, float(row.revenue), row.top_product, row.top_count) == (4, 3, 10.0, "a", 2)
    none = profiling.purchase_summary(ev.filter("u = 'zz'"), "u", "p", "x").first()
    assert (none.purchases, none.unique_users, float(none.revenue), none.top_product, none.top_count) == (0, 0, 0.0, None, 0)


def test_cardinality_counts_null_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("A",)], "c string")
    row = profiling.cardinality_profile(df, ["c"]).first()
    assert (row.n_rows, row.n_groups) == (4, 3)


def test_counted_ratings_rules(spark):
    rows = [(1, 1, 3, 100), (1, 1, 5, 100), (1, 1, 4, 50), (1, 1, 2, None), (1, 2, 2, None), (1, 2, 4, None),
            (1, 3, 1, 7), (1, 3, 1, 7)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_epoch long")
    got = {(r.movie_id): (r.rating, r.rated_epoch) for r in counted_ratings(df).collect()}
    assert got == {1: (5, 100), 2: (4, None), 3: (1, 7)}


def test_holdout_with_one_very_active_user(spark):
    rows = [(1, i, i) for i in range(3000)] + [(2, i, 5 - i) for i in range(3)]
    df = spark.createDataFrame(rows, "u long, item long, t long").repartition(7)
    out = splits.holdout_per_user(df, "u", [F.col("t").asc(), F.col("item").asc()], 1, 10)
    heavy = {r.item: (r.seq, r.split) for r in out.filter("u = 1").collect()}
    assert heavy[0] == (1, "test") and heavy[9] == (10, "test") and heavy[10] == (11, "train")
    light = {r.item: r.seq for r in out.filter("u = 2").collect()}
    assert light == {2: 1, 1: 2, 0: 3}


@pytest.mark.parametrize("n", [0, 3, 10, 12])
def test_kfold_block_sizes(spark, n):
    df = spark.range(n).select(F.col("id").alias("k"))
    folds = [r.fold for r in splits.kfold_contiguous(df, [F.col("k")], 5).orderBy("k").collect()]
    q, r = divmod(n, 5)
    want = [i + 1 for i in range(5) for _ in range(q + (1 if i < r else 0))]
    assert folds == want


def test_keyed_random_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(2000).select(F.col("id").alias("key"))
    parts = features.random_split(df.repartition(5), [0.5, 0.3, 0.2], 7, ["key"])
    again = features.random_split(df.coalesce(1), [0.5, 0.3, 0.2], 7, ["key"])
    ids = [sorted(r.key for r in p.collect()) for p in parts]
    assert sum(len(i) for i in ids) == 2000 and len(set().union(*map(set, ids))) == 2000
    assert ids == [sorted(r.key for r in p.collect()) for p in again]


def test_one_of_k_and_assemble(spark):
    df = spark.createDataFrame([("b", [1.0, 2.0], 3.0), ("a", [0.0, 1.0], 1.0), ("c", [5.0, 5.0], 0.0)],
                               "cat string, arr array<double>, x double")
    coded = {r.cat: (r.code, r.indicator) for r in features.one_of_k(df, "cat").collect()}
    assert coded == {"a": (0, [1, 0, 0]), "b": (1, [0, 1, 0]), "c": (2, [0, 0, 1])}
    vec = features.assemble_features(df, ["x", "arr"]).orderBy("cat").first().features
    assert list(vec) == [1.0, 0.0, 1.0]


def test_formula_features_fit_then_score_unlabelled(spark):
    df = spark.createDataFrame([(1.0, 2.0, "u"), (2.0, 4.0, "v"), (3.0, 6.0, "u")], "y double, a double, g string")
    model, out = features.formula_features(df, "y ~ a + g")
    assert out.select("label").count() == 3
    unlabelled = df.drop("y")
    assert model.transform(unlabelled).select("features").count() == 3


def test_regression_summary_and_attach(spark):
    rows = [(float(x), 3.0 * x + (x % 7)) for x in range(200)]
    df = spark.createDataFrame(rows, "x double, y double")
    data = features.assemble_features(df, ["x"]).withColumnRenamed("y", "label")
    model = models.linear_ols(data)
    table = {r.term: r for r in models.regression_summary(spark, model, ["x"]).collect()}
    import numpy as np

    x = np.array([r[0] for r in rows]); y = np.array([r[1] for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (slope * x + intercept)
    se = np.sqrt(resid @ resid / (len(x) - 2) / ((x - x.mean()) @ (x - x.mean())))
    assert table["x"].coefficient == pytest.approx(slope) and table["intercept"].coefficient == pytest.approx(intercept)
    assert table["x"].std_err == pytest.approx(se) and 0 <= table["x"].p_value <= 1
    scored = models.attach_predictions(model, data, ["x", "label"])
    assert scored.columns == ["x", "label", "prediction"]
    m = regression_metrics(scored, "label", "prediction").first()
    assert m.r2 > 0.99


def test_accuracy(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 1.0), (1, 1.0)], "label int, prediction double")
    row = accuracy(df, "label", "prediction").first()
    assert (row.n, row.correct) == (3, 2)


def test_delimited_readers_round_trip(spark, scratch):
    # Made-up records in the shapes of the delimited inputs.
    path = os.path.join(scratch, "users.txt")
    with open(path, "w") as f:
        f.write("1|24|M|technician|85711\n2|53|F|other|94043\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(n, T.StringType()) for n in ["no", "age", "gender", "occupation", "zip"]])
    users = text.read_delimited(spark, path, schema, sep="|").collect()
    assert users[1].occupation == "other" and users[0].zip == "85711"
    ratings = os.path.join(scratch, "ratings.txt")
    with open(ratings, "w") as f:
        f.write("0::2::3::1424380312\n0::3::1::1424380312\nbad line\n")
    got = text.read_ratings(spark, ratings).collect()
    assert got[0].rating == 3.0 and got[2].userId is None
    tsv = os.path.join(scratch, "pages.tsv")
    with open(tsv, "w") as f:
        f.write('"u"\t"1"\t"c"\t"0.5"\t"?"\t"2"\t"1"\n')
    row = text.read_labeled_tsv(spark, tsv).first()
    assert row.label == 1.0 and row.features == [0.0, 2.0]
    baskets = os.path.join(scratch, "baskets.txt")
    with open(baskets, "w") as f:
        f.write("a b  a \n\nc\n")
    assert [r.items for r in text.read_transactions(spark, baskets).collect()] == [["a", "b"], [], ["c"]]


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert text.sql_over_view(spark, "SELECT sum(x) AS s FROM t", t=a).first().s == 3


def test_als_error_from_normal_equations_matches_join(spark):
    from quarry.operators import factorization as fz

    rows = [(u, i, float((u * 7 + i * 3) % 5 + 1)) for u in range(40) for i in range(25) if (u + i) % 3]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    trace, users, items = fz.alternating_least_squares(cells, "user_id", "movie_id", rank=3, reg=0.01, sweeps=3)
    direct = fz.rmse(cells, users, items, "user_id", "movie_id")
    assert trace[-1][1] == pytest.approx(direct, rel=1e-9)
    assert trace[-1][1] <= trace[0][1]


def test_small_profiles_on_odd_rows(spark):
    df = spark.createDataFrame(
        [("u1", "b", "1.00"), ("u2", "a", "2.50"), ("u1", "a", "0.10"), (None, "c", None), ("u3", "a", "4.00")],
        "u string, p string, x string",
    ).withColumn("x", F.col("x").cast("decimal(10,2)"))
    assert profiling.row_count(df).first().n == 5
    assert profiling.distinct_count(df, "u").first().n == 3
    assert float(profiling.total_revenue(df, "x").first().revenue) == 7.6
    assert {r.p: r.n for r in profiling.value_counts(df, "p").collect()} == {"a": 3, "b": 1, "c": 1}
    assert [tuple(r) for r in profiling.top_products(df, "p", 2).collect()] == [("a", 3), ("b", 1)]
    assert [r.u for r in profiling.distinct_values(df, "u").collect()] == [None, "u1", "u2", "u3"]
    assert [r.p for r in profiling.preview_rows(df, 2, ["p", "u"]).collect()] == ["a", "a"]
    assert profiling.union_all(df, df).count() == 10
    swapped = [spark.createDataFrame([values], names) for values, names in (((1, 2), "a int, b int"), ((3, 4), "b int, a int"))]
    assert sorted(map(tuple, profiling.union_all(*swapped).select("a", "b").collect())) == [(1, 2), (3, 4)]
    stats = profiling.summary_stats(df, "x").first()
    assert (stats.n, float(stats.min_value), float(stats.max_value)) == (5, 0.1, 4.0)
    ranked = {r.u: r.position for r in profiling.activity_per_key(df.filter("u IS NOT NULL"), "u").collect()}
    assert ranked == {"u2": 1, "u3": 2, "u1": 3}


def test_year_and_age_counts(spark):
    df = spark.createDataFrame([("01-Jan-1995",), ("1995",), ("bad",), (None,), ("x-2001",)], "d string")
    assert {r.year: r.n for r in profiling.count_by_year(df, "d").collect()} == {1995: 2, 1900: 2, 2001: 1}
    assert {r.age: r.n for r in profiling.item_age_counts(df, "d", 2002).collect()} == {7: 2, 1: 1}
    assert cleaning.approx_median(spark.range(1, 102).toDF("v"), "v").first().median_approx == 51


def test_csv_export_round_trip(spark, scratch):
    from quarry.sources.sinks import write_predictions_csv

    df = spark.createDataFrame([(1, 0.25, "a,b"), (2, None, "c")], "id long, p double, s string")
    path = write_predictions_csv(df, os.path.join(scratch, "csv"), single_file=True)
    back = spark.read.option("header", True).schema(df.schema).csv(path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_string_index_one_hot_and_elastic_net(spark):
    df = spark.createDataFrame([("x", 1.0, 3.0), ("y", 2.0, 5.1), ("x", 3.0, 7.0), ("z", 4.0, 8.9)] * 10,
                               "c string, a double, y double")
    _, indexed = features.string_index(df, ["c"])
    assert {r.c: r.c_idx for r in indexed.select("c", "c_idx").distinct().collect()}["x"] == 0.0
    _, encoded = features.one_hot(indexed, ["c_idx"])
    assert encoded.first().c_idx_vec.size == 2
    data = features.assemble_features(df, ["a"]).withColumnRenamed("y", "label")
    model = models.linear_elastic_net(data, reg=0.0, l1=0.0, iters=50)
    assert model.coefficients[0] == pytest.approx(1.96, abs=0.05)
