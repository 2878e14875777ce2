"""Jobs' side outputs: quarantines, idempotent appends, keyed merges, written
splits, saved models and the command-line entry point."""

import os

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from quarry import cli
from quarry.plans import ratings, users


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_rating_merge_is_order_and_batch_independent(spark, root, scratch):
    changes = spark.read.parquet(os.path.join(root, "film_ratings.parquet"))
    halves = changes.randomSplit([0.5, 0.5], 3)
    folder = os.path.join(scratch, "ratings")
    ratings.apply_rating_changes(spark, halves[1], folder)
    ratings.apply_rating_changes(spark, halves[0], folder)
    last = ratings.apply_rating_changes(spark, changes, folder)
    assert_same(spark.read.parquet(last), duck(root), ratings.UPSERT_RATINGS_SQL)


def test_written_folds_and_holdout(spark, root, scratch):
    paths = ratings.write_rating_folds(spark, root, os.path.join(scratch, "folds"))
    n = ratings.ratings(spark, root).count()
    for i in range(5):
        test = spark.read.parquet(paths[2 * i]).count()
        train = spark.read.parquet(paths[2 * i + 1]).count()
        assert test + train == n
    parts = ratings.write_rating_holdout(spark, root, os.path.join(scratch, "holdout"))
    test = spark.read.parquet(parts["test"])
    assert test.agg(F.max("seq")).first()[0] <= 10


def test_user_quarantine_holds_unreadable_ages(spark, root, scratch):
    out = users.write_user_profiles(spark, root, scratch)
    q = spark.read.parquet(out["quarantine"]).collect()
    typed = {r.user_id: r.age for r in spark.read.parquet(out["users"]).collect()}
    assert all(r.age is not None and typed[r.user_id] is None for r in q)
    assert len(typed) == spark.read.parquet(os.path.join(root, "app_users.parquet")).count()


def test_cli_runs_a_writer(scratch, data_dir):
    out = os.path.join(scratch, "catalog")
    cli.main(["ingest_movie_catalog", "--input", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert os.path.isdir(out)


def test_cli_upsert_writes_versions(spark, scratch, data_dir):
    out = os.path.join(scratch, "ratings")
    args = ["upsert_film_ratings", "--input", os.path.join(data_dir, "sf0.001"), "--output", out]
    cli.main(args)
    cli.main(args)
    v0, v1 = (spark.read.parquet(os.path.join(out, v)) for v in ("v0", "v1"))
    assert v0.count() == v1.count() == v0.join(v1, ["user_id", "movie_id", "rating"]).count()


def test_rating_versions_on_a_uri_keep_every_key_and_skip_unfinished_ones(spark, root, scratch):
    changes = spark.read.parquet(os.path.join(root, "film_ratings.parquet"))
    halves = changes.randomSplit([0.5, 0.5], 5)
    folder = f"file://{scratch}/ratings"
    ratings.apply_rating_changes(spark, halves[0], folder)
    os.makedirs(os.path.join(scratch, "ratings", "v1"))  # as a run that failed leaves it
    last = ratings.apply_rating_changes(spark, halves[1], folder)
    assert last == f"{folder}/v2"
    assert_same(spark.read.parquet(last), duck(root), ratings.UPSERT_RATINGS_SQL)


def test_glitches_and_lines_are_written(spark, root, scratch):
    out = cli.WRITERS["well_flow_models"](spark, root, scratch)
    models = spark.read.parquet(f"{scratch}/models")
    assert models.agg(F.sum("n_glitches")).first()[0] == out["glitches"] == spark.read.parquet(f"{scratch}/quarantine").count()
