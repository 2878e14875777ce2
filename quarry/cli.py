"""Command-line entry point: run one job over an input folder and write its
result (and side outputs, where the job has them) under an output path.

    python -m quarry.cli purchase_report --input /data/tables --output /data/out/report
"""

from __future__ import annotations

import argparse
import json

from quarry.plans import baskets, credit, films, pages, purchases, ratings, recommendation, retail, segments, sensors, texts, users
from quarry.plans import feeds as feed_batches
from quarry.plans import points as point_batches
from quarry.session import launched_session, local_session
from quarry.sources.tables import read_table
from quarry.streaming import feeds, landing, points
from quarry.streaming import purchases as purchase_streams
from quarry.streaming import sensors as sensor_streams


def _predict_and_report(job):
    """Write a classifier's held-out predictions and return their accuracy."""

    def run(spark, input_dir, output):
        job(spark, input_dir).write.mode("overwrite").parquet(output)
        return pages.report_test_accuracy(spark.read.parquet(output))

    return run


def _upsert(spark, input_dir, output):
    """Merge the change records in ``input_dir`` into the ratings table under ``output``, as a new version."""
    return ratings.apply_rating_changes(spark, read_table(spark, input_dir, "film_ratings"), output)


# Jobs with their own writers: function of (spark, input_dir, output) returning a printable summary.
WRITERS = {
    "purchase_report": purchases.run_purchase_report,
    "parse_purchase_lines": lambda s, i, o: purchases.append_purchases(s, i, f"{o}/purchases", f"{o}/quarantine"),
    "ingest_movie_catalog": films.write_movie_catalog,
    "ingest_user_profiles": users.write_user_profiles,
    "rating_fact_table": ratings.write_rating_fact_table,
    "rating_holdout_per_user": ratings.write_rating_holdout,
    "rating_kfold": ratings.write_rating_folds,
    "page_feature_cleaning": pages.write_page_features,
    "page_random_forest": pages.run_page_random_forest,
    "page_logistic_grid_search": pages.run_page_logistic_grid_search,
    "credit_balance_regression": credit.run_credit_balance_regression,
    "retail_purchase_regression": retail.write_retail_predictions,
    "sensor_line_fit": sensors.run_sensor_line_fit,
    "als_train_evaluate": recommendation.run_als_train_evaluate,
    "film_recommendations": recommendation.run_film_recommendations,
    "text_classifier": texts.write_text_predictions,
    "text_model_persist": texts.persist_text_classifier,
    "page_decision_tree": _predict_and_report(pages.page_decision_tree),
    "page_boosted_trees": _predict_and_report(pages.page_boosted_trees),
    "page_naive_bayes": lambda s, i, o: pages.run_page_naive_bayes(s, i),
    "upsert_film_ratings": _upsert,
    # Streaming jobs: the output folder also holds the checkpoint, so running
    # the same command again resumes where the last run stopped.
    "purchase_batch_counts": purchase_streams.run_batch_counts,
    "purchase_batch_summary": purchase_streams.run_batch_summary,
    "purchase_running_totals": purchase_streams.run_running_totals,
    "purchase_event_time_windows": purchase_streams.run_event_time_windows,
    "purchase_hourly_users_approx": purchase_streams.run_hourly_users,
    "purchase_sessions": purchase_streams.run_sessions,
    "revenue_restatements": purchase_streams.run_revenue_restatements,
    "feed_topic_routing": feeds.run_topic_routing,
    "feed_value_range_filter": feeds.run_value_range_filter,
    "feed_count_by_key": feeds.run_count_by_key,
    "retail_stream_landing": landing.run_retail_landing,
    "parse_labeled_points": points.run_point_stream,
    "online_regression_train": points.run_online_regression,
    "sensor_stream_scoring": lambda s, i, o: sensor_streams.run_sensor_scoring(
        s, i, o, sensor_streams.fit_flow_model(s, i, f"{o}/model")
    ),
    "well_flow_models": sensors.run_well_flow_models,
}

# Jobs whose result table is all they write: functions of (spark, input_dir).
RESULTS = {job.__name__: job for job in (
    films.movie_year_counts, films.movie_age_counts, films.movie_year_imputation, films.movie_year_mean_median,
    films.release_year_approx_median, films.film_title_search, films.movie_rating_profile, films.genre_rating_profile,
    ratings.rating_stats, ratings.rating_value_counts, ratings.ratings_per_user, ratings.rating_time_of_day,
    ratings.viewer_retention, recommendation.als_convergence, recommendation.similar_films,
    users.user_age_histogram, users.occupation_counts, users.user_cardinality_profile, users.occupation_one_of_k,
    users.occupation_time_profile, purchases.product_popularity, purchases.purchase_feed_lateness,
    pages.page_missing_category, pages.page_linear_svm, pages.page_classifier_report, pages.logistic_param_override,
    retail.retail_sales_cleaning, retail.retail_purchase_effects, segments.buyer_segments, credit.credit_category_index, credit.credit_numeric_elastic_net,
    credit.credit_feature_vectors, credit.keyed_random_split, credit.credit_model_report,
    sensors.sensor_ols_fit, sensors.sensor_coefficient_table, sensors.sensor_single_predictions, sensors.sensor_ordered_split,
    baskets.parse_baskets, baskets.frequent_itemsets, baskets.basket_association_rules, point_batches.point_logistic_descent,
    feed_batches.feed_json_extract, feed_batches.feed_json_encode, texts.text_tokens, texts.text_hashed_term_counts,
    points.online_regression_predict, points.online_model_monitor,
)}


def write_result(spark, job: str, input_dir: str, output: str) -> str:
    RESULTS[job](spark, input_dir).write.mode("overwrite").parquet(output)
    return output


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted({*WRITERS, *RESULTS}))
    parser.add_argument("--input", required=True, help="folder holding one <table>.parquet per input")
    parser.add_argument("--output", required=True, help="output path or folder")
    parser.add_argument("--cores", type=int, help="run locally on this many cores instead of the launcher's master")
    args = parser.parse_args(argv)
    spark = local_session(args.cores) if args.cores else launched_session()
    if args.job in RESULTS:
        result = write_result(spark, args.job, args.input, args.output)
    else:
        result = WRITERS[args.job](spark, args.input, args.output)
    if hasattr(result, "write"):
        result.write.mode("overwrite").parquet(f"{args.output}/result")
        result = f"{args.output}/result"
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
