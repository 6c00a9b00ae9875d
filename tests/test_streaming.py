"""Streams end in the same state as the batch jobs."""

from collections import Counter

from medallion.plans import model_jobs, scenario_jobs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_counts_and_staged_equal_batch(spark, small_tables):
    classifier = scenario_jobs._stream_classifier(spark, small_tables, "test-stream")
    batch_summary = model_jobs.rejection_summary(spark, small_tables)
    assert rows(classifier.rejection_counts()) == rows(batch_summary)
    assert rows(classifier.staged()) == rows(model_jobs.classify_rejections(spark, small_tables))


def test_stream_high_water_equals_batch(spark, small_tables):
    got = rows(scenario_jobs.stream_period_high_water(spark, small_tables))
    bronze = model_jobs.build_bronze_trips(spark, small_tables)
    want = rows(bronze.groupBy("_source_period").agg({"*": "count", "_loaded_at": "max"}))
    assert got == want
