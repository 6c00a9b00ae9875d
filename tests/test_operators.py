"""Generic operators against brute-force versions on small made-up rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from medallion.operators import quality
from medallion.operators.dedup import rank_copies, replicate_rows, split_repeated
from medallion.operators.incremental import incremental_slice, stale_periods
from medallion.operators.sinks import overwrite_table, read_table, replace_partitions
from medallion.session import new_run_dir


def test_replicate_rows_small_and_chunked(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 7), ("f", 10)], "k string, n long")
    out = replicate_rows(df, "n", "i", chunk_rows=3).collect()
    got = Counter((r["k"], r["i"]) for r in out)
    want = Counter((k, i) for k, n in [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 7), ("f", 10)] for i in range(1, n + 1))
    assert got == want


def test_rank_copies_matches_row_number(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("x", "f1", t1), ("x", "f1", t1), ("x", "f2", t1), ("x", "f0", t2),
        ("y", "f1", t1), ("z", "f3", t2), ("z", "f3", t2), ("z", "f3", t2),
    ]
    df = spark.createDataFrame(rows, "trip_id string, _source_file string, _loaded_at timestamp")
    order = [F.col("_loaded_at").desc(), F.col("_source_file").asc()]
    got = Counter(tuple(r) for r in rank_copies(df, ["trip_id"], order, ["_loaded_at", "_source_file"]).select(
        "trip_id", "dup_rank", "_source_file", "_loaded_at").collect())
    brute = df.withColumn("dup_rank", F.row_number().over(Window.partitionBy("trip_id").orderBy(*order)))
    want = Counter(tuple(r) for r in brute.select("trip_id", "dup_rank", "_source_file", "_loaded_at").collect())
    assert got == want


def test_split_repeated_sets_single_rows_apart(spark):
    rows = [("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    single, repeated = split_repeated(df, ["k"])
    assert Counter(map(tuple, single.collect())) == Counter([("b", 1), ("c", None)])
    assert Counter(map(tuple, repeated.collect())) == Counter([("a", 1), ("a", 2), (None, 1), (None, 1)])
    none, everything = split_repeated(df, ["k"], max_hashes=1)
    assert none is None and everything.count() == len(rows)


def test_trips_without_copies_are_not_moved(spark, small_tables):
    from medallion.operators.dedup import COPIES
    from medallion.plans import model_jobs, silver

    conformed = model_jobs.FullBuild(spark, small_tables).conformed
    _, moved = split_repeated(conformed, silver.TELLING_COLUMNS)
    copied = silver.rule_groups(conformed).groupBy("trip_id").agg(F.sum(COPIES).alias("n")).where("n > 1")
    assert moved.join(copied, "trip_id", "left_semi").count() == copied.agg(F.sum("n")).first()[0]
    assert moved.count() < conformed.count() / 10


def test_replace_partitions_is_idempotent(spark):
    path = new_run_dir(spark, "sink-test")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v int, p string")
    replace_partitions(first, path, ["p"])
    batch = spark.createDataFrame([(10, "b"), (11, "b"), (12, "d")], "v int, p string")
    replace_partitions(batch, path, ["p"])
    replace_partitions(batch, path, ["p"])
    got = sorted((r["v"], r["p"]) for r in read_table(spark, path).collect())
    assert got == [(1, "a"), (3, "c"), (10, "b"), (11, "b"), (12, "d")]


def test_rows_written_in_place_are_whole(spark):
    path = new_run_dir(spark, "in-place")
    overwrite_table(spark.range(40).selectExpr("id", "id % 40 AS p"), path, ["p"], gather=False)
    replace_partitions(spark.range(2).selectExpr("id + 100 AS id", "id AS p"), path, ["p"], gather=False)
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == [*range(2, 40), 100, 101]


def test_stale_periods_and_slice_never_select_null(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    source = spark.createDataFrame(
        [("2025-01", t1), ("2025-02", t2), (None, t1), ("2025-03", t1)], "_source_period string, _loaded_at timestamp"
    )
    target = spark.createDataFrame([("2025-01", t1), ("2025-02", t1), (None, t1)], "_source_period string, _loaded_at timestamp")
    stale = {r["_source_period"] for r in stale_periods(source, target).collect()}
    assert stale == {"2025-02", "2025-03", None}
    sliced = incremental_slice(source, list(stale)).collect()
    assert sorted(r["_source_period"] for r in sliced) == ["2025-02", "2025-03"]


def test_checks_find_broken_rows(spark):
    # Made-up rows with one violation of each kind.
    df = spark.createDataFrame(
        [(1, "A", 5), (1, "B", None), (None, "Z", 3), (2, "A", -1)], "k int, label string, amount int"
    )
    parent = spark.createDataFrame([(1,), (3,)], "k int")
    assert quality.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [(1, 2)]
    assert [tuple(r) for r in quality.check_relationships(df, "k", parent, "k").collect()] == [(2, 1)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "label", ["A", "B"]).collect()] == [("Z", 1)]
    assert quality.check_expression(df, "amount > 0").count() == 1
    checks = [
        quality.Check("t", "not_null", "k", column="k"),
        quality.Check("t", "unique", "k", column="k"),
        quality.Check("t", "relationships", "k", column="k", parent="p", parent_field="k"),
        quality.Check("t", "accepted_values", "label", column="label", values=("A", "B")),
        quality.Check("t", "expression", "expr1", expression="amount > 0"),
    ]
    result = {r["kind"]: (r["failures"], r["passed"]) for r in quality.run_checks({"t": df, "p": parent}, checks).collect()}
    assert result == {
        "not_null": (1, False), "unique": (1, False), "relationships": (1, False),
        "accepted_values": (1, False), "expression": (1, False),
    }


def test_reconciliation_reports_null_groups_on_both_sides(spark):
    silver = spark.createDataFrame([("2025-01", 10), (None, 5)], "_source_period string, total_amount int")
    gold = spark.createDataFrame([("2025-01", 10), (None, 5)], "_source_period string, total_amount int")
    rows = quality.check_reconciliation(silver, gold, "total_amount").collect()
    assert len(rows) == 2 and all(r["_source_period"] is None for r in rows)
    conserved = quality.check_row_conservation(silver, gold).collect()
    assert [(r["_source_period"], r["bronze_rows"], r["silver_rows"]) for r in conserved] == [(None, 1, None)]


def test_classification_with_tiny_chunks_matches_default(spark, small_tables, monkeypatch):
    """Forcing the chunked path for every copy group changes no row."""
    from medallion.operators import dedup
    from medallion.plans import model_jobs

    want = Counter(tuple(r) for r in model_jobs.classify_rejections(spark, small_tables).collect())
    monkeypatch.setattr(dedup, "CHUNK_ROWS", 1)
    from medallion.plans import silver

    conformed = model_jobs.FullBuild(spark, small_tables).conformed
    groups = silver.rule_groups(conformed)
    rows = dedup.expand_ranked_groups(
        groups, ["trip_id"], lambda g: silver.group_outcomes(silver.rank_groups(g)), "_n", chunk_rows=1
    ).select(*silver.CONFORMED_COLUMNS, F.col("_reason").alias("rejection_reason"))
    got = Counter(tuple(r) for r in rows.collect())
    assert got == want


def test_raise_on_failures_names_the_failed_checks(spark):
    # Made-up rows: one NULL key.
    df = spark.createDataFrame([(1,), (None,)], "k int")
    report = quality.run_checks({"t": df}, [quality.Check("t", "not_null", "k", column="k")])
    with pytest.raises(quality.ChecksFailed, match="t.not_null"):
        quality.raise_on_failures(report)
    clean = quality.run_checks({"t": df.where("k is not null")}, [quality.Check("t", "not_null", "k", column="k")])
    assert quality.raise_on_failures(clean).count() == 1


def test_tables_are_stored_in_the_smaller_compression(spark, tmp_path):
    import pyarrow.parquet as pq

    from medallion.operators.sinks import overwrite_table, replace_partitions

    rows = spark.range(10).selectExpr("id", "md5(string(id)) AS key", "1 AS part")
    overwrite_table(rows, f"{tmp_path}/whole")
    replace_partitions(rows, f"{tmp_path}/parts", ["part"])
    files = [*tmp_path.glob("whole/*.parquet"), *tmp_path.glob("parts/*/*.parquet")]
    assert len(files) >= 2
    assert {pq.ParquetFile(file).metadata.row_group(0).column(1).compression for file in files} == {"ZSTD"}
