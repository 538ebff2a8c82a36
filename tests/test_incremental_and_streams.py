"""The incremental store, release merging and the streaming jobs, on built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from collospark.plans import collocations as coll
from collospark.plans import incremental
from collospark.plans.ingest import english_stopwords
from collospark.sources import releases
from collospark.sources.catalog import read_table
from collospark.streaming import lines as line_jobs
from collospark.streaming import pages as page_jobs
from tests.conftest import data_dir, same_rows


def test_store_matches_full_run_for_any_split(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "ngram_lines")
    stop = english_stopwords(spark, folder)
    expected = coll.extract_collocations(spark, folder).collect()
    for parts in (1, 3):
        store = str(tmp_path / f"store{parts}")
        bucket = F.pmod(F.xxhash64("record_id", F.lit(parts)), F.lit(parts))
        for i in range(parts):
            assert incremental.apply_delivery(spark, store, lines.where(bucket == i), stop, f"d{i}")
        assert not incremental.apply_delivery(spark, store, lines.where(bucket == 0), stop, "d0")
        assert same_rows(incremental.stored_collocations(spark, store).collect(), expected)


def test_untouched_decades_keep_their_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    stop = spark.createDataFrame([("the",)], "word string")
    # Made-up deliveries: the second touches only the 1950s.
    first = spark.createDataFrame([(1, "red wine\t1901\t5"), (2, "red car\t1902\t3"),
                                   (3, "fast car\t1903\t4"), (4, "red wine\t1951\t2"),
                                   (5, "blue sky\t1952\t6"), (6, "blue sea\t1953\t1")],
                                  "record_id bigint, value string")
    incremental.apply_delivery(spark, store, first, stop, "first")
    before = incremental.stored_collocations(spark, store).where("decade = 1900").collect()
    second = spark.createDataFrame([(7, "blue sky\t1955\t9")], "record_id bigint, value string")
    incremental.apply_delivery(spark, store, second, stop, "second")
    versions = dict(incremental.current_versions(spark, store))
    assert versions[1900] == 1 and versions[1950] == 2
    assert same_rows(incremental.stored_collocations(spark, store).where("decade = 1900").collect(), before)


def test_a_small_decade_is_stored_in_one_file(spark, tmp_path):
    # Made-up counts of two decades, dealt over all partitions.
    delta = spark.range(2000).selectExpr("cast(1900 + 10 * (id % 2) AS int) AS decade", "concat('a', id % 90) AS w1", "concat('b', id % 70) AS w2", "id AS c12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        incremental.apply_pair_delta(spark, str(tmp_path), delta, "first")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for table in ("pair_counts", "collocations"):
        assert len(list((tmp_path / table).glob("*/*/*.parquet"))) == 2, table


def test_release_merge_order_and_idempotence(spark):
    counts = read_table(spark, data_dir("sf0.01"), "bigram_counts")
    old = counts.where(F.col("version") == releases.OLD_RELEASE)
    new = counts.where(F.col("version") == releases.NEW_RELEASE)
    empty = releases.current_counts(counts.limit(0))
    a = releases.merge_release(releases.merge_release(empty, old), new)
    b = releases.merge_release(releases.merge_release(empty, new), old)
    c = releases.merge_release(a, new)
    expected = releases.current_counts(counts).collect()
    for merged in (a, b, c):
        assert same_rows(merged.collect(), expected)


def _stage_files(df, folder, slices, order):
    keyed = df.withColumn("_s", F.ntile(slices).over(__import__("pyspark.sql", fromlist=["Window"])
                                                     .Window.orderBy(order)))
    return [keyed.where(F.col("_s") == i).drop("_s") for i in range(1, slices + 1)]


def test_line_stream_survives_restart(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "ngram_lines")
    src, typed, quarantine, ck = (str(tmp_path / x) for x in ("src", "typed", "q", "ck"))
    parts = _stage_files(raw, src, 4, "record_id")
    for batch in (parts[:2], parts[2:]):
        for part in batch:
            part.write.mode("append").parquet(src)
        for q in line_jobs.start_line_ingest(line_jobs.line_stream(spark, src, 1), typed, quarantine, ck):
            q.awaitTermination()
    from collospark.sources.ngram_lines import ingest_ngram_lines, rejected_lines
    assert same_rows(line_jobs.read_typed(spark, typed).collect(), ingest_ngram_lines(raw).collect())
    assert same_rows(line_jobs.read_quarantine(spark, quarantine).collect(), rejected_lines(raw).collect())


def test_first_delivery_wins_and_is_retracted_when_beaten(spark, tmp_path):
    t = dt.datetime(2026, 1, 5, 12, 0)
    # Made-up page deliveries: page 1 arrives twice, then an equal-time delivery with an earlier scan.
    schema = "page_id bigint, volume_id bigint, page_no int, scanned_at timestamp, ingested_at timestamp, text string"
    batches = [
        [(1, 1, 1, t, t + dt.timedelta(hours=1), "alpha beta"), (2, 1, 2, t, t + dt.timedelta(days=3), "x y z")],
        [(1, 1, 1, t, t + dt.timedelta(hours=5), "gamma delta")],
        [(1, 1, 1, t - dt.timedelta(days=1), t + dt.timedelta(hours=1), "late first")],
    ]
    src, out, ck, late, late_ck = (str(tmp_path / x) for x in ("src", "out", "ck", "late", "late_ck"))
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        page_jobs.start_page_pair_counts(page_jobs.page_stream(spark, src, 1), out, ck).awaitTermination()
        page_jobs.start_late_pages(page_jobs.page_stream(spark, src, 1), late, late_ck).awaitTermination()
    got = {(str(r.scan_date), r.w1, r.w2): r.occurrences
           for r in page_jobs.read_page_pair_counts(spark, out).collect()}
    assert got == {("2026-01-04", "late", "first"): 1, ("2026-01-05", "x", "y"): 1,
                   ("2026-01-05", "y", "z"): 1}
    alerts = spark.read.parquet(late).collect()
    assert sorted((r.page_id, r.delay_hours) for r in alerts) == [(1, 25.0), (2, 72.0)]


def test_choosing_first_deliveries_calls_no_python_per_page(spark, tmp_path):
    chosen = page_jobs.first_deliveries(page_jobs.page_stream(spark, str(tmp_path)))
    plan = chosen._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_scan_date_is_utc_in_any_session_zone(spark, tmp_path):
    t = dt.datetime(2026, 1, 5, 23, 30)
    schema = "page_id bigint, volume_id bigint, page_no int, scanned_at timestamp, ingested_at timestamp, text string"
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    spark.createDataFrame([(1, 1, 1, t, t, "late night")], schema).write.parquet(src)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        page_jobs.start_page_pair_counts(page_jobs.page_stream(spark, src), out, ck).awaitTermination()
        got = [str(r.scan_date) for r in page_jobs.read_page_pair_counts(spark, out).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-01-05"]


def test_page_pair_counts_grow_with_distinct_pairs_only(spark, tmp_path):
    t = dt.datetime(2026, 1, 5, 12, 0)
    schema = "page_id bigint, volume_id bigint, page_no int, scanned_at timestamp, ingested_at timestamp, text string"
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    # Made-up pages that all say the same, five deliveries of twenty pages each.
    for batch in range(5):
        rows = [(20 * batch + i, 1, 1, t, t + dt.timedelta(hours=batch), "a b a b c") for i in range(20)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    page_jobs.start_page_pair_counts(page_jobs.page_stream(spark, src, 1), out, ck).awaitTermination()
    got = {(r.w1, r.w2): r.occurrences for r in page_jobs.read_page_pair_counts(spark, out).collect()}
    assert got == {("a", "b"): 200, ("b", "a"): 100, ("b", "c"): 100}
    assert spark.read.parquet(f"{out}/counts").count() <= 2 * len(got)       # the present counts and those they replaced


def test_a_repeated_batch_and_vanished_counts_change_nothing_else(spark, tmp_path):
    from collospark.streaming.merged_counts import CountMerger, read_counts
    store, day, next_day = str(tmp_path / "store"), dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    changes = lambda *rows: spark.createDataFrame(rows, "scan_date date, w1 string, w2 string, occurrences bigint")
    merger = CountMerger(spark, store)
    assert read_counts(spark, store).count() == 0
    merger.merge(changes((day, "a", "b", 2), (next_day, "a", "b", 1)), 0)
    merger.merge(changes((day, "a", "b", 2)), 0)
    CountMerger(spark, store).merge(changes((next_day, "a", "b", -1)), 1)     # after a restart
    assert [tuple(r) for r in read_counts(spark, store).collect()] == [(day, "a", "b", 2)]
    merger.merge(changes((next_day, "c", "d", 3)), 2)
    assert sorted(map(tuple, read_counts(spark, store).collect())) == [(day, "a", "b", 2), (next_day, "c", "d", 3)]
