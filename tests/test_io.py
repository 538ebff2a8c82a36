"""Sources and sinks, checked by round trips through fresh folders."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from collospark.operators import report
from collospark.plans import collocations as coll
from collospark.sources import ngram_lines as lines_src
from collospark.sources.stages import (
    LEFT_MARGINAL,
    PAIR_COUNTS,
    SCORES,
    read_stage_text,
    write_ranked_lines,
    write_stage,
)
from collospark.sources.stopwords import load_stopwords, read_stopword_file
from tests.conftest import data_dir, same_rows


def test_stage_round_trips(spark, tmp_path):
    stats = coll.pair_statistics(spark, data_dir("sf0.001"))
    scored = coll.scored_pairs(spark, data_dir("sf0.001"))
    for step, df, cols in ((PAIR_COUNTS, stats, ["c12", "n"]), (LEFT_MARGINAL, stats, ["c12", "n", "c1"]),
                           (SCORES, scored, ["npmi"])):
        path = str(tmp_path / f"stage{step}")
        write_stage(df, path, step)
        back = read_stage_text(spark, path, step).select("decade", "w1", "w2", *cols)
        assert same_rows(back.collect(), df.select("decade", "w1", "w2", *cols).collect(), rel=0)
        with pytest.raises(PySparkException):
            write_stage(df, path, step)


def test_ranked_lines_keep_order(spark, tmp_path):
    ranked = coll.sort_collocations(spark, data_dir("sf0.001"))
    path = str(tmp_path / "sorted")
    write_ranked_lines(ranked, path)
    files = sorted(p for p in (tmp_path / "sorted").iterdir() if p.name.startswith("part-"))
    lines = [line for f in files for line in f.read_text().splitlines()]
    expected = [f"{r.decade} {r.w1} {r.w2}\t{r.npmi!r}" for r in ranked.orderBy("decade", "rank").collect()]
    assert [line.split("\t")[0] for line in lines] == [e.split("\t")[0] for e in expected]
    per_group = str(tmp_path / "per_decade")
    write_ranked_lines(ranked, per_group, one_file_per_group=True)
    decades = [p for p in (tmp_path / "per_decade").iterdir() if p.name.startswith("decade=")]
    assert all(len([f for f in d.iterdir() if f.name.startswith("part-")]) == 1 for d in decades)


def test_typed_table_partitioned_by_decade(spark, tmp_path):
    typed = lines_src.ingest_ngram_lines(spark.read.parquet(data_dir("sf0.001") + "/ngram_lines.parquet"))
    path = str(tmp_path / "typed")
    lines_src.write_typed_ngrams(typed, path)
    back = spark.read.parquet(path)
    assert back.count() == typed.count()
    assert back.where(F.col("decade") != F.col("year") - F.col("year") % 10).count() == 0


def test_text_and_sequencefile_sources(spark, tmp_path):
    # Made-up records for the test.
    rows = [(1, "red wine\t1991\t6"), (2, "Hello World")]
    text_path = tmp_path / "lines.txt"
    text_path.write_text("\n".join(v for _, v in rows) + "\n")
    assert lines_src.read_ngram_text(spark, str(text_path)).count() == 2
    seq = str(tmp_path / "seq")
    spark.sparkContext.parallelize(rows, 2).saveAsSequenceFile(seq)
    back = lines_src.read_ngram_sequencefile(spark, seq)
    assert sorted(map(tuple, back.collect())) == rows


def test_stopword_file(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text("the\n of \r\nthe\n\nAnd")
    raw = read_stopword_file(spark, str(path), "eng")
    assert [r.line_no for r in raw.collect()] == [1, 2, 3, 4, 5]
    assert sorted(r.word for r in load_stopwords(raw).collect()) == ["And", "of", "the"]


def test_report_file(spark, tmp_path):
    # Made-up report rows for the test.
    top = spark.createDataFrame([(1990, 2, "red", "wine", 0.5414594085108813),
                                 (1990, 1, "fast", "car", 1.0e-4), (1980, 1, "aa", "bb", 0.75)],
                                "decade int, rank int, w1 string, w2 string, npmi double")
    rep = report.format_report(top)
    texts = {r.decade: r.report for r in rep.collect()}
    assert texts[1990] == "Decade: 1990\nfast car - NPMI: 1.0E-4\nred wine - NPMI: 0.5414594085108813"
    path = str(tmp_path / "report")
    report.write_report(rep, path)
    body = "".join(p.read_text() for p in (tmp_path / "report").iterdir() if p.name.startswith("part-"))
    assert body.rstrip("\n") == texts[1980] + "\n\n" + texts[1990]


def test_run_outputs_and_collocation_text(spark, tmp_path):
    from collospark.plans import stages
    ranked = stages.restart_from_scores(spark, data_dir("sf0.01"))
    path = tmp_path / "runs"
    stages.write_run_outputs(ranked, str(path))
    runs = {p.name for p in path.iterdir() if p.name.startswith("run_id=")}
    assert runs == {f"run_id={r.run_id}" for r in ranked.select("run_id").distinct().collect()}
    sel = coll.extract_collocations(spark, data_dir("sf0.001"))
    coll.write_collocations(sel, str(tmp_path / "sel"))
    with pytest.raises(PySparkException):
        coll.write_collocations(sel, str(tmp_path / "sel"))
    lines = [x for p in sorted((tmp_path / "sel").iterdir()) if p.name.startswith("part-")
             for x in p.read_text().splitlines()]
    assert len(lines) == sel.count()


def test_release_upsert_versions(spark, tmp_path):
    from collospark.sources import releases
    from collospark.sources.catalog import read_table
    counts = read_table(spark, data_dir("sf0.001"), "bigram_counts")
    store = str(tmp_path / "current")
    releases.upsert_release(spark, store, counts.where(F.col("version") == releases.NEW_RELEASE), "1")
    releases.upsert_release(spark, store, counts.where(F.col("version") == releases.OLD_RELEASE), "2")
    again = releases.upsert_release(spark, store, counts.where(F.col("version") == releases.OLD_RELEASE), "3")
    assert same_rows(spark.read.parquet(again).collect(), releases.current_counts(counts).collect())


def test_a_broken_release_write_can_be_repeated(spark, tmp_path):
    from collospark.sources import releases
    # Made-up counts of two releases.
    schema = "corpus string, version string, w1 string, w2 string, year int, match_count bigint"
    old = spark.createDataFrame([("eng", "1", "a", "b", 1900, 3), ("eng", "1", "c", "d", 1900, 4)], schema)
    new = spark.createDataFrame([("eng", "2", "a", "b", 1900, 5)], schema)
    store = tmp_path / "current"
    releases.upsert_release(spark, str(store), old, "9")
    (store / "version=10").mkdir()                                           # a write that broke off
    path = releases.upsert_release(spark, str(store), new, "10")
    assert path.endswith("version=10.1")
    merged = [("eng", "a", "b", 1900, "2", 5), ("eng", "c", "d", 1900, "1", 4)]
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == merged
    assert releases.upsert_release(spark, str(store), new, "10") == path     # complete, so nothing happens
    assert sorted(map(tuple, spark.read.parquet(releases.upsert_release(spark, str(store), old, "11")).collect())) == merged


def test_bigrams_from_text(spark):
    from collospark.sources.pages import bigrams_from_text
    # Made-up documents for the test.
    docs = spark.createDataFrame([(1950, "a b\na  b"), (1950, "b"), (1960, "a b c")], "year int, text string")
    got = sorted(map(tuple, bigrams_from_text(docs).collect()))
    assert got == [(1950, "a", "b", 2), (1950, "b", "a", 1), (1960, "a", "b", 1), (1960, "b", "c", 1)]
