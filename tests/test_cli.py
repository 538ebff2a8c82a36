"""The command line: argument checks and a run over the smallest folder."""

from __future__ import annotations

import argparse

import pytest

from collospark.__main__ import main, threshold
from tests.conftest import data_dir


@pytest.mark.parametrize("text, value", [("0.5", 0.5), (" 1e-3 ", 0.001), (".25", 0.25), ("-1", -1.0)])
def test_thresholds_accepted(text, value):
    assert threshold(text) == value


@pytest.mark.parametrize("text", ["NaN", "0,5", "abc", "", "1e"])
def test_thresholds_rejected(text):
    with pytest.raises(argparse.ArgumentTypeError):
        threshold(text)


def test_extract_writes_ranked_lines(spark, tmp_path):
    out = tmp_path / "out"
    assert main(["extract", data_dir("sf0.001"), str(out), "0.5", "0.001"]) == 0
    lines = [x for p in sorted(out.iterdir()) if p.name.startswith("part-") for x in p.read_text().splitlines()]
    from collospark.plans.collocations import extract_collocations
    assert len(lines) == extract_collocations(spark, data_dir("sf0.001")).count()


def _lines(out):
    return [x for p in sorted(out.iterdir()) if p.name.startswith("part-") for x in p.read_text().splitlines()]


@pytest.mark.parametrize("form", ["text", "sequencefile"])
def test_extract_from_raw_records_and_a_stop_list(spark, tmp_path, form):
    # Made-up records: in 1990-1999 n = 12, "red wine" 4 of 5 and 6, "the" is a stop word.
    records = ["red wine\t1991\t4", "red car\t1992\t1", "old wine\t1993\t2", "old car\t1994\t5", "the car\t1995\t9", "bad line"]
    source, stop, out = tmp_path / "records", tmp_path / "stop.txt", tmp_path / "out"
    stop.write_text("the\n")
    if form == "text":
        source.write_text("\n".join(records))
    else:
        # Keys beyond 32 bits are written as LongWritable.
        spark.sparkContext.parallelize(list(enumerate(records, 1 << 40)), 1).saveAsNewAPIHadoopFile(
            str(source), "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
            "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
            "org.apache.spark.api.python.JavaToWritableConverter", "org.apache.spark.api.python.JavaToWritableConverter")
    assert main(["extract", str(source), str(out), "0.3", "5", "--format", form, "--stopwords", str(stop)]) == 0
    # ln(4 * 12 / (5 * 6)) / ln(12 / 4) = 0.428 and ln(5 * 12 / (7 * 6)) / ln(12 / 5) = 0.407
    assert [x.split("\t")[0] for x in _lines(out)] == ["1990 red wine", "1990 old car"]


def test_select_from_saved_scores_with_new_thresholds(spark, tmp_path):
    # Made-up scores; the sum of 1990 is 1.0, so "c d" passes by its share alone.
    saved, out = tmp_path / "scores", tmp_path / "out"
    saved.write_text("1990 a b\t0.75\n1990 c d\t0.2\n1990 e f\t0.05\nnot a score\n2000 a b\t0.9\n")
    assert main(["select", str(saved), str(out), "0.7", "0.2"]) == 0
    assert _lines(out) == ["1990 a b\t0.75", "1990 c d\t0.2", "2000 a b\t0.9"]


def test_typed_ingest_gives_the_same_run(spark, tmp_path):
    # Made-up records as above, parsed once and read from the typed table from then on.
    records = ["red wine\t1991\t4", "red car\t1992\t1", "old wine\t1993\t2", "old car\t1994\t5", "the car\t1995\t9", "bad line"]
    source, stop, typed, out = (tmp_path / x for x in ("records", "stop.txt", "typed", "out"))
    source.write_text("\n".join(records))
    stop.write_text("the\n")
    assert main(["ingest", str(source), str(typed)]) == 0
    assert spark.read.parquet(str(typed)).count() == 5
    assert main(["extract", str(typed), str(out), "0.3", "5", "--format", "typed", "--stopwords", str(stop)]) == 0
    assert [x.split("\t")[0] for x in _lines(out)] == ["1990 red wine", "1990 old car"]
    from collospark.sources.stages import read_ranked_lines
    assert [(r.decade, r["rank"], r.w1) for r in read_ranked_lines(spark, str(out)).orderBy("rank").collect()] == [(1990, 1, "red"), (1990, 2, "old")]
