"""Plan shape: no Python in the core run, no cartesian products, no one-task windows."""

from __future__ import annotations

from collospark.plans import analysis, collocations as coll, stages
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_run_has_no_python_or_cartesian(spark):
    plan = _plan(coll.extract_collocations(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_no_window_over_a_single_partition(spark):
    folder = data_dir("sf0.001")
    for df in (coll.sort_collocations(spark, folder), coll.top10_report(spark, folder),
               stages.restart_from_counts(spark, folder), analysis.word_partners(spark, folder)):
        assert "SinglePartition" not in _plan(df)


def test_filters_run_next_to_the_scan(spark):
    # the word test on w1, which the scan's own text column holds, comes before any join or exchange
    lines = coll.pair_statistics(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "value#" in line and "Relation" in line]
    assert scans and all("Filter" in lines[i - 1] and "[a-zA-Z]+" in lines[i - 1] for i in scans)


def test_pairs_are_scored_from_one_reading_of_the_records(spark):
    for job in (analysis.emerging_collocations, analysis.vanishing_collocations, analysis.decade_summary, analysis.stage_stats):
        assert "ngram_lines" not in _plan(job(spark, data_dir("sf0.001"))), job      # all that is left reads stored pairs


def test_partial_aggregation_before_shuffle(spark):
    plan = _plan(coll.pair_statistics(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan
