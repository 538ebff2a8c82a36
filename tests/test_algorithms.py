"""Distributed ranking, graph algorithms and approximate statistics against brute force."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from collospark.operators import approx, graph, ranking
from collospark.plans import approximate
from collospark.plans import collocations as coll
from collospark.session import cut_lineage
from tests.conftest import data_dir, duck


def test_number_within_matches_window(spark):
    rng = random.Random(5)
    # Made-up scores with ties and one large group.
    rows = [(rng.choice([1, 2, 2, 2, 3]), f"w{rng.randrange(50)}", f"v{i}", round(rng.random(), 3))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, w1 string, w2 string, npmi double")
    order = ranking.score_order()
    got = ranking.number_within(df, ["g"], order, partitions=7)
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(w))
    key = ["g", "w1", "w2", "rank"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in {x for e in edges for x in e}:
        groups[find(v)].append(v)
    return {v: (min(vs), len(vs)) for vs in groups.values() for v in vs}


def test_components_of_a_long_chain_and_a_star(spark):
    # Made-up graph: a 40-word chain, a star and a self-loop.
    edges = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(40)]
    edges += [("hub", f"s{i}") for i in range(5)] + [("solo", "solo")]
    df = spark.createDataFrame([(1900, a, b) for a, b in edges], "decade int, w1 string, w2 string")
    got = {r.word: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == _components(edges)


def _pagerank(edges, d=0.85, rounds=2000):
    nodes = sorted({x for e in edges for x in e})
    out = collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(r[v] for v in nodes if not out[v])
        nr = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                nr[v] += d * r[u] / len(out[u])
        r = nr
    return r


def test_pagerank_against_power_iteration(spark):
    # Made-up directed graph with a cycle, self-loops and dangling words.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a"), ("c", "d"), ("e", "a"), ("d", "d"),
             ("f", "g")]
    df = spark.createDataFrame([(2000, a, b) for a, b in edges], "decade int, w1 string, w2 string")
    got = {r.word: r.rank for r in graph.pagerank(df).collect()}
    expected = _pagerank(edges)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_pagerank_rounds_move_only_numbers(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: kept.append({t for _, t in df.dtypes}) or cut_lineage(df))
    graph.pagerank(spark.createDataFrame([(2000, "a", "b"), (2000, "b", "a"), (2000, "b", "c")], "decade int, w1 string, w2 string"))
    assert len(kept) > 4 and all(types <= {"bigint", "double"} for types in kept[1:])


def test_collocation_graph_components(spark):
    folder = data_dir("sf0.01")
    sel = duck(folder).execute(coll.EXTRACT_COLLOCATIONS_SQL).fetchall()
    by_decade = collections.defaultdict(list)
    for d, a, b, _ in sel:
        by_decade[d].append((a, b))
    expected = {(d, w): v for d, es in by_decade.items() for w, v in _components(es).items()}
    got = graph.connected_components(coll.extract_collocations(spark, folder)).collect()
    assert {(r.decade, r.word): (r.component, r.size) for r in got} == expected


@pytest.fixture(scope="module")
def exact(spark):
    con = duck(data_dir("sf0.01"))
    stats = con.execute(coll._scoring_ctes() + " SELECT decade, w1, w2, c12, n FROM stats").fetchall()
    scored = con.execute(coll._scoring_ctes() + " SELECT decade, npmi FROM scored").fetchall()
    return stats, scored


def test_approx_distinct_within_five_percent(spark, exact):
    stats, _ = exact
    truth = collections.Counter(d for d, *_ in stats)
    got = {r.decade: r.approx_pairs for r in approximate.approx_distinct_pairs(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == truth.keys()
    assert all(abs(got[d] - truth[d]) <= 0.05 * truth[d] for d in truth)


def test_heavy_pairs_bounds(spark, exact):
    stats, _ = exact
    got = {(r.decade, r.w1, r.w2): r.est_c12 for r in approximate.approx_heavy_pairs(spark, data_dir("sf0.01")).collect()}
    for d, a, b, c, n in stats:
        if c >= 0.001 * n:
            assert (d, a, b) in got
        if c < 0.0005 * n:
            assert (d, a, b) not in got
        if (d, a, b) in got:
            assert abs(got[(d, a, b)] - c) <= 0.0005 * n


def test_heavy_pairs_with_few_counters(spark):
    rng = random.Random(1)
    # Made-up skewed counts: a few heavy pairs among many light ones.
    rows = [(1900, f"h{i % 3}", "x", 50) for i in range(30)] + \
           [(1900, f"l{rng.randrange(400)}", f"y{rng.randrange(40)}", 1) for _ in range(3000)]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, occurrences bigint").repartition(6)
    n = sum(r[3] for r in rows)
    truth = collections.Counter()
    for d, a, b, c in rows:
        truth[(a, b)] += c
    got = {(r.w1, r.w2): r.c for r in approx.heavy_pairs(df, counters=50).collect()}
    for k, c in truth.items():
        assert got.get(k, 0) <= c and c - got.get(k, 0) <= n / 51


def test_heavy_pairs_merge_in_levels(spark, monkeypatch):
    from collospark.operators import approx
    monkeypatch.setattr(approx, "MERGE_FANIN", 3)
    # Made-up counts over 20 tasks: one heavy pair in each task among light ones.
    rows = [(1990, "red", "wine", 50) for _ in range(20)] + [(1990, "w", str(i), 1) for i in range(400)]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, occurrences long").repartition(20)
    got = {(r.w1, r.w2): r.c for r in approx.heavy_pairs(df, counters=10).collect()}
    assert 1000 - 1400 / 11 <= got["red", "wine"] <= 1000 and len(got) <= 10


def test_quantiles_rank_rule(spark, exact):
    _, scored = exact
    values = collections.defaultdict(list)
    for d, v in scored:
        values[d].append(v)
    rows = approximate.approx_npmi_quantiles(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 3 * len(values)
    for d, q, v in rows:
        vals = sorted(values[d])
        m = len(vals)
        ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) <= 1e-8]
        assert any(abs(r - q * m) <= 0.01 * m + 1 for r in ranks)


def test_sample_size_and_reproducibility(spark):
    from collospark.plans.ingest import sample_ngram_lines
    folder = data_dir("sf0.1")
    total = spark.read.parquet(folder + "/ngram_lines.parquet").count()
    a = sample_ngram_lines(spark, folder)
    k = a.count()
    assert abs(k - 0.01 * total) <= 4 * (0.0099 * total) ** 0.5 + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, sample_ngram_lines(spark, folder).collect()))


def test_stage_stats_against_formatted_lines(spark):
    from collospark.functions.text import format_java_double
    from collospark.plans.analysis import stage_stats
    folder = data_dir("sf0.001")
    con = duck(folder)
    stats = con.execute(coll.PAIR_STATISTICS_SQL).fetchall()
    scored = con.execute(coll.SCORED_PAIRS_SQL).fetchall()
    selected = con.execute(coll.EXTRACT_COLLOCATIONS_SQL).fetchall()
    spark_scores = {(r.decade, r.w1, r.w2): r.npmi for r in coll.scored_pairs(spark, folder).collect()}

    def size(lines):
        return len(lines), sum(len(x.encode("utf-8")) for x in lines)
    expected = {
        "pair_counts": size([f"{d} {a} {b}\t{c12} {n}" for d, a, b, c12, n, c1, c2 in stats]),
        "left_marginal": size([f"{d} {a} {b}\t{c12} {n} {c1}" for d, a, b, c12, n, c1, c2 in stats]),
        "scored": size([f"{r[0]} {r[1]} {r[2]}\t{format_java_double(spark_scores[r[:3]])}" for r in scored]),
        "selected": size([f"{d} {a} {b}\t{format_java_double(spark_scores[(d, a, b)])}"
                          for d, a, b, _ in selected]),
    }
    got = {r.stage: (r.rows, r.bytes) for r in stage_stats(spark, folder).collect()}
    assert got == expected


def test_scan_window_counts_by_hand(spark, tmp_path):
    import datetime as dt
    from collospark.streaming import pages as page_jobs
    t = dt.datetime(2026, 2, 1, 10, 15)
    # Made-up deliveries for the test, all within the watermark.
    rows = [(1, 1, 1, t, t, "a b c"), (2, 1, 2, t + dt.timedelta(minutes=30), t, "d"),
            (3, 1, 3, t + dt.timedelta(hours=1), t, "e f"), (4, 1, 4, t + dt.timedelta(hours=5), t, "")]
    schema = "page_id bigint, volume_id bigint, page_no int, scanned_at timestamp, ingested_at timestamp, text string"
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    spark.createDataFrame(rows, schema).write.parquet(src)
    page_jobs.start_scan_window_counts(page_jobs.page_stream(spark, src), out, ck).awaitTermination()
    # The restarted stream adds to an hour that it has already written.
    spark.createDataFrame([(5, 1, 5, t + dt.timedelta(hours=1), t, "z")], schema).write.mode("append").parquet(src)
    page_jobs.start_scan_window_counts(page_jobs.page_stream(spark, src), out, ck).awaitTermination()
    got = sorted((r.window_start.hour, r.pages, r.tokens) for r in page_jobs.read_scan_window_counts(spark, out).collect())
    assert got == [(10, 2, 4), (11, 2, 3), (15, 1, 0)]
