"""Graph algorithms over per-period word graphs, as iterated DataFrame joins.

Nodes are (group..., word); edges link w1 to w2 within a group.  Each round
is a join and an aggregate over the edges, so graphs of any size are spread
over the cluster; the rounds are checkpointed to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.session import cut_lineage

DAMPING = 0.85


def connected_components(edges: DataFrame, group=("decade",)) -> DataFrame:
    """(group, word, component, size): component = smallest word of the word's component.

    Min-label propagation with pointer jumping: each round a word takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and stay inside the component, so the loop
    ends, and only when nothing changes any more; the number of rounds grows
    with the log of the component's diameter.
    """
    group = list(group)
    links = edges.select(*group, F.col("w1").alias("a"), F.col("w2").alias("b"))
    both = links.unionByName(links.select(*group, F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.distinct())
    labels = cut_lineage(both.groupBy(*group, "a").agg(
        F.least(F.min("a"), F.min("b")).alias("label")).withColumnRenamed("a", "word"))
    changed = 1
    while changed:
        neighbour = (both.join(labels.withColumnRenamed("word", "b"), [*group, "b"])
                     .groupBy(*group, "a").agg(F.min("label").alias("nl"))
                     .withColumnRenamed("a", "word"))
        step = (labels.join(neighbour, [*group, "word"])
                .select(*group, "word", F.least("label", "nl").alias("label")))
        jump = step.select(*group, F.col("word").alias("label"), F.col("label").alias("ll"))
        new = (step.join(jump, [*group, "label"], "left")
               .select(*group, "word", F.least("label", F.coalesce("ll", "label")).alias("label")))
        new = cut_lineage(new)
        changed = (new.join(labels.withColumnRenamed("label", "old"), [*group, "word"])
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
    sizes = labels.groupBy(*group, "label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, [*group, "label"])
            .select(*group, "word", F.col("label").alias("component"), "size"))


def pagerank(edges: DataFrame, group=("decade",), damping: float = DAMPING,
             tol: float = 1e-9) -> DataFrame:
    """(group, word, rank): PageRank with dangling mass spread evenly, ranks summing to 1.

    With s = (1 - d) + d * (dangling rank mass), the ranks are s * y where
    y = 1/N + d * M y has no dangling term; y is found by iteration and the
    ranks follow as y / sum(y) per group.  A node's self-loop is solved in
    closed form, so a round only waits on paths through other nodes.  Every
    round shrinks the distance to the solution by ``damping`` at least, so the
    loop ends at any tolerance that doubles can express.
    """
    group = list(group)
    e = edges.select(*group, F.col("w1").alias("src"), F.col("w2").alias("dst")).distinct()
    nodes = (e.select(*group, F.col("src").alias("word"))
             .unionByName(e.select(*group, F.col("dst").alias("word"))).distinct())
    outdeg = e.groupBy(*group, "src").agg(F.count("*").alias("deg"))
    count = nodes.groupBy(*group).agg(F.count("*").alias("N"))
    loops = (e.where(F.col("src") == F.col("dst")).join(outdeg, [*group, "src"])
             .select(*group, F.col("src").alias("word"), F.col("deg").alias("loop_deg")))
    base = (nodes.join(count, group).join(loops, [*group, "word"], "left")
            .select(*group, "word", F.monotonically_increasing_id().alias("id"), (1.0 / F.col("N")).alias("t"),
                    F.when(F.col("loop_deg").isNotNull(), 1.0 - damping / F.col("loop_deg"))
                    .otherwise(1.0).alias("keep")))
    base = cut_lineage(base)
    # The rounds move only numbers: words stand in base, and each has its id there.
    ends = [base.select(*group, F.col("word").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst")]
    flow = cut_lineage(e.where(F.col("src") != F.col("dst")).join(outdeg, [*group, "src"])
                       .join(ends[0], [*group, "src"]).join(ends[1], [*group, "dst"])
                       .select("src_id", "dst_id", (damping / F.col("deg")).alias("w")))
    y = cut_lineage(base.select("id", "t", "keep", (F.col("t") / F.col("keep")).alias("y")))
    delta = 1.0
    while delta is not None and delta > tol:
        inflow = (flow.join(y.select(F.col("id").alias("src_id"), "y"), "src_id")
                  .groupBy(F.col("dst_id").alias("id")).agg(F.sum(F.col("w") * F.col("y")).alias("in")))
        y = cut_lineage(y.join(inflow, "id", "left")
                        .select("id", "t", "keep", F.col("y").alias("old"),
                                ((F.col("t") + F.coalesce("in", F.lit(0.0))) / F.col("keep")).alias("y")))
        delta = y.agg(F.max(F.abs(F.col("y") - F.col("old")) / F.col("y")).alias("d")).first()["d"]
    ranks = base.select(*group, "word", "id").join(y.select("id", "y"), "id")
    total = ranks.groupBy(*group).agg(F.sum("y").alias("s"))
    return ranks.join(total, group).select(*group, "word", (F.col("y") / F.col("s")).alias("rank"))
