"""Near-duplicate embeddings by hierarchical navigable small-world graphs.

Vectors are compared within their label.  A label's vectors are cut into
shards of bounded size; each shard gets a graph in which every vector points
to a diverse set of near ones, with sparser layers on top for the descent.
All vectors of the label query every shard.  Beams are widened until a sample
of queries, with made ones that surely have links, finds what a full comparison
finds; single queries whose beam is full of links are compared with all.  Every link is verified by its cosine in
double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.session import cut_lineage
from collospark.sources.catalog import table_path

COSINE = 0.98
SHARD_VECTORS = 8192
AT_A_TIME = 1024         # vectors inserted or queried side by side
NEIGHBOURS = 16          # per vector and layer; twice as many at the bottom
BUILD_BEAM = 48
FIRST_BEAM = 32
AUDITED = 64             # queries that a full comparison checks, per shard and block
RECALL = 0.999
MARGIN = 1e-4            # candidates are found in single precision and verified in double
AT_ONCE = 4              # beam members expanded in one step


class SmallWorld:
    """A graph index over unit vectors; many queries are answered side by side."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        n = len(vectors)
        draw = np.random.default_rng(seed)
        level = np.floor(-np.log(draw.random(n)) / np.log(NEIGHBOURS)).astype(int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []   # (members, links), sparsest first
        order = np.lexsort((draw.random(n), -level))            # high vectors are inserted first
        for height in range(level.max(initial=0), -1, -1):
            members = order[:np.count_nonzero(level >= height)]
            self.layers.append((members, self._connect(members, NEIGHBOURS * (2 if height == 0 else 1))))

    def _connect(self, members: np.ndarray, degree: int) -> np.ndarray:
        """Insert members in growing batches; each is linked to near ones found through the layers so far."""
        links = np.full((len(self.vectors), degree), -1, dtype=np.int64)
        done = 0
        while done < len(members):
            batch = members[done:done + min(max(AUDITED, done), AT_A_TIME)]
            near = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(near, -2.0)
            top = np.argsort(-near, axis=1)[:, :BUILD_BEAM // 2]
            found, likeness = batch[top], np.take_along_axis(near, top, axis=1)
            if done:
                start = np.repeat(members[:1], len(batch))
                old, old_likeness = self._beam(self.vectors[batch], start, links, BUILD_BEAM)
                found, likeness = np.hstack([found, old]), np.hstack([likeness, old_likeness])
            links[batch] = self._diverse(batch, found, likeness, degree)
            # the other way round: every vector that was chosen may choose its nearest choosers back
            source, target = np.repeat(batch, degree), links[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            likeness = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
            order = np.lexsort((-likeness, target))
            source, target = source[order], target[order]
            chosen, first, counts = np.unique(target, return_index=True, return_counts=True)
            column = np.arange(degree)[None, :]
            offered = np.where(column < counts[:, None], source[np.minimum(first[:, None] + column, len(source) - 1)], -1)
            for at in range(0, len(chosen), AT_A_TIME):
                nodes = chosen[at:at + AT_A_TIME]
                found = np.hstack([links[nodes], offered[at:at + AT_A_TIME]])
                likeness = np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[found])
                links[nodes] = self._diverse(nodes, found, np.where(found < 0, -2.0, likeness), degree)
            done += len(batch)
        return links

    def _diverse(self, nodes: np.ndarray, found: np.ndarray, likeness: np.ndarray, degree: int) -> np.ndarray:
        """Up to ``degree`` links: first those nearer to the node than to any chosen before, then the nearest left."""
        order = np.argsort(-likeness, axis=1, kind="stable")[:, :2 * degree]
        found, likeness = np.take_along_axis(found, order, 1), np.take_along_axis(likeness, order, 1)
        valid = (found >= 0) & (found != nodes[:, None]) & (likeness > -1.5)
        for k in range(1, found.shape[1]):
            valid[:, k] &= ~(found[:, :k] == found[:, k:k + 1]).any(axis=1)
        among = np.einsum("nad,nbd->nab", self.vectors[found], self.vectors[found])
        kept = valid.copy()
        for k in range(1, found.shape[1]):
            kept[:, k] &= ~(kept[:, :k] & (among[:, k, :k] > likeness[:, k:k + 1])).any(axis=1)
        rank = np.argsort(np.where(kept, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :degree]
        links = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(found, rank, 1), -1)
        return np.pad(links, ((0, 0), (0, degree - links.shape[1])), constant_values=-1)

    def _beam(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors that a best-first walk finds for each query, nearest first; -1 fills up."""
        rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), width), -1, dtype=np.int64)
        near = np.full((len(queries), width), -2.0)
        ids[:, 0], near[:, 0] = start, np.einsum("nd,nd->n", queries, self.vectors[start])
        opened = ids < 0
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)     # the last column is for -1
        seen[rows[:, 0], start] = True
        live = np.arange(len(queries))
        while len(live):
            score = np.where(opened[live], -3.0, near[live])
            pick = np.argsort(-score, axis=1, kind="stable")[:, :AT_ONCE]
            fresh = np.take_along_axis(score, pick, 1) > -2.5
            going = fresh.any(axis=1)
            live, pick, fresh = live[going], pick[going], fresh[going]
            if not len(live):
                break
            opened[live[:, None], pick] = True
            reached = np.where(fresh[:, :, None], links[ids[live[:, None], pick]], -1).reshape(len(live), -1)
            reached[seen[live[:, None], reached]] = -1
            reached = np.sort(reached, axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
            seen[live[:, None], reached] = True
            likeness = np.einsum("nd,nkd->nk", queries[live], self.vectors[reached])
            all_ids = np.hstack([ids[live], reached])
            all_near = np.hstack([near[live], np.where(reached < 0, -2.0, likeness)])
            all_open = np.hstack([opened[live], reached < 0])
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            ids[live], near[live], opened[live] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_near, all_open))
        return ids, near

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.repeat(self.layers[0][0][:1], len(queries))
        for _, links in self.layers[:-1]:
            start = self._beam(queries, start, links, 1)[0][:, 0]
        return self._beam(queries, start, self.layers[-1][1], width)


def _crowded(near: np.ndarray, least: float) -> np.ndarray:
    """Queries whose beam is half full of links, so that there may be more than it holds."""
    return near[:, near.shape[1] // 2] >= least - MARGIN


def linked_pairs(index: SmallWorld, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) of every pair found with a cosine of at least ``least``."""
    n = len(index.vectors)
    sample = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
    # vectors of the shard, moved almost as far as a link reaches: links to find even where queries have none
    held = index.vectors[np.linspace(0, n - 1, min(AUDITED, n)).astype(int)]
    aside = np.random.default_rng(2).normal(size=held.shape).astype(np.float32)
    aside -= np.einsum("nd,nd->n", aside, held)[:, None] * held
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cosine = least + (1 - least) / 10
    sample = np.concatenate([sample, held * cosine + aside * (1 - cosine ** 2) ** 0.5]).astype(np.float32)
    truth = (sample @ index.vectors.T >= least).sum(axis=1)
    width = FIRST_BEAM
    while width < n:
        ids, near = index.search(sample, width)
        judged = ~_crowded(near, least)                        # the others are compared with the whole shard anyway
        if ((near >= least) & (ids >= 0))[judged].sum() >= RECALL * truth[judged].sum():
            break
        width *= 2
    pairs = []
    for at in range(0, len(queries), AT_A_TIME):
        pairs += _block_pairs(index, queries, np.arange(at, min(at + AT_A_TIME, len(queries))), least, width)
    return np.concatenate([q for q, _ in pairs]), np.concatenate([v for _, v in pairs])


def _block_pairs(index: SmallWorld, queries: np.ndarray, left: np.ndarray, least: float, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The links of some queries; those whose beam is half full of links are compared with the whole shard."""
    n, pairs = len(index.vectors), []
    while len(left):
        if width >= n:      # a beam that wide reads the whole shard
            query, vector = np.nonzero(queries[left] @ index.vectors.T >= least - MARGIN)
            pairs.append((left[query], vector))
            break
        ids, near = index.search(queries[left], width)
        full = _crowded(near, least)
        query, place = np.nonzero((near >= least - MARGIN) & (ids >= 0) & ~full[:, None])
        pairs.append((left[query], ids[query, place]))
        left, width = left[full], n
    return pairs


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 linked by (a, b), the smallest item that each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_shards(least: float):
    """(vec_id, links, root): links found between one block of queries and one shard."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids = table.column("vec_id").to_numpy()
        lists = table.column("embedding").combine_chunks()
        vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        role = table.column("role").to_numpy()              # 0: only queries, 1: only indexed, 2: both
        asked, held = np.flatnonzero(role != 1), np.flatnonzero(role != 0)
        query, vector = linked_pairs(SmallWorld(vectors[held]), vectors[asked].astype(np.float32), least)
        a, b = asked[query], held[vector]
        true = (a != b) & (np.einsum("nd,nd->n", vectors[a], vectors[b]) >= least)
        a, b = a[true], b[true]
        if (role == 2).any():                               # within one shard each link may be found from both ends
            pair = np.unique(np.minimum(a, b) * len(ids) + np.maximum(a, b))
            a, b = pair // len(ids), pair % len(ids)
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[smallest_reached(len(ids), a, b)[some]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row; vectors: (vec_id, embedding, label).

    A vector without a label, or that is null, zero or holds null, infinite or
    undefined components links with nothing, and neither do vectors of unlike
    length.  Rows that repeat a vec_id are one vector, and all get its result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).dropDuplicates(["vec_id"])
    usable = usable.withColumn("size", F.size("embedding"))
    shards = usable.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    placed = usable.join(shards, ["label", "size"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
    # two shards meet once: the one with the higher number is indexed, the other asks
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    role = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    meetings = shards.agg(F.sum(F.col("shards") * (F.col("shards") + 1) / 2)).first()[0]
    keys = ["label", "size", "a", "b"]
    found = cut_lineage(meets.select("vec_id", "embedding", "label", "size", role.alias("role"),
                                     F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
                        .repartition(tables.count_parts(meetings, 1), *keys)       # each meeting is long work on few bytes
                        .groupBy(*keys).applyInArrow(_link_shards(least), "vec_id long, links long, root long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = tables.components(found.select("vec_id", "root").distinct(), "vec_id", "root").withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(table_path(base, "embeddings")))
