"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation - sign flips and fast Hadamard transforms - turns a unit
vector, and its bucket is the signed axis it lies nearest to.  Every table
turns the vectors in its own way.  A query looks into the buckets of its
nearest axes in every table, and the vectors found there are compared with it
exactly.  How many tables and buckets that takes is measured: a sample of the
queries is answered by a full comparison first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.session import cut_lineage
from collospark.sources.catalog import table_path

NEIGHBOURS = 5
RECALL = 0.96            # aimed at on the sample
SAMPLED_QUERIES = 256
MOST_TABLES = 8
MOST_PROBES = 512
VECTORS_PER_BUCKET = 256
VECTORS_PER_GROUP = 8192
AT_ONCE = 1 << 21        # cosines held at once
ROUNDING = 1e-9          # by which a fast product may differ from the exact cosine


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation of the rows, which are padded to a power of two: three times signs, then Hadamard."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    turned = np.zeros((len(vectors), size), dtype=np.float32)
    turned[:, :vectors.shape[1]] = vectors
    draw = np.random.default_rng(seed)
    for _ in range(3):
        turned *= draw.choice(np.float32([-1, 1]), size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), size)
            half *= 2
        turned /= np.float32(size ** 0.5)
    return turned


def buckets(vectors: np.ndarray, table: int, hashes: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` likeliest buckets of each row, best first; ``hashes`` signed axes name a bucket."""
    codes = np.zeros((len(vectors), 1), dtype=np.int64)
    fit = np.zeros((len(vectors), 1), dtype=np.float32)
    for k in range(hashes):
        turned = rotate(vectors, 1000 * table + k)
        near = np.concatenate([turned, -turned], axis=1)
        axes = np.argsort(-near, axis=1, kind="stable")[:, :probes]
        both = (fit[:, :, None] + np.take_along_axis(near, axes, 1)[:, None, :]).reshape(len(vectors), -1)
        named = (codes[:, :, None] * near.shape[1] + axes[:, None, :]).reshape(len(vectors), -1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :probes]
        fit, codes = np.take_along_axis(both, order, 1), np.take_along_axis(named, order, 1)
    return codes


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, lengths) of a list column whose lists have one size, in double precision."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))
    return rows, np.sqrt(np.einsum("nd,nd->n", rows, rows))


def nearest(ids: np.ndarray, a: np.ndarray, others: np.ndarray, b: np.ndarray, most: int) -> pa.Table:
    """(query_id, vec_id, score) of the ``most`` vectors nearest to each query by cosine, itself left out."""
    length_a, length_b = (np.sqrt(np.einsum("nd,nd->n", x, x)) for x in (a, b))
    found, step = [], max(1, AT_ONCE // max(len(b), 1))
    for at in range(0, len(a) if len(b) else 0, step):
        near = (a[at:at + step] / length_a[at:at + step, None]) @ (b / length_b[:, None]).T
        near[ids[at:at + step, None] == others[None, :]] = -2.0
        least = np.partition(near, -most, axis=1)[:, [-most]] if len(b) > most else -1.5
        query, vector = np.nonzero((near >= least - ROUNDING) & (near > -1.5))
        query += at
        score = np.einsum("nd,nd->n", a[query], b[vector]) / (length_a[query] * length_b[vector])
        order = np.lexsort((others[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < most
        found.append(pa.table({"query_id": ids[query[first]], "vec_id": others[vector[first]], "score": score[first]}))
    return pa.concat_tables([pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}), *found])


def _compare_all(ids: np.ndarray, queries: np.ndarray, most: int):
    """The nearest vectors of a few queries in each batch, with their own components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.take(np.unique(table.column("vec_id").to_numpy(), return_index=True)[1])
            vectors = table.column("embedding").combine_chunks()
            near = nearest(ids, queries, table.column("vec_id").to_numpy(), unit_rows(vectors)[0], most)
            place = pc.index_in(near.column("vec_id"), table.column("vec_id"))
            yield from near.append_column("embedding", table.column("embedding").take(place)).to_batches()
    return run


def fit_search(usable: DataFrame, queries: DataFrame, rows: int, most: int) -> tuple[int, int, int]:
    """(hashes, tables, probes) that find the neighbours of at most SAMPLED_QUERIES queries well enough, at the least cost.

    Their neighbours are found by a full comparison; where those lie in the
    queries' order of buckets gives the recall of every choice.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).toPandas().drop_duplicates("vec_id")
    if sample.empty:
        return 1, 1, 1
    asked = np.stack(sample["embedding"].tolist()).astype(np.float64)
    ids = sample["vec_id"].to_numpy()
    near = usable.select("vec_id", "embedding").mapInArrow(_compare_all(ids, asked, most), "query_id long, vec_id long, score double, embedding array<double>")
    true = _first(near, most).toPandas()
    if true.empty:
        return 1, 1, 1
    owner = np.searchsorted(np.sort(ids), true["query_id"].to_numpy())
    asked, found = asked[np.argsort(ids)], np.stack(true["embedding"].tolist())
    axes = 2 << max(asked.shape[1] - 1, 0).bit_length()
    for hashes in range(max(1, int(np.log(max(rows / VECTORS_PER_BUCKET, 1)) / np.log(axes))), 0, -1):
        most_probes = min(MOST_PROBES, axes ** hashes)
        place = np.stack([np.where((hit := buckets(asked, t, hashes, most_probes)[owner] == buckets(found, t, hashes)).any(axis=1),
                                   hit.argmax(axis=1), most_probes) for t in range(MOST_TABLES)])
        costs = []
        for n in range(1, MOST_TABLES + 1):
            needed = np.sort(place[:n].min(axis=0))[int(np.ceil(RECALL * len(owner))) - 1]
            if needed < most_probes:
                costs.append((n * (int(needed) + 1), n, int(needed) + 1))
        if costs:
            return hashes, *min(costs)[1:]
    return 1, 1, axes


def _placed(hashes: int, tables_: int, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, length = unit_rows(batch.column("embedding"))
            for table in range(tables_):
                codes = buckets(vectors / length[:, None], table, hashes, probes)
                row = np.repeat(np.arange(len(vectors)), codes.shape[1])
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id").take(pa.array(row)), "embedding": batch.column("embedding").take(pa.array(row)),
                                                  "table": pa.array(np.full(len(row), table), pa.int32()), "bucket": pa.array(codes.ravel())})
    return run


def _compare_bucket(most: int):
    def run(table: pa.Table) -> pa.Table:
        sides = []
        for asks in (True, False):
            side = table.filter(pc.equal(table.column("asks"), asks)).select(["vec_id", "embedding"])
            side = side.take(np.unique(side.column("vec_id").to_numpy(), return_index=True)[1])
            sides += [side.column("vec_id").to_numpy(), unit_rows(side.column("embedding").combine_chunks())[0]]
        return nearest(*sides, most)
    return run


def _first(near: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def nearest_neighbours(vectors: DataFrame, is_query: Column, most: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``most`` vectors found with the highest cosine; vectors: (vec_id, embedding).

    ``is_query`` says which rows are queries; a query isn't its own neighbour.
    Ties go to the smaller vec_id.  A vector that is null, zero or holds null,
    infinite or undefined components takes no part, nor does a row without a
    vec_id.  All vectors should have one size; those of another than the most
    common one are left out.  Rows that repeat a vec_id count once.
    """
    sound = tables.sound_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
    size = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == size["size"])
    queries = usable.where("asks").select("vec_id", "embedding")
    hashes, count, probes = fit_search(usable, queries, size["count"], most)
    schema = "vec_id long, embedding array<double>, table int, bucket long"
    held = usable.select("vec_id", "embedding").mapInArrow(_placed(hashes, count, 1), schema)
    asked = queries.mapInArrow(_placed(hashes, count, probes), schema)
    # a bucket that holds much, such as a group of near copies, is cut into parts that all its queries read
    crowded = (cut_lineage(held.groupBy("table", "bucket").count())
               .where(F.col("count") > VECTORS_PER_GROUP).select("table", "bucket", F.ceil(F.col("count") / VECTORS_PER_GROUP).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    held = held.join(crowded, ["table", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")).withColumn("asks", F.lit(False))
    asked = asked.join(crowded, ["table", "bucket"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("asks", F.lit(True))
    near = (held.unionByName(asked).drop("parts").groupBy("table", "bucket", "part")
            .applyInArrow(_compare_bucket(most), "query_id long, vec_id long, score double"))
    return _first(near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), most).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(table_path(base, "embeddings")), F.col("vec_id") % 50 == 0)
