"""Hard negatives for contrastive training, by exact integer scores.

Vectors are scaled to integers.  An anchor's positives are the best-scoring
vectors of its own label, and its hard negatives those of other labels that
score within a window below a positive.  All anchors meet all vectors in
blocks.  A block's scores come from a residue number system: the vectors are
multiplied modulo several small primes, in single precision but without
rounding, and Chinese remaindering puts the exact signed scores together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.session import cut_lineage

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores from 30 to 90 hundredths of its positive.
WINDOW = (30, 90)
ANCHORS_PER_BLOCK = 2048
VECTORS_PER_BLOCK = 4096
SCORES_AT_ONCE = 1 << 21
#: Scaled vectors must be shorter, so that a hundred times any score fits 64 bits.
LONGEST = float(1 << 28)


def moduli(size: int, largest: int) -> list[int]:
    """Primes whose product exceeds twice ``largest``; sums of ``size`` products of residues stay below 2**24."""
    found, product, p = [], 1, 2 * int((2 ** 24 / max(size, 1)) ** 0.5)
    while product <= 2 * largest + 1:
        p -= 1
        if p < 3:
            raise ValueError(f"vectors of {size} components are too long for single precision")
        if all(p % q for q in range(2, int(p ** 0.5) + 1)):
            found.append(p)
            product *= p
    return found


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of whole numbers, exact, as 64-bit integers."""
    length = lambda x: np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0))
    scores, product = np.zeros((len(a), len(b)), dtype=np.int64), 1
    for p in moduli(a.shape[1], int(length(a) * length(b) * 1.001) + 1):
        residues = [((x + p // 2) % p - p // 2).astype(np.float32) for x in (a, b)]
        rest = (residues[0] @ residues[1].T).astype(np.int32)
        # the next digit of the mixed-radix number: what is missing, in units of the primes so far
        digit = (rest - (scores % p).astype(np.int32)) % p * pow(product, -1, p) % p
        scores += np.where(digit > p // 2, digit - p, digit).astype(np.int64) * product
        product *= p
    return scores


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest allowed scores of each row; the first columns win ties."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] > most:
        allowed = allowed & (held >= np.partition(held, -most, axis=1)[:, [-most]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((-scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[first], column[first]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(table.num_rows, len(flat) // max(table.num_rows, 1))


def _compare(choose):
    """A function of one block: anchors and vectors, each vec_id once, in tiles of bounded size."""
    def run(table: pa.Table) -> pa.Table:
        sides = []
        for is_anchor in (True, False):
            side = table.filter(pc.equal(table.column("anchor"), is_anchor)).sort_by("vec_id")
            sides.append(side.take(np.unique(side.column("vec_id").to_numpy(), return_index=True)[1]))
        anchors, others = sides
        b, step = _matrix(others), max(1, SCORES_AT_ONCE // max(others.num_rows, 1))
        parts = []
        for at in range(0, anchors.num_rows if others.num_rows else 0, step):
            own = anchors.slice(at, step)
            parts.append(choose(own, others, exact_scores(_matrix(own), b)))
        return pa.concat_tables(parts) if parts else choose(anchors.slice(0, 0), others, np.zeros((0, others.num_rows), np.int64))
    return run


def _positives(most: int):
    def choose(anchors: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, other = anchors.column("vec_id").to_numpy(), others.column("vec_id").to_numpy()
        row, column = best(scores, ids[:, None] != other[None, :], most)
        return pa.table({"anchor_id": ids[row], "positive_id": other[column], "positive_score": scores[row, column]})
    return _compare(choose)


def _negatives(most: int, window: tuple[int, int]):
    def choose(anchors: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, other = anchors.column("vec_id").to_numpy(), others.column("vec_id").to_numpy()
        unlike = anchors.column("label").to_numpy()[:, None] != others.column("label").to_numpy()[None, :]
        positives = anchors.column("positives").to_pylist()
        found = []
        for k in range(max(map(len, positives), default=0)):
            rows = np.array([i for i, own in enumerate(positives) if len(own) > k], dtype=np.int64)
            positive = np.array([positives[i][k]["positive_id"] for i in rows])
            target = np.array([positives[i][k]["positive_score"] for i in rows])
            own = scores[rows]
            fits = unlike[rows] & (100 * own >= window[0] * target[:, None]) & (100 * own <= window[1] * target[:, None])
            row, column = best(own, fits, most)
            found.append(pa.table({"anchor_id": ids[rows[row]], "positive_id": positive[row], "positive_score": target[row],
                                   "negative_id": other[column], "negative_score": own[row, column]}))
        empty = {name: pa.array([], pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        return pa.concat_tables([pa.table(empty), *found])
    return _compare(choose)


def _blocks(anchors: DataFrame, vectors: DataFrame, keys: list[str], extra: Column, anchor_extra: Column):
    """Every anchor meets every vector with the same keys in one block (keys, a, b)."""
    a_blocks = tables.count_parts(anchors.count(), ANCHORS_PER_BLOCK)
    b_blocks = tables.count_parts(vectors.count(), VECTORS_PER_BLOCK)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    names = ["vec_id", "embedding", "label", "size"]
    left = anchors.select(*names, anchor_extra, F.lit(True).alias("anchor"), place(a_blocks).alias("a"), every(b_blocks).alias("b"))
    right = vectors.select(*names, extra, F.lit(False).alias("anchor"), place(b_blocks).alias("b"), every(a_blocks).alias("a"))
    keys = [*keys, "size", "a", "b"]
    # a block is long work on few bytes, so the blocks must not be put together again
    return left.unionByName(right).repartition(2 * a_blocks * b_blocks, *keys).groupBy(*keys)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(tie))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score); vectors: (vec_id, embedding, label).

    ``is_anchor`` says which rows are anchors.  Higher scores come first and
    ties go to the smaller vec_id.  Rows without a vec_id, label or vector
    take no part, nor do those with null, infinite or undefined components or
    of a length of a million and more; vectors of unlike size don't meet.
    Rows that repeat a vec_id count once.
    """
    embedding = F.col("embedding")
    length = F.aggregate(embedding, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sound = tables.sound_vector(embedding) & (length < (LONGEST / SCALE / 2) ** 2) & (F.size(embedding) > 0)
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
              .select(F.col("vec_id").cast("long"), "embedding", "label", F.size(embedding).alias("size"), is_anchor.alias("_asks")))
    anchors = usable.where("_asks")
    none = F.lit(None).cast("int").alias("none")
    near = _blocks(anchors, usable, ["label"], none, none).applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = cut_lineage(near.groupBy(F.col("anchor_id").alias("vec_id"))         # a few per anchor
                         .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    nothing = F.lit(None).cast("array<struct<positive_id:bigint,positive_score:bigint>>").alias("positives")
    far = _blocks(anchors.join(listed, "vec_id"), usable, [], nothing, F.col("positives")).applyInArrow(
        _negatives(negatives, window), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

