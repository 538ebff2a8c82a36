"""Dense word vectors per decade from pair co-occurrence (PPMI factorization with ALS).

Following Levy and Goldberg (2014), the positive PMI of each counted pair is
factorized: a word's left factor (as first word) and right factor (as second
word) are learned by alternating least squares, concatenated and
L2-normalized.  One ALS run serves all decades at once because ids are
(decade, word): the factorization is block-diagonal by decade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.scores import pmi
from collospark.operators.ranking import number_within, top_within
from collospark.session import cut_lineage

RANK = 16
NEIGHBOURS = 10
WORDS_PER_BLOCK = 8192
ASKED_AT_ONCE = 512      # words of a block compared at once, which bounds the matrix of their cosines
SET_SIZE = 16            # columns a set when the largest cosines are searched


def _ids(words: DataFrame, name: str) -> DataFrame:
    """Dense integer ids 1..V for distinct (decade, word), numbered without one-task windows."""
    keyed = words.distinct().withColumn("_all", F.lit(0))
    return (number_within(keyed, ["_all"], [F.col("decade").asc(), F.col("word").asc()], name)
            .drop("_all"))


def word_vectors(stats: DataFrame, rank: int = RANK, max_iter: int = 10, reg: float = 0.05,
                 seed: int = 7) -> DataFrame:
    """(decade, word, vector array<double>) from pair statistics (decade, w1, w2, c12, n, c1, c2).

    Every word of the statistics gets a vector; one that no pair ties to
    others more than chance has only zeros.
    """
    ppmi = cut_lineage(stats.select("decade", "w1", "w2", F.greatest(pmi("c12", "c1", "c2", "n"), F.lit(0.0)).alias("ppmi")))
    left = _ids(ppmi.select("decade", F.col("w1").alias("word")), "uid")
    right = _ids(ppmi.select("decade", F.col("w2").alias("word")), "iid")
    ratings = (ppmi.join(left.withColumnRenamed("word", "w1"), ["decade", "w1"])
               .join(right.withColumnRenamed("word", "w2"), ["decade", "w2"])
               .select("uid", "iid", "ppmi"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="uid", itemCol="iid",
              ratingCol="ppmi", nonnegative=False, seed=seed, checkpointInterval=5,
              coldStartStrategy="drop")
    model = als.fit(ratings)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), rank)
    uf = left.join(model.userFactors.withColumnRenamed("id", "uid"), "uid").select(
        "decade", "word", F.col("features").alias("lf"))
    itf = right.join(model.itemFactors.withColumnRenamed("id", "iid"), "iid").select(
        "decade", "word", F.col("features").alias("rf"))
    both = uf.join(itf, ["decade", "word"], "full_outer").select(
        "decade", "word", F.concat(F.coalesce("lf", zeros), F.coalesce("rf", zeros)).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    # the norm is the only element of an outer array, so that it is computed once a vector and not once a component
    scaled = F.transform(F.array(norm), lambda n: F.transform("v", lambda x: F.coalesce(F.try_divide(x.cast("double"), n), F.lit(0.0))))
    return both.select("decade", "word", F.get(scaled, 0).alias("vector"))


def similar_words(vectors: DataFrame, decade: int, word: str, k: int = 10) -> DataFrame:
    """The k words of ``decade`` whose vectors have the highest cosine with ``word``'s."""
    query = (vectors.where((F.col("decade") == decade) & (F.col("word") == word))
             .select("decade", F.col("vector").alias("q")))
    cands = vectors.where((F.col("decade") == decade) & (F.col("word") != word))
    dot = F.aggregate(F.arrays_zip("vector", "q"), F.lit(0.0),
                      lambda acc, p: acc + p["vector"] * p["q"])
    # The query side is the single row of the asked word.
    return (cands.join(F.broadcast(query), "decade").select("word", dot.alias("cosine"))
            .orderBy(F.col("cosine").desc(), "word").limit(k))


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest entries of every row, in any order.

    The columns are dealt into sets, and the k largest entries lie in the k
    sets with the largest maxima, so only those sets are searched entry by
    entry.
    """
    rows, columns = scores.shape
    sets = columns // SET_SIZE
    if sets <= k:
        return np.argpartition(-scores, min(k, columns) - 1, axis=1)[:, :k]
    dealt = sets * SET_SIZE
    best = scores[:, :dealt].reshape(rows, SET_SIZE, sets).max(axis=1)
    top = np.argpartition(-best, k - 1, axis=1)[:, :k]
    among = (top[:, :, None] + sets * np.arange(SET_SIZE)).reshape(rows, -1)
    among = np.hstack([among, np.broadcast_to(np.arange(dealt, columns), (rows, columns - dealt))])
    near = np.argpartition(-np.take_along_axis(scores, among, axis=1), k - 1, axis=1)[:, :k]
    return np.take_along_axis(among, near, axis=1)


def _nearest_in_block(k: int):
    """The k nearest held words of every asking word in one block."""
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(asks), -1)
        asked, held = np.flatnonzero(asks), np.flatnonzero(~asks)
        code = table.column("word").combine_chunks().dictionary_encode().indices.to_numpy()
        place = np.full(len(asks), -1)
        place[code[held]] = np.arange(len(held))
        rows, columns, cosines = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for start in range(0, len(asked) if len(held) else 0, ASKED_AT_ONCE):
            some = asked[start:start + ASKED_AT_ONCE]
            cosine = vectors[some] @ vectors[held].T
            own = place[code[some]]
            cosine[np.flatnonzero(own >= 0), own[own >= 0]] = -2.0           # a word isn't its own neighbour
            near = _largest(cosine, k)
            row, column = np.repeat(np.arange(len(some)), near.shape[1]), near.ravel()
            found = cosine[row, column]
            rows.append(some[row[found > -1.5]])
            columns.append(held[column[found > -1.5]])
            cosines.append(found[found > -1.5])
        row, column = np.concatenate(rows), np.concatenate(columns)
        return pa.table({"decade": table.column("decade").take(row), "word": table.column("word").take(row),
                         "neighbour": table.column("word").take(column), "cosine": np.concatenate(cosines)})
    return run


def nearest_words(vectors: DataFrame, k: int = NEIGHBOURS, words_per_block: int = WORDS_PER_BLOCK) -> DataFrame:
    """(decade, word, rank, neighbour, cosine): the k words of its decade nearest to each word, all if fewer.

    ``vectors`` has one unit vector per (decade, word).  The words of a decade
    are dealt into blocks of bounded size, and every block asks every other;
    a meeting of two blocks is one matrix product that sends on k rows per
    word.  The work grows with the vocabulary of a decade, not with its text,
    and every list is exact.
    """
    blocks = vectors.groupBy("decade").agg(F.ceil(F.count("*") / words_per_block).cast("int").alias("blocks"))
    placed = (vectors.join(F.broadcast(blocks), "decade")                    # one row per decade
              .withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    asks = placed.select("decade", "word", "vector", F.lit(True).alias("asks"), F.col("own").alias("a"), F.col("other").alias("b"))
    holds = placed.select("decade", "word", "vector", F.lit(False).alias("asks"), F.col("other").alias("a"), F.col("own").alias("b"))
    found = (asks.unionByName(holds).groupBy("decade", "a", "b")
             .applyInArrow(_nearest_in_block(k), "decade int, word string, neighbour string, cosine double"))
    order = [F.col("cosine").desc(), F.col("neighbour").asc()]
    return top_within(found, ["decade", "word"], order, k).select("decade", "word", "rank", "neighbour", "cosine")
