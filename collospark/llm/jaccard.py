"""Near-duplicate documents: an exact Jaccard self-join over word shingles.

The join uses adaptive multi-match prefixes.  All shingles of a document are
put in one global order, rarest first.  Two sets of Jaccard similarity t
share at least ``ceil(t * n)`` members, so their prefixes of length
``n - ceil(t * n) + m`` share at least m members.  Each document picks its own
m: a longer prefix costs more postings, but demands more shared members, which
spares verifications where the prefix holds frequent shingles.  A pair has to
share the smaller m of its two documents, so no link is lost.

Three things keep the join linear in the input:

* documents with equal shingle sets are one member of the join;
* a document takes part only if enough of its shingles occur in another one;
* inside a large group of near copies not all pairs are tried.  Members are
  first verified against leaders, and only pairs that are still in different
  components are tried in the closing pass, which leaves none of those out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.llm.tokens import find_words, run_hashes, shingle_hashes, slices
from collospark.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 75          # two documents link from this similarity on
TOKENS_PER_PART = 3_000_000
#: Cost of verifying one candidate pair, in postings read.
VERIFY_COST = 50.0
#: Longest extension of a prefix that is weighed.
MOST_MATCHES = 16
#: Shingles and documents whose prefixes are chosen at once; they bound the memory of a task.
SHINGLES_AT_ONCE, DOCUMENTS_AT_ONCE = 1 << 18, 1 << 12
#: New leaders are tried while the closing pass would try more pairs than this for each posting,
#: and while the last leaders spared it at least this share of them.
PAIRS_PER_POSTING, WORTH_REPEATING = 2, 0.1

#: Columns of 64 bits that sketch the known shingles of a member.
SKETCH = ["s0", "s1", "s2", "s3"]

SHARED = np.uint16(0xFFFF)
MOST_SETS = 60_000           # sets of one batch, so that 16 bits number them


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_shingles, set_id) per document; set_id is a hash of the whole shingle set."""
    for batch in batches:
        for part in slices(batch):
            found, bounds = shingle_hashes(find_words(part.column("text")), SHINGLE_WORDS)
            ids = run_hashes(found, bounds[:-1], bounds[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(ids)],
                ["doc_id", "n_shingles", "set_id"])


def _shingle_parts(parts: int):
    """Shingles by hash range, one row per range and batch, each shingle once per row.

    A shingle that several sets of the batch hold is sent once, marked as
    shared, however frequent it is; those sets get their count right here.
    """
    def send(found, owners, sets):
        # one entry per (shingle, set); equal sets have been dropped
        order = np.argsort(found, kind="stable")
        found, owners = found[order], owners[order]
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        times = np.diff(np.append(first, len(found)))
        shared = np.repeat(times > 1, times)
        token, owner = found[first], np.where(times > 1, SHARED, owners[first].astype(np.uint16))
        place, place_all = (np.floor(x * (parts / 2.0 ** 48)).astype(np.int64) for x in (token, found))
        # a part gets the sets that its shingles name and no others, and no row at all without shingles
        filled, at = np.unique(place, return_index=True)
        at, at_all = np.append(at, len(token)), np.append(np.searchsorted(place_all, filled), len(found))
        rows = {"part": filled, "token": [], "owner": [], "sets": [], "here": []}
        for p in range(len(filled)):
            own, everyone = slice(at[p], at[p + 1]), slice(at_all[p], at_all[p + 1])
            named, number = np.unique(owners[everyone], return_inverse=True)
            here = np.bincount(number[shared[everyone]], minlength=len(named)).astype(np.uint32)
            local = np.where(owner[own] == SHARED, SHARED, np.searchsorted(named, owner[own]).astype(np.uint16))
            # 32 bits tell the shingles of one part apart well enough: a mix-up only keeps a document in the join
            for name, value in zip(list(rows)[1:], (token[own].astype(np.uint32), local, sets[named], here)):
                rows[name].append(value.tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["part"], pa.int32()), *(pa.array(rows[k], pa.binary()) for k in list(rows)[1:])], list(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, owners, sets, held = [], [], {}, 0
        for batch in batches:
            for part in slices(batch):
                tokens, bounds = shingle_hashes(find_words(part.column("text")), SHINGLE_WORDS)
                ids = run_hashes(tokens, bounds[:-1], bounds[1:])
                for i, set_id in enumerate(ids.tolist()):
                    if set_id not in sets and bounds[i] < bounds[i + 1]:
                        if len(sets) == MOST_SETS:
                            yield send(np.concatenate(found), np.concatenate(owners), np.array(list(sets), dtype=np.uint64))
                            found, owners, sets, held = [], [], {}, 0
                        found.append(tokens[bounds[i]:bounds[i + 1]])
                        owners.append(np.full(len(found[-1]), len(sets), dtype=np.int64))
                        sets[set_id] = None
                        held += len(found[-1])
                if held >= TOKENS_PER_PART // 3:
                    yield send(np.concatenate(found), np.concatenate(owners), np.array(list(sets), dtype=np.uint64))
                    found, owners, sets, held = [], [], {}, 0
        if held:
            yield send(np.concatenate(found), np.concatenate(owners), np.array(list(sets), dtype=np.uint64))

    return run


def _count_repeated(parts: int):
    """Per range of sets (bucket, sets, repeated): how many shingles of this hash range each set shares with another set.

    The counts are packed, so that the rows don't multiply with the hash ranges
    that a set's shingles fall into.  A set that was sent by several tasks may
    be counted more than once, which only keeps it in the join.
    """
    def run(table: pa.Table) -> pa.Table:
        tokens, owners, local = [], [], []
        for row in range(len(table)):
            token, owner, sets, here = (np.frombuffer(table.column(c)[row].as_buffer(), kind) for c, kind in (
                ("token", np.uint32), ("owner", np.uint16), ("sets", np.uint64), ("here", np.uint32)))
            tokens.append(token)
            owners.append(np.where(owner == SHARED, np.uint64(0), np.append(sets, np.uint64(0))[np.minimum(owner, len(sets))]))
            local.append((sets[here > 0], here[here > 0]))
        token, owner = np.concatenate(tokens), np.concatenate(owners)
        del tokens, owners                                     # a range is large, and several tasks share a machine
        order = np.argsort(token, kind="stable")
        token = token[order]
        owner = owner[order]
        del order
        first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.zeros(0, int)
        if len(first):
            low, high = np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)
            known = np.repeat((low != high) | (high == 0), np.diff(np.append(first, len(token)))) & (owner != 0)
            local.append(np.unique(owner[known], return_counts=True))
        sets, counts = _added_up(local)
        bucket = np.floor(sets * (parts / 2.0 ** 64)).astype(np.int64)
        filled, at = np.unique(bucket, return_index=True)
        cuts = list(zip(at, np.append(at[1:], len(sets))))
        return pa.table({"bucket": pa.array(filled, pa.int32()), "sets": pa.array([sets[s:e].tobytes() for s, e in cuts], pa.binary()),
                         "repeated": pa.array([counts[s:e].astype(np.uint32).tobytes() for s, e in cuts], pa.binary())})
    return run


def _added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(sets, counts): the ascending distinct sets with the sum of their counts."""
    sets, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in counted)]), return_inverse=True)
    return sets, np.bincount(place, np.concatenate([np.zeros(0), *(c for _, c in counted)]), len(sets)).astype(np.int64)


def _add_repeated(table: pa.Table) -> pa.Table:
    """(set_id, repeated) of every set of one bucket, over all hash ranges."""
    sets, counts = _added_up([(np.frombuffer(s.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.uint32))
                              for s, c in zip(table.column("sets"), table.column("repeated"))])
    return pa.table({"set_id": sets.view(np.int64), "repeated": counts})


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n, tokens): the shingle set of each document that takes part in the join."""
    for batch in batches:
        for part in slices(batch):
            found, bounds = shingle_hashes(find_words(part.column("text")), SHINGLE_WORDS)
            tokens = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(found.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), tokens.cast(pa.list_(pa.int64()))],
                ["id", "n", "tokens"])


def _choose_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n, known, matches, token, sketch): the prefix of each document and the shared members it demands.

    ``ranked`` holds the shingles that occur in more than one member, rarest
    first, ``known`` of them; the others come before them and can't match.
    Each known shingle flips one bit of the sketch, so two sketches differ in
    no more bits than their sets differ in shingles.
    """
    bits, matches = 64 * len(SKETCH), np.arange(1, MOST_MATCHES + 1)
    for batch in batches:
        upto = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("ranked")).to_numpy(zero_copy_only=False))])
        at = 0
        while at < batch.num_rows:
            # so many documents at a time that their shingles fit into little memory
            to = int(np.searchsorted(upto, upto[at] + SHINGLES_AT_ONCE, side="right")) - 1
            to = min(max(at + 1, to), at + DOCUMENTS_AT_ONCE)
            part, bounds = batch.slice(at, to - at), upto[at:to + 1] - upto[at]
            at = to
            ids, n = (part.column(c).to_numpy() for c in ("id", "n"))
            ranked = part.column("ranked").flatten()
            df, token = (ranked.field(c).to_numpy() for c in ("df", "token"))
            known, overlap = np.diff(bounds), -(-PERCENT * n // 100)
            length = np.maximum(0, (known - overlap)[:, None] + matches)
            spend = np.concatenate([[0.0], np.cumsum(df, dtype=np.float64)])
            cost = (spend[np.minimum(bounds[:-1, None] + length, len(df))] - spend[bounds[:-1], None]) * (1 + VERIFY_COST / matches)
            best = np.where(matches <= overlap[:, None], cost, np.inf).argmin(axis=1)
            owner = np.repeat(np.arange(len(ids)), known)
            flips = np.bincount(owner * bits + token % bits, minlength=len(ids) * bits).reshape(-1, bits)
            sketch = np.packbits(flips % 2 == 1, axis=1).view(np.int64)
            chosen = np.arange(len(token)) - bounds[owner] < length[owner, best[owner]]
            owner = owner[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
                ids[owner], n[owner], known[owner], matches[best[owner]], token[chosen], *sketch[owner].T)], ["id", "n", "known", "matches", "token", *SKETCH])


def _verified(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the similarity."""
    one = members.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("tokens").alias("ta"))
    two = members.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("tokens").alias("tb"))
    both = F.size(F.array_intersect("ta", "tb"))
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * both >= PERCENT * (F.col("na") + F.col("nb") - both)).select("a", "b"))


def untried_pairs(placed: DataFrame) -> float:
    """How many pairs of postings have one token and different components."""
    sizes = placed.groupBy("token", "component").agg(F.count("*").cast("double").alias("n"))
    each = sizes.groupBy("token").agg(((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"))
    return each.agg(F.sum("pairs")).first()[0] or 0.0


def link_members(members: DataFrame) -> DataFrame:
    """(id, component) of every member that links with another; members: (id, n, tokens)."""
    spark = members.sparkSession
    # one shuffle of the shingles serves for counting them and for keeping the shared ones
    postings = (members.select("id", "n", F.explode("tokens").alias("token"))
                .withColumn("df", F.count("*").over(Window.partitionBy("token"))).where("df > 1"))
    ranked = postings.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ranked"))
    prefixes = cut_lineage(ranked.mapInArrow(
        _choose_prefixes, "id long, n long, known long, matches long, token long, " + ", ".join(f"{s} long" for s in SKETCH)))
    labels = spark.createDataFrame([], "id long, component long")
    links = spark.createDataFrame([], "a long, b long")
    postings, before, turn = prefixes.count(), float("inf"), 0
    while True:
        placed = cut_lineage(prefixes.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")))
        untried = untried_pairs(placed)
        if untried <= PAIRS_PER_POSTING * postings or untried > (1 - WORTH_REPEATING) * before:
            break
        before, turn = untried, turn + 1
        # the best leader has the fewest shingles of its own: it lies in the middle of its near copies
        draw = F.struct(1 - F.col("known") / F.col("n"), F.xxhash64("id", F.lit(turn)))
        spread = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                              F.min_by("id", draw).alias("leader"), F.min_by("component", draw).alias("led"))
                  .where("low < high"))
        # every member tries the leader with which it shares most of its prefix
        tries = (placed.join(spread, "token").where("component <> led")
                 .groupBy(F.col("id").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("common")))
        best = Window.partitionBy("a").orderBy(F.desc("common"), "b")
        found = cut_lineage(_verified(tries.withColumn("r", F.row_number().over(best)).where("r = 1"), members))
        links = links.unionByName(found)
        labels = cut_lineage(tables.components(links, "a", "b"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = placed.join(mixed.select("token"), "token")
    one, two = (open_lists.select("token", F.col("id").alias(i), F.col("n").alias(f"n{i}"), F.col("known").alias(f"k{i}"), F.col("matches").alias(f"m{i}"),
                                  F.col("component").alias(f"c{i}"), *(F.col(s).alias(s + i) for s in SKETCH)) for i in ("a", "b"))
    differing = sum(F.bit_count(F.col(s + "a").bitwiseXOR(F.col(s + "b"))) for s in SKETCH)
    pairs = (one.join(two, "token")
             .where("a < b and ca <> cb")
             # two sets share no more than the known shingles of either, and half of what their sketches leave of both
             .where((100 + PERCENT) * F.least("ka", "kb") >= PERCENT * (F.col("na") + F.col("nb")))
             .where((100 + PERCENT) * (F.col("ka") + F.col("kb") - differing) >= 2 * PERCENT * (F.col("na") + F.col("nb")))
             .groupBy("a", "b").agg(F.count("*").alias("common"), F.first(F.least("ma", "mb")).alias("needed"))
             .where("common >= needed"))
    rest = cut_lineage(_verified(pairs, members))
    return tables.components(links.unionByName(rest), "a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own where it has none.  Null and empty texts have no shingles
    and link with nothing; a row without a doc_id keeps a null component.
    Rows that repeat a doc_id count as texts of one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = cut_lineage(docs.mapInArrow(_measure, "doc_id long, n_shingles long, set_id long"))
    groups = (sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
              .agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n")))
    parts = tables.count_parts(sets.agg(F.sum("n_shingles")).first()[0], TOKENS_PER_PART)
    repeated = (docs.mapInArrow(_shingle_parts(parts), "part int, token binary, owner binary, sets binary, here binary")
                .repartition(parts, "part").groupBy("part").applyInArrow(_count_repeated(parts), "bucket int, sets binary, repeated binary")
                .groupBy("bucket").applyInArrow(_add_repeated, "set_id long, repeated long"))
    able = groups.join(repeated, "set_id").where(100 * F.col("repeated") >= PERCENT * F.col("n"))
    texts = docs.join(able.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    members = cut_lineage(texts.mapInArrow(_members, "id long, n long, tokens array<long>").where("n > 0")
                          .dropDuplicates(["id"]))
    linked = link_members(members)
    named = (groups.join(linked, "id", "left")
             .select("set_id", F.coalesce("component", "id").alias("component_id")))
    return (sets.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(tables.read_documents(spark, base))
