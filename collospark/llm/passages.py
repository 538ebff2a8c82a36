"""Removal of passages that occur more than once, by suffix automata.

The reference is the corpus itself, so it is cut into shards: every window of
``length`` words belongs to the shard of its anchor, the 12-word run with the
smallest hash in it.  Equal windows have equal anchors and meet in one shard,
and only anchors that occur at least twice are looked at.  A shard's distinct
segments build one suffix automaton with occurrence counts.  Streaming the
segments through it gives the longest match at each word; wherever that
reaches the length and the matched words occur twice, the window is repeated.

A phrase that very many texts hold in different surroundings is the anchor of
more segments than one automaton should take.  The windows of such an anchor
are counted one by one instead, spread over all tasks by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.llm.tokens import find_words, run_hashes, slices
from collospark.session import cut_lineage

LENGTH = 35
ANCHOR_WORDS = 12
WORDS_PER_SHARD = 300_000
CROWD = 50_000          # segments from which an anchor's are dealt to several tasks
CROWD_PARTS = 64


class SuffixAutomaton:
    """All substrings of the added sequences, with how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def add(self, words: Sequence[int], times: int = 1) -> None:
        """Add a sequence that occurs ``times`` times."""
        after, link, length, count = self.next, self.link, self.length, self.count
        last = 0
        for word in words:
            state, reached = last, after[last].get(word)
            if reached is None:
                new = len(after)
                after.append({})
                length.append(length[last] + 1)
                count.append(0)
                link.append(0)
                while state != -1 and word not in after[state]:
                    after[state][word] = new
                    state = link[state]
                if state != -1:
                    reached = after[state][word]
                    link[new] = reached if length[reached] == length[state] + 1 else self._split(state, word, reached)
                last = new
            else:
                last = reached if length[reached] == length[last] + 1 else self._split(state, word, reached)
            count[last] += times

    def _split(self, state: int, word: int, reached: int) -> int:
        """Give the shorter substrings of a state one of their own."""
        new = len(self.next)
        self.next.append(self.next[reached].copy())
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[reached])
        self.count.append(0)
        self.link[reached] = new
        while state != -1 and self.next[state].get(word) == reached:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def close(self) -> None:
        """Carry the counts on to all shorter substrings; call once, after the last add."""
        for state in np.argsort(-np.array(self.length), kind="stable")[:-1].tolist():
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: Sequence[int], length: int) -> list[tuple[int, int]]:
        """(first, last) starts of the runs of ``length``-word windows that occur at least twice."""
        after, link, size, count = self.next, self.link, self.length, self.count
        state = matched = 0
        runs: list[tuple[int, int]] = []
        for i, word in enumerate(words):
            while state and word not in after[state]:
                state = link[state]
                matched = size[state]
            reached = after[state].get(word)
            if reached is None:
                continue
            state, matched = reached, matched + 1
            if matched >= length:
                matched = length
                while size[link[state]] >= length:
                    state = link[state]
                if count[state] > 1:
                    start = i - length + 1
                    if runs and runs[-1][1] == start - 1:
                        runs[-1] = (runs[-1][0], start)
                    else:
                        runs.append((start, start))
        return runs


def _segments(length: int):
    """(row, anchor, segment, start, windows): runs of windows with one anchor; segment hashes their words."""
    choices = length - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                hashes = words.hashes()
                if len(hashes) < length:
                    continue
                at = np.arange(len(hashes) - ANCHOR_WORDS + 1)
                grams = run_hashes(hashes, at, at + ANCHOR_WORDS)
                anchor = np.arange(len(hashes) - length + 1) + sliding_window_view(grams, choices).argmin(axis=1)
                owner = words.owner()
                inside = np.flatnonzero(owner[:len(anchor)] == owner[length - 1:])
                if not len(inside):
                    continue
                anchor, owner = anchor[inside], owner[inside]
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
                first = np.flatnonzero(new)
                windows = np.diff(np.append(first, len(inside)))
                start = inside[first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(owner[first])), pa.array(grams[anchor[first]].view(np.int64)),
                     pa.array(run_hashes(hashes, start, start + windows + length - 1).view(np.int64)),
                     pa.array((start - words.bounds[owner[first]]).astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["row", "anchor", "segment", "start", "windows"])
    return run


def _segment_words(length: int):
    """(anchor, segment, times, words): the hashed words of the segments wanted from each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                hashes = words.hashes().view(np.int64)
                wanted = part.column("wanted")
                owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
                flat = wanted.flatten()
                start = words.bounds[owner] + flat.field("start").to_numpy()
                size = flat.field("windows").to_numpy().astype(np.int64) + length - 1
                ends = np.cumsum(size)
                take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes[take]))
                yield pa.RecordBatch.from_arrays([flat.field("anchor"), flat.field("segment"), flat.field("times"), lists],
                                                 ["anchor", "segment", "times", "words"])
    return run


def _match_shard(length: int):
    """(anchor, segment, first, last): the repeated windows of each distinct segment of one shard."""
    def run(table: pa.Table) -> pa.Table:
        lists = table.column("words").combine_chunks()
        _, ids = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        cuts = np.cumsum(lists.value_lengths().to_numpy())[:-1]
        texts = [part.tolist() for part in np.split(ids, cuts)]
        automaton = SuffixAutomaton()
        for words, times in zip(texts, table.column("times").to_pylist()):
            automaton.add(words, times)
        automaton.close()
        found = [(i, first, last) for i, words in enumerate(texts) for first, last in automaton.repeated(words, length)]
        rows = np.array(found, dtype=np.int64).reshape(-1, 3)
        picked = table.select(["anchor", "segment"]).take(pa.array(rows[:, 0]))
        return picked.append_column("first", pa.array(rows[:, 1])).append_column("last", pa.array(rows[:, 2]))
    return run


def _single_windows(length: int):
    """(anchor, segment, times, first, window): every window of each segment, by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            size = lists.value_lengths().to_numpy().astype(np.int64)
            windows = size - length + 1
            owner = np.repeat(np.arange(len(size)), windows)
            first = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = np.repeat(np.cumsum(size) - size, windows) + first
            found = run_hashes(lists.flatten().to_numpy().view(np.uint64), start, start + length).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(owner)) for c in ("anchor", "segment", "times")), pa.array(first), pa.array(found)],
                ["anchor", "segment", "times", "first", "window"])
    return run


def crowded_anchors(segments: DataFrame, most_words: int) -> DataFrame:
    """(anchor): anchors whose distinct segments hold more than ``most_words`` words."""
    return segments.groupBy("anchor").agg(F.sum(F.size("words")).alias("n")).where(F.col("n") > most_words).select("anchor")


def repeated_windows(segments: DataFrame, length: int, words_per_shard: int = WORDS_PER_SHARD) -> DataFrame:
    """(anchor, segment, first, last): the repeated windows of distinct segments (anchor, segment, times, words)."""
    # at most one such anchor for each words_per_shard words
    crowded = F.broadcast(cut_lineage(crowded_anchors(segments, words_per_shard)))
    others = segments.join(crowded, "anchor", "left_anti")
    shards = tables.count_parts(others.agg(F.sum(F.size("words"))).first()[0], words_per_shard)
    matched = (others.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).repartition(shards, "shard").groupBy("shard")
               .applyInArrow(_match_shard(length), "anchor long, segment long, first long, last long"))
    windows = (segments.join(crowded, "anchor", "left_semi").select("anchor", "segment", "times", "words")
               .mapInArrow(_single_windows(length), "anchor long, segment long, times long, first long, window long"))
    often = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    return matched.unionByName(windows.join(often, "window").select("anchor", "segment", "first", F.col("first").alias("last")))


def of_anchors(found: DataFrame, often: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The segments whose anchor is in often (anchor, n); those of an anchor with over ``crowd`` are spread over many tasks."""
    # at most one such anchor for each ``crowd`` segments
    crowded = F.broadcast(often.where(F.col("n") > crowd).select("anchor", F.lit(CROWD_PARTS).alias("parts")))
    dealt = (found.join(crowded, "anchor", "left")
             .withColumn("part", F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("row", "start"), "parts")).otherwise(F.lit(0)).cast("int")))
    last = F.when(F.col("n") > crowd, F.lit(CROWD_PARTS - 1)).otherwise(F.lit(0))
    return dealt.join(often.select("anchor", F.explode(F.sequence(F.lit(0), last)).alias("part")), ["anchor", "part"]).select(*found.columns)


def _remove(length: int, with_text: bool):
    """Drop the words of each text that its repeated windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                spans = part.column("spans")
                owner = np.repeat(np.arange(len(spans)), spans.fill_null([]).value_lengths().to_numpy())
                flat = spans.flatten()
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(change, words.bounds[owner] + flat.field("first").to_numpy(), 1)
                np.add.at(change, words.bounds[owner] + flat.field("last").to_numpy() + length, -1)
                kept = np.cumsum(change[:-1]) == 0
                # each kept word with one space after it; a text's last space is cut off again
                index = np.flatnonzero(kept)
                size = words.ends[index] - words.starts[index] + 1
                ends = np.cumsum(size)
                take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[index] - (ends - size), size)
                joined = np.append(words.data, np.uint8(32))[take]
                joined[ends - 1] = 32
                at = np.append(0, ends)[np.searchsorted(index, words.bounds)]
                data = joined.tobytes()
                texts = [data[a:max(a, b - 1)] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                left = np.diff(np.searchsorted(index, words.bounds))
                last = pa.array([t.decode() for t in texts], pa.string()) if with_text else pa.array([hashlib.sha256(t).hexdigest() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(words.bounds) - left), last],
                    ["doc_id", "n_words", "n_removed", "text" if with_text else "kept_sha256"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, text) with every repeated run of ``length`` words or more removed.

    A word goes if a window that covers it also starts anywhere else in the
    corpus, the same document included; all copies go, the first as well.
    ``text`` joins the kept words by one space; without ``with_text`` its
    place is taken by kept_sha256.  Null, empty and short texts lose nothing.
    Repeated rows are copies of each other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    # read twice: cheaper than to store one row per dozen words of the corpus
    found = rows.select("row", "text").mapInArrow(_segments(length), "row long, anchor long, segment long, start int, windows int")
    often = tables.store(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    found = tables.store(of_anchors(found, often))
    kinds = (found.groupBy("anchor", "segment")
             .agg(F.count("*").alias("times"), F.min(F.struct("row", "start", "windows")).alias("at")))
    wanted = (kinds.select("at.row", F.struct("anchor", "segment", "times", "at.start", "at.windows").alias("w"))
              .groupBy("row").agg(F.collect_list("w").alias("wanted")))
    texts = rows.select("row", "text").join(wanted, "row").dropDuplicates(["row"])
    # as Parquet, whose dictionaries hold each word's hash once
    segments = tables.store(texts.select("text", "wanted").mapInArrow(
        _segment_words(length), "anchor long, segment long, times long, words array<long>"))
    repeated = repeated_windows(segments, length)
    spans = (found.join(repeated, ["anchor", "segment"])
             .groupBy("row").agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"),
                                                         (F.col("start") + F.col("last")).alias("last"))).alias("spans")))
    last = "text string" if with_text else "kept_sha256 string"
    return (rows.join(spans, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove(length, with_text), f"doc_id long, n_words long, n_removed long, {last}"))


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of what is left."""
    return remove_repeated_passages(tables.read_documents(spark, base), with_text=False)
