"""Alignment of two tokenizers over the same texts.

A byte-level BPE (A) and a piece BPE (B) cut a text into tokens that cover the
same bytes.  Where tokens of both end at the same byte, the text can be cut
into groups of aligned tokens.  The groups are found by divide and conquer: a
shared end near the middle is located by bisection, both halves are treated
alike, and an interval without a shared end inside is one group.

Both vocabularies end a token before each space that follows another
character, so every stretch from one such space to the next is aligned once,
remembered, and put together with its neighbours.  How often each pair of
overlapping tokens occurs is counted over the whole corpus.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.llm.packing import byte_letters
from collospark.llm.tokens import slices
from collospark.session import cut_lineage

#: Stretches that a task remembers before it starts anew.
REMEMBERED = 500_000
#: Up to so many distinct token pairs, their counts are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
ID_BITS = 16

# White space beside a space: only then does a token reach over the space.
_BESIDE = re.compile(r"\s(?: |\Z)| \s")
# A single space at the end of a text stays with the stretch before it: B has no tokens for an empty one.
_STRETCH = re.compile(r" \s*(?:\S+(?:[^\S ]\s*)?)*(?: \Z)?")


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which tokens of A end where a token of B ends.

    ``a`` and ``b`` are the ascending ends of the tokens of many texts in a
    row; text k has A's tokens first[k] to last[k], and both close it alike.
    All open intervals of all texts are probed side by side, each from its
    middle outwards; a shared end splits its interval in two.
    """
    shared = np.zeros(len(a), dtype=bool)
    shared[last] = True
    step = np.zeros_like(first)
    while len(first):
        far = (step + 1) // 2
        probe = (first + last) // 2 + np.where(step % 2, far, -far)
        inside = (probe >= first) & (probe < last)
        end = a[np.where(inside, probe, last)]
        hit = inside & (b[np.searchsorted(b, end)] == end)
        shared[probe[hit]] = True
        on = ~hit & (far <= (last - first + 1) // 2)            # others have no shared end inside: one group
        first, last, step = (np.concatenate(x) for x in (
            (first[on], first[hit], probe[hit] + 1), (last[on], probe[hit], last[hit]), (step[on] + 1, np.zeros(2 * hit.sum(), step.dtype))))
        inner = last > first
        first, last, step = first[inner], last[inner], step[inner]
    return shared


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[k], starts[k] + 1, ... for counts[k] numbers each, in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def joined(values: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, ends): the large binary values at ``places`` in a row, and where each begins and ends."""
    _, ends, data = values.take(pa.array(places)).buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(ends, np.int64)[:len(places) + 1]


class Aligner:
    """Aligns texts; byte_bpe is the JSON text of A's tokenizer file, pieces the bytes of B's model file."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"                        # Spark runs a task per core already
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        a_names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        b_names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in n.lstrip("▁") for n in b_names):
            raise ValueError("a piece of the vocabulary reaches over the end of a word")
        a_bytes = [bytes(letters.get(c, 0) for c in n) for n in a_names]
        b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(b_names)]
        self.bytes = pa.array(a_bytes + b_bytes, pa.large_binary())           # B's ids follow A's
        self.shift = len(a_bytes)
        shown = [str(i) for i in (*range(len(a_bytes)), *range(len(b_bytes)))]
        ends = ["|"] * len(a_bytes) + [";"] * len(b_bytes)
        self.shown = pa.array([f"{i}," for i in shown] + [i + e for i, e in zip(shown, ends)], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.sizes, self.links, self.ends = array("q"), array("I"), array("q", [0])

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches, each read with a space before it, and remember the results."""
        encoded = [e.ids for e in self.a.encode_batch([" " + s for s in stretches], add_special_tokens=False)]
        pieces = self.b.encode(stretches, num_threads=1)
        text = pa.array([" " + s for s in stretches], pa.large_string()).cast(pa.large_binary())
        data, bounds = joined(text, np.arange(len(text)))
        ids, owner, counts = [], [], []
        for side, shift in ((encoded, 0), (pieces, self.shift)):
            counts.append(np.fromiter(map(len, side), np.int64, len(side)))
            ids.append(np.fromiter(chain.from_iterable(side), np.int64, counts[-1].sum()) + shift)
            owner.append(np.repeat(np.arange(len(side)), counts[-1]))
        sound = np.ones(len(stretches), dtype=bool)
        for own, tokens in zip(owner, ids):                                    # first by length, then by content
            size = np.diff(joined(self.bytes, tokens)[1])
            sound &= np.bincount(own, size, len(sound)) == np.diff(bounds)
        for own, tokens in zip(owner, ids):
            kept = data[ranges(bounds[:-1][sound], np.diff(bounds)[sound])]
            other = np.flatnonzero(joined(self.bytes, tokens[sound[own]])[0][:len(kept)] != kept)
            if len(other):
                upto = np.cumsum(np.diff(bounds)[sound])
                sound[np.flatnonzero(sound)[np.searchsorted(upto, other, side="right")]] = False
        a, b = (tokens[sound[own]] for own, tokens in zip(owner, ids))
        a_count, b_count = (np.where(sound, n, 0) for n in counts)
        a_end, b_end = joined(self.bytes, a)[1], joined(self.bytes, b)[1]
        a_last = np.cumsum(a_count) - 1
        shared = shared_ends(a_end[1:], b_end[1:], (a_last - a_count + 1)[sound], a_last[sound])
        a_cut = np.flatnonzero(shared)
        b_cut = np.searchsorted(b_end[1:], a_end[1:][a_cut])
        # groups in writing: A's tokens, then B's, the last one of each side closed by its own mark
        a_group, b_group = np.searchsorted(a_cut, np.arange(len(a))), np.searchsorted(b_cut, np.arange(len(b)))
        written = np.empty(len(a) + len(b), np.int64)
        marked = np.zeros(len(b), dtype=bool)
        marked[b_cut] = True
        written[np.arange(len(a)) + np.concatenate([[0], b_cut + 1])[a_group]] = a + shared * len(self.bytes)
        written[np.arange(len(b)) + (a_cut + 1)[b_group]] = b + marked * len(self.bytes)
        shown, at = joined(self.shown, written)
        shown, at = shown.tobytes(), at[np.concatenate([[0], np.cumsum(a_count + b_count)])].tolist()
        # tokens overlap from the one of B that holds A's first byte to the one that holds its last
        low, high = np.searchsorted(b_end[1:], a_end[:-1], side="right"), np.searchsorted(b_end[1:], a_end[1:])
        links = np.repeat(a, high - low + 1) << ID_BITS | (b - self.shift)[ranges(low, high - low + 1)]
        upto = np.concatenate([[0], np.cumsum(high - low + 1)])[np.concatenate([[0], a_last + 1])]
        self.known.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches))))
        self.groups.extend([shown[s:e - 1] for s, e in zip(at, at[1:])])
        n_groups = np.diff(np.concatenate([[0], np.cumsum(shared)])[np.concatenate([[0], a_last + 1])])
        self.sizes.frombytes(np.stack([a_count, b_count, n_groups, sound], axis=1).astype(np.int64).tobytes())
        self.ends.frombytes((upto[1:] + len(self.links)).tobytes())
        self.links.frombytes(links.astype(np.uint32).tobytes())

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Per text: n_a, n_b, n_groups, groups_sha256 and its distinct token pairs with how often they overlap."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [[] if not t else [s[1:] for s in _STRETCH.findall(" " + t)] if _BESIDE.search(" " + t) else t.split(" ")
                 for t in texts.to_pylist()]
        every = [s for own in split for s in own]
        missing = list(set(every).difference(self.known))
        if missing:
            self._learn(missing)
        place = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        bounds = np.concatenate([[0], np.cumsum([len(own) for own in split], dtype=np.int64)])
        upto = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(np.frombuffer(self.sizes, np.int64).reshape(-1, 4)[place], axis=0)])
        sizes = upto[bounds[1:]] - upto[bounds[:-1]]
        sound = (sizes[:, 3] == np.diff(bounds)) & (np.diff(bounds) > 0)     # every stretch keeps its bytes
        sizes[~sound] = 0
        names = list(map(self.groups.__getitem__, place.tolist()))
        digests = [sha256(b";".join(names[s:e])).hexdigest() if good else ""
                   for s, e, good in zip(bounds.tolist(), bounds[1:].tolist(), sound.tolist())]
        ends = np.frombuffer(self.ends, np.int64)
        owner = np.repeat(np.arange(len(split)), np.diff(bounds))
        place, owner = place[sound[owner]], owner[sound[owner]]
        counts = ends[place + 1] - ends[place]
        links = np.frombuffer(self.links, np.uint32)[ranges(ends[place], counts)]
        keys = np.sort(np.repeat(owner, counts) << 32 | links)
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        offsets = pa.array(np.searchsorted(keys[new], np.arange(len(split) + 1) << 32), pa.int32())
        return {"n_a": pa.array(sizes[:, 0]), "n_b": pa.array(sizes[:, 1]), "n_groups": pa.array(sizes[:, 2]), "groups_sha256": pa.array(digests, pa.string()),
                "pairs": pa.ListArray.from_arrays(offsets, pa.array((keys[new] & 0xFFFFFFFF).astype(np.uint32).view(np.int32))),
                "times": pa.ListArray.from_arrays(offsets, pa.array(np.diff(new, append=len(keys)).astype(np.int32)))}


def _aligned(byte_bpe: str, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_bpe, pieces)
        for batch in batches:
            for rows in slices(batch, limit=1 << 20):
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **aligner.align(rows.column("text"))})
    return run


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """One row per row of docs: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``byte_bpe`` and ``pieces`` are the paths of A's and B's files.  A link is
    a pair of tokens whose bytes overlap; its count is how many links of the
    whole corpus join the same two ids.  ``n_best`` counts the links that have
    the highest count of their B id.  ``groups_sha256`` digests the groups,
    written ``a1,a2|b1;a3|b2``.  A null or empty text, or one whose bytes a
    tokenizer changes, has zeros and an empty digest.  Repeated rows and rows
    without a doc_id each give a row.
    """
    with open(byte_bpe, encoding="utf-8") as file:
        a_model = file.read()
    with open(pieces, "rb") as file:
        b_model = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<int>, times array<int>"
    stored = tables.store(rows.mapInArrow(_aligned(a_model, b_model), schema).withColumn("row", F.monotonically_increasing_id()))
    uses = stored.select("row", F.inline(F.arrays_zip("pairs", "times")))
    b_id = F.col("pairs").bitwiseAND((1 << ID_BITS) - 1)
    counts = cut_lineage(uses.groupBy("pairs").agg(F.sum("times").alias("count")).withColumn("b", b_id))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))          # one row per id of B's vocabulary
    known = counts.join(F.broadcast(highest), "b").select("pairs", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    sums = (uses.join(known, "pairs").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return (stored.drop("pairs", "times").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
                    F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256"))


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """The alignment of every document under a byte-level and a piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(tables.read_documents(spark, base), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
