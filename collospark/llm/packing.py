"""Packing of tokenised documents into windows of a fixed length.

Every document is tokenised whole and closed by an end id.  Full windows are
cut off its front.  What is left over, in parts of a quarter window at most, is
packed with others by Karmarkar-Karp multiway differencing: each piece starts as a partition of one loaded window
and many empty ones, and the two partitions with the largest imbalance are
merged with their loads in opposing order until one is left.  Its windows are
near equal; if the fullest exceeds the capacity, one more window is tried.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.llm.tokens import slices
from collospark.session import cut_lineage

WINDOW = 4096
END_ID = 2
#: Documents whose left-over pieces are packed together.
PIECES_PER_GROUP = 1500
REMEMBERED_WORDS = 500_000

# Words of plain Latin letters, closed by ASCII punctuation other than the
# apostrophe: the tokenizer's own rules cut them into exactly these two parts,
# and each part is encoded alone.  All other words take its full path.
PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]*[!-&(-/:-@\[-`{-~]*$"
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids of many texts: each distinct word part is encoded once and then looked up."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known = {"": 0}
        self.flat, self.ends = array("I"), array("q", [0])

    def _places(self, parts: pa.Array, plain: bool) -> np.ndarray:
        """Where the ids of each part are stored, encoding those not seen before."""
        coded = parts.dictionary_encode()
        places = []
        for part in coded.dictionary.to_pylist():
            key = part if plain else (part,)
            place = self.known.get(key)
            if place is None:
                if plain:
                    shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
                    self.flat.extend([t.id for t in self.model.tokenize(shown)])
                else:
                    self.flat.extend(self.tokenizer.encode(part, add_special_tokens=False).ids)
                place = self.known[key] = len(self.ends)
                self.ends.append(len(self.flat))
            places.append(place)
        return np.array(places, dtype=np.int64)[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all texts in a row, and where each text's begin; null is empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        if not len(coded):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        distinct = coded.dictionary
        plain = pc.match_substring_regex(distinct, PLAIN)
        lower = pc.utf8_lower(distinct.filter(plain))
        core = pc.utf8_rtrim(lower, characters=MARKS)
        marks = pc.utf8_ltrim(lower, characters=LETTERS)
        places = np.zeros((len(distinct), 2), dtype=np.int64)
        simple = plain.to_numpy(zero_copy_only=False)
        places[simple, 0], places[simple, 1] = self._places(core, True), self._places(marks, True)
        places[~simple, 0] = self._places(distinct.filter(pc.invert(plain)), False)
        ends = np.frombuffer(self.ends, dtype=np.int64)
        stored = np.frombuffer(self.flat, dtype=np.uint32)
        parts = places[coded.indices.to_numpy()].ravel()
        starts = ends[np.maximum(parts - 1, 0)]
        sizes = ends[parts] - starts
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = stored[np.arange(upto[-1]) + np.repeat(starts - upto[:-1], sizes)]
        return ids, upto[2 * split.offsets.to_numpy()]


def cut_points(tokens: int, window: int) -> list[tuple[int, int]]:
    """(start, end) of a document's pieces: full windows, then near-equal parts of the rest."""
    full = tokens // window
    rest = tokens - full * window
    parts = -(-4 * rest // window)
    cuts = [i * window for i in range(full)] + [full * window + rest * i // parts for i in range(parts)]
    return list(zip(cuts, [*cuts[1:], tokens]))


def _pieces(tokenizer_json: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        for batch in batches:
            for rows in slices(batch, limit=1 << 20):
                ids, bounds = encoder.encode(rows.column("text"))
                out = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "lot")}
                for i, doc in enumerate(rows.column("doc_id").to_pylist()):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype("<u4")
                    lot = zlib.crc32(own.tobytes(), i)
                    for start, end in cut_points(len(own), window):
                        piece = own[start:end]
                        for name, value in zip(out, (doc, start, len(piece), zlib.crc32(piece.tobytes()), len(own), lot)):
                            out[name].append(value)
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in out.values()], list(out))
    return run


def balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, by multiway differencing; no window holds more than ``capacity``."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        # a partition: loads ascending; kids: how its windows are made of the two merged ones
        loads = {i: None for i in range(len(sizes))}
        heap = [(-int(s), i) for i, s in enumerate(sizes)]
        heapq.heapify(heap)
        kids: dict[int, tuple[int, int, np.ndarray]] = {}

        def spread_out(i: int) -> np.ndarray:
            if loads[i] is None:
                loads[i] = np.zeros(count, dtype=np.int64)
                loads[i][-1] = sizes[i]
            return loads.pop(i)

        at = len(sizes)
        while len(heap) > 1:
            (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
            merged = spread_out(a) + spread_out(b)[::-1]
            order = np.argsort(merged, kind="stable")
            loads[at], kids[at] = merged[order], (a, b, order)
            heapq.heappush(heap, (int(loads[at][0] - loads[at][-1]), at))
            at += 1
        top = heap[0][1]
        if spread_out(top)[-1] <= capacity:
            break
        count += 1
    windows = np.zeros(len(sizes), dtype=np.int64)
    places = {top: np.arange(count)}
    for node in range(at - 1, -1, -1):
        own = places.pop(node)
        if node < len(sizes):
            windows[node] = own[-1]
        else:
            a, b, order = kids[node]
            places[a] = np.empty(count, dtype=np.int64)
            places[a][order] = own
            places[b] = places[a][::-1]
    return windows


def _pack_group(window: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        length = table.column("length").to_numpy()
        open_ = length < window
        sequence = np.zeros(len(length), dtype=np.int64)
        sequence[open_] = balanced_windows(length[open_], window) if open_.any() else 0
        used = int(sequence[open_].max()) + 1 if open_.any() else 0
        sequence[~open_] = used + np.arange((~open_).sum())
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        first = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty_like(length)
        offset[order] = before - before[first]
        return (table.drop_columns(["lot", "group"])
                .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))
    return run


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a word-level BPE tokenizer file.  Null and
    empty texts are packed as their end id alone.  Repeated rows are packed
    each on its own, and a row without a doc_id is packed like any other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = cut_lineage(rows.mapInArrow(_pieces(model, window, end_id), f"{schema}, lot long"))
    open_ = pieces.where(F.col("length") < window).count()
    groups = tables.count_parts(open_, PIECES_PER_GROUP)
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "lot"), F.lit(groups)))
            .repartition(groups, "group").groupBy("group").applyInArrow(_pack_group(window), f"{schema}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The whole documents table in windows of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(tables.read_documents(spark, base), tokenizer)
