"""Toxicity scores that see through disguised spelling.

Words with digits, symbols, stretched or spaced letters are read as the output
of a noisy channel: each character could stand for some letters or for none.
A Viterbi search over that lattice finds the spelling which a character model
of the whole corpus likes best.  The restored words join the others of the
text, and the text is scored by the words and word beginnings that marked
toxic texts in labelled examples.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.llm.tokens import find_words, run_hashes, slices
from collospark.session import cut_lineage
from collospark.sources.catalog import table_path

#: Most labelled texts that the classifier is fitted on; beyond it a random sample is taken.
FIT_TEXTS = 10_000
PREFIX_BYTES = (4, 5, 6, 7, 8)
CHANCE = 0.05
CLEAN_COST = 5               # toxic texts that a feature must mark for each clean text that holds it
PURE = 0.95                  # least share of toxic texts among those that hold a telling feature
HELD_OUT = 5

# Letters that a digit or symbol can stand for in disguised spelling.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "li", "+": "t", "(": "c", "<": "c", "*": "aeiou", "#": "aeiou",
}
SWAP_COST, DROP_COST, REPEAT_COST = 1.0, 3.0, 0.5

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
MARK = np.zeros(256, dtype=bool)
MARK[0x21:0x80] = ~LETTER[0x21:0x80]
READABLE = LETTER.copy()     # letters and the marks that can stand for one
READABLE[[ord(c) for c in STANDS_FOR]] = True
# character classes of the model: 0 for anything between words, 1-26 for a-z, 27 for other letters
SYMBOL = np.where(LETTER, 27, 0)
SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
CLASSES = 28


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES ** 3, dtype=np.int64)
    for batch in batches:
        for part in slices(batch):
            symbols = SYMBOL[np.frombuffer(b" ".join(t.encode() for t in _lower(part.column("text")).to_pylist()), np.uint8)]
            if len(symbols) > 2:
                total += np.bincount((symbols[:-2] * CLASSES + symbols[1:-1]) * CLASSES + symbols[2:], minlength=CLASSES ** 3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])


def character_costs(docs: DataFrame) -> np.ndarray:
    """-log P(third | first two) over the letters of all texts; at most 28**3 counts reach the driver."""
    counts = (docs.select("text").mapInArrow(_count_characters, "code long, n long")
              .groupBy("code").agg(F.sum("n").alias("n")).collect())
    table = np.full(CLASSES ** 3, 0.1)
    for row in counts:
        table[row["code"]] += row["n"]
    table = table.reshape(CLASSES, CLASSES, CLASSES)
    return -np.log(table / table.sum(axis=2, keepdims=True))


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word."""
    word = re.sub(r"(.)\1{2,}", r"\1\1", word)      # longer runs hold no more choices
    # a spelling is a chain of (the spelling before, its last letter), so that long runs cost no copies
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char in word:
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def offer(state, cost, text):
            if state not in after or cost < after[state][0]:
                after[state] = (cost, text)

        for (a, b), (cost, text) in best.items():
            if char.isalpha():
                c = ord(char) - 96 if "a" <= char <= "z" else 27
                offer((b, c), cost + costs[a, b, c], (text, char))
                if text and text[1] == char:
                    offer((a, b), cost + REPEAT_COST, text)
            else:
                for letter in STANDS_FOR.get(char, ""):
                    c = ord(letter) - 96
                    offer((b, c), cost + SWAP_COST + costs[a, b, c], (text, letter))
                offer((a, b), cost + DROP_COST, text)
        best = after
    (_, text), letters = best[min(best, key=lambda state: best[state][0] + costs[state[0], state[1], 0])], []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Features of words, one row each: the beginning of so many bytes, and the whole word; 0 where too short."""
    values = data.astype(np.uint64) + np.uint64(1)
    found = np.zeros((len(starts), len(PREFIX_BYTES) + 1), dtype=np.uint64)
    size = ends - starts
    for i, k in enumerate(PREFIX_BYTES):
        long = size >= k
        found[long, i] = run_hashes(values, starts[long], starts[long] + k)
    full = size > 0
    found[full, -1] = run_hashes(values, starts[full], ends[full]) ^ np.uint64(0x5555555555555555)
    return found


def word_features(texts: pa.Array, costs: np.ndarray, known: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """(features, owner): a row of feature hashes for each word, plain and restored, and the text it is in."""
    words = find_words(_lower(texts))
    data, starts, ends, owner = words.data, words.starts, words.ends, words.owner()
    if not len(starts):
        return np.zeros((0, len(PREFIX_BYTES) + 1), np.uint64), owner
    place = np.arange(len(data))
    letter = LETTER[data]
    last = np.maximum.accumulate(np.where(letter, place, -1))[ends - 1] + 1
    first = np.minimum.accumulate(np.where(letter, place, len(data))[::-1])[::-1][starts]
    last, first = np.maximum(last, starts), np.minimum(first, ends)
    marks = np.concatenate([[0], np.cumsum(MARK[data])])
    run = np.zeros(len(data) + 1, dtype=np.int64)
    run[3:] = np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:]) if len(data) > 2 else 0
    odd = (last > first) & ((marks[last] > marks[starts]) | (run[last] > run[np.minimum(first + 2, last)]))
    # marks after the last letter may be letters as well as punctuation, so such a word is read both with and without them
    reach = np.maximum.accumulate(np.where(READABLE[data], place, -1))[ends - 1] + 1
    longer = (last > first) & (reach > last)
    single = (last - first == 1) & (ends - starts == 1)
    disguised = [(int(owner[i]), data[starts[i]:last[i]].tobytes().decode("utf-8", "ignore")) for i in np.flatnonzero(odd)]
    disguised += [(int(owner[i]), data[starts[i]:reach[i]].tobytes().decode("utf-8", "ignore")) for i in np.flatnonzero(longer)]
    # letters parted by spaces: runs of three or more one-letter words of one text
    # they are read once without and once with the single marks between them that can stand for letters
    marked = (ends - starts == 1) & READABLE[data[starts]]
    for joined in (single, marked):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], joined.astype(np.int8), [0]])))
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            if b - a > 2 and owner[a] == owner[b - 1] and single[a:b].any() and (joined is single or not single[a:b].all()):
                disguised.append((int(owner[a]), data[starts[a:b]].tobytes().decode("latin-1")))
    for _, word in disguised:
        if word not in known:
            known[word] = restore(word, costs)
    features = _hash_words(data, first, np.maximum(last, first))
    if disguised:
        plain = find_words(pa.array([known[w] or "-" for _, w in disguised]))
        at = np.searchsorted(plain.bounds, np.arange(len(plain.starts)), side="right") - 1
        features = np.concatenate([features, _hash_words(plain.data, plain.starts, plain.ends)])
        owner = np.concatenate([owner, np.array([i for i, _ in disguised])[at]])
    return features, owner


@dataclass
class ToxicityModel:
    costs: np.ndarray       # the character model
    features: np.ndarray    # sorted hashes of telling words and word beginnings
    weights: np.ndarray     # share of toxic texts among those that hold the feature
    base: float             # the share among texts that hold none

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; empty and null texts get the base share."""
        found, known = [], {}
        for part in slices(pa.record_batch([texts], ["text"])):
            features, owner = word_features(part.column("text"), self.costs, known)
            scores = np.full(part.num_rows, self.base)
            if len(self.features) and len(owner):
                at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
                hit = self.features[at] == features
                row = np.nonzero(hit)[0]
                np.maximum.at(scores, owner[row], self.weights[at[hit]])
            found.append(scores)
        return np.concatenate(found) if found else np.zeros(0)


def _text_features(costs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            for part in slices(batch):
                features, owner = word_features(part.column("text"), costs, known)
                rows = [np.unique(f[f != 0]).view(np.int64) for f in np.split(features[np.argsort(owner, kind="stable")],
                        np.searchsorted(np.sort(owner), np.arange(1, part.num_rows)))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array(rows, pa.list_(pa.int64()))],
                                                 ["doc_id", "toxic", "features"])
    return run


def fit(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Learn from the labelled texts of docs; labels: (doc_id, toxic), nulls are left out.

    Every feature is kept that marks so many different toxic texts, and hardly
    any clean one, that it can't be chance given how many features there are.
    Texts whose features share the smallest values under three orders are
    mostly copies of each other and count once.
    """
    costs = character_costs(docs)
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, fit_texts / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")      # at most about fit_texts rows
    held = cut_lineage(texts.mapInArrow(_text_features(costs), "doc_id long, toxic int, features array<long>"))
    n, n_toxic = held.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel(costs, np.zeros(0, np.uint64), np.zeros(0), 0.0)
    smallest = F.xxhash64(F.array_min("features"), F.array_max("features"), F.array_min(F.transform("features", lambda x: F.xxhash64(x))))
    held = cut_lineage(held.groupBy(smallest.alias("text")).agg(F.max("toxic").alias("toxic"), F.min_by("features", "doc_id").alias("features")))
    n, n_toxic = held.agg(F.count("*"), F.sum("toxic")).first()
    each = held.select("text", "toxic", F.explode("features").alias("feature"))
    counts = cut_lineage(each.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")))
    least = math.log(max(counts.where("all > 3").count(), 2) / CHANCE) / max(math.log(n / n_toxic), 0.1)
    telling = cut_lineage(counts.where((F.col("bad") - CLEAN_COST * (F.col("all") - F.col("bad")) >= least) & (F.col("bad") >= PURE * F.col("all"))))
    marked = each.join(telling.select("feature"), "feature").where("toxic = 1").select("text").distinct().count()
    chosen = {r["feature"]: (r["bad"] + 1) / (r["all"] + 2) for r in telling.collect()}          # from a bounded sample
    order = sorted(chosen, key=lambda f: f % (1 << 64))
    base = (n_toxic - marked) / max(n - marked, 1)
    return ToxicityModel(costs, np.array(order, np.int64).view(np.uint64), np.array([chosen[f] for f in order]), min(base, 0.49))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))
    return score(text)


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % HELD_OUT == 0


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the whole documents table; a fifth of the labels is held out for judging them."""
    docs = tables.read_documents(spark, base)
    labels = spark.read.parquet(table_path(base, "labels")).where(~held_out(F.col("doc_id")))
    model = fit(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
