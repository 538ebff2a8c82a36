"""Document fingerprints under edit distance, by a randomised edit embedding.

All texts take the same random walk over their characters: at output position
p the walk writes the character it stands on, and a shared random function of
(p, character) tells whether it moves on to the next one.  Two texts that
differ by few edits fall back into step soon after each edit, so edit distance
becomes Hamming distance between the outputs (Chakraborty, Goldenberg and
Koucky, 2016).  A fingerprint samples the output at fixed random positions;
bands of sampled positions find candidate pairs, which the whole fingerprints
then verify.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.llm.jaccard import PAIRS_PER_POSTING, WORTH_REPEATING, untried_pairs
from collospark.llm.tokens import mix
from collospark.session import cut_lineage

PHASES = 4096                # the random functions repeat after so many positions
SAMPLES = 64                 # sampled positions per scale
CHARS_PER_WALK = 12_000_000  # characters that walk side by side
#: Bands of a scale, and the samples that make one.  A pair that just reaches LIKENESS misses all bands of one scale
#: in about 1 of 300 cases; unrelated texts seldom agree in one.
BANDS, BAND_SAMPLES = 48, 7
LIKENESS = 0.75
PAST_END = 0


def _shared_random() -> tuple[np.ndarray, np.ndarray]:
    """(stay, sample): steps from a (phase, character) to the next character; sampled shares of a scale."""
    draw = np.random.default_rng(20160)
    moves = draw.integers(0, 2, size=(PHASES, 256), dtype=np.uint8)
    stay = np.zeros((2 * PHASES, 256), dtype=np.uint8)
    waiting = np.full(256, 1, dtype=np.uint8)
    for p in range(2 * PHASES - 1, -1, -1):  # twice round, so that the first round knows how the second goes on
        waiting = np.where(moves[p % PHASES] == 1, 1, np.minimum(waiting, 254) + 1).astype(np.uint8)
        stay[p] = waiting
    return stay[:PHASES].ravel(), np.sort(draw.random(SAMPLES))


def _shared_bands() -> tuple[np.ndarray, np.ndarray]:
    """(order, value): the order in which each band takes the samples; a random number for each (sample, character)."""
    draw = np.random.default_rng(7)
    return np.stack([draw.permutation(SAMPLES) for _ in range(BANDS)]), draw.integers(0, 1 << 63, size=(SAMPLES, 256), dtype=np.uint64)


STAY, SAMPLE = _shared_random()
BAND_ORDER, BAND_VALUE = _shared_bands()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def walk_samples(texts: list[np.ndarray]) -> np.ndarray:
    """One row of 1 + 2 * SAMPLES bytes per text: its scale, and the samples at that scale and the next.

    Scale s samples the first 4 * 2**s output positions, about what a text of
    up to 2**(s + 1) characters fills, so texts of like length share a scale.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    chars = np.concatenate([texts[i] for i in order] or [np.zeros(0, np.uint32)])
    symbols = ((chars ^ (chars >> np.uint32(8))) & np.uint32(255)).astype(np.int64)
    longest_first = sizes[order]
    starts = np.cumsum(longest_first) - longest_first
    position = np.zeros(len(texts), dtype=np.int64)
    reached = np.zeros(len(chars), dtype=np.int64)     # output position at which each character begins
    walking = np.searchsorted(-longest_first, -np.arange(longest_first[0] if len(texts) else 0), side="left")
    for i, n in enumerate(walking.tolist()):
        at, now = starts[:n] + i, position[:n]
        reached[at] = now
        now += STAY[((now & (PHASES - 1)) << 8) + symbols[at]]
    scale = np.floor(np.log2(np.maximum(longest_first, 1))).astype(np.int64)
    span = 4 << np.stack([scale, scale + 1], axis=1)
    wanted = (SAMPLE[None, None, :] * span[:, :, None]).astype(np.int64).reshape(len(texts), -1)
    row = np.arange(len(texts), dtype=np.int64)
    keys = (np.repeat(row, longest_first) << 40) + reached
    found = np.searchsorted(keys, ((row[:, None] << 40) + wanted).ravel(), side="right") - 1
    shown = (symbols[found] % 255 + 1).reshape(wanted.shape) if len(chars) else np.zeros(wanted.shape, np.int64)
    shown[wanted >= position[:, None]] = PAST_END
    rows = np.empty((len(texts), 1 + 2 * SAMPLES), dtype=np.uint8)
    rows[order] = np.concatenate([scale[:, None], shown], axis=1).astype(np.uint8)
    return rows


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row, over the scales that both fingerprints hold; 0 if they share none.

    Positions past both ends don't count; two empty texts are alike.
    """
    low, high = np.where((a[:, 0] <= b[:, 0])[:, None], a, b), np.where((a[:, 0] <= b[:, 0])[:, None], b, a)
    apart = high[:, 0].astype(int) - low[:, 0]
    one, two = low[:, 1:].copy(), high[:, 1:].copy()
    shifted = apart == 1
    one[shifted, :SAMPLES], one[shifted, SAMPLES:] = one[shifted, SAMPLES:], PAST_END
    two[shifted, SAMPLES:] = PAST_END
    counted = (one != PAST_END) | (two != PAST_END)
    equal = ((one == two) & counted).sum(axis=1)
    total = counted.sum(axis=1)
    return np.where(apart > 1, 0.0, np.where(total > 0, equal / np.maximum(total, 1), 1.0))


def _walks(texts: list[np.ndarray]) -> np.ndarray:
    """walk_samples in bounded portions."""
    rows, held, size = [], [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHARS_PER_WALK:
            rows.append(walk_samples(held))
            held, size = [], 0
    return np.concatenate([*rows, walk_samples(held)]) if held else np.concatenate(rows)


def _compare_with_next(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One range of documents, by descending id; rows marked as guests only serve as the last one's successor."""
    table = table.sort_by([("guest", "ascending"), ("place", "descending"), ("text", "ascending")])
    texts = [code_points(t) for t in table.column("text").to_pylist()]
    own = len(texts) - sum(table.column("guest").to_pylist())
    following = texts[1:own + 1] if len(texts) > own else [*texts[1:own], texts[0]]
    edited = [np.concatenate([t[:len(t) - len(t) // 2], n[:len(t) // 2]]) for t, n in zip(texts, following)]
    prints = _walks([*texts, *edited])
    plain, changed = prints[:len(texts)], prints[len(texts):]
    after = np.concatenate([plain[1:own + 1] if len(texts) > own else plain[1:own], plain[:max(0, own + 1 - len(texts))]])
    return pa.table({
        "doc_id": table.column("doc_id").slice(0, own),
        "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
        "edited_sha256": [hashlib.sha256(e.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")).hexdigest() for e in edited],
        "fingerprint": [p.tobytes().hex() for p in plain[:own]],
        "edited_fingerprint": [p.tobytes().hex() for p in changed],
        "near_edited": likeness(plain[:own], changed),
        "near_next": likeness(plain[:own], after),
    })


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness.

    The edited text is the document's, its second half replaced by the start
    of the next document's text, by descending doc_id; the last document is
    followed by the first.  Null texts count as empty.  Rows without an id
    come last; rows that share an id follow each other by text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # doubles can't tell large ids apart, so they only choose the range; the order is that of the ids
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("rough", F.col("place").cast("double"))
    facts = rows.agg(F.sum(F.length("text")), F.count("*")).first()
    parts = tables.count_parts(facts[0], CHARS_PER_WALK)
    cuts = rows.approxQuantile("rough", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 and facts[1] else []
    rows = Bucketizer(splits=[float("-inf"), *sorted(set(cuts)), 1e300, float("inf")], inputCol="rough", outputCol="range").transform(rows).drop("rough")
    # the first document of each range also goes to the range before it, as a guest
    tops = {r["range"]: r["top"] for r in rows.groupBy("range").agg(F.max("place").alias("top")).collect()}  # a row per range
    held = sorted(tops)
    guests = [(tops[r], held[(i + 1) % len(held)]) for i, r in enumerate(held)] if len(held) > 1 else []
    guests = F.broadcast(docs.sparkSession.createDataFrame(guests, "place long, to double"))
    visiting = (rows.join(guests, "place").groupBy("doc_id", "place", "to").agg(F.min("text").alias("text"))
                .select("doc_id", "text", "place", F.col("to").alias("range"), F.lit(1).alias("guest")))
    return (rows.withColumn("guest", F.lit(0)).unionByName(visiting).repartition(parts, "range").groupBy("range")
            .applyInArrow(_compare_with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                          "edited_fingerprint string, near_edited double, near_next double"))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            prints = _walks([code_points(t or "") for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([p.tobytes() for p in prints], pa.binary())],
                                             ["doc_id", "fingerprint"])


def _likeness_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 1 + 2 * SAMPLES) for c in ("fa", "fb"))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(likeness(one, two))], ["a", "b", "likeness"])


def band_keys(prints: np.ndarray) -> np.ndarray:
    """One row of 2 * BANDS keys per fingerprint; a band is the first samples in its order that are not past the end."""
    keys = np.empty((len(prints), 2 * BANDS), dtype=np.uint64)
    for half in (0, 1):
        shown = prints[:, 1 + half * SAMPLES:1 + (half + 1) * SAMPLES]
        held = shown != PAST_END
        value = np.where(held, BAND_VALUE[np.arange(SAMPLES), shown], np.uint64(0))
        scale = prints[:, 0].astype(np.uint64) + np.uint64(half)
        for band, order in enumerate(BAND_ORDER):
            first = np.cumsum(held[:, order], axis=1) <= BAND_SAMPLES
            total = np.where(first, value[:, order], np.uint64(0)).sum(axis=1, dtype=np.uint64)
            keys[:, half * BANDS + band] = mix(total ^ mix(scale * np.uint64(BANDS) + np.uint64(band + 1)))
    return keys


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.frombuffer(b"".join(batch.column("fingerprint").to_pylist()), np.uint8).reshape(-1, 1 + 2 * SAMPLES)
        ids = np.repeat(batch.column("doc_id").to_numpy(), 2 * BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(band_keys(prints).ravel().view(np.int64))], ["id", "token"])


def similar_texts(docs: DataFrame, least: float = LIKENESS) -> DataFrame:
    """(a, b, likeness): pairs of distinct fingerprints that agree in at least ``least`` of their samples.

    a and b are the smallest doc_ids with those fingerprints.  The pairs
    connect the same groups of texts as all such pairs would, but a large
    group of copies does not give every pair of its members: texts that agree
    in a whole band are first compared with one leader, then all those that
    are still in different groups with each other.
    """
    prints = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_fingerprints, "doc_id long, fingerprint binary")
    kept = cut_lineage(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    named = lambda i: kept.select(F.col("doc_id").alias(i), F.col("fingerprint").alias(f"f{i}"))
    alike = lambda pairs: cut_lineage(pairs.distinct().join(named("a"), "a").join(named("b"), "b").mapInArrow(
        _likeness_of_pairs, "a long, b long, likeness double").where(F.col("likeness") >= least))
    keyed = kept.select("doc_id", "fingerprint").mapInArrow(_bands, "id long, token long")
    met = keyed.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    postings = cut_lineage(keyed.join(met, "token"))
    labels = docs.sparkSession.createDataFrame([], "id long, component long")
    links = docs.sparkSession.createDataFrame([], "a long, b long, likeness double")
    size, before, turn = postings.count(), float("inf"), 0
    while True:
        placed = cut_lineage(postings.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")))
        untried = untried_pairs(placed)
        if untried <= PAIRS_PER_POSTING * size or untried > (1 - WORTH_REPEATING) * before:
            break
        before, turn = untried, turn + 1
        draw = F.xxhash64("id", F.lit(turn))
        leaders = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.min_by("id", draw).alias("leader"), F.min_by("component", draw).alias("led"))
                   .where("low < high"))
        links = links.unionByName(alike(placed.join(leaders, "token").where("component <> led")
                                        .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))))
        labels = cut_lineage(tables.components(links, "a", "b"))
    one, two = (placed.select("token", F.col("id").alias(i), F.col("component").alias(f"c{i}")) for i in ("a", "b"))
    return links.unionByName(alike(one.join(two, "token").where("a < b and ca <> cb").select("a", "b")))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Edit fingerprints of the whole documents table."""
    return edited_fingerprints(tables.read_documents(spark, base))
