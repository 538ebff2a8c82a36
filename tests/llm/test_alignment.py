"""Alignment of two tokenizers against whole texts encoded and compared byte by byte."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from collospark.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Invented texts with white space of all kinds, marks that look special, other scripts and a text that B changes.
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "a   b\n\n  c", "  lead", "trail  ", "one space after ", "dot. ", " x \n y \n\n z", "tab\t tab\r\n", "it's 12  34's ..  !!",
         "▁marked ▁ text", "é́ ﬁ 東京 \U0001F600 ok", "<|endoftext|> <s> </s> <0x41>", "\x00 \x1c a\x1d  y", "日本語 テキスト",
         "\n", " ", "", None, "unbroken" * 400, " ".join(random.Random(5).choices(["alpha", "beta,", "gam\nma", "12.5", "été"], k=4000))]


@pytest.fixture(scope="module")
def aligner():
    with open(A_FILE, encoding="utf-8") as a, open(B_FILE, "rb") as b:
        return alignment.Aligner(a.read(), b.read())


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends))


def plain(aligner, texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, digest)."""
    token, counts, rows = aligner.bytes.to_pylist(), Counter(), []
    for text in texts:
        a = aligner.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        a_parts, b_parts = [token[i] for i in a], [token[i + aligner.shift] for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            rows.append((0, 0, 0, [], ""))
            continue
        a_spans, b_spans, links, groups, start = spans(a_parts), spans(b_parts), [], [], 0
        low = 0
        for i, (s, e) in enumerate(a_spans):
            low = next(j for j in range(low, len(b)) if b_spans[j][1] > s)
            links += [(a[i], b[j]) for j in range(low, min(low + 40, len(b))) if b_spans[j][0] < e]
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= end)
                                   for ids, own in ((a, a_spans), (b, b_spans))) if len(a) < 2000 else "")
            start = end
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if len(a) < 2000 else None))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(*sizes, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for *sizes, links, digest in rows]


@pytest.mark.parametrize("broadcast", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_matches_whole_texts(spark, aligner, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    docs = spark.createDataFrame([(i if i % 5 else None, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row long, pairs string")
    rows = alignment.align_tokenizers(docs, A_FILE, B_FILE).collect()
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256 if r.n_a < 2000 else None) for r in rows)
    assert got == Counter((i if i % 5 else None, *own) for i, own in enumerate(plain(aligner, TEXTS)))


def test_shared_ends_are_found_in_every_interval():
    draw = np.random.default_rng(2)
    for size in (1, 2, 3, 50, 400):
        texts = [[np.unique(np.append(draw.integers(1, size + 1, draw.integers(1, size + 1)), size)) for _ in "ab"] for _ in range(9)]
        shift = np.arange(9) * size
        a, b = (np.concatenate([t[side] + s for t, s in zip(texts, shift)]) for side in (0, 1))
        last = np.cumsum([len(t[0]) for t in texts]) - 1
        first = np.append(0, last[:-1] + 1)
        assert (alignment.shared_ends(a, b, first, last) == np.isin(a, b)).all()


def test_no_documents(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE).count() == 0
