"""Learned outputs: quality model held-out accuracy, word vectors and phrase growth."""

from __future__ import annotations

import numpy as np
import pytest
from collospark.operators.vectors import _largest, similar_words, word_vectors


def test_word_vectors_group_related_words(spark):
    # Made-up counts for the test: two groups of words that only pair within their group.
    rows = []
    for group, words in (("a", ["ant", "ape", "asp", "auk"]), ("b", ["bee", "boa", "bat", "bug"])):
        for w1 in words:
            for w2 in words:
                if w1 != w2:
                    rows.append((1900, w1, w2, 20 + len(w1 + w2)))
    stats = spark.createDataFrame(rows, "decade int, w1 string, w2 string, c12 bigint")
    from collospark.operators.counts import pair_statistics
    vectors = word_vectors(pair_statistics(stats), rank=4, max_iter=15)
    near = [r.word for r in similar_words(vectors, 1900, "ant", k=3).collect()]
    assert set(near) == {"ape", "asp", "auk"}


def test_largest_entries_of_every_row():
    rng = np.random.default_rng(3)
    for columns in (1, 9, 10, 176, 177, 1000, 1013):
        scores = rng.random((20, columns))
        found = np.sort(np.take_along_axis(scores, _largest(scores, 10), axis=1), axis=1)
        assert (found == np.sort(scores, axis=1)[:, -10:]).all()
