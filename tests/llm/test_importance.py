"""Importance resampling against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from immolens.llm import importance


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def _plain(rows, target, percent=5):
    counts, goal = (Counter(b for t in texts for b in _features(t)[1]) for texts in ([t for _, t in rows], target))
    s_all, t_all = sum(counts.values()), sum(goal.values())
    gain = lambda b: math.floor(1000 * math.log((goal[b] + 1) * (s_all + 10000) / ((counts[b] + 1) * (t_all + 10000))))
    found = []
    for i, text in rows:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        n, features = _features(text)
        weight = sum(map(gain, features))
        found.append([i, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100]):
        row[5] = rank + 1
    return sorted(map(tuple, found), key=str)


def test_draw_equals_a_plain_version(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice(["Red", "fox", "ÉTÉ", "a", f"w{draw.randrange(30)}", "x" * 70]) for _ in range(draw.randrange(60))))
            for i in range(150)]
    rows += [(500, None), (501, ""), (502, "word " * 3000), (503, "z" * 9000), (None, "lost id " * 12), (7, rows[7][1])]
    target = ["the red fox", None, "", "w1 w2 w3 fox"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, part int, n int").repartition(3)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40):
        got = importance.draw_like_target(docs, aim, percent).collect()
        assert sorted(map(tuple, got), key=str) == _plain(rows, target, percent)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance.draw_like_target(docs, docs.select("text")).collect()
    assert [(r.doc_id, r.weight, r["rank"]) for r in got] == [(i, 0, None) for i, _ in rows]


def test_planes_multiply_exactly():
    draw = np.random.default_rng(2)
    counts, gains = draw.integers(0, 3000, (5, 130)), draw.integers(-9000, 9000, 130)
    got = importance.plane_product(importance.bit_planes(counts, 12), importance.bit_planes(gains, 15))
    assert np.array_equal(got, counts @ gains)
