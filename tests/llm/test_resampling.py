"""Resampling toward a target corpus, against the formula in plain Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from salescast.llm import resampling

SCHEMA = "doc_id long, text string, n_words int, score string, short string, bucket int"


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_follows_the_formula(spark):
    made_up = ["Éa ÀB_c d3-e " * 9, "the cat, the dog! " * 8, "The cat the dog " * 8, "x y " * 10, "日本 語" * 30, "x" * 9000 + " y z" * 4000, "a b"]
    rows = [(i, made_up[i % 7] + f" w{i % 20}", 1, "", "", 2) for i in range(100)] + [(100, None, 1, "", "", 2), (101, "", 1, "", "", 2), (None, made_up[1], 1, "", "", 2)]
    rows += [(3, made_up[3] + " w3", 1, "", "", 2)] * 2  # repeated rows
    target = [(1, "a cat and the cat"), (2, None), (3, "the dog")]
    S, T = Counter(), Counter()
    for _, t, *_ in rows:
        S.update(features(t)[1])
    for _, t in target:
        T.update(features(t)[1])
    every, wanted = sum(S.values()) + 10000, sum(T.values()) + 10000
    want = []
    for i, text, *_ in rows:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((T[b] + 1) * every / ((S[b] + 1) * wanted))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    drawn = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = [(*r, k + 1) for k, r in enumerate(drawn[: 25 * len(drawn) // 100])]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in resampling.resample(docs.repartition(4), spark.createDataFrame(target, "item_id long, text string")).collect()]
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted((r[:5] for r in got), key=key) == sorted(want, key=key)
    assert sorted((r for r in got if r[5]), key=lambda r: r[5]) == drawn
    nothing = docs.limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(docs, nothing).count() == len(rows)
