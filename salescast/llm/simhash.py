"""SimHash near-duplicates: 64-bit fingerprints at most a few bits apart.

A fingerprint's bit is set where most of the text's shingle hashes have it
set. Fingerprints that differ in ``radius`` bits or fewer agree in two of
``radius + 2`` bit blocks at least, so each pair of blocks makes a bucket, and
rows are compared only within buckets. There the fingerprints lie as bit
planes: one 64-bit word holds the same bit of 64 rows, and a few bitwise
operations add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import components
from salescast.session import materialize, ship_package

#: Rows of a bucket that are compared in one group; larger buckets are split.
BUCKET_ROWS = 4096
_PAIRS = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of UTF-8 ``text``; 0 for texts without a word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans), np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint) for every document. Only A-Z are lower-cased, a
    word is a run of anything but ASCII white space, and a text with fewer
    words than a shingle is one shingle. Null and empty texts get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def near_pairs(values: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j <= last[i] whose 64-bit ``values`` differ in ``radius`` (7 at
    most) bits or fewer, in portions."""
    n = len(values)
    lanes = np.zeros((-(-n // 64) * 64, 64), np.uint8)
    lanes[:n] = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(n, 64)
    planes = np.ascontiguousarray(np.packbits(lanes.T, axis=1, bitorder="little")).view(np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.flatnonzero(last > np.arange(n))
    blocks = last[rows] // 64 - (rows + 1) // 64 + 1
    ends = np.cumsum(blocks)
    for start in range(0, int(ends[-1]) if len(ends) else 0, _PAIRS):
        at = np.arange(start, min(start + _PAIRS, int(ends[-1])))
        k = np.searchsorted(ends, at, side="right")
        row = rows[k]
        block = (row + 1) // 64 + at - (ends[k] - blocks[k])
        low, high = np.maximum(row + 1 - 64 * block, 0), np.minimum(last[row] - 64 * block, 63)
        wanted = (full << low.astype(np.uint64)) & (full >> (63 - high).astype(np.uint64))
        ones, twos, fours, over = (np.zeros(len(at), np.uint64) for _ in range(4))
        for bit in range(0, 64, 2):
            own = values[row]
            a = planes[bit, block] ^ (np.uint64(0) - ((own >> np.uint64(bit)) & np.uint64(1)))
            b = planes[bit + 1, block] ^ (np.uint64(0) - ((own >> np.uint64(bit + 1)) & np.uint64(1)))
            half = a ^ b  # a carry-save adder: two planes and the ones give new ones and a carry
            carry = (a & b) | (half & ones)
            ones ^= half
            more = twos & carry
            twos ^= carry
            over |= fours & more
            fours ^= more
            if bit % 8 == 6:
                above, equal = over.copy(), ~over
                for counter, place in ((fours, 4), (twos, 2), (ones, 1)):
                    if radius & place:
                        equal &= counter
                    else:
                        above |= equal & counter
                        equal &= ~counter
                wanted &= ~above
                alive = wanted != 0  # a block whose distances all exceed the radius is given up
                if not alive.all():
                    row, block, wanted, ones, twos, fours, over = (x[alive] for x in (row, block, wanted, ones, twos, fours, over))
        if len(row):
            hit, lane = np.nonzero(np.unpackbits(wanted.view(np.uint8), bitorder="little").reshape(-1, 64))
            yield row[hit], 64 * block[hit] + lane


def _linked(nodes: np.ndarray, values: np.ndarray, groups: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that connect what is near within the groups, one for each row
    that isn't the first of its component, instead of all pairs."""
    border = np.flatnonzero(np.append(groups[1:] != groups[:-1], True))
    last = border[np.searchsorted(border, np.arange(len(groups)))]
    root = np.arange(len(values))
    for i, j in near_pairs(values, last, radius):
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            root[np.maximum(a, b)] = np.minimum(a, b)
            while not np.array_equal(up := root[root], root):
                root = up
    child = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], ["a", "b"])


def near_links(values: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all rows (node, value) within ``radius`` bits
    of each other, directly or over others. Values must be distinct."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    part = lambda k: F.shiftrightunsigned("value", int(edges[k])).bitwiseAND(F.lit((1 << int(edges[k + 1] - edges[k])) - 1))
    keys = [F.xxhash64(F.lit(n), part(i), part(j)) for n, (i, j) in enumerate(combinations(range(radius + 2), 2))]
    rows = values.select("node", "value", F.explode(F.array(*keys)).alias("key"))
    # a crowded bucket is cut into portions, and each two of them are a group
    crowded = materialize(rows.groupBy("key").count().filter(F.col("count") > BUCKET_ROWS).select("key", F.ceil(2 * F.col("count") / BUCKET_ROWS).alias("portions")))
    rows = rows.join(crowded, "key", "left")
    own = F.pmod(F.xxhash64("value"), F.col("portions"))
    other = F.explode(F.when(F.col("portions").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)))
    rows = rows.withColumn("own", own).withColumn("other", other)
    group = F.when(F.col("other").isNull(), F.col("key")).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    rows = rows.select("node", "value", group.alias("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            node, value, group = (np.concatenate((r, batch.column(c).to_numpy())) for c, r in enumerate(rest))
            cut = np.searchsorted(group, group[-1]) if len(group) else 0  # the last group may go on in the next batch
            rest = [node[cut:], value[cut:], group[cut:]]
            yield _linked(node[:cut], value[:cut].view(np.uint64), group[:cut], radius)
        yield _linked(rest[0], rest[1].view(np.uint64), rest[2], radius)

    ship_package(values.sparkSession)
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and component_id,
    the smallest id that links of ``radius`` bits or fewer lead to, its own
    included. Documents with equal fingerprints are compared once. Rows that
    share an id are documents of their own; a null id never names a component,
    unless all of its documents have none."""
    prints = materialize(with_fingerprints(docs, shingle_words, id_col, text_col))
    values = materialize(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("id").alias("least")))
    joined = components(near_links(values.select(F.col("value").alias("node"), "value"), radius))
    values = materialize(values.join(joined, F.col("value") == F.col("node"), "left").select("value", "least", F.coalesce("component", "value").alias("component")))
    ids = values.groupBy("component").agg(F.min("least").alias("component_id"))
    out = prints.join(values.join(ids, "component"), F.col("fingerprint") == F.col("value"))
    return out.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
