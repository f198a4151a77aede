"""Removing passages that repeat anywhere in a corpus.

A window is a fixed number of consecutive words. Its minimiser is the smallest
hash of the short word runs in it, which neighbouring windows mostly share; the
windows that do travel as one packed string to the bucket of that minimiser,
where sorting their hashes counts each window's occurrences exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.session import ship_package

WINDOW_WORDS, RUN_WORDS = 35, 8
#: Bytes of text that a task handles at once.
PORTION = 4 << 20
#: Documents whose minimisers are counted to find very frequent ones, and the share that makes one frequent. It decides how windows travel, never which are found.
SAMPLED, FREQUENT = 20_000, 1 / 2000
_STEP = 0x9E3779B97F4A7C15
_BYTES = 6  # of a window's hash; its minimiser's 64 bits are compared as well
_STRINGS = "bucket long, minimiser long, windows binary, document long, start int, number int, copies int"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words: differences of a running sum in
    which each place has a factor of its own, divided by the first place's."""
    n = len(hashes)
    powers = lambda x: np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, x, np.uint64))))
    factor, inverse = powers(_STEP), powers(pow(_STEP, -1, 1 << 64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * factor[:n], dtype=np.uint64)))
    return _mix((sums[width:] - sums[:-width]) * inverse[: n - width + 1])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima of doubling width."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[: len(values) - (width - have)], values[width - have :])


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in turn, and each text's number of words."""
    split = [(t or b"").split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    return np.fromiter((xxhash.xxh64_intdigest(w) for ws in split for w in ws), np.uint64, int(sizes.sum())), sizes


def packed_windows(documents: np.ndarray, texts: list[bytes | None], frequent: np.ndarray) -> pa.RecordBatch | None:
    """The windows of some texts as packed strings, each with its first place.

    Strings that occur twice here are known to repeat: all but one turn into
    finished spans (without windows), and that one stands for two copies. A
    window with a ``frequent`` minimiser travels alone, to a bucket of its own."""
    hashes, sizes = word_hashes(texts)
    if len(hashes) < WINDOW_WORDS:
        return None
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(owner[WINDOW_WORDS - 1 :] == owner[: len(owner) - WINDOW_WORDS + 1])
    if not len(at):
        return None
    window = _runs(hashes, WINDOW_WORDS)[at]
    least = _least(_runs(hashes, RUN_WORDS), WINDOW_WORDS - RUN_WORDS + 1)[at]
    least = np.where(np.isin(least, frequent), window, least) if len(frequent) else least
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]]))))
    end = np.append(first[1:], len(at))
    inside = (np.arange(len(at)) - np.repeat(first, end - first)).astype(np.uint64)
    content = np.add.reduceat(_mix(window + inside * np.uint64(_STEP)), first)
    order = np.argsort(content, kind="stable")
    same = content[order[1:]] == content[order[:-1]]
    copies = np.ones(len(first), np.int32)
    copies[order[:-1][same]] = 2
    copies[order[1:][same]] = 0
    document = documents[owner[at[first]]]
    start = at[first] - (np.cumsum(sizes) - sizes)[owner[at[first]]]
    twice = np.concatenate((order[:-1][same], order[1:][same]))
    twice = np.unique(twice)
    send = np.flatnonzero(copies)
    lengths = (end - first)[send]
    places = np.repeat(first[send] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    data = np.ascontiguousarray(window[places].view(np.uint8).reshape(-1, 8)[:, :_BYTES])
    offsets = np.concatenate(([0], np.cumsum(lengths * _BYTES))).astype(np.int32)
    strings = pa.Array.from_buffers(pa.binary(), len(send), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    minimiser = least[first].view(np.int64)
    sent = [minimiser[send], minimiser[send], strings, document[send], start[send], lengths, copies[send]]
    done = [document[twice], minimiser[twice], pa.nulls(len(twice), pa.binary()), document[twice], start[twice], (end - first)[twice], copies[twice] * 0]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    columns = [pa.concat_arrays([x if isinstance(x, pa.Array) else pa.array(x).cast(t) for x in pair]) for *pair, t in zip(sent, done, types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _STRINGS.split(", ")])


def repeated_spans(rows: pa.Table) -> pa.RecordBatch:
    """Spans (document, start, number of windows) of the windows that occur
    twice or more among packed strings of complete buckets."""
    names = ["document", "start", "number"]
    finished = rows.filter(pc.equal(rows["copies"], 0)).select(names)
    rows = rows.filter(pc.greater(rows["copies"], 0))
    if len(rows):
        number = rows["number"].to_numpy().astype(np.int64)
        packed = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint8).reshape(-1, _BYTES)
        window = np.zeros((len(packed), 8), np.uint8)
        window[:, :_BYTES] = packed
        row = np.repeat(np.arange(len(rows)), number)
        window = window.view(np.uint64)[:, 0] * np.uint64(_STEP) ^ _mix(rows["minimiser"].to_numpy().view(np.uint64))[row]
        order = np.argsort(window)
        border = np.flatnonzero(np.concatenate(([True], window[order[1:]] != window[order[:-1]])))
        copies = rows["copies"].to_numpy()
        count = np.add.reduceat(copies[row[order]], border)
        again = np.empty(len(window), bool)
        again[order] = np.repeat(count >= 2, np.diff(np.append(border, len(window))))
        again &= (copies == 1)[row]  # a string that stands for two has its own spans already
        place = np.arange(len(window)) - np.repeat(np.cumsum(number) - number, number)
        opens = np.flatnonzero(again & np.concatenate(([True], ~again[:-1] | (row[1:] != row[:-1]))))
        closes = np.flatnonzero(again & np.concatenate((~again[1:] | (row[1:] != row[:-1]), [True])))
        start = rows["start"].to_numpy()[row[opens]] + place[opens]
        found = pa.table([rows["document"].to_numpy()[row[opens]], start.astype(np.int32), (closes - opens + 1).astype(np.int32)], names)
        finished = pa.concat_tables([finished, found])
    return finished.combine_chunks().to_batches()[0] if len(finished) else pa.RecordBatch.from_pylist([], finished.schema)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes | None]]]:
    """(document, text) rows gathered or cut to portions of about equal size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            texts.append(text.as_py())
            ids.append(key)
            size += len(texts[-1] or b"")
            if size >= PORTION:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def _frequent_minimisers(docs: DataFrame) -> np.ndarray:
    """Minimisers that hold more than their share of a sample's strings."""
    none = np.empty(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _portions(batches):
            if (strings := packed_windows(ids, texts, none)) is not None:
                strings = strings.filter(pc.less(strings["copies"], 2))
                counts = strings.column("minimiser").value_counts()
                yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["minimiser", "n"])

    rate = SAMPLED / max(docs.count(), 1)
    sample = docs.filter(F.pmod(F.xxhash64("document", F.lit(7)), F.lit(1_000_000)) < int(1_000_000 * rate)) if rate < 1 else docs
    counts = sample.mapInArrow(run, "minimiser long, n long").groupBy("minimiser").agg(F.sum("n").alias("n")).filter("n > 8")
    most = counts.orderBy(F.desc("n")).limit(int(1 / FREQUENT)).collect()
    least = FREQUENT * sum(r["n"] for r in most)
    return np.array([r["minimiser"] for r in most if r["n"] > least], np.int64).view(np.uint64)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Takes out every word that lies in a window of 35 words whose sequence
    also starts anywhere else, in the same text or another.

    Windows are judged on the texts as they came, so all copies of a passage
    go, and what remains is joined by single spaces. Returns the struct
    ``row``, the document as it came, and beside it kept_text, n_words and
    n_removed. Null texts have no words. Rows with equal id and text are
    separate texts that repeat each other."""
    ship_package(docs.sparkSession)
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("document"), F.col(text_col).alias("text"))
    frequent = _frequent_minimisers(texts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, portion in _portions(batches):
            if (strings := packed_windows(ids, portion, frequent)) is not None:
                yield strings

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.table(batch) if rest is None else pa.concat_tables([rest, pa.table(batch)])
            minimisers = rows["minimiser"].to_numpy()
            cut = int(np.searchsorted(minimisers, minimisers[-1]))  # the last bucket may go on in the next batch
            rest = rows.slice(cut)
            if cut:
                yield repeated_spans(rows.slice(0, cut))
        if rest is not None:
            yield repeated_spans(rest)

    strings = texts.mapInArrow(pack, _STRINGS)
    found = strings.repartition("bucket").sortWithinPartitions("minimiser").mapInArrow(count, "document long, start int, number int")
    spans = found.groupBy("document").agg(F.collect_set(F.struct("start", "number")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("document")).join(spans, "document", "left")

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut_out(text, spans):
        import pandas as pd

        out = []
        for t, found in zip(text, spans, strict=True):
            words = (t or "").encode().split()
            keep = np.ones(len(words) + 1, np.int64)
            if found is not None and len(found):
                keep[:] = 0
                for s in found:
                    keep[s["start"]] += 1
                    keep[s["start"] + s["number"] + WINDOW_WORDS - 1] -= 1
                keep = np.cumsum(keep) == 0
            kept = [w for w, k in zip(words, keep, strict=False) if k]
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["kept_text", "n_words", "n_removed"])

    return rows.withColumn("cut", cut_out(F.col(f"row.{text_col}"), "spans")).select("row", "cut.*")
