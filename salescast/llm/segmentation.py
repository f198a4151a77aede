"""Sampled subword segmentations of whole texts, and their decoding.

A text's lattice holds every way to write it with a vocabulary's pieces. All
segmentations at once get a perturbed log-probability (a Gumbel draw), and the
highest are found without listing them: going down from all segmentations to
ever smaller sets, a set's highest value is drawn first and handed to one of its
parts, and the other parts get lower values. A best-first search over these
sets yields distinct segmentations, drawn without replacement.

No piece reaches over the beginning of a word or a line end, nor in most
vocabularies from Latin letters to other characters, so the lattice is built
once for each distinct stretch between these that a task meets, until it grows
too large.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.letters import portions
from salescast.session import ship_package

SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Stretches of text that pieces stay within, if none of them joins Latin letters to others, and in any case.
_NARROW = re.compile(f"\n|{SPACE}*[{_LATIN}]+|{SPACE}*[^{_LATIN}{SPACE}\n]+|{SPACE}+")
_WIDE = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
_JOINED = re.compile(f"[{_LATIN}][^{_LATIN}]|[^{_LATIN}{SPACE}][{_LATIN}]")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Hashes, ids and log-probabilities of no pieces.
_NONE = np.zeros(1, np.uint64), np.zeros(1, np.int32), np.zeros(1)
#: Power to which pieces' probabilities are raised; below 1, samples vary more.
SMOOTHING = 0.5
#: A set of segmentations less likely than another by this power of e never has the higher draw.
NEGLIGIBLE = 80.0
#: Characters of text that are segmented at once.
PORTION = 1 << 18
#: A lattice whose distinct words have more characters than this is begun anew.
LATTICE = 1 << 20
#: Stands for a space mark that the text itself holds, which is written in bytes.
_LITERAL = "\U0010FFFF"


def _number(x: int) -> np.uint64:
    return np.uint64(x % (1 << 64))


def _uniform(seed: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 for each 64-bit seed."""
    x = (seed ^ (seed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54


@dataclass
class Vocabulary:
    """Pieces by length: sorted hashes with ids and log-probabilities; the id of
    each byte, which writes what no piece can; and the stretches of text that
    pieces stay within."""

    pieces: list[str]
    lengths: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    bytes: np.ndarray
    units: re.Pattern[str]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Reads a SentencePiece model. Pieces of a BPE model are ranked, not
        weighed, so a piece's probability falls with its rank as words' do."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in range(len(pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        plain = [i for i in plain if SPACE not in pieces[i].lstrip(SPACE) and "\n" not in pieces[i]]
        weight = (np.arange(len(plain)) + 3.0) ** -SMOOTHING
        lengths = {}
        for n in sorted({len(pieces[i]) for i in plain}):
            own = [(k, i) for k, i in enumerate(plain) if len(pieces[i]) == n]
            hashes = np.zeros(len(own), np.uint64)
            for codes in np.frombuffer("".join(pieces[i] for _, i in own).encode("utf-32-le"), np.uint32).reshape(-1, n).T:
                hashes = (hashes + codes) * _GOLDEN
            order = np.argsort(hashes)
            lengths[n] = hashes[order], np.array([i for _, i in own], np.int32)[order], np.log(weight / weight.sum())[[k for k, _ in own]][order]
        return cls(pieces, lengths, of_byte, _WIDE if any(_JOINED.search(pieces[i]) for i in plain) else _NARROW)

    def written(self) -> list[bytes]:
        """What each piece writes, in UTF-8."""
        out = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in enumerate(self.bytes):
            out[i] = bytes([byte])
        return out


def read_back(ids: list[int], written: list[bytes]) -> str:
    """The text that pieces came from."""
    return b"".join(map(written.__getitem__, ids))[1:].decode()


def _fitting(codes: np.ndarray, unit_end: np.ndarray, vocabulary: Vocabulary) -> list[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """(places, length, ids, log-probabilities) of the pieces of each length
    that start at a place and don't reach beyond its unit. A character without
    a piece is spelt in bytes: its negative code point stands for their ids."""
    found = []
    place, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    for n in range(1, max(vocabulary.lengths) + 1):
        fits = place + n <= unit_end[place]
        place, hashes = place[fits], hashes[fits]
        hashes = (hashes + codes[place + n - 1]) * _GOLDEN
        keys, ids, value = vocabulary.lengths.get(n, _NONE)
        maybe = np.zeros(1 << 18, bool)  # most places start no piece of this length
        maybe[keys >> np.uint64(46)] = True
        likely = np.flatnonzero(maybe[hashes >> np.uint64(46)])
        at = np.minimum(np.searchsorted(keys, hashes[likely]), len(keys) - 1)
        hit = keys[at] == hashes[likely]
        found.append((place[likely[hit]], n, ids[at[hit]], value[at[hit]]))
        if n == 1:
            single = np.ones(len(codes), bool)
            single[found[0][0]] = False
            spelt = np.flatnonzero(single)
            code = codes[spelt].astype(np.int64)
            size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
            found.append((spelt, 1, -code.astype(np.int32) - 1, -12.0 * size))
    return found


class Lattice:
    """All pieces that fit into the units of text met so far, as edges ordered by
    where they start, each with its probability among those that start there.

    Units keep the numbers under which ``known`` lists them; ``grow`` adds the
    edges of those that came last."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new unit gets the next number
        self.first = self.unit_end = self.start = self.end = np.empty(0, np.int32)
        self.edges, self.piece, self.last = np.zeros(1, np.int32), np.empty(0, np.int32), np.empty(0, bool)
        self.log_share = self.until = np.empty(0)
        self.room: dict[str, np.ndarray] = {}

    def grow(self) -> None:
        units = list(islice(self.known, len(self.first), None))
        if not units:
            return
        size = np.fromiter(map(len, units), np.int64, len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        border = np.concatenate(([0], np.cumsum(size)))
        unit_end = np.repeat(border[1:], size)
        found = _fitting(codes, unit_end, self.vocabulary)
        number = np.bincount(np.concatenate([start for start, *_ in found]), minlength=len(codes))
        edges = np.concatenate(([0], np.cumsum(number)))
        start = np.repeat(np.arange(len(codes)), number)
        end, piece, value = np.empty_like(start), np.empty(len(start), np.int32), np.empty(len(start))
        free = edges[:-1].copy()
        for at, length, ids, weight in reversed(found):  # long pieces are likely, so they are tried first
            slot = free[at]
            end[slot], piece[slot], value[slot] = at + length, ids, weight
            free[at] += 1
        closes = end == unit_end[start]
        # from each unit's end to its start, the total over all ways to go on
        left = (unit_end - np.arange(len(codes)))[start]
        longest = int(size.max())
        order = np.argsort(left.astype(np.uint16 if longest < 1 << 16 else np.int64), kind="stable")
        steps = np.concatenate(([0], np.cumsum(np.bincount(left, minlength=longest + 1)[1:])))
        total = np.zeros(len(codes) + 1)
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            edge = order[a:b]
            own = start[edge]
            group = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            total[own[group]] = np.logaddexp.reduceat(value[edge] + np.where(closes[edge], 0.0, total[end[edge]]), group)
        log_share = np.minimum(value + np.where(closes, 0.0, total[end]) - total[start], 0.0)
        until = np.cumsum(np.exp(log_share))
        until -= np.concatenate(([0.0], until))[edges[start]]
        places, before = len(self.unit_end), len(self.start)
        added = {
            "first": border[:-1] + places, "unit_end": unit_end + places, "start": start + places, "end": end + places, "edges": edges[1:] + before,
            "piece": piece, "log_share": log_share, "until": until, "last": np.append(start[1:] != start[:-1], True),
        }
        for name, values in added.items():
            self._append(name, values)

    def _append(self, name: str, values: np.ndarray) -> None:
        """Adds to an array that has room to spare, so most calls copy only what is new."""
        used = len(getattr(self, name))
        room, size = self.room.get(name, getattr(self, name)), used + len(values)
        if size > len(room):
            wider = np.empty(size + size // 2, room.dtype)
            wider[:used] = room[:used]
            self.room[name] = room = wider
        room[used:size] = values
        setattr(self, name, room[:size])

    def draw(self, at: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge from each place, by its share."""
        edge = self.edges[at]
        on = np.flatnonzero((self.until[edge] < chance) & ~self.last[edge])
        while len(on):
            edge[on] += 1
            on = on[(self.until[edge[on]] < chance[on]) & ~self.last[edge[on]]]
        return edge

    def walk(self, units: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way through each unit: edges in order, and their number."""
        token, at, steps, number = np.arange(len(units)), self.first[units], [], np.zeros(len(units), np.int64)
        while len(token):
            edge = self.draw(at, _uniform(seed[token] + _number(len(steps) * int(_GOLDEN))))
            steps.append((token, edge))
            number[token] += 1
            at = self.end[edge]
            on = at < self.unit_end[self.start[edge]]
            token, at = token[on], at[on]
        offset, out = np.cumsum(number) - number, np.empty(int(number.sum()), np.int32)
        for k, (token, edge) in enumerate(steps):
            out[offset[token] + k] = edge
        return out, number


@dataclass
class _Way:
    """A sampled segmentation: edges, the unit of each, and the highest value
    of what branches off before each edge, other than ``taken`` there."""

    edges: np.ndarray
    units: np.ndarray
    log_probability: float
    rest: np.ndarray
    taken: dict[int, list[int]]


def _search(lattice: Lattice, fresh: list[tuple[np.ndarray, np.ndarray]], seed: int, count: int) -> list[tuple[np.ndarray, float, float]]:
    """The ``count`` segmentations of a text with the highest perturbed
    log-probabilities: (edges, log-probability, inclusion score). ``fresh`` has
    an independent way through the whole text for each of them."""
    ways: list[_Way] = []
    value = float(-np.log(-np.log(_uniform(np.array([seed], np.uint64))[0])))

    def add(edges: np.ndarray, units: np.ndarray, value: float, branch: int, taken: list[int]) -> None:
        share = lattice.log_share[edges]
        # what branches off later than this has no chance beyond the precision of a number
        near = branch + 256
        while near < len(edges) and share[branch:near].sum() > -NEGLIGIBLE:
            near += near - branch
        near = min(near, len(edges))
        before = share[:branch].sum() + np.cumsum(share[branch:near]) - share[branch:near]
        head, rest = edges[branch:near], np.full(near, -np.inf)
        used = np.exp(share[branch:near])
        others = lattice.edges[lattice.start[head] + 1] - lattice.edges[lattice.start[head]] > 1
        if taken:
            used[0] = np.exp(lattice.log_share[[*taken, head[0]]]).sum()
            others[0] = lattice.edges[lattice.start[head[0]] + 1] - lattice.edges[lattice.start[head[0]]] > len(taken) + 1
        mass = before + np.log(np.maximum(1 - used, 1e-300))
        places = np.arange(branch, near).astype(np.uint64) * _GOLDEN + _number(seed + 7919 * (len(ways) + 1))
        draw = mass - np.log(-np.log(_uniform(places)))
        rest[branch:] = np.where(others, -np.logaddexp(-value, -draw), -np.inf)  # a draw given that it is below the whole's
        ways.append(_Way(edges, units, float(share.sum()), rest, {branch: taken} if taken else {}))

    add(*fresh[0], value, 0, [])
    while True:
        way = max(ways, key=lambda w: w.rest.max(initial=-np.inf))
        value = float(way.rest.max(initial=-np.inf))
        if len(ways) == count or value == -np.inf:
            break
        at = int(way.rest.argmax())
        way.rest[at] = -np.inf
        taken = [*way.taken.get(at, []), int(way.edges[at])]
        place, unit = lattice.start[way.edges[at]], way.units[at]
        free = np.array([e for e in range(lattice.edges[place], lattice.edges[place + 1]) if e not in taken])
        share = np.cumsum(np.exp(lattice.log_share[free]))
        chance = _uniform(_number(seed + 104729 * len(ways)) + np.arange(1 + int(lattice.unit_end[place] - place)).astype(np.uint64) * _GOLDEN)
        path = [int(free[min(np.searchsorted(share, chance[0] * share[-1]), len(free) - 1)])]
        while lattice.end[path[-1]] < lattice.unit_end[place]:
            path.append(int(lattice.draw(lattice.end[path[-1:]], chance[len(path) : len(path) + 1])[0]))
        edges, units = fresh[len(ways)]
        after = np.searchsorted(units, unit, side="right")
        add(np.concatenate((way.edges[:at], path, edges[after:])), np.concatenate((way.units[:at], np.full(len(path), unit), units[after:])), value, at, taken)
    out = []
    for w in ways:
        chance = w.log_probability
        out.append((w.edges, chance, 1.0 if value == -np.inf else float(-np.expm1(-np.exp(min(chance - value, 700.0))))))
    return out


def segment(texts: list[str | None], seeds: list[int], lattice: Lattice, count: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """(text, sample, piece ids, log-probability, inclusion score) of ``count``
    distinct segmentations of each text, or all if there are fewer."""
    words = (lattice.vocabulary.units.findall(SPACE + t.replace(SPACE, _LITERAL).replace(" ", SPACE)) if t else [] for t in texts)
    units = [np.fromiter(map(lattice.known.__getitem__, found), np.int64, len(found)) for found in words]
    lattice.grow()
    size = np.fromiter(map(len, units), np.int64, len(units))
    flat = np.concatenate([np.empty(0, np.int64), *units])
    first = np.concatenate(([0], np.cumsum(size)))
    inside = np.arange(len(flat)) - np.repeat(first[:-1], size)
    key = np.repeat(np.array([_number(s) for s in seeds], np.uint64), size) + inside.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    ways = []
    for k in range(count):
        edges, number = lattice.walk(flat, _mixed(key, k))
        ways.append((edges, np.repeat(inside, number), np.concatenate(([0], np.cumsum(number)))[first]))
    for t in range(len(texts)):
        if not size[t]:
            yield t, 0, np.empty(0, np.int32), 0.0, 1.0
            continue
        fresh = [(e[at[t] : at[t + 1]], u[at[t] : at[t + 1]]) for e, u, at in ways]
        for k, (edges, chance, inclusion) in enumerate(_search(lattice, fresh, seeds[t] % (1 << 64), count)):
            yield t, k, _spelt(lattice.piece[edges], lattice.vocabulary), chance, inclusion


def _mixed(key: np.ndarray, sample: int) -> np.ndarray:
    x = key * _GOLDEN + _number((sample + 1) * 0xA24BAED4963EE407)
    return x ^ (x >> np.uint64(32))


def _spelt(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids, with the bytes' ids where a character has no piece."""
    low = np.flatnonzero(pieces < 0)
    if not len(low):
        return pieces
    code = -1 - pieces[low]
    if (code < 0x80).all():
        out = pieces.copy()
        out[low] = vocabulary.bytes[code]
        return out
    data = [chr(c).replace(_LITERAL, SPACE).encode("utf-8", "surrogatepass") for c in code]
    out = np.repeat(pieces, np.ones(len(pieces), int) + np.bincount(low, [len(d) - 1 for d in data], len(pieces)).astype(int))
    out[out < 0] = vocabulary.bytes[np.frombuffer(b"".join(data), np.uint8)]
    return out


def sample_segmentations(docs: DataFrame, model_file: str, count: int = 2, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, sample, ids, log_probability, inclusion) with ``count``
    distinct segmentations of every whole text, drawn without replacement; with
    ``decoded`` also ``text``, what each one's piece ids decode to.

    ``inclusion`` is the chance that a segmentation is among the sample, given
    the value of the first one left out. The draws depend on the id, and of rows
    with equal id that follow each other, such as copies of a document, on their
    place among these, so reruns agree and copies vary. Null and empty texts have one, without pieces. The model is read on the driver."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))
    fields = {id_col: pa.int64(), "sample": pa.int32(), "ids": pa.list_(pa.int32()), "log_probability": pa.float64(), "inclusion": pa.float64()}
    fields |= {"text": pa.string()} if decoded else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, written, last, copy = Lattice(shared.value), shared.value.written(), None, 0
        for keys, texts in portions(batches, PORTION):
            seeds = []
            for key in keys:
                last, copy = key, copy + 1 if key == last else 0
                seeds.append((key or 0) + copy * 0x9E3779B97F4A7C15)
            if len(lattice.unit_end) > LATTICE:
                lattice = Lattice(shared.value)
            text, sample, ids, chance, inclusion = zip(*segment(texts, seeds, lattice, count), strict=True)
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            columns = [[keys[t] for t in text], sample, lists, chance, inclusion]
            if decoded:
                columns.append([read_back(x.tolist(), written) for x in ids])
            yield pa.RecordBatch.from_arrays([c if c is lists else pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], list(fields))

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    schema = f"`{id_col}` long, sample int, ids array<int>, log_probability double, inclusion double"
    return rows.mapInArrow(run, schema + ", text string" * decoded)


def with_decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, what the piece ids in ``ids`` decode to; null for null."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file).written())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else read_back(x, shared.value) for x in ids.to_pylist()], pa.string())

    return rows.withColumn("text", decode("ids"))
