"""Byte-pair encoding with word ends, and its decoding.

Reads vocabularies in the tokenizers library's JSON format whose texts are put
in lower case and whose words end in a mark. Text is encoded between its white
space, which no piece includes, so distinct stretches and the words in them are
encoded once, until a task has met too many.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from os.path import commonprefix
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.letters import portions
from salescast.session import ship_package

#: Stretches, and words, that a task remembers; longer ones than ``SHORT`` characters are forgotten at once.
REMEMBERED, SHORT = 1 << 19, 64
#: Characters of text that are encoded at once.
PORTION = 1 << 19
#: White space; Python's own also has four control characters that count as text here.
_STRETCH, _CONTROLS = regex.compile(r"\P{White_Space}+"), regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable in Latin-1, else the next character from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Known(dict[str, bytes]):
    """What ``encode`` makes of texts, computed once for those met lately.
    When half of what may be remembered is new, the rest is forgotten."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.earlier = encode, {}

    def __missing__(self, text: str) -> bytes:
        found = self.earlier.get(text)
        if found is None:
            found = self.encode(text)
        if len(text) <= SHORT:
            if len(self) >= REMEMBERED // 2:
                self.earlier = dict(self)
                self.clear()
            self[text] = found
        return found


class Merges:
    """A vocabulary that encodes texts to ids and decodes ids to text."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            told = json.load(f)
        model = told["model"]
        steps = [n["type"] for n in (told["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"] or told["decoder"]:
            raise ValueError(f"{file} isn't a lower-case BPE vocabulary with word ends")
        self.texts = {i: piece for piece, i in model["vocab"].items()} | {t["id"]: t["content"] for t in told["added_tokens"]}
        ids = model["vocab"]
        pairs = [tuple(pair) for pair in model["merges"]]
        self.rank = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.inner = [ids[c] for c in byte_letters()]
        self.final = [ids[c + model["end_of_word_suffix"]] for c in byte_letters()]
        self.words = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.marks, self.opening = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")"), commonprefix(list(self.special))
        self.known, self.known_words = _Known(self._stretch), _Known(self._word)

    def _word(self, word: str) -> bytes:
        return np.array(self.merged(word.encode()), np.int32).tobytes()

    def _stretch(self, stretch: str) -> bytes:
        out = []
        for part in self.marks.split(stretch) if self.special and self.opening in stretch else [stretch]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                # every capital sigma becomes the same letter, also at a word's end
                plain = part if part.isascii() else normalize("NFC", part).replace("Σ", "σ")
                out += map(self.known_words.__getitem__, self.words.findall(plain.lower()))
        return b"".join(out)

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word. The neighbours with the lowest rank merge first,
        the leftmost of equals; pairs that a merge has changed are skipped."""
        ids = [self.inner[b] for b in word]
        ids[-1] = self.final[word[-1]]
        size, rank = len(ids), self.rank.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = [rank(a << 32 | b, -1) for a, b in zip(ids, ids[1:], strict=False)]  # each neighbours' rank, at the left one
        queue = [r * size + i for i, r in enumerate(pairs) if r >= 0]
        heapify(queue)
        while queue:
            found, i = divmod(heappop(queue), size)
            if pairs[i] != found:
                continue
            gone = after[i]
            ids[i], ids[gone], pairs[i] = self.joined[found], -1, -1
            after[i] = following = after[gone]
            if following < size:
                before[following], pairs[gone] = i, -1
                pairs[i] = r = rank(ids[i] << 32 | ids[following], -1)
                if r >= 0:
                    heappush(queue, r * size + i)
            left = before[i]
            if left >= 0:
                pairs[left] = r = rank(ids[left] << 32 | ids[i], -1)
                if r >= 0:
                    heappush(queue, r * size + left)
        return [i for i in ids if i >= 0]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for null."""
        stretches = _STRETCH.findall(text) if text and _CONTROLS.search(text) else (text or "").split()
        return np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The pieces' own strings, a blank between each two."""
        return " ".join(map(self.texts.__getitem__, ids))


def encode_texts(docs: DataFrame, file: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, ids), one for each row of ``docs``, with the whole text's piece
    ids; with ``decoded`` also ``text``, what the ids decode to.

    Special tokens that a text spells out get their own ids; none are added.
    Null and empty texts have no ids. Repeated ids and rows stay as they are.
    The vocabulary is read on the driver."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Merges(file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = shared.value
        for keys, texts in portions(batches, PORTION):
            found = [merges.encode(t) for t in texts]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            columns = [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))]
            if decoded:
                columns.append(pa.array([merges.decode(x.tolist()) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [id_col, "ids", "text"][: len(columns)])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` long, ids array<int>" + ", text string" * decoded)
