"""Document fingerprints that can be added and subtracted.

A text is a multiset of pieces: its paragraphs, and within a paragraph its
sentences, each with its closing mark and space. A fingerprint is the sum of
wide vectors hashed from the pieces, lane by lane modulo a power of two. So it
doesn't depend on the pieces' order, and a piece can be put in or taken out
without the rest of the text (``add``, ``subtract``).

The vector has 4 lanes of 32 random bits, in which different multisets differ
except with a chance of 2^-128, and 60 lanes that hold a single random bit.
Read as -1 or 1, such bits add up to sums whose expected squared distance is
the number of pieces that only one of two texts has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.ordering import with_following
from salescast.llm.text import let

#: Splits after a line end or the space behind a sentence, and drops nothing.
PIECE_END = r"(?<=\n)|(?<=[.!?] )"

WORDS, LANES, WIDTH = 20, 3, 20  # bit lanes: 3 to a long, 20 bits apart, so that sums stay apart for a million pieces
_LOW = (1 << 32) - 1
_LANE = (1 << WIDTH) - 1
_BITS = sum(1 << (WIDTH * k) for k in range(LANES))


def fingerprint(text: Column) -> Column:
    """array<long>: number of pieces, 4 wide lanes, 20 longs of bit lanes.
    Null and empty texts have no pieces, and a fingerprint of zeros."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), PIECE_END), lambda p: p != "")
    total = lambda hashes, part: F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: a + part(h))
    wide = lambda hashes: [total(hashes, lambda h: h.bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(_LOW)),
                           total(hashes, lambda h: F.shiftrightunsigned(h, 32)).bitwiseAND(F.lit(_LOW))]
    bits = lambda hashes: [total(hashes, lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_BITS))) for k in range(WORDS)]
    hashed = lambda column, seed: F.transform(column, lambda p: F.xxhash64(p, F.lit(seed)))
    return let(pieces, lambda ps: let(hashed(ps, 1), lambda a: let(hashed(ps, 2), lambda b: F.array(
        F.size(ps).cast("long"), *wide(a), *wide(b), *bits(F.transform(a, lambda h: F.xxhash64(h)))))))


def _lanewise(a: Column, b: Column, sign: int) -> Column:
    both = F.zip_with(a, b, lambda x, y: x + y * sign)
    return F.transform(both, lambda x, i: F.when(i.between(1, 4), x.bitwiseAND(F.lit(_LOW))).otherwise(x))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' pieces together."""
    return _lanewise(a, b, 1)


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a``'s pieces without ``b``'s, which ``a`` must hold."""
    return _lanewise(a, b, -1)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces that two texts have in common, 0 to 1; 1 for
    equal fingerprints, those of two empty texts included."""
    lane = lambda x, k: F.shiftrightunsigned(x, WIDTH * k).bitwiseAND(F.lit(_LANE))
    signed = lambda x, n, k: (2 * lane(x, k) - n).cast("double")
    squared = lambda f: F.aggregate(
        F.zip_with(F.slice(a, 6, WORDS), F.slice(b, 6, WORDS), lambda x, y: sum((f(x, y, k) for k in range(1, LANES)), f(x, y, 0))), F.lit(0.0), lambda s, x: s + x)
    apart = squared(lambda x, y, k: F.pow(signed(x, a[0], k) - signed(y, b[0], k), F.lit(2.0)))
    size = squared(lambda x, y, k: F.pow(signed(x, a[0], k), F.lit(2.0)) + F.pow(signed(y, b[0], k), F.lit(2.0)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(size, F.lit(1.0))))


def as_text(value: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.hex(x)), "."))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints every document before and after an edit that replaces the
    second half of its text by the beginning of the next document's (by
    doc_id; the last is followed by the first).

    ``docs`` has doc_id (unique, not null) and text (null: empty); other
    columns are ignored. Only ids and lengths are put in order; each text's
    beginning then travels to the document before it. Returns doc_id,
    n_chars, edited_sha256, the two fingerprints, and how alike the document
    is to its edited text and to the next document."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = with_following(text.select("doc_id", F.length("text").alias("n")), "doc_id", ["doc_id", "n"])
    takers = order.select(F.col("next_doc_id").alias("doc_id"), F.col("doc_id").alias("taker"), F.expr("n div 2").cast("int").alias("half"))
    given = text.join(takers, "doc_id").select(
        F.col("taker").alias("doc_id"), "half", F.left("text", F.col("half")).alias("beginning"), fingerprint(F.col("text")).alias("next"))
    edited = F.concat(F.left("text", F.length("text") - F.col("half")), "beginning")
    rows = text.join(given, "doc_id").select("doc_id", F.length("text").cast("long").alias("n_chars"), "next", fingerprint(F.col("text")).alias("own"), edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", "next", "own", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("changed"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
