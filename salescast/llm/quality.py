"""Quality rules: counts of bad signs, and distance from how a language reads.

A document fails the basic rules when it is very short or repeats itself. The
other rules compare it with references for each language that documents are
marked with: two histograms, of character classes and of common words, whose
Jensen-Shannon distance to the nearest language must stay under a limit. Texts
too short for their histograms to mean anything are not judged by distance, and
those in a language that no reference matches not by their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.text import characters_of, let, words
from salescast.session import materialize

#: Character classes: symbols, other signs and, as what is left, letters and digits in either case, since headings and tables of numbers are no bad sign.
SYMBOLS, PLAIN = "[#*$%&|<>]+", r"[\p{L}\p{M}\p{N} \x09-\x0D]+"

#: Fewer words than this fail, and so does a greater percentage of repeated words.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Texts with fewer words than this aren't compared with the references.
MIN_COMPARED = 80
#: Common words in a language's reference. A text is in the language if those that it
#: has at least half as often make up this share of the reference; in related languages
#: they make up less, even where a long text quotes some of the others.
COMMON_WORDS, MATCHING_SHARE = 20, 0.6
#: A distance may reach its limit, and more the fewer words a text has: over the root
#: of their number, the characters' distance what is typical of the language's documents,
#: and the words' distance WORD_NOISE. The limits leave room for what differs between
#: kinds of text however long they are, such as manuals and prose.
CLASS_LIMIT, WORD_LIMIT, WORD_NOISE = 0.18, 0.45, 5.5


def repeated_words(ws: Column) -> Column:
    """Words that lie in a window of three words which the text has twice or
    more. Windows are compared by hashes of 64 bits; in texts that repeat any,
    the lowest bits give way to the window's position, so that one sort of
    numbers brings equal windows together."""
    none = F.lit(0).cast("long")

    def covered(hashes: Column, mask: Column) -> Column:
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(mask) == 0, F.lit(False))
        keys = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(mask).bitwiseOR(i)))
        twice = let(keys, lambda k: F.filter(k, lambda x, i: same(F.get(k, i + 1), x) | same(F.get(k, i - 1), x)))
        places = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(-mask - 1)))
        start = F.struct(none.alias("n"), F.lit(-3).cast("long").alias("last"))
        add = lambda a, p: F.struct((a["n"] + F.least(p - a["last"], F.lit(3).cast("long"))).alias("n"), p.alias("last"))
        return F.aggregate(places, start, add, lambda a: a["n"])

    windows = F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
    mask = lambda hashes: -F.pow(F.lit(2.0), F.ceil(F.log2(F.size(hashes) + 1.0))).cast("long")
    return let(F.slice(windows, 1, F.greatest(F.size(ws) - 2, F.lit(0))), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(
        let(mask(h), lambda m: covered(h, m))))


def most_common(rows: DataFrame) -> DataFrame:
    """The words with the greatest weight in each language, from rows (lang,
    word, weight) in which a word may occur many times. Words with capitals or
    anything but letters don't count."""
    order = Window.partitionBy("lang").orderBy(F.desc("weight"), "word")
    sums = rows.groupBy("lang", "word").agg(F.sum("weight").alias("weight"))
    return sums.filter(F.col("word").rlike(r"^[\p{L}\p{M}&&[^\p{Lu}]]+$")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= COMMON_WORDS)


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[str]:
    """The words that are most common in any of the languages that documents
    are marked with. Every document has the same weight, however long it is."""
    rows = docs.select(F.col(lang_col).alias("lang"), words(F.col(text_col)).alias("ws")).filter(F.col("lang").isNotNull() & (F.size("ws") >= MIN_WORDS))
    rows = rows.select("lang", F.floor(F.lit(1e9) / F.size("ws")).alias("weight"), F.explode("ws").alias("word"))
    return sorted({r["word"] for r in most_common(rows).select("word").collect()})


def histograms(text: Column, ws: Column, listed: list[str]) -> tuple[Column, Column]:
    """Counts of a text's characters by class (symbols, other signs, the rest), and of those
    of its words ``ws`` that are ``listed``, by word. If none are, the text may
    be in capitals, and case is ignored."""
    signs = F.regexp_replace(text, PLAIN, "")
    letters = F.length(F.array_join(ws, ""))
    classes = let(signs, lambda r: let(characters_of(r, SYMBOLS), lambda n: F.array(*[c.cast("double") for c in (n, F.length(r) - n, letters - F.length(r))])))
    count = lambda found, w: (F.size(found) - F.size(F.array_remove(found, w))).cast("long")
    among = lambda ws: F.filter(ws, lambda w: w.isin(listed))
    found = let(among(ws), lambda found: F.when(F.size(found) > 0, found).otherwise(among(F.transform(ws, F.lower))))
    common = let(found, lambda found: F.map_from_entries(
        F.transform(F.array_distinct(found), lambda w: F.struct(w, count(found, w)))))
    return classes, common


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every document's counts: the struct ``row`` holds it as it came, so its
    columns may have any names; beside it stand lang, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words and the histograms ``classes`` and
    ``common``. Null texts count as empty. Finds the languages' common words
    first, in a job of its own."""
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    rows = docs.select(F.struct("*").alias("row")).select("row", text.alias("text"), words(text).alias("ws"), lines.alias("lines"))
    classes, common = histograms(F.col("text"), F.col("ws"), common_words(docs, text_col, lang_col))
    counts = F.struct(
        F.col(f"row.{lang_col}").alias("lang"), F.size("ws").cast("long").alias("n_words"), F.length(F.array_join("ws", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("ws")).alias("n_repeat_words"), classes.alias("classes"), common.alias("common"))
    # a generated row keeps later filters from repeating all of this for each column that they use
    return rows.select("row", F.explode(F.array(counts)).alias("counts")).select("row", "counts.*", F.col("counts.classes")[0].cast("long").alias("n_symbols"))


def language_references(measured: DataFrame) -> dict[str, tuple[list[str], list[float], list[float], float]]:
    """For each language that documents are marked with: its common words, their
    shares over all of these documents, the median shares of character classes,
    which bad documents don't move, and the documents' typical distance from
    these, times the root of their number of words."""
    rows = materialize(measured.filter(F.col("lang").isNotNull()).select("lang", "n_words", "classes", "common"))
    share = lambda xs: [x / max(sum(xs), 1.0) for x in xs]
    common = {}
    for r in most_common(rows.select("lang", F.explode("common").alias("word", "weight"))).orderBy("lang", "place").collect():
        common.setdefault(r["lang"], {})[r["word"]] = r["weight"]
    compared = rows.filter(F.col("n_words") >= MIN_COMPARED)
    every = F.aggregate("classes", F.lit(0.0), lambda a, x: a + x)
    middle = lambda x: F.percentile_approx(x, 0.5, 10000)
    classes = {r["lang"]: share(r["shares"]) for r in compared.groupBy("lang").agg(F.array(*[middle(F.col("classes")[i] / every) for i in range(3)]).alias("shares")).collect()}
    if not classes:
        return {}
    known = F.create_map(*[x for lang, shares in classes.items() for x in (F.lit(lang), F.array(*map(F.lit, shares)))])
    typical = compared.groupBy("lang").agg(middle(distance(F.col("classes"), known[F.col("lang")]) * F.sqrt("n_words")).alias("spread"))
    spread = {r["lang"]: r["spread"] for r in typical.collect()}
    return {lang: (list(words), share(words.values()), classes[lang], spread[lang]) for lang, words in sorted(common.items()) if lang in classes}


def distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of counts from a reference's shares."""
    total = F.greatest(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
    term = lambda p, both: F.when(p > 0, p * F.log2(2 * p / both)).otherwise(0.0)
    part = lambda p, q: term(p, p + q) + term(q, p + q)
    return let(total, lambda t: F.sqrt(F.greatest(F.aggregate(F.zip_with(counts, shares, lambda c, q: part(c / t, q)), F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0))))


def judge(measured: DataFrame, references: dict[str, tuple[list[str], list[float], list[float], float]]) -> DataFrame:
    """Adds base_failed, class_distance, word_distance and kept.

    A document's characters are compared with the nearest language's, its words
    with those of the language whose common words it uses most alike, not with
    the one it is marked with. The sampling noise of a histogram falls with the
    root of the number of words, and so do the limits. Short texts and failed
    ones have null distances, and so have the words of texts that lack most of
    that language's common words. Without references all distances are null."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed)
    long = ~failed & (F.col("n_words") >= MIN_COMPARED)
    array = lambda xs, kind: F.array(*map(F.lit, xs)).cast(f"array<{kind}>")
    known = F.array(*[F.struct(array(ws, "string").alias("words"), array(shares, "double").alias("shares"), array(classes, "double").alias("classes"), F.lit(spread).alias("spread"))
                      for ws, shares, classes, spread in references.values()])

    def by_words(r: Column) -> Column:
        counts = F.transform(r["words"], lambda w: F.coalesce(F.col("common")[w], F.lit(0)).cast("double"))
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
        used = lambda c: let(total(c), lambda t: total(F.zip_with(c, r["shares"], lambda n, q: F.when((n > 0) & (2 * n >= q * t), q).otherwise(0.0))))
        return let(counts, lambda c: F.struct(distance(c, r["shares"]).alias("distance"), used(c).alias("share")))

    by_classes = lambda r: F.struct(distance(F.col("classes"), r["classes"]).alias("distance"), r["spread"].alias("spread"))
    nearest = lambda kind, found: (F.when(long, F.array_min(F.transform(known, found))) if references else F.lit(None).cast(kind))
    distances = F.struct(nearest("struct<distance:double,spread:double>", by_classes).alias("classes"), nearest("struct<distance:double,share:double>", by_words).alias("words"))
    # a generated row, as in measure(), so that this is computed once
    rows = rows.select("*", F.explode(F.array(distances)).alias("nearest"))
    noise = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    words_match = F.col("nearest.words.share") >= MATCHING_SHARE
    rows = rows.select(*measured.columns, "base_failed", F.col("nearest.classes.distance").alias("class_distance"), (CLASS_LIMIT + F.col("nearest.classes.spread") * noise).alias("class_limit"),
                       F.when(words_match, F.col("nearest.words.distance")).alias("word_distance"))
    strange = F.coalesce(F.col("class_distance") > F.col("class_limit"), F.lit(False)) | F.coalesce(F.col("word_distance") > WORD_LIMIT + WORD_NOISE * noise, F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~strange)
