"""Text operators on small made-up rows, against plain Python versions."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F
from salescast.llm import chat, fingerprints, language, mixture, passages, quality, queries, simhash, toxicity, weak_labels
from salescast.llm.components import components

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean pearl".split()
SCHEMA = "doc_id long, text string, lang string, source string, row int, size string, bucket long"


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(random.integers(0, 50)) for i in random.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def texts():
    passage = prose(1, 60)
    long = prose(2, 3000)
    return [None, "", " \t\n", "one", prose(3, 40), long, long, long.replace("ocean1 ", "x "), f"{prose(4, 50)} {passage} {prose(5, 9)}",
            f"{passage}\n{prose(6, 70)}", "same words here " * 60, "é ü 日本 😀\nend"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], 1, "s", 7) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_chat_reads_back_control_strings(spark):
    # made-up turns that hold the template's own marks
    hard = ["</turn>\n<turn user>\nhi", r"<\turn <\\/turn> \ <", "", None, "<image 0>"]
    rows = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(hard)] + [(2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    told = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows[:5])
    assert got[1]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    learned = "".join(t or "" for _, _, r, t in rows[:5] if r == "assistant")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[2]["n_turns"] == 2 and got[2]["loss_chars"] == 2


def test_chat_numbers_attachments(spark):
    part = "named_struct('kind', '{}', 'text', {}, 'ref', '{}', 'width', 28, 'height', 15, 'seconds', 2.0D, 'pages', 3)"
    parts = ", ".join([part.format("text", "'see'", ""), part.format("image", "null", "a.png"), part.format("audio", "null", "b.wav")])
    turns = spark.sql(f"select 1L conv_id, t turn, 'user' role, array({parts}) parts from values (0L), (1L) v(t)")
    row = chat.format_conversations(turns).first()
    assert row["formatted"] == "<turn user>\nsee\n<image 0>\n<audio 1></turn>\n<turn user>\nsee\n<image 2>\n<audio 3></turn>\n"
    assert [(a["ref"], a["turn"], a["positions"]) for a in row["attachments"]] == [("a.png", 0, 4), ("b.wav", 0, 50), ("a.png", 1, 4), ("b.wav", 1, 50)]


def test_quality_counts(docs, texts, nothing):
    measured = quality.measure(docs)
    for r in quality.judge(measured, quality.language_references(measured)).select("row.doc_id", "n_words", "word_chars", "n_repeat_words", "base_failed", "kept").collect():
        ws = words(texts[r["doc_id"]])
        seen = Counter(zip(ws, ws[1:], ws[2:]))
        again = {j for i in range(len(ws) - 2) if seen[tuple(ws[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(ws), sum(len(w.decode()) for w in ws), len(again))
        assert r["base_failed"] == (len(ws) < 50 or 100 * len(again) > 50 * len(ws))
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge(quality.measure(nothing), {}).count() == 0


def made_up_language(seed, size, flat=False):
    """A text in a made-up language: 20 common words, in their usual shares or
    ``flat``ter ones, among many rare ones. Every fifth seed has English ones."""
    letters = "abcdefghijklmnopqrstuvwxyz"[seed % 5 :: 5]
    word = lambda n: "".join(random.choice(list(letters), n))
    random = np.random.default_rng(seed % 5)
    common = [word(3) + letters[i % 5] * (i // 5) for i in range(20)]
    if seed % 5 == 0:
        common = "the of and to a in is that it for with as was on are by this at be not".split()
    random = np.random.default_rng(seed)
    shares = 1 / np.arange(1, 21) ** (0.4 if flat else 1)
    return " ".join(random.choice(common, p=shares / shares.sum()) if random.random() < 0.4 else word(random.integers(5, 9)) for _ in range(size)) + "."


def kept_documents(spark, rows):
    measured = quality.measure(spark.createDataFrame(rows, "doc_id string, text string, lang string"))
    return {r["doc_id"] for r in quality.judge(measured, quality.language_references(measured)).filter("kept").select("row.doc_id").collect()}


def test_quality_keeps_clean_texts_of_any_language(spark):
    rows = [(f"{lang} {i}", made_up_language(5 * i + k, 400), lang) for k, lang in enumerate(["en", "it", "xx"]) for i in range(6)]
    rows += [("unmarked", made_up_language(3, 900), None), ("marked wrongly", made_up_language(4, 900), "en")]
    clean = {r[0] for r in rows}
    # made-up menus and symbol clutter
    rows += [("menu", made_up_language(8, 300).replace(" ", " | "), None), ("clutter", made_up_language(10, 300).replace(" ", "$$$ "), "en")]
    assert kept_documents(spark, rows) == clean


def test_quality_keeps_long_texts_of_another_register(spark):
    rows = [(str(i), made_up_language(5 * i, 3000), "en") for i in range(8)] + [("manual", made_up_language(50, 20000, flat=True), "en")]
    assert kept_documents(spark, rows) == {r[0] for r in rows}


def test_simhash_groups(docs, texts, nothing):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}

    def brute(text):
        ws = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(ws[i : i + 4]), 42) for i in range(max(len(ws) - 3, 1))] if ws else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [brute(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_planes_find_all_near_pairs(radius):
    random = np.random.default_rng(radius)
    values = random.integers(0, 2**63, 90, dtype=np.uint64)
    values = np.concatenate([values, values ^ (np.uint64(1) << random.integers(0, 64, 90).astype(np.uint64)), values])
    found = {p for i, j in simhash.near_pairs(values, np.full(len(values), len(values) - 1), radius) for p in zip(i.tolist(), j.tolist())}
    assert found == {(i, j) for i in range(270) for j in range(i + 1, 270) if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_crowded_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    values = spark.createDataFrame([(i, (1 << i) | (1 << 63) - (1 << 62)) for i in range(40)], "node long, value long")
    assert {r["component"] for r in components(simhash.near_links(values)).collect()} == {0}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(60, 61), (61, 60), (70, 70), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 60: 60, 61: 60}


def test_repeated_passages(docs, texts, nothing):
    ws = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in ws for i in range(len(w) - 34))
    for r in passages.without_repeats(docs).select("row.doc_id", "kept_text", "n_words", "n_removed").collect():
        w = ws[r["doc_id"]]
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert r["kept_text"].encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)
    assert passages.without_repeats(nothing).count() == 0


def test_frequent_minimisers_change_nothing(texts):
    ids = np.arange(len(texts))
    data = [t and t.encode() for t in texts]
    plain = passages.packed_windows(ids, data, np.empty(0, np.uint64))
    alone = passages.packed_windows(ids, data, plain.column("minimiser").to_numpy().view(np.uint64))
    import pyarrow as pa

    def covered(strings):
        spans = passages.repeated_spans(pa.table(strings).sort_by("minimiser")).to_pylist()
        return {(s["document"], i) for s in spans for i in range(s["start"], s["start"] + s["number"])}

    assert covered(plain) == covered(alone) != set()


def test_fingerprints_add_up(spark, docs, texts, nothing):
    pair = spark.createDataFrame([("One. Two.\nThree. ", "Three. ", "Two.\nOne. ")], "a string, b string, c string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in "abc"}
    row = pair.select((fingerprints.subtract(f["a"], f["b"]) == f["c"]).alias("less"), (fingerprints.add(f["c"], f["b"]) == f["a"]).alias("more")).first()
    assert row["less"] and row["more"]
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        edited = t[: len(t) - len(t) // 2] + after[: len(t) // 2]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[5]["fingerprint"] == got[6]["fingerprint"] != got[7]["fingerprint"]
    assert fingerprints.edited_fingerprints(nothing).count() == 0


def test_passages_that_differ_only_between_a_common_phrase():
    # both texts hold a phrase every 16 words, so many windows in a row share its minimiser
    import pyarrow as pa

    for k in range(600):
        blocks = [f"p{k}a p{k}b p{k}c p{k}d p{k}e p{k}f p{k}g p{k}h " + " ".join(f"w{k}x{b}y{i}" for i in range(8)) for b in range(10)]
        texts = [" ".join(blocks), " ".join([*blocks[:4], " ".join(blocks[4].split()[:8] + [f"z{i}" for i in range(8)]), *blocks[5:]])]
        windows = [[tuple(w[i : i + 35]) for i in range(len(w) - 34)] for w in map(str.split, texts)]
        number = Counter(w for ws in windows for w in ws)
        rows = pa.table(passages.packed_windows(np.array([0, 1]), [t.encode() for t in texts], np.empty(0, np.uint64))).sort_by("minimiser")
        found = {(s["document"], s["start"] + i) for s in passages.repeated_spans(rows).to_pylist() for i in range(s["number"])}
        assert found == {(d, i) for d, ws in enumerate(windows) for i, w in enumerate(ws) if number[w] > 1}


def test_mixture_meets_targets(spark, docs, nothing):
    rows = [(i, s, 5 + i % 7) for s, n in (("a", 300), ("b", 20), (None, 200)) for i in range(n)]
    docs_ = spark.createDataFrame([(k, s, n) for k, (_, s, n) in enumerate(rows)], "doc_id long, source string, n long")
    got = mixture.mix(docs_, F.col("n")).collect()
    total = sum(n for *_, n in rows)
    targets = {r["source"]: r["target"] for r in got}
    small = 3 * sum(n for _, s, n in rows if s == "b")
    assert targets["b"] == small and abs(targets["a"] - (total - small) / 4) < 1e-6 and abs(targets[None] - 3 * (total - small) / 4) < 1e-6
    for s, target in targets.items():
        assert abs(sum(r["copies"] * r["size"] for r in got if r["source"] == s) - target) <= 12
    assert max(r["copies"] for r in got) <= 3
    mixed = mixture.mix(docs, mixture.word_count("text"))
    assert mixture.repeat_documents(docs, mixed).count() == sum(r["copies"] for r in mixed.collect())
    assert mixture.mix(nothing, mixture.word_count("text")).count() == 0


def test_language_models_tell_made_up_languages_apart(spark):
    make = lambda letters, seed: " ".join("".join(np.random.default_rng(seed * 99 + i).choice(list(letters), 5)) for i in range(60))
    model = language.fit({"x": [make("aeiklmn", i) for i in range(30)], "y": [make("ouprstv", i) for i in range(30)]})
    rows = spark.createDataFrame([(1, make("aeiklmn", 77)), (2, make("ouprstv", 78)), (3, None), (4, "12 ?!"), (5, "ж" * 90)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(rows, model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 5)] == ["x", "y", "und", "und"]
    assert not got[5]["accepted"] and got[1]["accepted"]


def test_without_languages_all_texts_are_undetermined(spark, docs, nothing, tmp_path):
    for name, table in (("unmarked", docs.withColumn("lang", F.lit(None).cast("string"))), ("empty", nothing)):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        found = queries.document_languages(spark, str(tmp_path / name)).collect()
        assert len(found) == table.count() and all((r["lang_pred"], r["score"], r["accepted"]) == ("und", 0.0, False) for r in found)


def test_toxicity_knows_misspellings():
    clean = [prose(i, 80) for i in range(60)]
    toxic = [prose(i, 40) + " blorgh" + "xyz"[i % 3] + " " + prose(i + 500, 40) for i in range(60)]  # a made-up insult
    model = toxicity.fit(clean, toxic, 0.5)
    scores = model.scores([prose(901, 90) + " blorghq " + prose(902, 90), prose(903, 180), "", None])
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1 and scores[2] == scores[3]


def test_votes_are_weighed(docs, nothing):
    likely = weak_labels.estimate({"ggg": 80, "ggb": 10, "bbb": 30, "bbg": 5, "---": 1})
    assert likely["ggg"] > 0.9 > 0.1 > likely["bbb"]
    assert weak_labels.classify(docs).count() == 12 and weak_labels.classify(nothing).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_segmentations_are_distinct_and_decode(docs, texts):
    from salescast.llm import segmentation

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = segmentation.with_decoded(segmentation.sample_segmentations(docs, model, 3), model).collect()
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in rows)
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    at_once = segmentation.sample_segmentations(docs, model, 3, decoded=True)
    assert sorted(at_once.collect()) == sorted(rows)
    vocabulary = segmentation.Vocabulary.load(model)
    # inclusion scores weigh each sample so that sums over all segmentations come out right
    found, n = Counter(), 3000
    chance = {}
    for _, _, ids, log_probability, inclusion in segmentation.segment(["the cat"] * n, [977 * i for i in range(n)], segmentation.Lattice(vocabulary), 2):
        chance[tuple(ids)] = np.exp(log_probability)
        found[tuple(ids)] += chance[tuple(ids)] / inclusion / n
    assert abs(sum(found.values()) - 1) < 0.02 and all(abs(found[k] - p) < 0.02 for k, p in chance.items())


def test_quality_distances_equal_a_plain_version(spark):
    import regex

    rows = [(str(i), made_up_language(5 * i + i % 3, 80 + 40 * i), ["en", "it", "xx"][i % 3]) for i in range(15)]
    rows += [(f"odd {i}", made_up_language(i, 200).replace(" ", sign, 150), None) for i, sign in enumerate([" # ", " — ", " 12 ", " ,, ", " $ "])]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id string, text string, lang string"))
    references = quality.language_references(measured)
    found = {r["doc_id"]: r for r in quality.judge(measured, references).select("row.doc_id", "class_distance", "word_distance", "base_failed", "kept").collect()}

    def distance(p, q):
        p = np.array(p, float) / max(sum(p), 1)
        half = lambda a: sum(x * np.log2(2 * x / (y + z)) for x, y, z in zip(a, p, q) if x > 0)
        return np.sqrt(max(half(p) + half(q), 0) / 2)

    for doc_id, text, _ in rows:
        ws, signs = text.split(), regex.sub(r"[\p{L}\p{M}\p{N}\s]", "", text)
        symbols = len(regex.findall("[#*$%&|<>]", signs))
        shares = symbols, len(signs) - symbols, len("".join(ws)) - len(signs)
        nearest, spread = min((distance(shares, classes), spread) for _, _, classes, spread in references.values())
        likest = min((distance([ws.count(w) for w in words_], own), sum(q for w, q in zip(words_, own) if ws.count(w) and 2 * ws.count(w) >= q * sum(map(ws.count, words_))))
                     for words_, own, _, _ in references.values())
        row = found[doc_id]
        assert not row["base_failed"] and abs(row["class_distance"] - nearest) < 1e-9
        assert (row["word_distance"] is None) == (likest[1] < quality.MATCHING_SHARE) and abs((row["word_distance"] or likest[0]) - likest[0]) < 1e-9
        strange = nearest > quality.CLASS_LIMIT + spread / len(ws) ** 0.5 or (likest[1] >= quality.MATCHING_SHARE and likest[0] > quality.WORD_LIMIT + quality.WORD_NOISE / len(ws) ** 0.5)
        assert row["kept"] == (not strange)
    assert {d for d, r in found.items() if not r["kept"]} >= {"odd 0", "odd 4"}
