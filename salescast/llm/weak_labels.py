"""A quality classifier learnt without labels.

Several rough rules vote on whether a document reads well; each may abstain.
Expectation-maximisation finds how often every rule is right from where they
agree and differ, and so how likely each combination of votes means a good
document. A linear model on hashed subwords then learns these likelihoods, and
judges also what the rules have no opinion on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.samples import sample_texts
from salescast.llm.subwords import BUCKET_BITS, SubwordScorer, fit_embeddings, score_documents
from salescast.llm.text import characters_of, let, words
from salescast.session import materialize

#: Common words of each language, those that carry grammar rather than content.
COMMON_WORDS = {
    "de": "der die und das in den von zu ist mit sich des auf für im ein eine nicht",
    "en": "the of and to in a is that for it with as was on are by this at",
    "es": "el la de que y en los se del las un por con una su para es al",
    "fr": "le la de et les des en un une du que est pour qui dans au sur par",
}
LISTED = sorted({w for line in COMMON_WORDS.values() for w in line.split()})

#: Documents of either kind that the linear model is fitted on, at most.
SAMPLE_DOCUMENTS = 1500


def votes(text: Column) -> Column:
    """One character per rule: g(ood), b(ad) or - for no opinion."""
    text = F.coalesce(text, F.lit(""))
    rule = lambda value, good, bad: F.when(good(value), "g").when(bad(value), "b").otherwise("-")
    size = F.greatest(F.length(text), F.lit(1))
    rare = F.regexp_replace(text, r"[\p{Ll} \x09-\x0D]+", "")

    def by_words(ws: Column) -> Column:
        n = F.greatest(F.size(ws), F.lit(1))
        return F.concat(
            rule(F.size(ws), lambda x: x >= 60, lambda x: x < 20),
            rule(F.size(F.filter(ws, lambda w: w.isin(LISTED))) / n, lambda x: x > 0.15, lambda x: x < 0.05),
            rule(F.size(F.array_distinct(ws)) / F.sqrt(n), lambda x: x > 5, lambda x: x < 3),
            rule(F.length(text) / n, lambda x: x.between(4, 9), lambda x: (x < 3) | (x > 14)))

    def by_characters(marks: Column) -> Column:
        return F.concat(
            rule(characters_of(marks, r"[#*$%&|<>]+") / size, lambda x: x < 0.002, lambda x: x > 0.02),
            rule(characters_of(marks, r"\p{Lu}+") / size, lambda x: x.between(0.002, 0.1), lambda x: x > 0.3),
            rule(characters_of(marks, r"[.,;:]+") / size, lambda x: x.between(0.005, 0.08), lambda x: x < 0.001))

    return F.concat(let(words(text), by_words), let(rare, by_characters))


def estimate(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely each pattern of votes means a good document, given how often
    all patterns occur. Starts from the majority of votes, which also settles
    which of the two kinds is the good one."""
    if not patterns:
        return {}
    names = sorted(patterns)
    count = np.array([patterns[p] for p in names], float)
    vote = np.array([[{"g": 1, "b": 0, "-": 2}[c] for c in p] for p in names])
    shown = np.stack([vote == k for k in range(3)], axis=2).astype(float)
    good = (0.5 + shown[:, :, 1].sum(1)) / (1 + shown[:, :, :2].sum((1, 2)))
    for _ in range(rounds):
        odds = 0.0
        for share, sign in ((good, 1), (1 - good, -1)):
            weight = count * share
            chance = (np.einsum("p,pvk->vk", weight, shown) + 1) / (weight.sum() + 3)
            odds = odds + sign * (np.log(weight.sum() + 1) + np.einsum("pvk,vk->p", shown, np.log(chance)))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(names, good.tolist(), strict=True))


def classify(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, votes, likely_good, score, kept) for every document.

    ``likely_good`` is what the rules' votes say, ``score`` what the linear
    model makes of the whole text, and a document is kept from 0.5 on. Null and
    empty texts score as empty. If the rules see one kind of document only,
    all get the same score. doc_id should be unique; the votes of a repeated id are
    those of any of its rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    voted = materialize(docs.select("doc_id", votes(F.col("text")).alias("votes")))
    likely = estimate({r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()})
    table = voted.sparkSession.createDataFrame([(k, v) for k, v in likely.items()], "votes string, likely_good double")
    voted = voted.join(F.broadcast(table), "votes")  # a row for each pattern, 3 opinions to the power of 7 rules at most
    sample = sample_texts(voted.select("doc_id", (F.col("likely_good") >= 0.5).alias("label")), docs, SAMPLE_DOCUMENTS)
    texts = {i: t for part in sample.values() for i, t in part.items()}
    share = {r["doc_id"]: r["likely_good"] for r in voted.filter(F.col("doc_id").isin(list(texts))).collect()}
    model = SubwordScorer(np.zeros(1 << BUCKET_BITS), 5.0 if sample.get(True) else -5.0)
    if sample.get(True) and sample.get(False):
        model = fit_embeddings(list(texts.values()), np.array([share[i] for i in texts]), 1)
        kinds = [F.sum(F.col("likely_good")).alias("good"), F.sum(1 - F.col("likely_good")).alias("bad")]
        everywhere = voted.agg(*kinds).first()  # the sample has more of the rarer kind than there is
        model.bias += float(np.log((everywhere["good"] + 1) / (everywhere["bad"] + 1)) - np.log(len(sample[True]) / len(sample[False])))
    scored = score_documents(docs, model)
    return scored.join(voted.dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "votes", "likely_good", "score", (F.col("score") >= 0.5).alias("kept"))
