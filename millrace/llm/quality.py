"""Accept or reject documents from their text and from the site that they come from.

The evidence of a text is a logistic regression on words and writing style. It
is fitted on about ``SAMPLE`` labelled documents, picked by a hash of their
text. Its terms are words and beginnings of words, which catch other forms of a
word. The vocabulary has the ``VOCABULARY`` most telling terms that occur in at
least ``MIN_DOCUMENTS`` labelled documents.

The site adds a prior in two levels of empirical Bayes. Each host's share of
bad documents is shrunk towards the corpus's share, and each path's share
towards its host's, by as much as a group of its size deserves: a site with few
documents gets nearly the prior above it, a large one its own share. How many
documents the prior counts for is learned at each level: few if sites differ by
much more than chance, many if they don't. A corpus of few sites says little
about that, so ``SHRINKAGE`` documents are assumed as if ``USUAL_SITES`` more
sites had shown it. The shares
are sums of the text's probabilities over all documents, grouped with partial
aggregation. The posterior odds of a document are its text's odds, with the
prior odds of the training sample replaced by those of its path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored

SAMPLE = 20_000
VOCABULARY = 4_000
MIN_DOCUMENTS = 5
SHRINKAGE = 50.0
USUAL_SITES = 10
THRESHOLD = 0.3

WORD = re.compile(r"[^\W_]+")


CACHED_WORDS = 200_000


def style(text: str, words: list[str]) -> list[float]:
    """Shares, between 0 and 1, that tell prose from other text."""
    size, count = max(1, len(text)), max(1, len(words))
    lines = text.split("\n")
    return [sum(map(str.isupper, words)) / count, sum(map(eq, words, words[1:])) / count, len(set(words)) / count,
            len("".join(words)) / size, sum(map(str.isdigit, words)) / count, len(set(lines)) / len(lines),
            min(1.0, sum(map(text.count, "!#$%&*|{}<>=")) / count), min(1.0, 10 / count)]


def terms(word: str) -> tuple[str, ...]:
    """A word in lower case, and its first four and five letters if it is longer."""
    word = word.lower()
    return (word, word[:4] + "*", word[:5] + "*") if len(word) > 4 else (word,)


class Vocabulary(dict):
    """For each word, the places of its terms; remembered for words seen before."""

    def __init__(self, places: dict[str, int]):
        self.places = places

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.places[t] for t in terms(word) if t in self.places)
        return found

    def features(self, text: str | None) -> tuple[list[float], list[int]]:
        """Style shares, and the places of the vocabulary terms that the text has."""
        words = WORD.findall(text or "")
        return style(text or "", words), list(set(chain.from_iterable(map(self.__getitem__, set(words)))))


def fit_evidence(examples: DataFrame, text_col: str = "text", bad_col: str = "bad",
                 sample: int = SAMPLE) -> dict:
    """Fit the text model on rows with a 0/1 column ``bad_col``.

    Returns the vocabulary, the weights, and the log-odds of the examples.
    With only one class among the examples the evidence is zero for every text.
    """
    labelled = examples.where(F.col(bad_col).isNotNull())
    share = min(1.0, sample / max(1, labelled.count()))
    examples = stored(labelled.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000)
                      .select(F.col(text_col).alias("text"), F.col(bad_col).cast("double").alias("label")),
                      "labelled-sample")
    total, bad = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not bad or bad == total:
        return {"places": {}, "weights": None, "intercept": 0.0, "prior": 0.0}

    def document_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["text"].map(lambda t: sorted(set(chain.from_iterable(map(terms, WORD.findall(t or ""))))))
            yield pd.DataFrame({"word": words.astype(object), "label": batch["label"]})

    counts = (examples.mapInPandas(document_words, "word array<string>, label double")
              .select(F.explode("word").alias("word"), "label").groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad")).where(F.col("n") >= MIN_DOCUMENTS))
    # How far a word's share of bad documents is from the sample's, in standard deviations.
    rate = bad / total
    surprise = F.abs(F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    chosen = counts.orderBy(surprise.desc(), "word").limit(VOCABULARY).collect()
    places = {r.word: i for i, r in enumerate(chosen)} or {"": 0}  # no term is empty

    @F.pandas_udf("style array<double>, found array<string>")
    def described(texts: pd.Series) -> pd.DataFrame:
        vocabulary, names = Vocabulary(places), list(places)
        return pd.DataFrame([(shares, [names[i] for i in found]) for shares, found in map(vocabulary.features, texts)],
                            columns=["style", "found"])

    rows = examples.select("label", described("text").alias("d")).select(
        "label", array_to_vector("d.style").alias("style"), F.col("d.found").alias("found"))
    terms_model = CountVectorizerModel.from_vocabulary(list(places), inputCol="found", outputCol="terms")
    assembler = VectorAssembler(inputCols=["style", "terms"], outputCol="features")
    sized = VectorSizeHint(inputCol="style", size=len(style("", []))).transform(terms_model.transform(rows))
    rows = assembler.transform(sized)
    # The L1 penalty drops terms that tell little, which would add up in long texts.
    model = LogisticRegression(regParam=3e-4, elasticNetParam=1.0, maxIter=60, standardization=False).fit(rows)
    return {"places": places, "weights": model.coefficients.toArray(), "intercept": model.intercept,
            "prior": float(np.log(bad / (total - bad)))}


def with_evidence(rows: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``rows`` with ``__evidence``, the log-odds that the text gives. A null text counts as empty."""
    held = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        m = held.value
        if m["weights"] is None:
            return pd.Series(np.zeros(len(texts)))
        vocabulary, styles = Vocabulary(m["places"]), len(m["weights"]) - len(m["places"])
        shares, found = m["weights"][:styles], m["weights"][styles:]
        return pd.Series([m["intercept"] - m["prior"] + shares @ own + sum(found[i] for i in places)
                          for own, places in map(vocabulary.features, texts)], dtype="float64")

    return rows.withColumn("__evidence", evidence(F.col(text_col)))


def learned_strength(between: float, groups: int, room: float, within: float, usual: float) -> float:
    """How many documents the prior of a group counts for: the variance within groups over that between them.

    ``between`` sums the squared distances of all documents' group means from
    the means above; ``groups`` is how many of these means are free, and
    ``room`` how much ``between`` grows with the variance between groups. A prior
    counts for at least one document, so no share is exactly 0 or 1.
    """
    spread = max(0.0, (between - groups * within) / room) if groups and room > 0 else 0.0
    variance = (groups * spread + USUAL_SITES * within / usual) / (groups + USUAL_SITES)
    return max(1.0, within / variance) if variance > 0 else usual


def with_posterior(scored: DataFrame, model: dict, host_col: str = "source", path_col: str = "lang",
                   shrinkage: float = SHRINKAGE) -> DataFrame:
    """Stored rows with ``__evidence``, and ``__site_share`` and ``__bad``, the posterior probability.

    Null hosts and null paths are sites of their own. Repeated rows count each
    time, other columns stay as they are, and an empty table gives no rows.
    """
    prior = F.lit(model["prior"])
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
            for c, n in ((host_col, "__host"), (path_col, "__path"))]
    paths = stored(scored.select(*site, (1 / (1 + F.exp(-prior - F.col("__evidence")))).alias("p"))
                   .groupBy("__host", "__path").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("bad"),
                                                    F.sum(F.col("p") * F.col("p")).alias("squares")),
                   "site-shares")
    hosts = paths.groupBy("__host").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum("squares").alias("squares"),
        F.count(F.lit(1)).alias("paths"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("path_means"),
        (F.sum(F.col("n").cast("double") * F.col("n")) / F.sum("n")).alias("path_sizes"))
    totals = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
            "n", "bad", "squares", "paths", "path_means", "path_sizes")],
        F.coalesce(F.sum(F.col("bad") * F.col("bad") / F.col("n")), F.lit(0.0)).alias("host_means"),
        F.coalesce(F.sum(F.col("n").cast("double") * F.col("n")), F.lit(0.0)).alias("host_sizes")).first()
    n = max(1, totals.n)
    within = max(0.0, totals.squares - totals.path_means) / max(1, n - totals.paths)
    host_strength = learned_strength(totals.host_means - totals.bad ** 2 / n, max(0, totals.hosts - 1),
                                     n - totals.host_sizes / n, within, shrinkage)
    path_strength = learned_strength(totals.path_means - totals.host_means, totals.paths - totals.hosts,
                                     n - totals.path_sizes, within, shrinkage)

    def shrunk(above, strength: float):
        return (F.col("bad") + strength * above) / (F.col("n") + strength)

    # Half a document of each kind keeps every share between 0 and 1.
    corpus = F.lit((totals.bad + 0.5) / (totals.n + 1.0))
    above = hosts.select("__host", shrunk(corpus, host_strength).alias("above"))
    shares = stored(paths.join(above, "__host").select(
        "__host", "__path", shrunk(F.col("above"), path_strength).alias("__site_share")), "site-posteriors")
    share = F.col("__site_share")
    return (scored.select("*", *site).join(shares, ["__host", "__path"], "left").drop("__host", "__path")
            .withColumn("__bad", 1 / (1 + F.exp(-F.col("__evidence")) * (1 - share) / share)))


def quality_report(rows: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source", path_col: str = "lang", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: the text's log-odds, its site's share of bad ones, and the decision."""
    slim = rows.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(host_col).alias("host"), F.col(path_col).alias("path"))
    scored = stored(with_evidence(slim, model).drop("text"), "text-evidence")
    return (with_posterior(scored, model, "host", "path")
            .select("doc_id", F.col("__evidence").alias("text_log_odds"), F.col("__site_share").alias("site_share"),
                    F.col("__bad").alias("bad_probability"), (F.col("__bad") < threshold).alias("kept")))


def accepted(rows: DataFrame, model: dict, text_col: str = "text", host_col: str = "source",
             path_col: str = "lang", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    scored = stored(with_evidence(rows, model, text_col), "text-evidence")
    return (with_posterior(scored, model, host_col, path_col)
            .where(F.col("__bad") < threshold).drop("__evidence", "__site_share", "__bad"))
