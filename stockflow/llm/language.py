"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a unit vector of TF-IDF weighted counts of its letter n-grams.
A language is a few centroids, clustered from labelled texts, since one average
blurs styles apart. The language of the centroid with the greatest cosine wins;
a text that is far from every centroid is rejected as none of them. A short text
has few n-grams and so a small cosine even when it is typical, so distance is
judged by the cosine over the root of the number of distinct n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.sampling import hash_chance
from stockflow.session import load_table, ship_package

UNKNOWN = "und"
BUCKETS = 1 << 13  # n-grams are hashed to this many columns
_CHARS_AT_A_TIME = 1 << 20
_MOST_GRAMS = 500  # beyond so many distinct n-grams a typical text comes no closer
_SCRAMBLE = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)  # odd multipliers that spread code points


class _Letters:
    """For every code point its lower-case letter, or 0 for anything else."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            lower = lambda c: ord(c.lower()[0]) if c.isalpha() else 0
            cls.table = np.fromiter((lower(chr(i)) for i in range(0x110000)), np.uint32, 0x110000)
        return cls.table


def gram_counts(text: str) -> np.ndarray | None:
    """Counts of one to three letter n-grams by bucket, within words and their edges; None without a letter."""
    counts, seen = np.zeros(BUCKETS), False
    for start in range(0, len(text), _CHARS_AT_A_TIME):
        part = text[start : start + _CHARS_AT_A_TIME].encode("utf-32-le", "replace")
        letters = _Letters.get()[np.frombuffer(part, np.uint32)]
        letters = np.concatenate([[0], letters, [0]]).astype(np.uint32)
        letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]  # one gap between words
        if len(letters) < 3:
            continue
        seen = True
        one, two, three = letters[:-2], letters[1:-1], letters[2:]
        single = two * _SCRAMBLE[0]
        double = single + (three + np.uint32(1)) * _SCRAMBLE[1]
        triple = double + (one + np.uint32(7)) * _SCRAMBLE[2]
        for grams in (single, double, triple):
            counts += np.bincount((grams ^ grams >> 15)[two != 0] * _SCRAMBLE[2] >> 19, minlength=BUCKETS)
    return counts if seen else None


@dataclass
class LanguageModel:
    """Centroids (unit rows) with their languages, n-gram weights and the least closeness that is accepted."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least_closeness: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is accepted as that language."""
        counts = gram_counts(text) if text else None
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ unit(np.log1p(counts) * self.weights).astype(np.float32)
        best = int(cosines.argmax())
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, bool(closeness(score, counts) >= self.least_closeness)


def closeness(cosines: np.ndarray | float, counts: np.ndarray) -> np.ndarray | float:
    return cosines / np.sqrt(np.clip((counts > 0).sum(-1), 1, _MOST_GRAMS))


def unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


def cluster(rows: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit ``rows`` by cosine k-means, each started far from those before it."""
    starts = [int((rows @ unit(rows.mean(0))).argmax())]
    while len(starts) < min(clusters, len(rows)):
        starts.append(int((rows @ rows[starts].T).max(1).argmin()))
    centroids = rows[starts]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(1)
        for c in np.unique(nearest):
            centroids[c] = unit(rows[nearest == c].sum(0))
    return centroids


def fit_languages(
    labelled: DataFrame,
    rows_per_language: int = 400,
    clusters: int = 3,
    reject_below: float = 0.3,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Learn every language of ``label_col`` from about ``rows_per_language`` of its texts.

    The rows are those with the smallest hashes of their text, so the sample is
    the same in every run, and copies of a text count once. Texts without letters and rows without a label
    teach nothing. A text is later rejected when it is less close to its
    nearest centroid than ``reject_below`` times what 99% of the sample reach.
    """
    rows = labelled.select(F.col(label_col).alias("lang"), F.col(text_col).alias("text")).dropna().where("text != ''")
    # Different texts, as the hash draws each only once however many copies there are.
    totals = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    # A share of each language by hash, twice what is needed, then cut to size: no group is gathered whole.
    texts: dict[str, list[str]] = {}
    if totals:
        shares = [F.lit(v) for lang, n in totals.items() for v in (lang, 2 * rows_per_language / n)]
        sample = rows.withColumn("chance", hash_chance("text")).where(F.col("chance") < F.create_map(*shares)[F.col("lang")])
        sample = sample.distinct()
        bound = 3 * rows_per_language * len(totals)
        for lang, text, _ in sorted(sample.limit(bound).collect(), key=lambda r: (r["chance"], r["text"])):
            if len(texts.setdefault(lang, [])) < rows_per_language:
                texts[lang].append(text)
    counts = {lang: [c for c in map(gram_counts, found) if c is not None] for lang, found in sorted(texts.items())}
    counts = {lang: np.array(found, np.float32) for lang, found in counts.items() if found}
    if not counts:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.ones(BUCKETS), 0.0)
    spread = sum((c > 0).sum(0) for c in counts.values())
    weights = np.log((1 + sum(map(len, counts.values()))) / (1 + spread)) + 1
    languages, centroids, close = [], [], []
    for lang, found in counts.items():
        vectors = unit(np.log1p(found) * weights)
        own = cluster(vectors, clusters)
        languages += [lang] * len(own)
        centroids.append(own)
        close.append(closeness((vectors @ own.T).max(1), found))
    least = reject_below * float(np.quantile(np.concatenate(close), 0.01))
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), weights.astype(np.float32), least)


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of lang, score (the cosine, 0 to 1) and accepted for a text column.

    NULL texts and those without a letter are ``und`` with score 0 and never accepted.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def detect(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return detect(text)


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of the id; rows without an id are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is kept from training, to measure it."""
    ship_package(spark)
    docs = load_table(spark, root, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    model = fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", detect_language("text", model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
