"""A quality score for documents, learned from pairs of a better and a worse text.

A Bradley-Terry model: the chance that one document is preferred to another is the logistic
function of the difference of their scores, and a score is linear in measures of the text's
form. Fitting minimises the logistic loss on feature differences. The threshold is the score
quantile that separates the labelled shares of poor and good documents, and the returned score is
the logistic function of the distance to it, so that 0.5 is the boundary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.hashing import mixed, word_hashes
from cardrisk.llm.storage import free_name, read_table

#: Labelled documents used for fitting, drawn by a hash of their id; more add nothing to so few weights.
FITTED_DOCUMENTS = 20_000
PAIRS = 200_000
N_FEATURES = 14


def _byte_classes() -> np.ndarray:
    """Class of each byte: letters a-z 0, A-Z 1, digits 2, sentence marks 3, other marks 4, white space 5, beyond ASCII 6."""
    classes = np.full(256, 4)
    classes[97:123], classes[65:91], classes[48:58], classes[128:] = 0, 1, 2, 6
    classes[[ord(c) for c in ".,;:?'\"()-"]] = 3
    classes[[9, 10, 11, 12, 13, 32]] = 5
    return classes


BYTE_CLASSES = _byte_classes()


def features(text: str | None) -> np.ndarray:
    """Measures of a text's form, all between 0 and about 1; a null or empty text has zeros and a flag."""
    out = np.zeros(N_FEATURES)
    data = (text or "").encode()
    words = word_hashes(data)
    if not len(words):
        out[13] = 1
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(BYTE_CLASSES, weights=counts, minlength=7) / len(data)
    out[:7] = shares[0], *np.sqrt(shares[1:5]), shares[5], shares[6]
    out[7] = len(np.unique(words)) / len(words) ** 0.9
    out[8] = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
    pairs = mixed(words[1:] ^ (words[:-1] << np.uint64(1)))
    out[9] = len(np.unique(pairs)) / len(pairs) if len(pairs) else 1
    out[10] = min(1, (len(data) / len(words)) / 20)
    out[11] = np.log1p(len(words)) / 12
    lines = text.split("\n")
    out[12] = len(set(lines)) / len(lines)
    return out


class QualityModel(NamedTuple):
    weights: np.ndarray
    threshold: float

    def score(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measured @ self.weights - self.threshold, -30, 30)))


def fit(measured: np.ndarray, good: np.ndarray, penalty: float = 1e-4) -> QualityModel:
    """Learn the weights from random pairs of a good and a poor document.

    Without both kinds there are no pairs, and every document is scored as the one kind seen (good if none).
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(N_FEATURES), -5.0 if good.all() else 5.0)
    draw = np.random.default_rng(0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    n = min(PAIRS, len(better) * len(worse))
    differences = measured[draw.choice(better, n)] - measured[draw.choice(worse, n)]
    weights = np.zeros(measured.shape[1])
    for _ in range(50):  # Newton's method on the mean logistic loss
        chance = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        gradient = penalty * weights - differences.T @ chance / n
        curvature = (differences * (chance * (1 - chance))[:, None]).T @ differences / n + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    scores = measured @ weights
    poor_share = 1 - good.mean()
    ranked = np.sort(scores)
    cut = int(round(poor_share * len(ranked)))
    cut = min(max(cut, 1), len(ranked) - 1)
    return QualityModel(weights, float((ranked[cut - 1] + ranked[cut]) / 2))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labelled documents (FITTED_DOCUMENTS, in the order of a hash of doc_id).

    Rows that repeat a doc_id count once, however many they are.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS)

    def measure(batches):
        for batch in batches:
            found = [features(text.as_py()).tolist() for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("measured", pa.array(found, pa.list_(pa.float64())))

    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select(F.xxhash64("doc_id").alias("document"), F.col("quality").cast("int").alias("quality"), "text")
            .mapInArrow(measure, "document long, quality int, measured array<double>")
            .groupBy("document").agg(F.min("quality").alias("quality"), F.min("measured").alias("measured")).toPandas())
    if rows.empty:
        return QualityModel(np.zeros(N_FEATURES), -5.0)
    rows = rows.assign(key=rows.measured.map(tuple)).sort_values(["quality", "key"])  # the same model from any order of rows
    return fit(np.array(rows.measured.tolist()), rows.quality.to_numpy() == 1)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with ``quality_score``, between 0 and 1; null and empty texts have one too."""
    name = free_name(docs, "quality_score")
    schema = docs.select("*", F.lit(0.0).alias(name)).schema
    at = docs.columns.index("text")

    def score(batches):
        for batch in batches:
            found = np.array([features(text.as_py()) for text in batch.column(at)]).reshape(-1, N_FEATURES)
            yield batch.append_column(name, pa.array(model.score(found), pa.float64()))

    return docs.mapInArrow(score, schema)


def quality_scores_of_documents(spark, tables_dir: str) -> DataFrame:
    """Score every document; labels of the held-out third (by CRC-32 of doc_id, modulo 3) are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents whose score is above the threshold, with the columns they came with."""
    rated = scored(docs, model)
    return rated.where(F.col(rated.columns[-1]) >= 0.5).drop(rated.columns[-1])
