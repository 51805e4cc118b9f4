"""A quality score for texts: a factorisation machine over hashed words, the text's structure and its metadata.

Besides a weight, each feature has a short vector; the product of two features' vectors is the weight of their pair.
All pairs together cost no more than a pass over the features: their sum is half of (the squared sum of the vectors
less the sum of their squares).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import as_bytes, ship_library

WORD_FEATURES = 2048
_CLASSES = tuple(bytes(c) for c in (range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>", b".,;:!?", range(128, 256)))


def _structure(text: bytes, words: list[bytes], n_chars: int | None) -> list[float]:
    """Shares and lengths between 0 and about 1; all but the last describe the text, the last the stored length."""
    size, n = max(1, len(text)), max(1, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_lines = max(1, len(lines))
    return [
        *[(len(text) - len(text.translate(None, c))) / size for c in _CLASSES],
        len(set(words)) / n, len(set(zip(words, words[1:]))) / n, len(set(lines)) / n_lines,
        min(2.0, size / n / 10), np.log1p(n) / 10, np.log1p(n / n_lines) / 10,
        0.0 if n_chars is None else np.log1p(max(0, n_chars)) / 12,
    ]


N_FEATURES = WORD_FEATURES + len(_structure(b"", [], None))


def features(text: bytes, n_chars: int | None) -> np.ndarray:
    """One row of features; words count by the root of their share, so the word part has length 1."""
    words = text.split()
    row = np.zeros(N_FEATURES, np.float32)
    if words:
        hashed = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_FEATURES
        row[:WORD_FEATURES] = np.sqrt(np.bincount(hashed, minlength=WORD_FEATURES) / len(words))
    row[WORD_FEATURES:] = _structure(text, words, n_chars)
    return row


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of features."""
        pairs = ((x @ self.vectors) ** 2 - (x ** 2) @ (self.vectors ** 2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30).astype(np.float64)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 12, batch: int = 128, rate: float = 0.01,
        decay: float = 1e-5, seed: int = 1) -> FactorisationMachine:
    """Logistic loss by Adam steps over small batches, in a fixed random order."""
    rng = np.random.default_rng(seed)
    parts = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
             rng.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs if len(y) else 0):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            rows = order[start:start + batch]
            b = x[rows]
            error = ((FactorisationMachine(parts[0][0], parts[1], parts[2]).scores(b) - y[rows]) / len(rows)).astype(np.float32)
            slopes = [error.sum(keepdims=True), b.T @ error + decay * parts[1],
                      b.T @ (error[:, None] * (b @ parts[2])) - ((b ** 2).T @ error)[:, None] * parts[2] + decay * parts[2]]
            step += 1
            for p, m, s, g in zip(parts, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(parts[0][0]), parts[1], parts[2])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> FactorisationMachine:
    """Fit on the documents that ``labels`` (doc_id, quality) marks, on at most ``sample_rows`` of them.

    The sample is taken by a hash of the id. Its features come to the driver, about 1 KB a text. Without labels,
    every text scores 0.5.
    """
    ship_library()

    @F.arrow_udf("binary")
    def packed(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sizes in parts:
            yield pa.array([zlib.compress(features(t, n).astype(np.float16).tobytes(), 1)
                            for t, n in zip(as_bytes(texts), sizes.to_pylist())], pa.binary())

    chosen = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(
        F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", packed("text", F.col("n_chars").cast("long")).alias("x")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    x = np.array([np.frombuffer(zlib.decompress(r["x"]), np.float16) for r in rows], np.float32).reshape(-1, N_FEATURES)
    return fit(x, np.array([r["quality"] for r in rows], np.float32))


def score(model: FactorisationMachine, text: str | Column, n_chars: str | Column) -> Column:
    """The model's score (double, 0 to 1) of each text; a null text counts as empty."""
    ship_library()

    @F.arrow_udf("double")
    def scores(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sizes in parts:
            found, rows = [], []
            for text, n in zip(as_bytes(texts), sizes.to_pylist()):
                rows.append(features(text, n))
                if len(rows) == 256:
                    found.append(model.scores(np.array(rows)))
                    rows = []
            if rows:
                found.append(model.scores(np.array(rows)))
            yield pa.array(np.concatenate(found) if found else np.empty(0))

    return scores.asNondeterministic()(text, F.col(n_chars).cast("long") if isinstance(n_chars, str) else n_chars)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """One row per document: doc_id, score, predicted (1 from a score of 0.5).

    Empty and null texts get the score of a text without words; repeated rows score alike; an empty table gives no
    rows. Only ``text`` and ``n_chars`` are looked at.
    """
    return docs.select("doc_id", score(model, "text", "n_chars").alias("score")).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
