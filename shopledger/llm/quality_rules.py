"""Quality rules whose cutoffs are proved on labelled texts.

Four rates of a text (symbols, repeated lines, repeated passages, capitals) may reject it. How high a rate may be
is not set by hand: for each band of text length, the strictest cutoff is taken for which labelled good texts prove,
by the exact binomial tail, that few good texts are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import WHITE_SPACE, as_bytes, free_name, ship_library

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: Cutoffs to try for each rate, from the loosest to the strictest.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.2, 0.1, 0.05),
    "repeated_lines": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "repeated_words": (0.18, 0.15, 0.12, 0.09, 0.06, 0.03),
    "capitals": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
}
#: A text belongs to the first band whose number of words it does not exceed.
BANDS = (60, 250, 1000, math.inf)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_NOT_COUNTED = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))  # white space and the later bytes of a character
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
                np.uint64)


def _repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs twice or more."""
    n = len(words)
    if n < 6:
        return 0
    h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    h ^= h >> np.uint64(29)
    windows = h[:-4] * _MIX[0]
    for k in range(1, 5):
        windows += h[k:n - 4 + k] * _MIX[k]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    inside = np.zeros(n, bool)
    for k in range(5):
        inside[k:n - 4 + k] |= found
    return int(inside.sum())


def _counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            len(text) - len(text.translate(None, _CAPITALS)))


def text_counts(text: Column) -> Column:
    """A struct of COUNTS for each text; a null text has no words."""
    ship_library()

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            table = np.array([_counts(t) for t in as_bytes(texts)], np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(COUNTS))], list(COUNTS))

    return count.asNondeterministic()(text)  # so that a filter on it does not run it again


def _rates(c: Column) -> dict[str, Column]:
    def share(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(c[a], c[b]), F.lit(0.0))

    return {"symbols_per_word": share("n_symbols", "n_words"), "repeated_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"), "capitals": share("n_capitals", "word_chars")}


def _band(c: Column) -> Column:
    band = F.lit(len(BANDS) - 1)
    for i in reversed(range(len(BANDS) - 1)):
        band = F.when(c["n_words"] <= BANDS[i], i).otherwise(band)
    return band


def base_failed(c: Column) -> Column:
    """Under 10 words, or over a fifth of them in repeated passages."""
    return (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])


def proved(rejected: int, good: int, risk: float, doubt: float) -> bool:
    """Whether ``rejected`` of ``good`` texts prove a rejection rate under ``risk``.

    They do if so few rejections had at most the probability ``doubt`` at a rate of ``risk`` (the upper
    Clopper-Pearson bound is then under ``risk``).
    """
    if not good or rejected >= risk * good:
        return False
    log_term = (math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
                + rejected * math.log(risk) + (good - rejected) * math.log1p(-risk))
    term = total = math.exp(log_term)
    for k in range(rejected, 0, -1):
        term *= k * (1 - risk) / ((good - k + 1) * risk)
        total += term
        if term < total * 1e-16:
            break
    return total <= doubt


def learn_cutoffs(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                  doubt: float = 0.05) -> dict[tuple[int, str], float]:
    """The strictest proved cutoff for each (length band, rate); a rate without one rejects nothing in that band.

    ``labels`` marks good texts by ``quality`` 1. With a probability of at least 1 - ``doubt``, all bands together
    keep their false rejection under ``max_false_rejection``: the risk is shared by the rates, the doubt by bands
    and rates, and within a rate cutoffs are tested from the loosest on, until one fails (a fixed sequence needs no
    further correction). Only counts per band reach the driver.
    """
    counts = docs.select("doc_id", text_counts(F.col("text")).alias("c"))
    good = counts.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id").where(~base_failed(F.col("c")))
    rates = _rates(F.col("c"))
    found = good.groupBy(_band(F.col("c")).alias("band")).agg(
        F.count("*").alias("good"), *[F.array(*[F.count_if(rates[r] > x) for x in CUTOFFS[r]]).alias(r) for r in CUTOFFS])
    cutoffs = {}
    for row in found.collect():
        for rate, tried in CUTOFFS.items():
            for cutoff, rejected in zip(tried, row[rate]):
                if not proved(rejected, row["good"], max_false_rejection / len(CUTOFFS),
                              doubt / len(CUTOFFS) / len(BANDS)):
                    break
                cutoffs[row["band"], rate] = cutoff
    return cutoffs


def within_cutoffs(c: Column, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether no rate of a text exceeds the cutoff of its length band."""
    rates, verdict = _rates(c), F.lit(True)
    for (band, rate), cutoff in sorted(cutoffs.items()):
        verdict = verdict & ~((_band(c) == band) & (rates[rate] > cutoff))
    return verdict


def judge_quality(docs: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """One row per document: doc_id, the counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail; repeated rows are judged each for itself; an empty table gives no
    rows; further columns of ``docs`` are ignored.
    """
    c = F.col("c")
    return docs.select("doc_id", text_counts(F.col("text")).alias("c")).select(
        "doc_id", *[c[n].alias(n) for n in COUNTS[:5]], base_failed(c).alias("base_failed"),
        (~base_failed(c) & within_cutoffs(c, cutoffs)).alias("kept"))


def keep_good(docs: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """The rows of ``docs``, all columns as they were, that pass the base rule and the cutoffs."""
    name = free_name(docs, "text_counts")
    c = F.col(name)
    return docs.withColumn(name, text_counts(F.col("text"))).where(
        ~base_failed(c) & within_cutoffs(c, cutoffs)).drop(name)
