"""Benchmark passages found in documents by spaced seeds, even where some of their words were replaced.

A seed is a mask over neighbouring words: the hash of the words it selects ignores those it skips. Where a document
and a benchmark item share a seed, the two are laid over each other and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import once, stored, with_row_ids, without_rows

#: The word offsets that each mask selects. Together they find every passage of 8 to 20 words with a fifth of its words
#: replaced, wherever those are.
MASKS = ((0, 1, 2, 3), (0, 1, 4, 5))
#: Benchmark words searched for at once; a larger benchmark is searched for in further blocks.
BLOCK_WORDS = 200_000


def words(text: Column) -> Column:
    """The words of a text: runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(found: Column, at: Column) -> Column:
    """The hash under each mask laid at a word; null where the mask reaches beyond the text."""
    return F.array(*[F.when(at + mask[-1] < F.size(found), F.xxhash64(F.lit(m), *[F.get(found, at + o) for o in mask]))
                     for m, mask in enumerate(MASKS)])


def _positions(found: Column) -> Column:
    return F.sequence(F.lit(0), F.size(found) - 1)


def _best_window(length: Column) -> Column:
    """The most equal words in ``length`` neighbouring ones, from the running sums of equal words."""
    last = F.size("sums") - 1
    return F.array_max(F.transform(F.sequence(F.lit(0), F.greatest(last - length, F.lit(0))), lambda i: F.get(
        "sums", F.least(i + length, last)) - F.get("sums", i)))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 4, window: int = 20,
                  similarity: float = 0.8) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, start, n_words, n_equal.

    A document overlaps an item if, in some ``window`` consecutive words of it (all, if it has fewer), at least the
    share ``similarity`` stands in the document in the same places; of an item under 8 words, all must. ``start`` is the
    word of the document where the item's first word would stand (negative if that was cut off), ``n_words`` the length
    of the best window and ``n_equal`` the equal words in it; there is one row for each document and item, the best.

    Items under ``min_words`` words are no passages, but words that any text may hold, and are not searched; four are the
    fewest that a seed finds. Null and empty texts have no words. Rows that repeat a doc_id count as one document. Empty
    tables give no rows; other columns are ignored.
    """
    items = stored(benchmark.select("item_id", words(F.col("text")).alias("item")).where(
        F.size("item") >= max(4, min_words)).distinct().withColumn("key", F.xxhash64("item_id", "item")), "benchmark-items")
    blocks = int((items.agg(F.sum(F.size("item"))).first()[0] or 0) // BLOCK_WORDS) + 1
    text = docs.where("text IS NOT NULL").select("doc_id", once(words(F.col("text"))).alias("words")).where(F.size("words") > 0)
    found = text.select("doc_id", "words", F.explode(_positions(F.col("words"))).alias("at")).select(
        "doc_id", "words", "at", F.explode(_seeds(F.col("words"), F.col("at"))).alias("seed"))
    # A hit takes along the words around it: those of all windows that hold a seed of its stretch.
    first = F.greatest(F.floor(F.col("at") / window).cast("int") * window - window + 1, F.lit(0))
    hits = None
    for block in range(blocks):
        seeds = items.select("key", "item", F.explode(_positions(F.col("item"))).alias("item_at")).where(
            F.pmod(F.xxhash64("key", "item_at"), F.lit(blocks)) == block).select(
            "key", "item_at", F.explode(_seeds(F.col("item"), F.col("item_at"))).alias("seed")).where("seed IS NOT NULL")
        # About BLOCK_WORDS positions at most, whatever the size of the benchmark or of one item.
        some = found.join(F.broadcast(seeds), "seed").select(
            "doc_id", "key", (F.col("at") - F.col("item_at")).alias("start"), first.alias("first"),
            F.slice("words", first + 1, 3 * window).alias("around")).distinct()
        hits = some if hits is None else hits.unionByName(some)
    hits = stored(hits, "seed-hits").join(items, "key")

    length = F.least(F.size("item"), F.lit(window))
    # The stretch of the item that lies over the words around the hit.
    at = F.col("first") - F.col("start")
    equal = F.zip_with(F.slice("around", F.greatest(-at, F.lit(0)) + 1, F.size("item")),
                       F.slice("item", F.greatest(at, F.lit(0)) + 1, 3 * window),
                       lambda a, b: F.when(a == b, 1).otherwise(0))
    # Running sums: the equal words of a window are the difference of two.
    sums = F.aggregate(equal, F.array(F.lit(0)), lambda s, e: F.array_append(s, F.element_at(s, -1) + e))
    needed = F.when(F.col("n_words") < 8, F.col("n_words")).otherwise(similarity * F.col("n_words"))
    return hits.select("doc_id", "item_id", "start", length.alias("n_words"), once(sums).alias("sums")).select(
        "doc_id", "item_id", "start", "n_words", once(_best_window(F.col("n_words"))).alias("n_equal")).where(
        F.col("n_equal") >= needed).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_equal", "n_words", "start")).alias("best")).select(
        "doc_id", "item_id", "best.start", "best.n_words", "best.n_equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they were, whose text overlaps no benchmark item, whatever their doc_id."""
    rows, row = with_row_ids(docs)
    found = find_overlaps(rows.select(F.col(row).alias("doc_id"), "text"), benchmark)
    overlapping = stored(found.select(F.col("doc_id").alias(row)).distinct(), "overlapping")
    return without_rows(rows, overlapping, row).select(docs.columns)
