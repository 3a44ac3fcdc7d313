"""Finding benchmark items inside documents.

An item can start anywhere in a document, so documents are compared in windows as
long as the item.  Only windows that share a run of five words with some item are
looked at.  A window similar to an item shares most of its runs, and so at least one of
its few rarest, whichever words were changed: windows and items that share one of those
are compared by their five-word shingles, each weighted by its number of occurrences.

Words are runs of letters and digits in lower case: changed punctuation or capitals
hide nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import let
from tallyhouse.operators.materialize import materialize

SHINGLE = 5


def plain_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(words: Column, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` words, in order; of the whole sequence when it is shorter."""

    def runs(w: Column) -> Column:
        first = F.slice(w, F.lit(1), F.greatest(F.size(w) - size + 1, F.least(F.size(w), F.lit(1))))
        return F.transform(first, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]))

    return let(words, runs)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays in which an item weighs as much as it occurs."""

    def occurrences(items: Column, x: Column) -> Column:
        return F.size(F.filter(items, lambda y: y == x))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(occurrences(a, x), occurrences(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def rare_runs(items: DataFrame, similarity: float) -> DataFrame:
    """The runs (``run``) of each ``item`` of which every window at ``similarity`` or more has at least one.

    Such a window shares at least that part of the item's runs, so all but the rest can be left out, and one more has
    to stay.  Those that the fewest items have stay.
    """
    runs = items.select("item", "n_words", F.explode("item").alias("run"))
    common = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    needed = F.ceil(F.size("item") * F.lit(similarity) - 1e-9)
    place = F.row_number().over(Window.partitionBy("item", "n_words").orderBy("n", "run"))
    return runs.join(common, "run").withColumn("place", place).where(F.col("place") <= F.size("item") - needed + 1).select("item", "n_words", "run").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it holds: the most similar window, the first on a tie.

    Columns: ``doc_id``, ``item_id``, ``start`` (words before the window), ``n_words`` and ``similarity``.  Texts that
    are null or have no words hold nothing and are held by nothing; repeated rows count once; rows with one ``doc_id``
    are searched each for itself and reported together.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = materialize(items.select("item_id", F.size("words").alias("n_words"), shingles(F.col("words")).alias("item")).distinct())
    runs = materialize(items.select("n_words", F.posexplode("item").alias("offset", "run")).distinct())

    def places(size: int) -> DataFrame:
        return docs.select("doc_id", F.posexplode(shingles(plain_words(F.col("text")), size)).alias("at", "run"))

    seen = places(SHINGLE)
    for r in items.where(F.col("n_words") < SHINGLE).select("n_words").distinct().collect():
        seen = seen.unionByName(places(r["n_words"]))  # such items are a single run, as long as the item
    starts = materialize(seen.join(runs, "run").select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "n_words").distinct())

    texts = docs.select("doc_id", "text").join(starts.select("doc_id").distinct(), "doc_id", "left_semi")
    listed = texts.select("doc_id", plain_words(F.col("text")).alias("words")).join(starts, "doc_id")
    cut = listed.select("doc_id", "start", "n_words", F.slice("words", F.col("start") + 1, F.col("n_words")).alias("words")).where(F.size("words") > 0)
    windows = materialize(cut.select("doc_id", "start", "n_words", shingles(F.col("words")).alias("window")))

    rare = rare_runs(items.select("item", "n_words").distinct(), similarity)
    known = windows.select("window", "n_words").distinct().select("window", "n_words", F.explode(F.array_distinct("window")).alias("run"))
    near = known.join(rare, ["n_words", "run"]).select("window", "n_words", "item").distinct()
    near = near.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item"))).where(F.col("similarity") >= similarity)
    scored = windows.join(near, ["window", "n_words"]).join(items, ["item", "n_words"])
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("s"), "n_words")).alias("w"))
    return best.select("doc_id", "item_id", (-F.col("w.s")).alias("start"), "w.n_words", "w.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    return docs.join(contaminated(docs, benchmark, **settings).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
