"""Benchmark passages in training documents, through a positional inverted index.

The index holds postings (document, position) of the rarest words of every
benchmark window.  Postings are shifted by the word's place in its window, and
lists that meet at one start make a candidate, which is then compared with the
document's words.  All work is done by Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.joins import keep_matching, sized
from lakemart.session import cut_lineage, read_input

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: all of ASCII but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Postings of so many of a window's rarest words are intersected.
ANCHORS = 2


def word_array(text: Column) -> Column:
    """The words of a text in lower case; an empty array for a null text."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``(window, item_id, words)``: every run of ``size`` words of an item, or all of a shorter one."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_array(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    windows = items.where("size(all) > 0").withColumn("start", F.explode(starts))
    return (
        windows.select("item_id", F.slice("all", F.col("start"), size).alias("words"))
        .distinct()
        .select(F.xxhash64("item_id", "words").alias("window"), "item_id", "words")
    )


def _tokens(docs: DataFrame) -> DataFrame:
    return docs.select("text_key", F.posexplode("words").alias("position", "word"))


def rarest_words(docs: DataFrame, windows: DataFrame, anchors: int = ANCHORS) -> DataFrame:
    """``(window, word, place, anchors)``: each window's rarest words by their count in all documents.

    Windows with a word that no document has are left out, as they occur nowhere.
    """
    places = windows.select("window", F.posexplode("words").alias("place", "word"))
    vocabulary = sized(places.select("word").distinct())
    counts = _tokens(docs).join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("window").orderBy(F.col("n").asc_nulls_first(), "place")
    every = Window.partitionBy("window")
    ranked = places.join(cut_lineage(counts), "word", "left").select(
        "window",
        "word",
        "place",
        F.row_number().over(order).alias("rank"),
        F.count("*").over(every).alias("size"),
        F.count("n").over(every).alias("known"),
    )
    kept = ranked.where((F.col("size") == F.col("known")) & (F.col("rank") <= anchors))
    return kept.select("window", "word", "place", F.least("size", F.lit(anchors)).alias("anchors"))


def positional_index(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Postings ``(word, text_key, position)`` of the anchor words, stored in the shared folder."""
    return cut_lineage(_tokens(docs).join(sized(anchors.select("word").distinct()), "word").distinct())


def phrase_candidates(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(text_key, window, start)`` where all anchor words of a window stand in their places."""
    shifted = index.join(sized(anchors), "word").withColumn("start", F.col("position") - F.col("place"))
    met = shifted.where("start >= 0").groupBy("text_key", "window", "start").agg(F.count("*").alias("n"), F.first("anchors").alias("anchors"))
    return met.where("n = anchors").select("text_key", "window", "start")


def proximity_matches(docs: DataFrame, benchmark: DataFrame, size: int = 10, within: int = 3) -> DataFrame:
    """``(doc_id, item_id, start, shift)``: a window's rarest words near each other, but not in their exact places.

    ``shift`` is by how many words, at most ``within``, the second is off.
    These are leads for a review, such as passages with a word put in or left
    out; ``contaminated_documents`` judges exact phrases only.
    """
    docs = _keyed(docs)
    windows = cut_lineage(benchmark_windows(benchmark, size))
    anchors = cut_lineage(rarest_words(docs, windows, 2))
    shifted = positional_index(docs, anchors).join(sized(anchors), "word").withColumn("start", F.col("position") - F.col("place"))
    shifted = shifted.withColumn("cell", F.floor(F.col("start") / (within + 1)))
    other = shifted.select("text_key", "window", F.col("place").alias("p2"), F.col("start").alias("s2"), F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"))
    near = shifted.join(other, ["text_key", "window", "cell"]).where("place < p2").withColumn("shift", F.col("s2") - F.col("start"))
    near = near.where((F.col("shift") != 0) & (F.abs("shift") <= within)).join(windows.select("window", "item_id"), "window")
    return docs.select("doc_id", "text_key").join(near, "text_key").select("doc_id", "item_id", "start", "shift")


def _keyed(docs: DataFrame) -> DataFrame:
    # a candidate is always verified on the text itself, so a shared key can't cause a wrong hit
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_array(F.col("text")).alias("words"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark window occurs."""
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    hit = contaminated_documents(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark, size)
    return keep_matching(keyed, cut_lineage(hit.where("contaminated").select(F.col("doc_id").alias("_key")).distinct()), "_key", "left_anti").drop("_key")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items, items_sha256, contaminated)`` per row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A window is ``size`` consecutive words of a benchmark item, or all
    words of a shorter one; ``n_hit`` counts the document's words inside any
    occurrence of a window, and ``items`` lists the items that occur.

    Null and empty texts have no words and no hits; so do items without words.
    Repeated rows and ids each get their own row.  An empty benchmark leaves all
    documents clean.  Other columns of both tables are ignored.
    """
    docs = _keyed(docs)
    windows = cut_lineage(benchmark_windows(benchmark, size))
    anchors = cut_lineage(rarest_words(docs, windows))
    candidates = phrase_candidates(positional_index(docs, anchors), anchors).join(sized(windows), "window")
    # at most one candidate per word of the text and window that begins there
    places = cut_lineage(
        candidates.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "words", "item_id"))).alias("places"))
    )
    keys = places.select("text_key")
    clean = keep_matching(docs, keys, "text_key", "left_anti").withColumn("hits", F.array().cast("array<struct<start:int,words:array<string>,item_id:string>>"))
    matches = F.filter("places", lambda p: F.slice("words", p["start"] + 1, F.size(p["words"])) == p["words"])
    marked = keep_matching(docs, keys, "text_key").join(places, "text_key").withColumn("hits", matches)

    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda done, hit: F.struct(
            F.greatest(done["stop"], hit["start"] + F.size(hit["words"])).alias("stop"),
            (done["n"] + F.greatest(hit["start"] + F.size(hit["words"]) - F.greatest(done["stop"], hit["start"]), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )
    columns = ["doc_id", F.size("words").cast("long").alias("n_words")]
    found = marked.select(*columns, covered.alias("n_hit"), F.array_sort(F.array_distinct(F.col("hits.item_id"))).alias("items"))
    none = clean.select(*columns, F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    return found.unionByName(none).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        "items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents against all benchmark items, in windows of ten words."""
    return contaminated_documents(read_input(spark, source_dir, "documents"), read_input(spark, source_dir, "benchmark")).drop("items")
