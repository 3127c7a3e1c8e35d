"""Benchmark passages in training text, found with a positional inverted index.

Benchmark items are cut into windows of consecutive words. The words that are
rarest in the training text, a few for each window, are looked up in an index
of postings: word, document, position and the words around it. Shifting each
list by the word's place in the window turns postings into possible starts.
Starts that all lists share are matches once the surrounding words agree;
words that only meet nearby give proximity matches. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.repeats import keyed
from threadlens.llm.tables import staged

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words: all of ASCII but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands behind a document's last word; its posting gives the document's length.
_END = "\x00"


def words(text: Column) -> Column:
    """A text's words, with A-Z as a-z; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _LETTERS, _LETTERS.lower())
    return F.array_remove(F.split(lower, _BETWEEN), "")


def benchmark_windows(items: DataFrame, length: int, item_col: str, text_col: str) -> DataFrame:
    """Each window's words and key with the items that hold it; a shorter item is one window."""
    rows = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    rows = rows.select("item", "w", F.explode(starts).alias("at"))
    rows = rows.select("item", F.slice("w", F.col("at"), length).alias("phrase")).distinct()
    return rows.withColumn("window", F.xxhash64("phrase"))


def rarest_terms(phrases: DataFrame, counts: DataFrame, lists: int) -> DataFrame:
    """The ``lists`` rarest distinct words of each phrase, each with its place and rank.

    ``others`` holds the phrase's other chosen words.
    """
    terms = phrases.select("window", "phrase", F.posexplode("phrase").alias("offset", "term"))
    terms = terms.groupBy("window", "phrase", "term").agg(F.min("offset").alias("offset"))
    terms = terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("window").orderBy("n", F.length("term").desc(), "term"))
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= lists)
    every = F.collect_set("term").over(Window.partitionBy("window"))
    return terms.select("window", "term", F.size("phrase").alias("length"), "offset", "rank", F.size(every).alias("lists"),
                        F.array_remove(every, F.col("term")).alias("others"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, lists: int = 2,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie inside a passage of ``length`` benchmark words.

    Returns id, text_key, n_words, n_hit (words inside any match), items (ids
    of the items matched, sorted as text), n_near (benchmark windows without a
    match whose rarest words occur fewer than ``length`` words apart) and
    contaminated, a row for each distinct id and text. Null and empty
    texts have no words and no match, as has every document if there are no
    items. An item without an id marks words but is not listed.
    """
    rows = keyed(docs, id_col, text_col)
    windows = staged(benchmark_windows(items, length, item_col, item_text_col), "windows")
    phrases = windows.select("window", "phrase").distinct()
    # Tables of benchmark words are written first, so Spark knows their size and can keep them map-side.
    vocabulary = staged(phrases.select(F.explode("phrase").alias("term")).distinct(), "vocabulary")
    counts = rows.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    terms = staged(rarest_terms(phrases, counts, lists), "terms")

    end = docs.sparkSession.range(1).select(F.lit(_END).alias("term"))
    wanted = staged(terms.select("term").distinct().unionByName(end), "vocabulary")
    split = rows.select("id", "text_key", F.concat(words(F.col("text")), F.array(F.lit(_END))).alias("w"))
    index = split.select("id", "text_key", "w", F.posexplode("w").alias("pos", "term")).join(wanted, "term")
    around = F.when(F.col("term") != _END, F.slice("w", F.greatest(F.col("pos") - length + 2, F.lit(1)), 2 * length - 1))
    index = staged(index.select("term", "id", "text_key", "pos", around.alias("around")), "postings")

    starts = index.join(terms, "term").withColumn("start", F.col("pos") - F.col("offset"))
    first = F.greatest(F.col("pos") - length + 1, F.lit(0))
    seen = F.slice("around", F.greatest(F.col("start") - first + 1, F.lit(1)), F.col("length"))
    agrees = (F.col("start") >= 0) & (F.xxhash64(seen) == F.col("window"))
    meets = (F.col("rank") == 1) & (F.col("lists") > 1) & (F.size(F.array_except("others", "around")) == 0)
    place = ["id", "text_key", "window"]
    starts = starts.select(*place, "start", "lists", "term", "length", agrees.alias("agrees"),
                           meets.alias("meets"), F.when(agrees, seen).alias("phrase")).where("agrees or meets")
    starts = staged(starts, "starts")
    exact = starts.where("agrees").join(phrases, ["window", "phrase"], "left_semi").groupBy(*place, "start", "length", "lists").agg(F.count_distinct("term").alias("met"))
    exact = staged(exact.where("met = lists"), "matches")

    span = Window.partitionBy("id", "text_key").orderBy("start", "length")
    reached = F.coalesce(F.max(F.col("start") + F.col("length")).over(
        span.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = exact.select("id", "text_key", "start", "length").distinct()
    new = F.greatest(F.col("start") + F.col("length") - F.greatest("start", reached), F.lit(0))
    hit = spans.withColumn("new", new).groupBy("id", "text_key").agg(F.sum("new").alias("n_hit"))
    listed = exact.select(*place).distinct().join(windows, "window").groupBy("id", "text_key").agg(
        F.array_sort(F.collect_set("item")).alias("items"))

    near = starts.where("meets").select(*place).distinct().join(exact.select(*place).distinct(), place, "left_anti")
    near = near.groupBy("id", "text_key").agg(F.count(F.lit(1)).alias("n_near"))

    out = index.where(F.col("term") == _END).select("id", "text_key", F.col("pos").cast("long").alias("n_words")).distinct()
    for part in (hit, listed, near):
        other = part.withColumnsRenamed({"id": "_id", "text_key": "_key"})
        out = out.join(other, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
        out = out.drop("_id", "_key")
    return out.select("id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                      F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
