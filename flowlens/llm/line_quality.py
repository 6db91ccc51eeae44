"""Quality rules for documents: measures of each text, and lines that a host repeats.

Menus, notices and footers recur over a host's documents. Lines are hashed
after normalising, the documents of a host that hold each are counted, and
lines above the limit are removed; a document that loses most of its words is
rejected. All work is in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOL = "[#*$%&|<>]"
REPEAT_WORDS = 8
#: A line is removed if more than this share of a host's documents hold it ...
MAX_SHARE = 0.1
#: ... and no fewer documents than this.
MIN_DOCUMENTS = 20
#: A document is rejected if it keeps less than this share of its words.
MIN_KEPT = 0.5


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of eight words that the text holds more than once."""
    count = F.size(words)
    windows = F.when(count >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(1), F.greatest(count - REPEAT_WORDS + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WORDS))))

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(order, spread))

    def spread(order: Column) -> Column:
        last = F.size(order) - 1
        twice = F.filter(order, lambda w, i: (
            ((i > 0) & (w["hash"] == F.get(order, i - 1)["hash"])) | ((i < last) & (w["hash"] == F.get(order, i + 1)["hash"]))))
        return _let(F.sort_array(F.transform(twice, lambda w: w["at"])), total)

    def total(places: Column) -> Column:
        step = lambda p, i: F.coalesce(F.least(F.get(places, i + 1) - p, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS))
        return F.aggregate(F.transform(places, step), F.lit(0), lambda a, b: a + b)

    return F.coalesce(_let(windows, covered), F.lit(0)).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of word and line counts of a whole text; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def _lines(text: Column) -> Column:
    """The hash of every line with a word, in lower case with single spaces and digits as 0, and its words."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09\\x0B-\\x0D]+", " "), "[0-9]", "0")
    full = F.filter(F.transform(F.split(plain, "\n"), F.trim), lambda line: line != "")
    return F.transform(full, lambda line: F.struct(F.xxhash64(line).alias("line"), F.size(F.split(line, " ")).alias("words")))


def judge_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    max_share: float = MAX_SHARE, min_documents: int = MIN_DOCUMENTS, min_kept: float = MIN_KEPT) -> DataFrame:
    """``(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, removed_words, base_failed, kept)``.

    A document fails the base rules with under 20 words, or if over 30 % of its
    words lie in repeated runs. It is also not kept if more than
    ``1 - min_kept`` of its words are in lines that its host repeats. Documents
    without a host form one. Only numbers are shuffled, never texts. Rows that
    repeat a key are judged one by one.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                                   text_measures(F.col(text)).alias("measures"), _lines(F.col(text)).alias("lines")))
    held = rows.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    limits = rows.groupBy("host").agg(F.greatest(F.count("*") * F.lit(max_share), F.lit(min_documents - 1)).alias("limit"))
    common = (held.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
              .join(limits, "host").where("documents > limit").select("host", "line"))
    removed = (rows.select("row", "host", F.explode("lines").alias("at")).select("row", "host", "at.*")
               .join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed_words")))
    judged = rows.select("row", "key", "measures.*").join(removed, "row", "left").drop("row").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    depleted = F.col("n_words") - F.col("removed_words") < min_kept * F.col("n_words")
    return (judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~depleted)
            .withColumnRenamed("key", key))
