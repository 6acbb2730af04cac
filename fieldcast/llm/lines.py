"""Line-first cleaning of texts: failing lines go, and so does a text that loses too much to them.

Every line is judged alone: by its ending, by the separators of a menu, by stuffed symbols
and by phrases that sites print on every page.  Whole texts are judged by their length and by how
much of them repeats itself.  All of it is column expressions over one row, so texts are read
once, never move between tasks, and a long one costs in proportion to its length.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a longest run without space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a row that count as a repetition when found twice.
WINDOW = 5

#: Words from which on a line is a paragraph, whatever it ends with.
LONG = 30
#: The end of a sentence in the scripts that mark one, with closing quotes and brackets after it.
SENTENCE_END = r"[.!?:;…。！？।؟۔][\"'”’»)\]\s]*$"
#: What stands between the entries of a menu or a breadcrumb trail.
SEPARATOR = r"[|»›•·]|\s[>/]\s"
#: Phrases of page frames, in any case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "javascript is disabled", "privacy policy", "terms of use", "terms of service",
    "lorem ipsum", "subscribe to our newsletter", "sign up for our newsletter", "click here to", "skip to content", "powered by", "share on facebook", "read more",
)


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def count_of(text: Column, signs: str) -> Column:
    """How many characters of ``text`` are one of ``signs``."""
    return F.length(text) - F.length(F.translate(text, signs, ""))


def line_fault(line: Column, n_words: Column, n_symbols: Column, framed: Column, max_symbols: float = 0.1) -> Column:
    """The first rule that a line breaks: boilerplate, navigation, symbols or punctuation; null if none.

    ``framed`` says whether any phrase of BOILERPLATE occurs in the text at all.  A line
    without words breaks no rule, and a line of LONG words or more need not end like a sentence.
    """
    return (F.when(n_words == 0, F.lit(None))
            .when(framed & F.lower(line).rlike("|".join(BOILERPLATE)), "boilerplate")
            # Entries of a menu have a few words each.
            .when(F.regexp_count(line, F.lit(SEPARATOR)) * 6 >= F.greatest(n_words, F.lit(12)), "navigation")
            .when(n_symbols > n_words * max_symbols, "symbols")
            .when((n_words < LONG) & ~F.right(line, F.lit(8)).rlike(SENTENCE_END), "punctuation"))


def _repeated(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``words``: those in windows of WINDOW words that the text holds twice or more.

    Windows compare by 64-bit hashes.  They are sorted only in a text where some repeat.
    Every column here is read several times by the next step, so that Spark keeps it instead of
    computing it again for every element.
    """
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    at = lambda i, k: F.get("hashes", i + k)
    rows = rows.withColumn("windows", F.slice(F.transform("hashes", lambda h, i: F.xxhash64(h, *[at(i, k) for k in range(1, WINDOW)])), 1,
                                              F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = lambda x, i: (x["h"] == F.get("ordered", i - 1)["h"]) | (x["h"] == F.get("ordered", i + 1)["h"])
    found = F.array_sort(F.transform(F.filter("ordered", lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"].cast("long")))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last"))
    covered = F.aggregate(found, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW).cast("long"), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("hashes", "windows", "ordered")


def cleaned_lines(documents: DataFrame, min_words: int = 10, max_repeated: int = 20, min_kept: float = 0.5) -> DataFrame:
    """Every document's counts, its text without failing lines, and the verdict.

    Columns: doc_id; n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier one) and n_repeat_words of the text as it was; base_failed for a text of fewer than ``min_words``
    words or with more than ``max_repeated`` percent of them in repeated windows; faults, the
    number of lines lost to each rule; n_kept_words and cleaned, what is left; and kept, false if
    base_failed or if less than ``min_kept`` of the words are left.

    Needs doc_id and text; other columns are ignored.  A null, empty or blank text has no words
    and is not kept; repeated rows are judged each; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    low = F.lower("text")
    rows = documents.select("doc_id", text.alias("text")).withColumn("framed", reduce(or_, [F.contains(low, F.lit(p)) for p in BOILERPLATE]))
    rows = _repeated(rows.withColumn("words", words(F.col("text"))))
    counted = F.transform(F.split("text", "\n"), lambda x: F.struct(x.alias("line"), F.regexp_count(x, F.lit(WORD)).alias("n"), count_of(x, SYMBOLS).alias("symbols")))
    judged = F.transform(counted, lambda x: F.struct(x["line"], x["n"], x["symbols"], line_fault(x["line"], x["n"], x["symbols"], F.col("framed")).alias("fault")))
    rows = rows.withColumns({"n_words": F.size("words").cast("long"), "lines": judged})
    rows = rows.withColumn("worded", F.transform(F.filter("lines", lambda x: x["n"] > 0), lambda x: x["line"]))
    total = lambda value: F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + value(x))
    lost = lambda rule: F.size(F.filter("lines", lambda x: x["fault"] == rule)).cast("long").alias(rule)
    rows = rows.select(
        "doc_id", "n_words", F.length(F.translate("text", _SPACES, "")).cast("long").alias("word_chars"), total(lambda x: x["symbols"]).alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))).alias("base_failed"),
        F.struct(*map(lost, ("boilerplate", "navigation", "symbols", "punctuation"))).alias("faults"),
        total(lambda x: F.when(x["fault"].isNull(), x["n"]).otherwise(0)).alias("n_kept_words"),
        F.array_join(F.transform(F.filter("lines", lambda x: x["fault"].isNull()), lambda x: x["line"]), "\n").alias("cleaned"))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("n_kept_words") >= min_kept * F.col("n_words")))
