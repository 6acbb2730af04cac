"""Text quality by hierarchical empirical Bayes: what a document shows, and what its site and section are like.

A logistic classifier turns measures of a text (symbols, capitals, repetition, word
lengths) into evidence, a log Bayes factor for good against poor.  The rate of good texts
per host and per path within a host comes from grouped sums over all documents, each
shrunk toward the level above by as much as the spread between groups suggests, so a site
with few documents keeps close to the global rate.  Evidence and the path's rate together
give the document's posterior.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written_table

MEASURES = ["symbols", "capitals", "digits", "word_length", "distinct", "log_words", "marked_ends"]


def measures(documents: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, measures of the text); null and blank texts measure 0 throughout."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    listed = documents.select(*keys, text.alias("t"), F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("w"))
    chars = F.greatest(F.char_length("t"), F.lit(1))
    without = lambda signs: (F.char_length("t") - F.char_length(F.translate("t", signs, ""))) / chars
    n = F.greatest(F.size("w"), F.lit(1))
    return listed.select(*keys, (without("|#$%&*@^~<>{}[]\\=_+") * 10).alias("symbols"), without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"), without("0123456789").alias("digits"),
                         (F.char_length("t") / n / 10).alias("word_length"), F.log(F.greatest(F.size(F.array_distinct("w")), F.lit(1)) / n).alias("distinct"), F.log(n).alias("log_words"), (without("!?") * 10).alias("marked_ends"))


def logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def evidence_model(labelled: DataFrame):
    """A function giving the log Bayes factor of good quality for rows of ``measures``; learned from rows with ``quality``."""
    rows = labelled.where("quality in (0, 1)").withColumn("quality", F.col("quality").cast("double"))
    n, good = rows.agg(F.count(F.lit(1)), F.sum("quality")).first()
    if not n or not 0 < good < n:
        raise ValueError("labels of both kinds are needed")
    assemble = VectorAssembler(inputCols=MEASURES, outputCol="measures")
    # Both kinds weigh alike, so the classifier's odds are the Bayes factor itself.
    weighted = assemble.transform(rows).withColumn("weight", F.when(F.col("quality") == 1, n / (2 * good)).otherwise(n / (2 * (n - good))))
    fitted = LogisticRegression(featuresCol="measures", labelCol="quality", weightCol="weight", regParam=1e-4, maxIter=50).fit(weighted)
    return lambda df: fitted.transform(assemble.transform(df)).withColumn("evidence", vector_to_array("rawPrediction")[1]).drop("measures", "rawPrediction", "probability", "prediction")


def shrunk_rates(groups: DataFrame, keys: list[str], above: Column) -> DataFrame:
    """Add ``rate`` to groups with (keys, n, good): the mean of good, shrunk toward ``above``.

    The strength, in documents, is estimated by moments: what the groups' means spread
    beyond sampling says how much a group's own documents count.
    """
    mean = F.col("good") / F.col("n")
    spread = groups.agg(F.sum(F.col("n") * F.pow(mean - above, F.lit(2))), F.sum(above * (1 - above)), F.sum("n"), F.sum(F.col("n") * above * (1 - above))).first()
    between = max(((spread[0] or 0.0) - (spread[1] or 0.0)) / max(spread[2] or 1, 1), 1e-6)
    within = (spread[3] or 0.0) / max(spread[2] or 1, 1)
    strength = min(max(within / between, 1.0), 10_000.0)
    return groups.withColumn("rate", (F.col("good") + strength * above) / (F.col("n") + strength))


def quality_posteriors(documents: DataFrame, labels: DataFrame, host: Column, path: Column, keep_above: float = 0.5) -> DataFrame:
    """(doc_id, host, path, evidence, host_rate, path_rate, quality, keep) of every document.

    ``labels`` holds (doc_id, quality 0 or 1) of some documents.  Other columns are
    ignored.  Null hosts and paths form groups of their own; a null or blank text is judged
    by measures of 0; repeated rows are judged each; an empty table gives no rows.
    """
    keyed = documents.select(F.col("doc_id"), "text", F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit("null")).alias("host"), F.coalesce(F.concat(F.lit("="), path.cast("string")), F.lit("null")).alias("path"))
    measured = written_table(measures(keyed, ["doc_id", "host", "path"]), "text-measures")
    silent = lambda df: df.withColumn("evidence", F.lit(0.0))
    judge = silent if measured.isEmpty() else evidence_model(measured.join(labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"]), "doc_id"))
    judged = judge(measured).select("doc_id", "host", "path", "evidence")
    soft = 1 / (1 + F.exp(-F.col("evidence")))
    paths = written_table(judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(soft).alias("good")), "path-sums")
    n, good = paths.agg(F.sum("n"), F.sum("good")).first()
    overall = F.lit(good / n if n else 0.5)
    hosts = shrunk_rates(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), ["host"], overall)
    rates = shrunk_rates(paths.join(hosts.select("host", F.col("rate").alias("host_rate")), "host"), ["host", "path"], F.col("host_rate"))
    out = judged.join(rates.select("host", "path", "host_rate", F.col("rate").alias("path_rate")), ["host", "path"])
    quality = 1 / (1 + F.exp(-(F.col("evidence") + logit(F.col("path_rate")))))
    strip = lambda c: F.when(F.col(c) != "null", F.substring(c, 2, 1 << 30)).alias(c)
    return out.select("doc_id", strip("host"), strip("path"), "evidence", "host_rate", "path_rate", quality.alias("quality"), (quality >= keep_above).alias("keep"))
