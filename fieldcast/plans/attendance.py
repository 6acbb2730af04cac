"""Feature jobs over the attendance tables (history, rates, sessions, parsing, calendar).

Every job takes a Spark session and the folder holding the tables and returns a lazy
DataFrame.  History-derived features only ever look at events strictly before the
row's day; smoothed rates are fitted on the labelled history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import LABELS
from ..functions.dates import calendar_parts, elapsed_days
from ..functions.lists import first_item, join_items
from ..functions.numeric import log1p_or_null
from ..operators import history as hist
from ..operators import rates
from ..operators import sessions
from ..operators.joins import join_null_safe
from ..operators.ranking import row_numbers
from ..session import run_folder
from ..sources.tables import read_table
from .inputs import attendance, attendance_with_rows

GEO_LEVELS = {"cnt": "county", "sub": "subcounty", "wrd": "ward"}


def base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall label means and the average parsed topic count over the history table."""
    prior, _, _ = attendance(spark, data_dir)
    return rates.base_rates_table(prior)


def group_smoothed_rates(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    """Smoothed adoption rate of each row's farmer group, fitted on the history."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    g = rates.global_means(prior)
    fitted = rates.fit_key_rates(prior, {"group": "group_name"}, g, k=k)
    out = rates.apply_key_rates(rows, fitted, "group", "group_name",
                                {lab: f"group_{rates.short(lab)}_rate" for lab in LABELS}, g)
    return out.select("ID", *[f"group_{rates.short(lab)}_rate" for lab in LABELS])


def geo_smoothed_rates(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    """County, subcounty and ward rates, each shrunk toward the overall mean (not its parent)."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    g = rates.global_means(prior)
    fitted = rates.fit_key_rates(prior, GEO_LEVELS, g, k=k)
    out = rows
    names = []
    for prefix, col in GEO_LEVELS.items():
        mapping = {lab: f"{prefix}_{rates.short(lab)}_rate" for lab in LABELS}
        out = rates.apply_key_rates(out, fitted, prefix, col, mapping, g)
        names += list(mapping.values())
    return out.select("ID", *names)


def trainer_list_rates(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    """Smoothed rates of the listed trainers, reduced over known trainers per row."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    g = rates.global_means(prior)
    fitted = rates.fit_item_rates(prior, "trainers", g, k=k, shared_count=True)
    out = rates.item_rate_summary(rows, fitted, "trainers", g, "trainer", unseen_as_prior=False,
                                  spread_labels=[LABELS[0]], max_labels=[LABELS[0]])
    return out.select("ID", "trainer_07_rate", "trainer_90_rate", "trainer_120_rate",
                      "trainer_07_max", "trainer_07_std")


def topic_list_rates(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    """Smoothed rates of the listed topics; unseen topics count at the overall rate."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    g = rates.global_means(prior)
    fitted = rates.fit_item_rates(prior, "topics", g, k=k, shared_count=False)
    return rates.item_rate_summary(rows, fitted, "topics", g, "topic", unseen_as_prior=True)


def geo_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(1 + share)`` of county, subcounty and ward among training rows; unseen gives 0."""
    _, train, _, rows = attendance_with_rows(spark, data_dir)
    cols = ["county", "subcounty", "ward"]
    out = rates.apply_frequency(rows, rates.frequency_table(train, cols), cols)
    return out.select("ID", *[f"{c}_freq" for c in cols])


def topic_attendance_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed topic of every history row (a null row for an empty list)."""
    prior, _, _ = attendance(spark, data_dir)
    return prior.select("ID", F.posexplode_outer("topics").alias("position", "topic"), *LABELS).select(
        "ID", F.col("position").cast("int"), "topic", *LABELS)


def _history(spark: SparkSession, data_dir: str, recent_n: int = 0) -> DataFrame:
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    return hist.history_features(rows, prior, recent_n=recent_n)


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, means, sample spreads and sums of the farmer's strictly earlier labelled events."""
    cols = ["ID", "num_prior"]
    for lab in LABELS:
        h = rates.short(lab)
        cols += [f"prior_adopt_{h}", f"prior_adopt_{h}_std", f"prior_adopt_{h}_sum"]
    return _history(spark, data_dir).select(*cols, "prior_has_topic", "first_prior_day", "last_prior_day")


def recent_adoption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption over the farmer's last three strictly earlier events (by day, then ID)."""
    return _history(spark, data_dir, recent_n=3).select("ID", *[f"recent_adopt_{rates.short(l)}" for l in LABELS])


def recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log days since the last and first earlier events and trainings per 30 days."""
    return _history(spark, data_dir).select("ID", "log_days_since_last", "log_days_since_first", "training_freq")


def adoption_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency and acceleration of earlier adoption, a history flag and history size x topic count."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    h = hist.history_features(rows, prior, recent_n=0).join(rows.select("ID", F.size("topics").alias("_nt")), "ID")
    return h.select(
        "ID",
        (F.col("prior_adopt_90") - F.col("prior_adopt_07")).alias("adopt_consistency"),
        (F.col("prior_adopt_120") - F.col("prior_adopt_90")).alias("adopt_accel"),
        (F.col("num_prior") > 0).cast("int").alias("has_history"),
        (F.col("num_prior") * F.col("_nt")).cast("long").alias("num_prior_x_topics"))


def topic_repeat_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a row's distinct topics already met in the farmer's strictly earlier events."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    return hist.topic_repeat_ratio(rows, prior)


def earlier_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a row and a strictly earlier history event of the same farmer."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    return hist.earlier_event_pairs(rows, prior)


def lifetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history farmer profile, ignoring time order."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    return hist.lifetime_profile(rows, prior)


def session_peer_stats(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    """Smoothed adoption of same-session peers in the history, for train and test rows."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    g = rates.global_means(prior)
    out = sessions.session_peer_stats(rows, prior, g, k=k)
    return out.select("ID", "sess_07_mean", "sess_07_sum", "sess_90_mean", "sess_90_sum",
                      "sess_120_mean", "sess_120_sum", "sess_n")


def pooled_session_stats(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    """Session peer adoption for rows to score, pooling history and labelled training rows."""
    prior, train, test = attendance(spark, data_dir)
    g = rates.global_means(prior)
    return sessions.pooled_session_stats(test, prior, train, g, k=k)


def history_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, rows with earlier farmer history, rows whose session occurs in history."""
    prior, _, _, rows = attendance_with_rows(spark, data_dir)
    first = prior.where(F.col("day").isNotNull()).groupBy("farmer_name").agg(F.min("day").alias("_first"))
    known = (prior.groupBy("session_key").agg(F.count(LABELS[0]).alias("_n"))
             .where(F.col("_n") > 0).select("session_key", F.lit(True).alias("_sess")))
    j = join_null_safe(rows.select("split", "farmer_name", "day", "session_key"), first, ["farmer_name"], "left")
    j = j.join(known, "session_key", "left")
    return j.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_first") < F.col("day")).alias("with_history"),
        F.count_if(F.coalesce(F.col("_sess"), F.lit(False))).alias("with_session"))


def elapsed_training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed days from the first training date to the training day, times of day included, and its log."""
    _, _, _, rows = attendance_with_rows(spark, data_dir)
    d = F.coalesce(elapsed_days("training_day", "first_training_date"), F.lit(0)).cast("long")
    return rows.select("ID", d.alias("days_since_first_training"),
                       log1p_or_null(d).alias("log_days_since_first_training"))


def attendance_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The three attendance tables as one normalised table with a split tag.

    The table is written as Parquet to ``out_path``, or to a new run folder, and read back.
    """
    prior, train, test = attendance(spark, data_dir)
    cols = ["ID", "split", "farmer_name", F.col("day").alias("training_day"),
            F.col("first_day").alias("first_training_date"), "trainers", "topics", *LABELS]
    parts = [prior.withColumn("split", F.lit("prior")).withColumn("first_day", F.lit(None).cast("date")),
             train.withColumn("split", F.lit("train")),
             test.withColumn("split", F.lit("test")).withColumns({lab: F.lit(None).cast("int") for lab in LABELS})]
    out = parts[0].select(*cols).unionByName(parts[1].select(*cols)).unionByName(parts[2].select(*cols))
    path = out_path or run_folder(spark, "attendance-ingest")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parse_attendance_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trainer and topic lists, first trainer, list sizes and joined topic text."""
    _, _, _, rows = attendance_with_rows(spark, data_dir)
    return rows.select("ID", "trainers", "topics", first_item("trainers").alias("first_trainer"),
                       F.size("trainers").alias("num_trainers"), F.size("topics").alias("num_topics"),
                       join_items("topics").alias("topics_text"))


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session key (parsed day or NaT, ``||``, first trainer) of every attendance row."""
    prior, train, test = attendance(spark, data_dir)
    parts = [df.select("ID", F.lit(s).alias("split"), "session_key")
             for df, s in ((prior, "prior"), (train, "train"), (test, "test"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, Monday-0 weekday, year, quarter and ISO week of the training day; three parts of the first date."""
    _, _, _, rows = attendance_with_rows(spark, data_dir)
    td = calendar_parts("day", "td")
    ftd = calendar_parts("first_day", "ftd", ("month", "dayofweek", "year"))
    return rows.select("ID", *[c.alias(n) for n, c in td.items()], *[c.alias(n) for n, c in ftd.items()])


CATEGORY_COLUMNS = ["gender", "age", "registration", "county", "subcounty", "ward", "group_name"]


def category_code_table(frames: list[DataFrame], columns: list[str], null_token: str = "nan") -> DataFrame:
    """Codes from 0 in code-point order over the union of the frames' values; null is the level ``null_token``."""
    stacked = None
    for df in frames:
        part = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(null_token)).alias("value"))
            for c in columns])).alias("_kv")).select("_kv.column_name", "_kv.value")
        stacked = part if stacked is None else stacked.unionByName(part)
    domain = stacked.distinct()
    coded = row_numbers(domain, [F.col("value")], ["column_name"], "_rn")
    return coded.select("column_name", "value", (F.col("_rn") - 1).cast("int").alias("code"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the category columns fitted on train and test values together."""
    _, train, test = attendance(spark, data_dir)
    return category_code_table([train, test], CATEGORY_COLUMNS)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, positives and positive rate of the 7-day label per labelled table."""
    out = None
    for name, split in (("prior_attendance", "prior"), ("train_attendance", "train")):
        df = read_table(spark, data_dir, name)
        part = df.agg(F.count(F.lit(1)).alias("rows"), F.count(LABELS[0]).alias("labelled"),
                      F.count_if(F.col(LABELS[0]) == 1).alias("positives")).select(F.lit(split).alias("split"), "*")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("positive_rate", F.try_divide(F.col("positives"), F.col("labelled")))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio and balanced class weights per horizon from labelled training rows."""
    train = read_table(spark, data_dir, "train_attendance")
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(rates.short(lab)).alias("horizon"), F.col(lab).alias("label")) for lab in LABELS])).alias("_hl"))
    counts = (stacked.select("_hl.horizon", "_hl.label").where(F.col("label").isNotNull())
              .groupBy("horizon").agg(F.count_if(F.col("label") == 0).alias("q"),
                                      F.count_if(F.col("label") == 1).alias("p")))
    rows = counts.select("horizon", "p", "q", F.explode(F.array(F.lit(0), F.lit(1))).alias("label"))
    cnt = F.when(F.col("label") == 1, F.col("p")).otherwise(F.col("q"))
    return rows.select(
        "horizon", F.col("label").cast("int"), cnt.cast("long").alias("rows"),
        F.when(F.col("label") == 1, F.col("q") / F.greatest(F.col("p"), F.lit(1))).otherwise(F.lit(1.0)).alias("ratio_weight"),
        F.try_divide((F.col("p") + F.col("q")).cast("double"), (F.lit(2) * cnt).cast("double")).alias("balanced_weight"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 7, seed: int = 42) -> DataFrame:
    """Label-stratified folds 0..k-1 of labelled training rows, one assignment per horizon."""
    train = read_table(spark, data_dir, "train_attendance")
    stacked = train.select("ID", F.explode(F.array(*[
        F.struct(F.lit(rates.short(lab)).alias("horizon"), F.col(lab).alias("label")) for lab in LABELS])).alias("_hl"))
    labelled = stacked.select("ID", "_hl.horizon", "_hl.label").where(F.col("label").isNotNull())
    from ..operators.ranking import stratified_folds as assign
    return assign(labelled, "ID", ["horizon", "label"], k, seed).select("ID", "horizon", F.col("label").cast("int"), "fold")


def _topic_text(spark: SparkSession, data_dir: str):
    from ..operators import text
    _, train, _, rows = attendance_with_rows(spark, data_dir)
    train = train.withColumn("topics_text", join_items("topics"))
    rows = rows.withColumn("topics_text", join_items("topics"))
    stops = text.topic_stop_words()
    vocab = text.fit_vocabulary(train, "ID", "topics_text", stops)
    return rows, vocab, stops


def topic_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of each row's topic words against a 150-term training vocabulary."""
    from ..operators import text
    rows, vocab, stops = _topic_text(spark, data_dir)
    return text.tfidf_weights(rows, vocab, "ID", "topics_text", stops)


def tfidf_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, maximum and vocabulary-wide mean of each row's topic TF-IDF weights."""
    from ..operators import text
    rows, vocab, stops = _topic_text(spark, data_dir)
    return text.tfidf_row_stats(rows, vocab, "ID", "topics_text", stops)
