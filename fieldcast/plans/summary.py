"""Jobs over the per-farmer summary tables: profiles, imputation, encodings, scaling and splits.

The preparation steps mirror a tabular modelling workflow: constant and median fills,
target and mean encodings, trainer profiles, interaction features, standardisation and
dummy columns, then a stratified holdout written with the ordered feature names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_parts, parse_day_strict
from ..functions.lists import raw_item_count
from ..operators import encoding, profiling
from ..operators.ranking import average_rank, exact_medians, fill_with_medians, stratified_holdout
from ..session import checkpoint, run_folder
from ..sources.tables import SUMMARY_CATEGORIES, SUMMARY_COUNTERS, read_table

LABEL = "adopted_within_07_days"
NUMERIC = ["belong_to_cooperative", *SUMMARY_COUNTERS, "days_to_second_training"]
CORRELATED = ["belong_to_cooperative", *SUMMARY_COUNTERS, "days_to_second_training", "has_second_training", LABEL]
HISTOGRAM_COLUMNS = [*SUMMARY_COUNTERS, "days_to_second_training"]
SCALED = [*SUMMARY_COUNTERS, "days_to_second_training"]


def _summary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "summary_train"), read_table(spark, data_dir, "summary_test")


def _both(train: DataFrame, test: DataFrame) -> DataFrame:
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))


def _median_fill_per_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with the exact median of the row's own table (``split``)."""
    return fill_with_medians(df, exact_medians(df, columns, ["split"]), columns, ["split"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per 7-day label class of the summary training records."""
    train, _ = _summary(spark, data_dir)
    return profiling.class_distribution(train, LABEL)


def segment_adoption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption percentage by gender, age band and registration channel."""
    train, _ = _summary(spark, data_dir)
    return profiling.rate_by_segment(train, ["gender", "age", "registration"], LABEL)


def adoption_by_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption percentage by raw topic count (commas plus one)."""
    train, _ = _summary(spark, data_dir)
    return profiling.rate_by_value(train, raw_item_count("topics_list"), LABEL, "num_topics")


def raw_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick topic counts (commas plus one, 0 for null) of both summary tables."""
    train, test = _summary(spark, data_dir)
    return _both(train, test).select("ID", "split", raw_item_count("topics_list").alias("num_topics"))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of the counters per label class on a shared range."""
    train, _ = _summary(spark, data_dir)
    return profiling.histograms_by_class(train, HISTOGRAM_COLUMNS, LABEL)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of nine numeric columns on pairwise-complete rows."""
    train, _ = _summary(spark, data_dir)
    return profiling.correlation_matrix(train, CORRELATED)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric column with the label, ranked, with strength and direction."""
    train, _ = _summary(spark, data_dir)
    return profiling.label_correlations(train, CORRELATED[:-1], LABEL)


def top_counties_by_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten counties with the highest adoption rate among those with at least 50 records."""
    train, _ = _summary(spark, data_dir)
    return profiling.top_groups(train, "county", LABEL, 50)


def top_trainers_by_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten trainers with the highest adoption rate among those with at least 20 records."""
    train, _ = _summary(spark, data_dir)
    return profiling.top_groups(train, "trainer", LABEL, 20)


def dataset_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profile tables of the summary training records as one long table.

    Each row names its ``report`` and carries a ``key`` and ``value`` struct serialised to
    JSON text, so the reports with different shapes travel together.
    """
    train, _ = _summary(spark, data_dir)
    train = train.persist()
    parts = {
        "class_distribution": profiling.class_distribution(train, LABEL),
        "segment_adoption_rates": profiling.rate_by_segment(train, ["gender", "age", "registration"], LABEL),
        "adoption_by_topic_count": profiling.rate_by_value(train, raw_item_count("topics_list"), LABEL, "num_topics"),
        "class_histograms": profiling.histograms_by_class(train, HISTOGRAM_COLUMNS, LABEL),
        "feature_correlations": profiling.correlation_matrix(train, CORRELATED),
        "label_correlations": profiling.label_correlations(train, CORRELATED[:-1], LABEL),
        "top_counties_by_adoption": profiling.top_groups(train, "county", LABEL, 50),
        "top_trainers_by_adoption": profiling.top_groups(train, "trainer", LABEL, 20),
    }
    out = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def training_count_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rank of every summary record by total trainings, over both tables."""
    train, test = _summary(spark, data_dir)
    both = _both(train, test).select("ID", "num_total_trainings")
    return average_rank(both, "num_total_trainings", "avg_rank")


def approx_feature_medians(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Approximate medians per table and column with exact counts, within ``relative_error`` in rank."""
    train, test = _summary(spark, data_dir)
    stacked = _both(train, test).select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMERIC])).alias("_kv"))
    stacked = stacked.select("split", "_kv.column_name", "_kv.v")
    accuracy = int(round(1.0 / relative_error))
    return stacked.groupBy("split", "column_name").agg(
        F.count("v").alias("n"), F.percentile_approx("v", 0.5, accuracy).alias("median"))


def summary_fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed fills, per-table exact medians for the counters, and the training frequency ratio."""
    train, test = _summary(spark, data_dir)
    df = encoding.fill_constants(_both(train, test), {"days_to_second_training": 999.0, "has_second_training": 0,
                                                      **{c: "Unknown" for c in SUMMARY_CATEGORIES}})
    df = _median_fill_per_table(df, ["belong_to_cooperative", *SUMMARY_COUNTERS])
    df = df.withColumn("training_frequency",
                       F.col("num_total_trainings") / (F.col("days_to_second_training") + 1))
    return df.select("ID", "split", *SUMMARY_CATEGORIES, "belong_to_cooperative", *SUMMARY_COUNTERS,
                     "days_to_second_training", "has_second_training", "training_frequency")


def summary_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed training adoption mean of trainer and county ('Unknown' for null)."""
    train, test = _summary(spark, data_dir)
    fills = {"trainer": "Unknown", "county": "Unknown"}
    train, test = encoding.fill_constants(train, fills), encoding.fill_constants(test, fills)
    rows = _both(train, test)
    rows = encoding.mean_encoding(rows, train, "trainer", LABEL, "trainer_encoded")
    rows = encoding.mean_encoding(rows, train, "county", LABEL, "county_encoded")
    return rows.select("ID", "trainer_encoded", "county_encoded")


PROFILE_COLUMNS = ["trainer_avg_trainings", "trainer_std_trainings", "trainer_adoption_rate", "trainer_farmers_count"]


def trainer_profile_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """Trainer profile joined back to every record of both tables (``split`` tagged)."""
    both = _median_fill_per_table(encoding.fill_constants(_both(train, test).select("ID", "split", "trainer",
                                                                                 "num_total_trainings", LABEL),
                                                          {"trainer": "Unknown"}), ["num_total_trainings"])
    # The filled records feed both the profile and the join back; freeze them once.
    both = checkpoint(both)
    fitted = both.where(F.col("split") == "train")
    prof = fitted.groupBy("trainer").agg(
        F.round(F.avg("num_total_trainings"), 3).alias("trainer_avg_trainings"),
        F.round(F.stddev_samp("num_total_trainings"), 3).alias("trainer_std_trainings"),
        F.round(F.avg(LABEL), 3).alias("trainer_adoption_rate"),
        F.round(F.count(F.lit(1)).cast("double"), 3).alias("trainer_farmers_count"))
    joined = both.join(prof, "trainer", "left")
    med = exact_medians(joined.where(F.col("split") == "train"), PROFILE_COLUMNS)
    return fill_with_medians(joined, med, PROFILE_COLUMNS)


def trainer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trainer mean and spread of trainings, adoption rate and record count, joined to every record."""
    train, test = _summary(spark, data_dir)
    return trainer_profile_features(train, test).select("ID", *PROFILE_COLUMNS)


def interaction_features(df: DataFrame) -> DataFrame:
    """Calendar parts of the strictly parsed first training date and counter products."""
    d = parse_day_strict("first_training_date", "first_training_date")
    parts = calendar_parts(d, "train", ("month", "dayofweek", "quarter", "dayofyear", "is_weekend"))
    df = df.withColumns(parts)
    return df.withColumns({
        "training_intensity": F.col("num_trainings_30d") * F.col("num_trainings_60d"),
        "training_month_intensity": F.col("train_month") * F.col("num_trainings_30d"),
        "weekend_training_effect": F.col("train_is_weekend") * F.col("num_trainings_30d")})


def summary_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and counter products used by the preparation job (bad date text fails)."""
    train, test = _summary(spark, data_dir)
    df = _median_fill_per_table(_both(train, test), ["num_trainings_30d", "num_trainings_60d"])
    df = interaction_features(df)
    return df.select("ID", "train_month", "train_dayofweek", "train_quarter", "train_dayofyear", "train_is_weekend",
                     "training_intensity", "training_month_intensity", "weekend_training_effect")


def cross_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossed category text: age with gender and trainer with county ('Unknown' for null)."""
    train, test = _summary(spark, data_dir)
    df = encoding.fill_constants(_both(train, test), {c: "Unknown" for c in ("age", "gender", "trainer", "county")})
    return df.select("ID", F.concat("age", F.lit("_"), "gender").alias("age_gender_interaction"),
                     F.concat("trainer", F.lit("_"), "county").alias("trainer_county_interaction"))


def summary_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters standardised with training means and population spreads after the fills."""
    train, test = _summary(spark, data_dir)
    df = encoding.fill_constants(_both(train, test), {"days_to_second_training": 999.0})
    df = _median_fill_per_table(df, SUMMARY_COUNTERS)
    out = encoding.standardize(df, df.where(F.col("split") == "train"), SCALED)
    return out.select("ID", *SCALED)


MODE_COLUMNS = [*SUMMARY_CATEGORIES, "belong_to_cooperative"]


def summary_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories and the cooperative flag with nulls replaced by the training mode."""
    train, test = _summary(spark, data_dir)
    return encoding.mode_impute(_both(train, test), train, MODE_COLUMNS).select("ID", *MODE_COLUMNS)


DUMMY_COLUMNS = ["gender", "age", "registration", "county", "subcounty", "ward"]


def summary_dummy_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns per training level, dropping each column's first sorted level.

    Categories are filled with 'Unknown' first; the level list is fitted on training rows.
    """
    train, test = _summary(spark, data_dir)
    fills = {c: "Unknown" for c in DUMMY_COLUMNS}
    train, test = encoding.fill_constants(train, fills), encoding.fill_constants(test, fills)
    levels = sorted((r["column_name"], r["value"]) for r in encoding.dummy_levels(train, DUMMY_COLUMNS).collect())
    return encoding.dummy_encode(_both(train, test).select("ID", "split", *DUMMY_COLUMNS), levels)


def _write_splits(spark: SparkSession, rows: DataFrame, features: list[str], target: str) -> DataFrame:
    """Write ``tables`` (a partition per split) and the ordered ``feature_names`` under ``target``; returns the tables."""
    rows.write.mode("errorifexists").partitionBy("split").parquet(f"{target}/tables")
    spark.createDataFrame([(i, n) for i, n in enumerate(features)], "position int, name string").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{target}/feature_names")
    return spark.read.parquet(f"{target}/tables")


def stratified_holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42,
                             out_dir: str | None = None) -> DataFrame:
    """A label-stratified holdout of ``ceil(fraction*n)`` summary training records.

    The train and validation tables and the ordered feature names are written under
    ``out_dir``, or a new run folder; the returned frame is each record's ID, label and split.
    """
    train, _ = _summary(spark, data_dir)
    features = [c for c in train.columns if c not in ("ID", LABEL)]
    rows = stratified_holdout(train, "ID", LABEL, fraction, seed)
    return _write_splits(spark, rows, features, out_dir or run_folder(spark, "holdout-split")).select("ID", LABEL, "split")


def prepared_dataset(train: DataFrame, test: DataFrame) -> tuple[DataFrame, list[str]]:
    """The preparation pipeline: fills, encodings, profiles, interactions, scaling and dummies.

    Returns the prepared rows of both tables (``ID``, ``split``, label, features) and the
    ordered feature names.
    """
    both = _both(train, test).withColumn("num_topics", raw_item_count("topics_list"))
    both = encoding.fill_constants(both, {"days_to_second_training": 999.0, "has_second_training": 0,
                                          **{c: "Unknown" for c in SUMMARY_CATEGORIES}})
    both = _median_fill_per_table(both, ["belong_to_cooperative", *SUMMARY_COUNTERS])
    train_f = both.where(F.col("split") == "train")
    both = encoding.mean_encoding(both, train_f, "trainer", LABEL, "trainer_encoded")
    both = encoding.mean_encoding(both, train_f, "county", LABEL, "county_encoded")
    both = interaction_features(both)
    both = both.withColumn("training_frequency", F.col("num_total_trainings") / (F.col("days_to_second_training") + 1))
    prof = trainer_profile_features(train, test).select("ID", *PROFILE_COLUMNS)
    both = both.join(prof, "ID", "left")
    both = encoding.standardize(both, both.where(F.col("split") == "train"), SCALED)
    levels = sorted((r["column_name"], r["value"]) for r in encoding.dummy_levels(
        both.where(F.col("split") == "train"), DUMMY_COLUMNS).collect())
    both = encoding.dummy_encode(both, levels)
    drop = {"ID", "split", LABEL, "topics_list", "first_training_date", "trainer", "train_split"}
    features = [c for c in both.columns if c not in drop]
    return both.select("ID", "split", LABEL, *features), features


def prepared_dataset_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Prepared features with an 80/20 stratified holdout, written as train, validation and test tables.

    The three tables and the ordered feature names are written under ``out_dir``; the
    returned frame is every prepared row with its ``split`` (train, validation or test).
    """
    train, test = _summary(spark, data_dir)
    prepared, features = prepared_dataset(train, test)
    hold = stratified_holdout(train.select("ID", LABEL), "ID", LABEL, 0.2, seed).select("ID", F.col("split").alias("_part"))
    out = prepared.join(hold, "ID", "left").withColumn(
        "split", F.when(F.col("split") == "test", F.lit("test")).otherwise(F.col("_part"))).drop("_part")
    return _write_splits(spark, out, features, out_dir or run_folder(spark, "prepared-dataset"))
