"""Finding attendance records that would mislead histories, rates or models, and keeping them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import LABELS
from ..functions.dates import parse_day
from ..functions.lists import parse_list
from ..operators.joins import join_null_safe
from ..session import run_folder, written_table
from ..sources.tables import read_table

#: Columns whose mix of values is compared: one value a row, or a list of names.
VALUE_FEATURES = ["gender", "age", "registration", "belong_to_cooperative", "has_topic_trained_on", "county", "subcounty", "ward", "group_name"]
LIST_FEATURES = ["trainer", "topics_list"]
TABLES = {"prior": "prior_attendance", "train": "train_attendance", "test": "test_attendance"}


def record_faults(rows: DataFrame) -> dict[str, Column]:
    """What can be wrong with a single record: its farmer, its dates or the order of its labels."""
    never = F.lit(False)
    late = parse_day("first_training_date") > parse_day("training_day") if "first_training_date" in rows.columns else never
    order = never
    if set(LABELS) <= set(rows.columns):
        for k, label in enumerate(LABELS):
            for longer in LABELS[k + 1 :]:
                order |= F.coalesce((F.col(label) == 1) & (F.col(longer) == 0), never)
    return {"no_farmer": F.coalesce(F.col("farmer_name"), F.lit("")).rlike(r"(?U)^\s*$"), "bad_day": parse_day("training_day").isNull(),
            "late_first_day": F.coalesce(late, never), "label_order": order}


def screen_attendance(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """(split, ID, problem, rows) of all problems; history and training records are sorted out under ``out_dir``.

    ``tables`` has the splits prior, train and test.  Records of the first two with a problem other
    than having copies go to ``quarantine``, with the list of their problems; the rest to ``prior`` and ``train``, one row an ID.
    """
    faults = list(record_faults(tables["prior"]))
    tagged = {split: rows.withColumns({f"_{k}": c for k, c in record_faults(rows).items()}) for split, rows in tables.items()}
    counts = None
    for split, rows in tagged.items():
        part = rows.select(F.lit(split).alias("split"), "ID", *[F.col(f"_{k}").cast("long").alias(k) for k in faults])
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("split", "ID").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(k).alias(k) for k in faults])
    # An ID has at most one row a table here, however many records it has.
    elsewhere = F.count(F.lit(1)).over(Window.partitionBy("ID")) > 1
    counts = counts.withColumns({"repeated": F.when(F.col("rows") > 1, F.col("rows")).otherwise(0), "shared_id": F.when(elsewhere, F.col("rows")).otherwise(0)})
    problems = [*faults, "repeated", "shared_id"]
    counts = written_table(counts.where(" OR ".join(f"{p} > 0" for p in problems)), "attendance-problems")

    marks = counts.where("repeated > 0 OR shared_id > 0").select("split", "ID", (F.col("repeated") > 0).alias("_repeated"), (F.col("shared_id") > 0).alias("_shared_id"))
    for split in ("prior", "train"):
        rows, columns = tagged[split], tables[split].columns
        rows = join_null_safe(rows, marks.where(F.col("split") == split).drop("split"), ["ID"])
        found = F.array_compact(F.array(*[F.when(F.col(f"_{p}"), F.lit(p)) for p in problems]))
        bad = F.size(F.array_remove(found, "repeated")) > 0
        rows = rows.select(*columns, found.alias("problems"), bad.alias("_bad"), F.coalesce("_repeated", F.lit(False)).alias("_repeated"))
        rows.where("_bad").select(F.lit(split).alias("split"), *columns, "problems").write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{split}")
        good = rows.where("NOT _bad")
        # Only records with copies have to meet; of copies that differ the smallest one stays.
        single = good.where("_repeated").groupBy("ID").agg(F.min(F.struct(*columns)).alias("row")).select("row.*")
        good.where("NOT _repeated").select(*columns).unionByName(single).write.mode("errorifexists").parquet(f"{out_dir}/{split}")
    listed = counts.select("split", "ID", F.explode(F.array(*[F.struct(F.lit(p).alias("problem"), F.col(p).alias("rows")) for p in problems])).alias("found"))
    return listed.select("split", "ID", "found.problem", "found.rows").where("rows > 0")


def attendance_quality_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every problem of the three attendance tables; clean and quarantined records are written beside."""
    tables = {split: read_table(spark, data_dir, name) for split, name in TABLES.items()}
    return screen_attendance(tables, out_dir or run_folder(spark, "screened-attendance"))


def value_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """(feature, value, train_share, test_share, drift): how the mix of each feature's values differs between two tables.

    A row gives one value, or each distinct name of a list; null and an empty list count
    as the value null.  Drift is half the sum of the absolute differences of the shares:
    0 for equal mixes, 1 without a common value.  A value missing from a table, or any value
    of an empty one, has the share 0.
    """
    def values(table: DataFrame, of_test: int) -> DataFrame:
        names = lambda c: F.when(F.size(parse_list(c)) > 0, F.array_distinct(parse_list(c))).otherwise(F.array(F.lit(None).cast("string")))
        given = {c: F.array(F.col(c).cast("string")) for c in VALUE_FEATURES} | {c: names(c) for c in LIST_FEATURES}
        named = lambda c, v: F.transform(v, lambda x: F.struct(F.lit(c).alias("feature"), x.alias("value")))
        pairs = F.flatten(F.array(*[named(c, v) for c, v in given.items()]))
        return table.select(F.explode(pairs).alias("v")).select("v.*", F.lit(of_test).alias("of_test"))

    counts = values(train, 0).unionByName(values(test, 1)).groupBy("feature", "value").agg(F.count_if(F.col("of_test") == 0).alias("n_train"), F.count_if(F.col("of_test") == 1).alias("n_test"))
    counts = written_table(counts, "value-counts")
    totals = counts.groupBy("feature").agg(F.sum("n_train").alias("all_train"), F.sum("n_test").alias("all_test"))
    share = lambda split: F.coalesce(F.try_divide(F.col(f"n_{split}").cast("double"), F.col(f"all_{split}")), F.lit(0.0)).alias(f"{split}_share")
    # One row a feature: eleven rows at most.
    shares = counts.join(F.broadcast(totals), "feature").select("feature", "value", share("train"), share("test"))
    drift = shares.groupBy("feature").agg((F.sum(F.abs(F.col("train_share") - F.col("test_share"))) / 2).alias("drift"))
    return shares.join(F.broadcast(drift), "feature")


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the attendances to score differ from those that models learn from."""
    return value_drift(read_table(spark, data_dir, TABLES["train"]), read_table(spark, data_dir, TABLES["test"]))
