"""Monitoring reports over the labelled history: adoption trajectories, trainer, county and topic load, returns.

Copies of one history attendance (rows equal in ``ID``) count once here, since these
reports describe what happened rather than feed a point-in-time feature.  Reports over
time leave out rows whose day text does not parse: they cannot be placed in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import HORIZONS, label_column
from ..functions.categories import normalize_county
from ..operators.ranking import prefix_sums
from .inputs import attendance


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    prior, _, _ = attendance(spark, data_dir)
    return prior.dropDuplicates(["ID"])


def _dated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).where(F.col("day").isNotNull())


def adoption_trajectory(history: DataFrame) -> DataFrame:
    """Running adoption of each farmer after every attendance, in day then ``ID`` order.

    Per horizon: adoptions and labelled attendances so far, and their ratio (null while
    no attendance is labelled).  Running sums come from range-partitioned prefix sums,
    so a farmer with a very large share of the rows is spread over several tasks.
    """
    values = {"attendance_number": F.lit(1).cast("long")}
    for h in HORIZONS:
        y = F.col(label_column(h))
        values[f"adopted_{h}"] = F.coalesce(y, F.lit(0)).cast("long")
        values[f"labelled_{h}"] = y.isNotNull().cast("long")
    ps = prefix_sums(history.select("farmer_name", "ID", "day", *[label_column(h) for h in HORIZONS]),
                     [F.col("day"), F.col("ID")], values, ["farmer_name"])
    cols = [F.col("farmer_name"), F.col("ID"), F.col("day"), F.col("attendance_number")]
    for h in HORIZONS:
        cols += [F.col(f"adopted_{h}").alias(f"cum_adopted_{h}"), F.col(f"labelled_{h}").alias(f"cum_labelled_{h}"),
                 F.try_divide(F.col(f"adopted_{h}").cast("double"), F.col(f"labelled_{h}")).alias(f"cum_rate_{h}")]
    return ps.select(*cols)


def farmer_adoption_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative adoption rate of each farmer after each history attendance, per horizon."""
    return adoption_trajectory(_dated_history(spark, data_dir))


def session_load(history: DataFrame) -> DataFrame:
    """Per listed trainer and calendar month: sessions, attendances, distinct farmers and adoption.

    Every trainer listed on an attendance shares it (a name listed twice counts once).
    Sessions are the distinct training days; farmers exclude unknown names; adoption
    rates are means of the non-null labels.  The distinct counts are planned by Spark as
    one expanded aggregation, so a trainer with many rows is spread by day and farmer.
    """
    listed = history.select(F.explode(F.array_distinct("trainers")).alias("trainer"),
                            F.trunc("day", "month").alias("month"), "day", "farmer_name",
                            *[label_column(h) for h in HORIZONS])
    return listed.groupBy("trainer", "month").agg(
        F.countDistinct("day").alias("sessions"),
        F.count(F.lit(1)).alias("attendances"),
        F.countDistinct("farmer_name").alias("farmers"),
        *[F.avg(label_column(h)).alias(f"adoption_rate_{h}") for h in HORIZONS])


def trainer_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, distinct farmers and adoption per trainer and month, for planning trainer assignments."""
    return session_load(_dated_history(spark, data_dir))


def county_load(history: DataFrame) -> DataFrame:
    """Per normalised county and calendar month: attendances, distinct farmers and adoption rates.

    County text is trimmed and capitalised so that spellings of one county meet; an
    unknown county is its own group.  Adoption rates are means of the non-null labels.
    """
    rows = history.select(normalize_county(F.col("county")).alias("county"), F.trunc("day", "month").alias("month"),
                          "farmer_name", *[label_column(h) for h in HORIZONS])
    return rows.groupBy("county", "month").agg(
        F.count(F.lit(1)).alias("attendances"),
        F.countDistinct("farmer_name").alias("farmers"),
        *[F.avg(label_column(h)).alias(f"adoption_rate_{h}") for h in HORIZONS])


def county_monthly_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendances, distinct farmers and adoption per county and month, for regional monitoring."""
    return county_load(_dated_history(spark, data_dir))


RETURN_WINDOWS = (30, 90, 120)
"""Days after a farmer's first attendance within which a return is counted."""


def return_cohorts(history: DataFrame, windows=RETURN_WINDOWS) -> DataFrame:
    """Per month of farmers' first dated attendance: farmers, and how many came back within each window.

    A return is an attendance on a later day than the first.  Farmers with an unknown
    name are left out.  Each farmer is reduced to distinct days first, and only the two
    earliest days are kept per farmer (Spark applies that limit before the shuffle), so a
    farmer with very many rows is a handful of small rows.  Farmers whose first day lies
    close to the end of the data have had less time to return.
    """
    days = history.where(F.col("farmer_name").isNotNull()).select("farmer_name", "day").distinct()
    earliest = Window.partitionBy("farmer_name").orderBy("day")
    two = days.withColumn("_rn", F.row_number().over(earliest)).where(F.col("_rn") <= 2)
    per_farmer = two.groupBy("farmer_name").agg(F.min(F.when(F.col("_rn") == 1, F.col("day"))).alias("_first"),
                                                F.min(F.when(F.col("_rn") == 2, F.col("day"))).alias("_second"))
    gap = F.datediff("_second", "_first")
    aggs = [F.count(F.lit(1)).alias("farmers")]
    aggs += [F.count_if(gap <= w).alias(f"returned_{w}") for w in windows]
    out = per_farmer.groupBy(F.trunc("_first", "month").alias("cohort_month")).agg(*aggs)
    return out.select("cohort_month", "farmers", *[f"returned_{w}" for w in windows],
                      *[(F.col(f"returned_{w}") / F.col("farmers")).alias(f"return_rate_{w}") for w in windows])


def repeat_attendance_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of farmers attending again within 30, 90 and 120 days, per month of their first attendance."""
    return return_cohorts(_dated_history(spark, data_dir))


def topic_quarter_load(history: DataFrame) -> DataFrame:
    """Per listed topic and calendar quarter: attendances, distinct farmers and adoption rates.

    Every topic listed on an attendance shares it (a topic listed twice counts once);
    attendances without topics are left out.  Farmers exclude unknown names and adoption
    rates are means of the non-null labels.
    """
    listed = history.select(F.explode(F.array_distinct("topics")).alias("topic"),
                            F.trunc("day", "quarter").alias("quarter"), "farmer_name",
                            *[label_column(h) for h in HORIZONS])
    return listed.groupBy("topic", "quarter").agg(
        F.count(F.lit(1)).alias("attendances"),
        F.countDistinct("farmer_name").alias("farmers"),
        *[F.avg(label_column(h)).alias(f"adoption_rate_{h}") for h in HORIZONS])


def topic_quarterly_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendances, distinct farmers and adoption per training topic and quarter, to see which topics lead to adoption."""
    return topic_quarter_load(_dated_history(spark, data_dir))


def trainer_continuity(history: DataFrame) -> DataFrame:
    """Per farmer group: sessions, distinct first trainers and the share led by the most frequent one.

    A session is a distinct training day and first listed trainer; attendances without a
    listed trainer are left out, and an unknown group is its own group.  The most
    frequent trainer is the one leading most of the group's sessions, the alphabetically
    first on ties.  Sessions are counted per group and trainer first, and the leader is
    picked by a minimum over (minus sessions, name), so a group with a very large share
    of the rows is combined map-side like any other aggregate.
    """
    led = history.select("group_name", F.get("trainers", 0).alias("trainer"), "day") \
        .where(F.col("trainer").isNotNull()).distinct()
    per_trainer = led.groupBy("group_name", "trainer").agg(F.count(F.lit(1)).alias("_sessions"))
    per_group = per_trainer.groupBy("group_name").agg(
        F.sum("_sessions").alias("sessions"),
        F.count(F.lit(1)).alias("trainers"),
        F.min(F.struct((-F.col("_sessions")).alias("neg"), F.col("trainer").alias("name"))).alias("_top"))
    return per_group.select(
        "group_name", "sessions", "trainers", F.col("_top.name").alias("top_trainer"),
        (-F.col("_top.neg")).alias("top_trainer_sessions"),
        ((-F.col("_top.neg")) / F.col("sessions")).alias("top_trainer_share"))


def group_trainer_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trainers lead each farmer group's sessions, and the share taken by its main trainer."""
    return trainer_continuity(_dated_history(spark, data_dir))


def ward_gap(history: DataFrame) -> DataFrame:
    """Per normalised county and ward: adoption rates per horizon next to the county's, and their difference.

    An unknown county or ward is its own group.  Label sums and counts are aggregated
    once per ward; the county totals are rolled up from those ward rows, so the raw rows
    are shuffled once and the join is between two tables the size of the ward list.
    """
    labels = [label_column(h) for h in HORIZONS]
    rows = history.select(normalize_county(F.col("county")).alias("county"), "ward", *labels)
    sums = []
    for h, lab in zip(HORIZONS, labels):
        sums += [F.sum(lab).alias(f"_s{h}"), F.count(lab).alias(f"_n{h}")]
    wards = rows.groupBy("county", "ward").agg(F.count(F.lit(1)).alias("attendances"), *sums)
    counties = wards.groupBy("county").agg(
        F.sum("attendances").alias("county_attendances"),
        *[F.sum(f"_{k}{h}").alias(f"_c{k}{h}") for h in HORIZONS for k in ("s", "n")])
    joined = wards.join(counties.withColumnRenamed("county", "_county"),
                        wards["county"].eqNullSafe(F.col("_county")))
    cols = [F.col("county"), F.col("ward"), F.col("attendances"), F.col("county_attendances")]
    for h in HORIZONS:
        ward_rate = F.try_divide(F.col(f"_s{h}").cast("double"), F.col(f"_n{h}"))
        county_rate = F.try_divide(F.col(f"_cs{h}").cast("double"), F.col(f"_cn{h}"))
        cols += [ward_rate.alias(f"ward_rate_{h}"), county_rate.alias(f"county_rate_{h}"),
                 (ward_rate - county_rate).alias(f"rate_gap_{h}")]
    return joined.select(*cols)


def ward_adoption_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ward's adoption rates lie above or below its county's, for spotting wards that lag."""
    return ward_gap(_history(spark, data_dir))


def followup_by_first_topic(history: DataFrame, days: int = 90) -> DataFrame:
    """Per topic of farmers' first training day: farmers, and those who attended again within ``days`` days.

    All topics of the first day count, each once a farmer.  A farmer is reduced to their
    distinct days first, so their copies and their many attendances of a day weigh nothing.
    """
    daily = history.where("farmer_name IS NOT NULL AND day IS NOT NULL").groupBy("farmer_name", "day").agg(F.array_distinct(F.flatten(F.collect_set("topics"))).alias("topics"))
    farmers = daily.groupBy("farmer_name").agg(F.min(F.struct("day", "topics")).alias("first"), F.sort_array(F.collect_list("day")).alias("days"))
    again = F.coalesce(F.datediff(F.get("days", 1), F.get("days", 0)) <= days, F.lit(False))
    out = farmers.select(F.explode("first.topics").alias("topic"), again.alias("again")).groupBy("topic").agg(F.count(F.lit(1)).alias("farmers"), F.count_if("again").alias("returned"))
    return out.withColumn("return_share", F.col("returned") / F.col("farmers"))


def first_topic_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which first topics keep farmers coming: the share that attends again within 90 days."""
    return followup_by_first_topic(_dated_history(spark, data_dir))
