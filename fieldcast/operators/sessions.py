"""Same-session peer statistics.

A session is an equality key: the parsed day (``NaT`` when it does not parse), two pipe
characters and the first listed trainer (empty when none).  Rows without a trainer on
the same day therefore share a session.  Sessions are grouped over the whole history,
with no time bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import LABELS
from ..functions.dates import day_text_or_nat
from ..functions.lists import first_item
from .rates import short


def session_key(day: str = "day", trainers: str = "trainers") -> Column:
    return F.concat(day_text_or_nat(day), F.lit("||"), first_item(trainers))


def session_totals(df: DataFrame, labels=LABELS, key: str = "session_key") -> DataFrame:
    """Per session: ``n`` rows with a non-null first label, and per label its sum and mean."""
    return df.groupBy(key).agg(
        F.count(labels[0]).alias("n"),
        *[F.sum(lab).alias(f"s_{short(lab)}") for lab in labels],
        *[F.avg(lab).alias(f"m_{short(lab)}") for lab in labels])


def session_peer_stats(rows: DataFrame, history: DataFrame, g: dict[str, Column], labels=LABELS,
                       k: float = 10.0, id_col: str = "ID", unmatched_sum_is_prior: bool = True) -> DataFrame:
    """Smoothed peer adoption of the row's session in history.

    A row whose session does not occur gets mean ``g``, count 0, and a sum of ``g`` (or 0
    when ``unmatched_sum_is_prior`` is false); a null session mean also becomes ``g``.
    """
    tot = session_totals(history, labels)
    j = rows.select(id_col, "session_key").join(tot, "session_key", "left")
    matched = F.col("n").isNotNull()
    cols = []
    for lab in labels:
        h = short(lab)
        mean = F.when(~matched | F.col(f"m_{h}").isNull(), g[lab]).otherwise(
            (F.col(f"m_{h}") * F.col("n") + g[lab] * F.lit(float(k))) / (F.col("n") + F.lit(float(k))))
        unmatched_sum = g[lab] if unmatched_sum_is_prior else F.lit(0.0)
        total = F.when(matched, F.coalesce(F.col(f"s_{h}"), F.lit(0)).cast("double")).otherwise(unmatched_sum)
        cols += [mean.alias(f"sess_{h}_mean"), total.alias(f"sess_{h}_sum")]
    cols.append(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("sess_n"))
    return j.select(id_col, *cols)


def pooled_session_stats(rows: DataFrame, history: DataFrame, train: DataFrame, g: dict[str, Column],
                         labels=LABELS, k: float = 10.0, id_col: str = "ID") -> DataFrame:
    """Peer adoption pooling history and labelled training rows of the same session.

    One aggregation over both sources tagged by origin; ``sess_h_n_extra`` is the training count.
    """
    tagged = (history.select("session_key", *labels).withColumn("_src", F.lit(0))
              .unionByName(train.select("session_key", *labels).withColumn("_src", F.lit(1))))
    is_train = F.col("_src") == 1
    tot = tagged.groupBy("session_key").agg(
        F.count(labels[0]).alias("N"),
        F.count(F.when(is_train, F.col(labels[0]))).alias("n_train"),
        *[F.sum(lab).alias(f"S_{short(lab)}") for lab in labels])
    j = rows.select(id_col, "session_key").join(tot, "session_key", "left")
    N = F.coalesce(F.col("N"), F.lit(0)).cast("long")
    extra = F.coalesce(F.col("n_train"), F.lit(0)).cast("long")
    cols = []
    for lab in labels:
        h = short(lab)
        S = F.coalesce(F.col(f"S_{h}"), F.lit(0)).cast("double")
        rate = F.when(N > 0, S / N).otherwise(g[lab])
        cols += [((rate * N + g[lab] * F.lit(float(k))) / (N + F.lit(float(k)))).alias(f"sess_{h}_mean"),
                 S.alias(f"sess_{h}_sum"), extra.alias(f"sess_{h}_n_extra")]
    cols.append(N.alias("sess_n"))
    return j.select(id_col, *cols)
