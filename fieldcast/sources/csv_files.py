"""Headered CSV files with quoted cells, read into typed columns and written back.

Cells that hold commas, quotes or line breaks are quoted, and quotes inside them doubled.
Other text is taken as it is, outer spaces and backslashes included.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cells that say that a value is missing; so does an empty cell.
MISSING = ("", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A", "#NA", "#N/A N/A",
           "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
_RECORD = "_odd_record"


def _with_breaks(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The files under ``path`` without and with line breaks inside cells.

    A line of a file of the first kind has an even number of quotes, so Spark may split such
    a file between lines; one of the second kind has to be read from its start.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), (quotes % 2 == 1).alias("odd")).groupBy("file").agg(F.max("odd").alias("odd"))
    found = [(unquote(r.file), r.odd) for r in files.collect()]
    return [f for f, odd in found if not odd], [f for f, odd in found if odd]


def _typed(c: Column, kind: T.DataType) -> Column:
    text = F.when(~c.isin(*MISSING), c)
    if isinstance(kind, T.IntegralType):
        # Tools that hold missing numbers as NaN write whole ones as 1.0.
        number = text.cast("double")
        return F.when(number.isNull() | (number == F.floor(number)), number.cast(kind)).otherwise(F.raise_error(F.concat(F.lit("not a whole number: "), text)).cast(kind))
    return text if isinstance(kind, T.StringType) else text.cast(kind)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of a CSV file or folder, in the columns and the order of its header.

    Columns take their types from ``schema`` by name; others stay text.  A record with fewer cells than the
    header ends in nulls; one with more, a number that is none and files whose headers differ fail the job.
    """
    names = spark.read.option("header", True).option("escape", '"').csv(path).columns
    types = {f.name: f.dataType for f in schema.fields}
    raw = T.StructType([T.StructField(c, T.StringType()) for c in [*names, _RECORD]])
    # Unread columns would keep Spark from noticing records of another length.
    reader = (spark.read.schema(raw).option("header", True).option("enforceSchema", False).option("escape", '"')
              .option("columnNameOfCorruptRecord", _RECORD).option("columnPruning", False))
    split, whole = _with_breaks(spark, path)
    rows = reader.csv(split or [path]) if split or not whole else None
    if whole:
        late = reader.option("multiLine", True).csv(whole)
        rows = late if rows is None else rows.unionByName(late)
    cells = F.regexp_count(F.regexp_replace(_RECORD, r'"[^"]*"', ""), F.lit(",")) + 1
    checked = F.when(F.col(_RECORD).isNotNull() & (cells > len(names)), F.raise_error(F.concat(F.lit("more cells than the header: "), F.col(_RECORD))).cast("string"))
    first = F.coalesce(checked, F.col(f"`{names[0]}`"))
    columns = [first, *[F.col(f"`{c}`") for c in names[1:]]]
    return rows.select(*[_typed(c, types.get(n, T.StringType())).alias(n) for n, c in zip(names, columns, strict=True)])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", missing: str = "") -> str:
    """Write a folder of headered CSV files that ``read_csv`` reads back; nulls become ``missing``.  Returns the path."""
    text = [F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f"`{f.name}`") for f in df.schema.fields]
    (df.select(*text).write.mode(mode).option("header", True).option("escape", '"').option("nullValue", missing).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
