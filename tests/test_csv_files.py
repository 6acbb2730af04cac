"""CSV files with awkward cells, made up for the tests, and a round trip of whole tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from fieldcast.plans.files import load_tables, loaded_attendance
from fieldcast.sources.csv_files import MISSING, read_csv, write_csv
from fieldcast.sources.tables import PRIOR_SCHEMA, TEMPLATE_SCHEMA, read_table

SCHEMA = "ID string, note string, n int, x double, at timestamp_ntz"


def struct(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def test_awkward_cells_round_trip(spark, tmp_path):
    at = datetime.datetime(2024, 1, 2, 3, 4, 5, 678901)
    notes = ['a,b', 'say "hi"', '"', 'two\nlines', 'old\rmac', 'dos\r\nbreak', ' outer spaces ', 'back\\slash\\', '\\"', 'été 语', "it's", '#', "na", "NA ", 'ends in quote"', ',', '""']
    rows = [(str(k), note, k, k / 3, at) for k, note in enumerate(notes)] + [("z", None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = write_csv(df.coalesce(1), str(tmp_path / "t"), missing="NA")
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == sorted(rows)


def test_every_missing_marker_is_null_and_numbers_stay_numbers(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("n,ID,extra\n" + "".join(f"{m},{m},{m}\n" for m in MISSING) + "1.0,NAN,x\n2\n")
    out = read_csv(spark, str(path), struct(spark, SCHEMA))
    assert out.dtypes == [("n", "int"), ("ID", "string"), ("extra", "string")]
    assert [tuple(r) for r in out.collect()] == [(None, None, None)] * len(MISSING) + [(1, "NAN", "x"), (2, None, None)]


@pytest.mark.parametrize("record", ["1,2,3,4", '1,"a,""b",3,', "1,2,3,"])
def test_a_record_with_more_cells_than_the_header_fails(spark, tmp_path, record):
    path = tmp_path / "t.csv"
    path.write_text(f"a,b,c\n1,2,3\n{record}\n")
    with pytest.raises(Exception, match="more cells than the header"):
        read_csv(spark, str(path), struct(spark, "a string")).collect()


def test_a_number_that_is_none_fails(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("ID,n\na,1.5\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_csv(spark, str(path), struct(spark, SCHEMA)).collect()


def test_files_without_breaks_inside_cells_are_split(spark, tmp_path):
    plain, broken = str(tmp_path / "plain"), str(tmp_path / "broken")
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("ID"), F.lit('a "b", c').alias("note"))
    write_csv(rows.coalesce(1), plain)
    write_csv(rows.withColumn("note", F.lit("a\nb")).coalesce(1), broken)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        parts = {p: read_csv(spark, p, rows.schema).withColumn("p", F.spark_partition_id()).agg(F.count_distinct("p"), F.count("ID")).first() for p in (plain, broken)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[plain][0] > 2 and parts[broken][0] == 1
    assert parts[plain][1] == parts[broken][1] == 20_000


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_loaded_tables_equal_the_written_ones(spark, sf0001, tmp_path, folder):
    source = sf0001 if folder == "sf0001" else sf0001.replace("sf0.001", "odd")
    names = ["prior_attendance", "train_attendance", "test_attendance", "submission_template"]
    tables = {n: read_table(spark, source, n) for n in names}
    for n, t in tables.items():
        write_csv(t, str(tmp_path / f"{n}.csv"), missing="NA")
    loaded = load_tables(spark, str(tmp_path), str(tmp_path / "out"))
    for n, t in tables.items():
        assert loaded[n].columns == t.columns
        expected = t.select(*[F.when(~F.col(c).isin(*MISSING), F.col(c)).alias(c) if k == "string" else F.col(c) for c, k in t.dtypes])
        assert loaded[n].exceptAll(expected).isEmpty() and expected.exceptAll(loaded[n]).isEmpty(), n
    assert loaded["submission_template"].schema == TEMPLATE_SCHEMA
    joint = loaded_attendance(loaded)
    assert joint.count() == sum(tables[n].count() for n in names[:3])
    assert joint.schema["recorded_at"].dataType == PRIOR_SCHEMA["recorded_at"].dataType
