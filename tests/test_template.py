"""Template checks on small made-up tables with missing, extra and repeated IDs."""

import pytest

from fieldcast.plans.template import TemplateMismatch, prediction_template_check, require_columns, require_no_problems, template_problems
from fieldcast.sources.tables import TEMPLATE_COLUMNS


def test_problems_name_each_id_once(spark):
    template = spark.createDataFrame([("A",), ("B",), ("B",), ("B",), ("X",), ("X",)], "ID string")
    rows = spark.createDataFrame([("A",), ("B",), ("C",), ("C",)], "ID string")
    got = sorted(tuple(r) for r in template_problems(template, rows).collect())
    assert got == [("B", "duplicate", 3), ("C", "missing", 1), ("X", "duplicate", 2), ("X", "extra", 1)]
    with pytest.raises(TemplateMismatch):
        require_no_problems(template_problems(template, rows))


def test_agreeing_tables_pass(spark):
    ids = spark.createDataFrame([("A",), ("B",)], "ID string")
    assert template_problems(ids, ids).count() == 0
    require_no_problems(template_problems(ids, ids))


def test_column_order_is_checked():
    require_columns(TEMPLATE_COLUMNS)
    with pytest.raises(TemplateMismatch):
        require_columns([TEMPLATE_COLUMNS[0], *reversed(TEMPLATE_COLUMNS[1:])])


@pytest.mark.parametrize("columns", [TEMPLATE_COLUMNS[:-1], [*TEMPLATE_COLUMNS, "more"], [TEMPLATE_COLUMNS[0], *reversed(TEMPLATE_COLUMNS[1:])]])
def test_template_file_with_other_columns_fails(spark, tmp_path, columns):
    row = spark.range(1).selectExpr(*["'A' AS ID" if c == "ID" else f"0.0D AS `{c}`" for c in columns])
    row.write.parquet(str(tmp_path / "submission_template.parquet"))
    with pytest.raises(TemplateMismatch):
        prediction_template_check(spark, str(tmp_path))
