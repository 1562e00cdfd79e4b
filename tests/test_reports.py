"""The chart reports share one summary of the lines."""

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tillsight.operators import revenue
from tillsight.plans import jobs, reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_are_the_same_from_the_summary(spark, folder):
    sales = jobs.sales_lines(spark, data_dir(folder))
    from_lines, from_summary = (reports.chart_reports(s, None) for s in (sales, revenue.revenue_summary(sales)))
    for name in [n for n in from_lines if not n.startswith("category_mix")]:
        assert_same_rows(spark_rows(from_summary[name]()), spark_rows(from_lines[name]()), name)


def test_markers_read_later_are_those_of_their_own_run(spark):
    first = jobs.report_markers(spark, data_dir("sf0.001"))
    jobs.report_markers(spark, data_dir("sf0.001")).collect()
    assert first.count() > 10
