"""The report for several dates in one plan, its stored series and the SQL table function against single reports."""

import re

from tidemark.plans import reintermediation
from tidemark.sources.tables import Tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_series_equals_single_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    dates = ["2024-05-31", "2024-06-30"]
    single = {d: rows(reintermediation.reintermediation_report(spark, root, d)) for d in dates}
    assert all(single.values())
    for _ in range(2):
        series = reintermediation.reintermediation_monthly_series(spark, root)
        for d in dates:
            assert rows(series.where(f"month_end_date = DATE'{d}'")) == single[d]


def test_sql_function_computes_the_report_of_its_argument(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    name = reintermediation.register_report_function(spark, root)
    single = {d: rows(reintermediation.reintermediation_report(spark, root, d)) for d in ("2024-05-31", "2024-06-15")}
    assert all(single.values())
    for day, report in single.items():
        assert rows(spark.sql(f"SELECT * FROM {name}(DATE'{day}')")) == report
    assert rows(reintermediation.reintermediation_sql_function(spark, root, "2024-06-15")) == single["2024-06-15"]
    for day in ("DATE'1999-12-31'", "DATE'2031-01-31'", "CAST(NULL AS DATE)"):
        assert spark.sql(f"SELECT * FROM {name}({day})").isEmpty()
    both = spark.sql(f"SELECT f.* FROM VALUES (DATE'2024-05-31'), (DATE'2024-06-15') AS asked(day), LATERAL {name}(asked.day) AS f")
    assert rows(both) == sorted(single["2024-05-31"] + single["2024-06-15"])


def test_sql_function_reads_the_list_of_days_for_its_argument_only(spark, data_dir):
    name = reintermediation.register_report_function(spark, f"{data_dir}/sf0.01")
    plan = spark.sql(f"SELECT * FROM {name}(DATE'2024-06-15')")._jdf.queryExecution().optimizedPlan()
    tree = re.sub(r"\n[\s:]*\+- ", "\n", plan.treeString())
    days = re.findall(r"(.*)\nRange", tree)
    assert len(days) == 4 and all(line.lstrip(" :+-").startswith("Filter") and "2024-06-15" in line for line in days)


def test_repeated_flows_are_never_broadcast(spark, data_dir):
    """Neither the flows of all months nor what is summed from them may pass through the driver, however small the files are."""
    reports = reintermediation.report(Tables(spark, f"{data_dir}/sf0.001"), reintermediation.month_ends("2022-01-31", "2024-12-31"))
    joins = re.findall(r".*Join.*", reports._jdf.queryExecution().executedPlan().toString())
    for key in ("h_policy_id", "w_policy_id", "m_policy_id", "pv_policy_id"):
        own = [j for j in joins if re.search(rf"\b{key}#", j)]
        assert own and all("SortMergeJoin" in j for j in own), key
