"""Health-unit series: pediatric case counts, test positivity and surge alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions import codes
from pulseframe.sources.tables import read_table


def pediatric_cases(counts: DataFrame) -> DataFrame:
    """Daily pediatric cases per unit and age group, summed over gender, with 7-report mean and total.

    Exact repeats count once.  Legacy labels stay separate groups.  The
    window partitions are one unit's series for one age group, bounded by
    the number of report dates.
    """
    rows = (counts.distinct()
            .filter(F.col("reported_date").isNotNull() & F.col("age_group").isin(*codes.PEDIATRIC_AGE_GROUPS)))
    daily = rows.groupBy("reported_date", "age_group", "phu_id", "phu_name").agg(
        F.sum("case_count").alias("daily_cases"), F.sum("cumulative_cases").alias("cumulative_cases"))
    w = Window.partitionBy("phu_id", "phu_name", "age_group").orderBy("reported_date").rowsBetween(-6, 0)
    return daily.select("reported_date", "age_group", "phu_id", "phu_name", "daily_cases", "cumulative_cases",
                        codes.is_home_unit(F.col("phu_id"), F.col("phu_name")).alias("is_home"),
                        F.avg("daily_cases").over(w).alias("cases_7d_avg"),
                        F.sum("daily_cases").over(w).alias("cases_7d_total"))


def positivity_trends(tests: DataFrame, phu: str | None = "Lakeview") -> DataFrame:
    """Daily positivity per unit with the mean of the last seven reports' rates.

    Units are matched by ``phu`` as an exact-case substring; ``None`` keeps
    all.  A day with no tests has no rate; rates above 100 are kept.
    """
    rows = tests.distinct()
    if phu is not None:
        rows = rows.filter(F.col("phu_name").contains(phu))
    rate = F.when(F.col("total_tests") != 0, F.col("positive_tests") / F.col("total_tests") * 100)
    w = (Window.partitionBy("phu_name")
         .orderBy(F.col("test_date"), F.col("total_tests").asc_nulls_first(), F.col("positive_tests").asc_nulls_first())
         .rowsBetween(-6, 0))
    return (rows.select(F.col("test_date").alias("report_date"), "phu_name",
                        F.col("total_tests").alias("test_volume"), F.col("positive_tests").alias("case_count"),
                        rate.alias("positivity_rate"), "test_date", "total_tests", "positive_tests")
            .withColumn("moving_avg_7d", F.avg("positivity_rate").over(w))
            .drop("test_date", "total_tests", "positive_tests"))


def surge_alerts(trends: DataFrame, threshold: float = 17.0) -> DataFrame:
    """Days whose moving positivity average is strictly above ``threshold`` percent."""
    return trends.filter(F.col("moving_avg_7d") > threshold)


def report_pediatric_cases(spark: SparkSession, root: str) -> DataFrame:
    return pediatric_cases(read_table(spark, root, "age_case_counts"))


def report_positivity_trends(spark: SparkSession, root: str) -> DataFrame:
    return positivity_trends(read_table(spark, root, "lab_tests"))


def report_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    return surge_alerts(positivity_trends(read_table(spark, root, "lab_tests")))


# Check SQL (DuckDB dialect) over the landed tables, used to check the reports.

PEDIATRIC_CASES_SQL = """
WITH d AS (SELECT DISTINCT * FROM age_case_counts
           WHERE reported_date IS NOT NULL AND age_group IN ('0-4', '5-11', '12-19', '<20', 'Under 20')),
g AS (SELECT reported_date, age_group, phu_id, phu_name, CAST(sum(case_count) AS BIGINT) AS daily_cases,
             CAST(sum(cumulative_cases) AS BIGINT) AS cumulative_cases FROM d GROUP BY ALL)
SELECT *, (COALESCE(phu_id = '2236', false) OR COALESCE(contains(lower(phu_name), 'lakeview region'), false)) AS is_home,
       avg(daily_cases) OVER w AS cases_7d_avg, CAST(sum(daily_cases) OVER w AS BIGINT) AS cases_7d_total
FROM g WINDOW w AS (PARTITION BY phu_id, phu_name, age_group ORDER BY reported_date
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

POSITIVITY_TRENDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM lab_tests WHERE contains(phu_name, 'Lakeview')),
r AS (SELECT *, CASE WHEN total_tests <> 0 THEN positive_tests / total_tests * 100 END AS positivity_rate FROM d)
SELECT test_date AS report_date, phu_name, total_tests AS test_volume, positive_tests AS case_count, positivity_rate,
       avg(positivity_rate) OVER (PARTITION BY phu_name ORDER BY test_date, total_tests NULLS FIRST,
                                  positive_tests NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d
FROM r"""

SURGE_ALERTS_SQL = f"SELECT * FROM ({POSITIVITY_TRENDS_SQL}) WHERE moving_avg_7d > 17"
