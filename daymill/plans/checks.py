"""Row-count checks that a load must pass before its readiness markers are published."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from daymill.functions.days import build_date_spine
from daymill.session import materialize
from daymill.sources.tables import DatePartitionedTable


@dataclass(frozen=True)
class LoadReport:
    """Warehouse row counts after a load. A day passes if it has fact rows and the dimension is non-empty.

    ``refused`` maps each rejected day to the reason. Those days were not loaded and are unchanged.
    """

    fact_rows: Mapping[date, int]
    dimension_rows: int
    refused: Mapping[date, str] = field(default_factory=dict)

    @property
    def passed_days(self) -> list[date]:
        return sorted(
            day
            for day, row_count in self.fact_rows.items()
            if row_count and self.dimension_rows
        )

    @property
    def failed_days(self) -> list[date]:
        return sorted(set(self.fact_rows) - set(self.passed_days))

    @property
    def passed(self) -> bool:
        return not self.failed_days and not self.refused


def count_rows_per_day(
    table: DatePartitionedTable, days: Collection[date]
) -> dict[date, int]:
    """Return the stored row count for each day, with 0 for empty days. Only file footers are read."""
    counts = dict(table.read_days(days).groupBy(table.day).count().collect())
    return {day: counts.get(day, 0) for day in days}


def run_nonempty_checks(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Check that both tables and every day in the fact's date range are non-empty, reporting all results."""
    daily_counts_df = materialize(
        fact.groupBy("trip_date").agg(count("*").alias("row_count"))
    )
    checks = {
        "fact_day": build_date_spine(daily_counts_df, "trip_date").join(
            daily_counts_df, "trip_date", "left"
        ),
        "fact_table": daily_counts_df.agg(F.sum("row_count").alias("row_count")),
        "dim_table": dimension.agg(count("*").alias("row_count")),
    }
    day_checks_df, fact_check_df, dim_check_df = (
        df.withColumn("check_name", lit(name)) for name, df in checks.items()
    )
    report_df = day_checks_df.unionByName(
        fact_check_df.unionByName(dim_check_df), allowMissingColumns=True
    ).fillna({"row_count": 0})
    return report_df.select(
        "check_name", "trip_date", "row_count", (col("row_count") > 0).alias("passed")
    )
