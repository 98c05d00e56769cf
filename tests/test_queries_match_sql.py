"""Compare every query expressible in SQL with DuckDB on the shared and edge-case tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from daymill.search import queries as search
from daymill.sources.tables import Table
from tests.helpers import physical_plan

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_query_name(query) -> str:
    return query.__name__


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module", autouse=True)
def guarded_steps(spark) -> Iterator[None]:
    """Check the physical plan of every DataFrame a query writes or checkpoints, since that is where loads execute."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    original_sql = SparkSession.sql

    def guarded_sql(session, statement, parameters=None, **kwargs):
        checked_kwargs = {
            name: assert_scalable_plan(value) if isinstance(value, DataFrame) else value
            for name, value in kwargs.items()
        }
        return original_sql(session, statement, parameters, **checked_kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: original_write(assert_scalable_plan(df))),
        )
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        patch.setattr(SparkSession, "sql", guarded_sql)
        yield


def test_plan_guard_rejects_cross_join_on_write(spark, namespace):
    with pytest.raises(AssertionError):
        Table(spark, f"{namespace}.pairs").replace(
            spark.range(9).crossJoin(spark.range(9).toDF("other"))
        )
