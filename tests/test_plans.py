"""Physical plans of the data jobs: no Cartesian products, no Python in the data path, and no
window over all rows of a class or table."""

import re

import pytest

from tabflow.operators.split import exact_split
from tabflow.plans import  prepare


def _split_unstored(spark, root):
    return exact_split(prepare.feature_rows_of(spark, root), "target", 0.8, 42, materialize=False)


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = prepare.feature_rows_of(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Type)" in plan
    # only the needed patient columns are read
    assert re.search(r"ReadSchema: struct<m_id:bigint,sex:string,age:string,Type:string>", plan)
