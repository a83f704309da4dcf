"""Reports on splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import actions
from tickwise.plans.inputs import Inputs


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes as traded, adjusted for splits and dividends, beside the feed's adjusted closes."""
    inp = Inputs(spark, data_dir)
    return actions.adjusted_closes(inp.raw_closes, actions.action_factors(inp.corporate_actions, inp.raw_closes), inp.closes)


def action_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the feed's adjusted closes reflect each split and dividend."""
    inp = Inputs(spark, data_dir)
    factors = actions.action_factors(inp.corporate_actions, inp.raw_closes)
    return actions.action_check(actions.adjusted_closes(inp.raw_closes, factors, inp.closes), factors)
