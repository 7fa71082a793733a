"""Validation and type casting of raw click log data."""

from pyspark.sql import DataFrame, SparkSession

from clickflow import layout
from clickflow.jobs import load
from clickflow.operators.casting import count_cast_losses
from clickflow.plans.inputs import PlanInputs


def click_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each click file's lines that are blank, have the wrong field count or fail casting."""
    return load.audit_click_lines(PlanInputs(spark, data_dir).table("click_lines"))


def type_click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw click data as a table with its first 14 data columns cast to integers."""
    inputs = PlanInputs(spark, data_dir)
    return load.create_typed_click_table(
        inputs.table("ads_raw"), f"{inputs.database}.ads_typed"
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed casts for each integer column of the raw click data."""
    return count_cast_losses(
        PlanInputs(spark, data_dir).table("ads_raw"), layout.INTEGER_COLUMNS
    )
