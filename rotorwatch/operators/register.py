"""Enrich rows with turbine attributes from the register and the model data sheets.

Ids and model codes are matched exactly as they are stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rotorwatch.functions.measures import is_finite
from rotorwatch.operators.skew import skew_join


def with_site(rows: DataFrame, turbines: DataFrame) -> DataFrame:
    """Add ``site_id``, keeping only the turbines that are registered with one."""
    return skew_join(
        rows, turbines.select("turbine_id", "site_id").dropna(), "turbine_id"
    )


def with_model(rows: DataFrame, turbines: DataFrame) -> DataFrame:
    """Add ``model_code``, keeping only the turbines that are registered with one."""
    return skew_join(
        rows, turbines.select("turbine_id", "model_code").dropna(), "turbine_id"
    )


def with_register_columns(
    rows: DataFrame, turbines: DataFrame, *columns: str
) -> DataFrame:
    """Left-join the given register columns, which are null for unregistered turbines."""
    return skew_join(
        rows, turbines.select("turbine_id", *columns), "turbine_id", "left"
    )


def with_data_sheet(
    rows: DataFrame, turbines: DataFrame, data_sheets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``site_id`` and the columns of ``data_sheets``. A ``left`` join keeps unmatched rows."""
    turbine_attributes = turbines.select("turbine_id", "site_id", "model_code")
    return skew_join(
        rows,
        skew_join(turbine_attributes, data_sheets, "model_code"),
        "turbine_id",
        how,
    )


def with_rating(
    rows: DataFrame, turbines: DataFrame, models: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``site_id``, ``model_code`` and ``rated_mw`` where the rating is finite and positive."""
    valid_ratings = models.filter(is_finite("rated_mw") & (col("rated_mw") > 0))
    return with_data_sheet(
        rows, turbines, valid_ratings.select("model_code", "rated_mw"), how
    )
