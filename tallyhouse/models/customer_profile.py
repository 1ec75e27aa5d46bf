"""A Python model over the customer details: ages and card number validation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.cards import passes_luhn
from tallyhouse.functions.dates import age_in_years, run_date


def age_and_card_check(details: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's age on ``as_of`` and whether their card number passes the Luhn check."""
    return details.select(
        "customerid",
        run_date(as_of).alias("run_date"),
        age_in_years(col("dateofbirth"), run_date(as_of)).alias("age_years"),
        passes_luhn(col("creditcard")).alias("card_valid"),
    )
