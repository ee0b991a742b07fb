"""Customer history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiplag.load.rules import select_valid_rows
from shiplag.operators.collapse import smallest_values

# Market is an attribute of the order, not the customer, so it is excluded from the profile.
PROFILE_COLUMNS = ("segment", "city", "state", "country")


def customer_history(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per run of identical profiles, versioned per customer from 1 by arrival time.

    A stored profile comes first and has a null ``valid_from``. ``valid_to`` is exclusive and null
    for the current version. Rows are first deduplicated by customer and arrival time, so even the
    largest customer's window partition gets only one row per feed file.
    """
    incoming = select_valid_rows(feed, "customers", "received_at").select(
        "id", "received_at", *PROFILE_COLUMNS
    )
    profiles = smallest_values(incoming, ["id", "received_at"]).unionByName(
        stored.select("id", *PROFILE_COLUMNS), allowMissingColumns=True
    )
    window = Window.partitionBy("id").orderBy(F.asc_nulls_first("received_at"))
    profile = F.struct(*PROFILE_COLUMNS)
    valid_to = F.lead("received_at").over(window)
    return (
        profiles.withColumn(
            "is_repeat", profile.eqNullSafe(F.lag(profile).over(window))
        )
        .where(~F.col("is_repeat"))
        .select(
            F.col("id").alias("customer_id"),
            F.row_number().over(window).cast("bigint").alias("version"),
            *PROFILE_COLUMNS,
            F.col("received_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
