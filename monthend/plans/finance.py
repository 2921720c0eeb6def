"""Monthly finance rollups built on the served finance report of every month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthend.functions.money import MONEY_TOTAL, WHOLE_MONEY_TOTAL
from monthend.operators.finance import BUCKET_NAMES


def sbu_monthly_finance(served: DataFrame) -> DataFrame:
    """Revenue, net revenue, partner share, gmv and collections per served month and business unit."""
    paid = sum(F.coalesce(F.col(b), F.lit(0)) for b in BUCKET_NAMES)
    return served.groupBy("period", "SBU").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("GR").cast(MONEY_TOTAL).alias("gr_total"),
        F.sum("NR").cast(WHOLE_MONEY_TOTAL).alias("nr_total"),
        F.sum("SP_Share").cast(MONEY_TOTAL).alias("sp_share_total"),
        F.sum("gmv").cast(MONEY_TOTAL).alias("gmv_total"),
        F.sum(paid).cast(MONEY_TOTAL).alias("paid_total"),
    )


def partner_monthly_payout(served: DataFrame) -> DataFrame:
    """Partner share and gmv per served month and service partner of the valued member row."""
    return served.groupBy("period", "sp_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("SP_Share").cast(MONEY_TOTAL).alias("sp_share_total"),
        F.sum("gmv").cast(MONEY_TOTAL).alias("gmv_total"),
    )


def platform_margin_monthly(served: DataFrame) -> DataFrame:
    """Net revenue minus partner share per served month."""
    monthly = served.groupBy("period").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("NR").cast(WHOLE_MONEY_TOTAL).alias("nr_total"),
        F.sum("SP_Share").cast(MONEY_TOTAL).alias("sp_share_total"),
    )
    return monthly.withColumn("margin", (F.col("nr_total") - F.col("sp_share_total")).cast(MONEY_TOTAL))
