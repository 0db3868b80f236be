"""Stock transfers that rebalance accounts before new stock is purchased."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, last, lead, struct, when

from sparestock.config import DEMAND_DAYS
from sparestock.functions.dates import in_period
from sparestock.functions.numbers import settled, total
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.staging import firm_sales


def calculate_account_balances(
    products: DataFrame, sales: DataFrame, snapshot: DataFrame, as_of: date
) -> DataFrame:
    """Return stock minus demand over lead and safety days, in whole units per product and account."""
    recent_sales = sales.filter(
        in_period("sale_date", as_of - timedelta(days=DEMAND_DAYS), as_of)
    )
    account_totals = (
        stack([firm_sales(recent_sales), with_sku_key(snapshot)])
        .groupBy("sku_key", "account")
        .agg(total("quantity").alias("demand"), total("available").alias("stock"))
    )
    cover_days = products.selectExpr(
        "sku_key", "sku", "lead_days + safety_days as days"
    ).dropna()
    balance = floor(settled(f"stock - demand / {DEMAND_DAYS} * greatest(days, 0)"))
    return account_totals.join(cover_days, "sku_key").select(
        "sku_key", "sku", "account", balance.alias("balance")
    )


def allocate_account_transfers(balances: DataFrame) -> DataFrame:
    """Allocate each product's surpluses to its deficits, taking both largest first.

    The running totals of surpluses and deficits define breakpoints on a shared range of units. Each
    interval between breakpoints is one transfer, which avoids cross joining senders and receivers.
    """
    imbalances = balances.filter("balance != 0").withColumn("gives", col("balance") > 0)
    largest_first = Window.partitionBy("sku_key", "gives").orderBy(
        -F.abs("balance"), "account"
    )
    running_totals = imbalances.withColumn(
        "cut", F.sum(F.abs("balance")).over(largest_first)
    )
    account_balance = struct("account", "balance")
    breakpoints = running_totals.groupBy("sku_key", "sku", "cut").agg(
        F.max(when(col("gives"), account_balance)).alias("giver"),
        F.max(when(~col("gives"), account_balance)).alias("taker"),
    )
    descending_window = Window.partitionBy("sku_key").orderBy(desc("cut"))
    intervals = breakpoints.select(
        "sku",
        *(
            last(name, True).over(descending_window).alias(name)
            for name in ("giver", "taker")
        ),
        (col("cut") - lead("cut", 1, 0).over(descending_window)).alias("units"),
    )
    return intervals.dropna().selectExpr(
        "sku",
        "giver.account as from_account",
        "taker.account as to_account",
        "units",
        "giver.balance as spare",
        "-taker.balance as need",
    )
