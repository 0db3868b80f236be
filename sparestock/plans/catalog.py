"""Jobs that present the purchase plan to buyers and to the ordering front end.

They read the stored mart if it was built for their ``as_of`` date, and otherwise recompute the plan.
"""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import ALL, DEFAULT_AS_OF
from sparestock.operators import catalog, master
from sparestock.operators.orders import on_order_units
from sparestock.plans.models import Models
from sparestock.plans.orders import read_order_book
from sparestock.sources.scratch import checkpoint_rows

EXPORT_COLUMNS = [
    "position",
    "supplier",
    "sku",
    "priority",
    "units_to_order",
    "document",
]
BUYER_COLUMNS = """
    supplier sku product_name status priority stock projected_daily_demand days_of_cover
    units_to_order on_order lead_days net_cost""".split()


def export_catalog_json(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_at: datetime | None = None,
    supplier: str = ALL,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the plan for one or all suppliers as JSON Lines, sorted by supplier and urgency.

    Reading the part files in name order gives the documents in position order. ``output_dir`` must
    not exist yet. It defaults to a new directory in the store, recorded in the job report.
    """
    models = Models.open(spark, data_dir, store_dir, as_of, run_at)
    plan = catalog.filter_by_supplier(models.current_plan(ranked=True), supplier)
    sorted_catalog = catalog.catalog_by_supplier(plan, models.product_count).orderBy(
        "position"
    )
    export_df = checkpoint_rows(
        catalog.with_json_document(sorted_catalog).select(EXPORT_COLUMNS)
    )
    with models.store.change("export_catalog_json") as change:
        output_path = output_dir or f"{models.store.root}/catalog_json/{uuid4().hex}"
        export_df.select("document").write.text(output_path)
        change.report["folder"] = output_path
    return export_df


def catalog_with_on_order(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    supplier: str = ALL,
) -> DataFrame:
    """Return the buyer catalog: the plan ranked by urgency across suppliers, with units on order."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    plan = catalog.filter_by_supplier(_plan_with_on_order(models), supplier).select(
        BUYER_COLUMNS
    )
    return catalog.catalog_by_urgency(plan, models.product_count).select(
        "position", *BUYER_COLUMNS
    )


def supplier_purchase_budget(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Calculate the cost of the purchase plan per supplier, net of units on order."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return catalog.supplier_purchase_budget(_plan_with_on_order(models))


def supplier_sku_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the suppliers available to buyers, with the number of planned products for each."""
    models = Models.open(spark, data_dir, store_dir)
    planned_products = master.planned_products(models.products)
    return catalog.supplier_sku_counts(planned_products, models.product_count)


def _plan_with_on_order(models: Models) -> DataFrame:
    on_order = on_order_units(read_order_book(models.store))
    return catalog.with_on_order(models.current_plan(), on_order)
