"""Dependency graph of the planning models."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import DAILY_RUN_TIME, DEFAULT_AS_OF
from sparestock.operators import (
    demand,
    master,
    replenishment,
    seasonality,
    staging,
    stock,
)
from sparestock.operators.keys import with_sku_key, drop_sku_key
from sparestock.operators.skew import count_rows_to_slice
from sparestock.sources.store import Parts, Store

# Published models by layer, in dependency order.
STAGING = ["clean_sales", "clean_stock", "clean_returns"]
INTERMEDIATE = """
    sales_by_sku stock_by_sku bundle_demand recent_demand monthly_sales monthly_baseline
    seasonal_index peak_month planning_base horizon_seasonality""".split()
MARTS = ["purchase_plan", "stock_traffic_light"]
LAYERS = {"staging": STAGING, "intermediate": INTERMEDIATE, "mart": MARTS}


def build_date_mark(mart: str) -> str:
    """Return the store metadata key for the business date of a mart's latest build."""
    return f"{mart}.as_of"


class Models:
    """Planning models for one business date, exposed as lazy DataFrames over a store's tables.

    ``run_at`` is the timestamp added to the marts and defaults to that date's scheduled run time.
    By default, each model reads only the sales lines it needs. If ``totals`` (the materialized
    ``sales_totals``) is provided, the models read those pre-aggregated rows instead.
    """

    def __init__(
        self,
        store: Store,
        as_of: date = DEFAULT_AS_OF,
        run_at: datetime | None = None,
        totals: DataFrame | None = None,
    ):
        self.store = store
        self.as_of = as_of
        self.run_at = run_at or datetime.combine(as_of, DAILY_RUN_TIME)
        self._totals = totals

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        as_of: date = DEFAULT_AS_OF,
        run_at: datetime | None = None,
    ) -> "Models":
        """Create the models from the tables in the given directories."""
        return cls(Store(spark, data_dir, store_dir), as_of, run_at)

    def located_snapshot(self) -> DataFrame:
        """Return ``snapshot`` with its date partition resolved eagerly to avoid repeat lookups."""
        return self.store.read(
            "stock_snapshots", parts=Parts.of(self.snapshot, "snapshot_date")
        )

    def on_snapshot(self, snapshot: DataFrame) -> "Models":
        """Return a copy that uses the given ``snapshot``, so multiple builds can share it."""
        models = Models(self.store, self.as_of, self.run_at, self._totals)
        models.snapshot = snapshot
        return models

    def published(self, model_name: str) -> DataFrame:
        """Return a model from ``LAYERS`` without the internal SKU join key."""
        return drop_sku_key(getattr(self, model_name))

    def current_plan(self, ranked: bool = False) -> DataFrame:
        """Return the purchase plan with its SKU join key, reusing the mart if built for ``as_of``.

        Otherwise the plan is computed, with ranking and a run timestamp only if ``ranked`` is set.
        """
        if self.store.marked_date(build_date_mark("purchase_plan")) == self.as_of:
            return with_sku_key(self.store.read("purchase_plan"))
        return with_sku_key(self.purchase_plan if ranked else self.plan)

    @cached_property
    def sales(self) -> DataFrame:
        return self.store.read("raw_sales")

    @cached_property
    def sales_totals(self) -> DataFrame:
        cutoffs = [
            demand.demand_start(self.as_of),
            seasonality.history_start(self.as_of),
        ]
        return demand.sales_totals(self.sales, cutoffs)

    @cached_property
    def history(self) -> DataFrame:
        return self.sales if self._totals is None else self._totals

    @cached_property
    def products(self) -> DataFrame:
        return self.store.read("products")

    @cached_property
    def product_count(self) -> int:
        """Upper bound on the row count of any per-product model, read from Parquet footers only."""
        return self.products.count()

    @cached_property
    def snapshot(self) -> DataFrame:
        return stock.get_latest_snapshot(self.store.read("stock_snapshots"), self.as_of)

    @cached_property
    def planned_products(self) -> DataFrame:
        planned = master.planned_products(self.products)
        return master.with_delivery_terms(planned, self.store.read("supplier_terms"))

    @cached_property
    def clean_sales(self) -> DataFrame:
        return staging.clean_sales(self.sales)

    @cached_property
    def clean_stock(self) -> DataFrame:
        return staging.clean_stock(self.snapshot)

    @cached_property
    def clean_returns(self) -> DataFrame:
        return staging.clean_returns(self.store.read("raw_returns"))

    @cached_property
    def sales_by_sku(self) -> DataFrame:
        if self._totals is None:
            return demand.sales_by_sku(
                demand.sales_totals(staging.firm_sales(self.sales))
            )
        return demand.sales_by_sku(self._totals)

    @cached_property
    def stock_by_sku(self) -> DataFrame:
        return stock.stock_by_sku(self.clean_stock)

    @cached_property
    def direct_demand(self) -> DataFrame:
        return demand.direct_demand(self.history, self.as_of)

    @cached_property
    def bundle_demand(self) -> DataFrame:
        return demand.bundle_demand(self.direct_demand, self.store.read("bundles"))

    @cached_property
    def recent_demand(self) -> DataFrame:
        return demand.recent_demand(self.direct_demand, self.bundle_demand)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return seasonality.monthly_sales(self.history, self.as_of)

    @cached_property
    def seasonal_profile(self) -> DataFrame:
        return seasonality.seasonal_profile(
            self.monthly_sales.repartition("sku_key"), self.as_of
        )

    @cached_property
    def monthly_baseline(self) -> DataFrame:
        # Skip the repartition: shuffling the two sums needed here is cheaper than the monthly rows.
        profile = seasonality.seasonal_profile(self.monthly_sales, self.as_of)
        return seasonality.monthly_baseline(profile)

    @cached_property
    def seasonal_index(self) -> DataFrame:
        return seasonality.seasonal_index(self.seasonal_profile, self.as_of)

    @cached_property
    def peak_month(self) -> DataFrame:
        return seasonality.peak_month(self.history, self.as_of)

    @cached_property
    def product_figures(self) -> DataFrame:
        """``planning_base`` plus the intermediate columns required by the plan."""
        breakdown = stock.build_stock_breakdown(self.snapshot)
        return replenishment.planning_base(
            self.planned_products, self.recent_demand, breakdown
        )

    @cached_property
    def planning_base(self) -> DataFrame:
        return self.product_figures.select(replenishment.BASE_COLUMNS)

    @cached_property
    def horizon_seasonality(self) -> DataFrame:
        return seasonality.horizon_seasonality(
            self.planned_products, self.seasonal_profile, self.as_of
        )

    @cached_property
    def plan(self) -> DataFrame:
        """The purchase plan without ranking or the run timestamp."""
        return replenishment.calculate_replenishment(
            seasonality.with_seasonality(
                self.product_figures, self.seasonal_profile, self.as_of
            )
        )

    @cached_property
    def purchase_plan(self) -> DataFrame:
        max_rows = count_rows_to_slice(self.products, master.supplier_name())
        return replenishment.purchase_plan(self.plan, self.run_at, max_rows)

    @cached_property
    def stock_traffic_light(self) -> DataFrame:
        supplier_terms = self.store.read("supplier_terms")
        return replenishment.stock_traffic_light(
            self.stock_by_sku,
            self.sales_by_sku,
            self.products,
            supplier_terms,
            self.run_at,
        )
