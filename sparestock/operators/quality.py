"""Data quality checks and audits for tables and downloads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from sparestock.config import ERP_PAGE_SIZE, OPEN_STATES, RECEIVED
from sparestock.functions.numbers import checksum, null_to_zero, total
from sparestock.functions.text import id_stem, null_to_empty, text_key
from sparestock.operators.keys import stack
from sparestock.operators.orders import (
    OrderBook,
    calculate_order_fill,
    get_latest_order_headers,
)
from sparestock.operators.stock_feed import QUANTITY_COLUMNS
from sparestock.sources import erp

# First page number of each paginated feed.
FIRST_PAGES = {"voucher_page": 1, "stock_page": 0}

# Number of preceding stock syncs used as the row count baseline.
BASELINE_SYNC_COUNT = 7

# Order consistency rules. Each SQL predicate is true when its rule is violated.
ORDER_RULES = {
    "unknown_state": f"ifnull(state, '') not in {(*OPEN_STATES, RECEIVED)}",
    "total_mismatch": "total_units != ordered_units",
    "due_before_placed": "eta < order_date",
    "over_received": "received_units > ordered_units",
    "closed_but_short": f"state = '{RECEIVED}' and not filled",
    "filled_but_open": f"state in {OPEN_STATES} and filled and ordered_units != 0",
}


def not_null_report(
    model: str, source: DataFrame, filter_sql: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per tested column of a model, with null counts before and after cleaning.

    The model is ``source`` filtered by ``filter_sql``, so a single scan yields both counts.
    """
    is_valid = expr(filter_sql)
    checks = [
        struct(
            lit(model).alias("model"),
            lit(name).alias("column_name"),
            count_if(is_valid).alias("rows_checked"),
            count_if(is_valid & isnull(name)).alias("failing_rows"),
            (count_if(is_valid & isnull(name)) == 0).alias("passed"),
            count_if(isnull(name)).alias("source_nulls"),
        )
        for name in columns
    ]
    return source.agg(array(*checks).alias("tests")).select(inline("tests"))


def batch_counts(steps: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count input, output and dropped rows for each step, given its input and output DataFrames.

    A DataFrame with a ``count`` column is treated as pre-aggregated, and that column is summed.
    """

    def count_rows(step: str, df: DataFrame, alias: str) -> DataFrame:
        count_sql = "ifnull(sum(count), 0)" if "count" in df.columns else "count(*)"
        return df.select(lit(step).alias("step"), expr(f"{count_sql} as {alias}"))

    row_counts = stack(
        count_rows(step, df, alias)
        for step, step_dfs in steps.items()
        for df, alias in zip(step_dfs, ("rows_in", "rows_out"))
    )
    return row_counts.groupBy("step").agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_out").alias("rows_out"),
        expr("sum(rows_in) - sum(rows_out) as rows_dropped"),
    )


def check_download_completeness(responses: DataFrame) -> DataFrame:
    """Count missing or unparseable pages per paginated download, and flag whether it is complete.

    A page that is not full marks the end of a download. Missing pages are the expected count
    minus the parsed count, which avoids building a list of page numbers.
    """
    download_keys = ["feed", "account", "run_at", "request_id"]
    paginated = responses.filter(col("feed").isin(*FIRST_PAGES) & isnotnull("page"))
    parsed = erp.parse_bodies(
        paginated.withColumn("request_id", null_to_empty("request_id"))
    )
    pages = parsed.groupBy(*download_keys, "page").agg(
        count("*").alias("responses"),
        expr("count_if(doc is null) as unreadable"),
        min_by(
            null_to_zero(array_size("doc.Items")),
            expr("if(doc is null, null, response_id)"),
        ).alias("entries"),
    )
    first_page = coalesce(
        *(when(col("feed") == feed, page) for feed, page in FIRST_PAGES.items())
    )
    downloads = pages.groupBy(download_keys).agg(
        F.sum("responses").alias("responses"),
        F.sum("unreadable").alias("unreadable"),
        greatest(F.max(col("page").cast("long") - first_page + 1), lit(0)).alias(
            "expected"
        ),
        count_if(isnotnull("entries") & (col("page") >= first_page)).alias("arrived"),
        total("entries").alias("entries"),
        max_by("entries", "page").alias("last_entries"),
    )
    return downloads.selectExpr(
        *download_keys,
        "responses",
        "unreadable",
        "expected - arrived as missing_pages",
        "entries",
        f"expected = arrived and ifnull(last_entries, 0) < {ERP_PAGE_SIZE} as complete",
    )


def check_snapshot_health(
    snapshots: DataFrame, as_of: date, min_row_ratio: float = 0.8
) -> DataFrame:
    """Return a ``finding`` per warehouse and day, from its first stock snapshot to ``as_of``.

    In order of precedence: 'missing' if there are no rows; 'shrunk' if the row count is below
    ``min_row_ratio`` of ``usual_rows``; 'unchanged' if the rows match the previous sync;
    'recovered' on the day after a missing or shrunk snapshot; otherwise 'ok'. ``usual_rows`` is
    the maximum over the previous seven syncs, so a lasting drop is accepted after a week. Rows
    are compared by a checksum per warehouse and day, so only those aggregates are shuffled.
    """
    warehouse_keys = ["account", "warehouse_id"]
    history = snapshots.filter(col("snapshot_date") <= as_of)
    syncs = history.groupBy(
        *warehouse_keys, col("snapshot_date").alias("synced_on")
    ).agg(
        count("*").alias("sku_rows"),
        bit_xor(checksum("sku", *QUANTITY_COLUMNS)).alias("checksum"),
    )
    window = Window.partitionBy(warehouse_keys).orderBy("synced_on")
    baseline_rows = F.max("sku_rows").over(window.rowsBetween(-BASELINE_SYNC_COUNT, -1))
    is_shrunk = expr(f"sku_rows < {min_row_ratio} * usual_rows")
    syncs = syncs.withColumn("usual_rows", baseline_rows).withColumn(
        "shrunk", is_shrunk
    )
    sync_intervals = syncs.withColumns(
        {
            "before": lag(struct("synced_on", "sku_rows", "checksum", "shrunk")).over(
                window
            ),
            "until": ifnull(date_sub(lead("synced_on").over(window), 1), lit(as_of)),
        }
    )
    daily = sync_intervals.withColumn(
        "snapshot_date", explode(sequence("synced_on", "until"))
    )
    return daily.withColumn("is_missing", expr("snapshot_date > synced_on")).selectExpr(
        "snapshot_date",
        *warehouse_keys,
        "if(is_missing, 0, sku_rows) as sku_rows",
        "if(is_missing, sku_rows, before.sku_rows) as rows_before",
        "if(is_missing, null, usual_rows) as usual_rows",
        """case when is_missing then 'missing'
            when shrunk then 'shrunk'
            when before.sku_rows = sku_rows and before.checksum = checksum then 'unchanged'
            when before.shrunk or datediff(synced_on, before.synced_on) > 1 then 'recovered'
            else 'ok' end as finding""",
    )


def audit_order_book(book: OrderBook) -> DataFrame:
    """Return one row per order and violated ``rule`` from ``ORDER_RULES``."""
    orders = get_latest_order_headers(book.orders).join(
        calculate_order_fill(book.lines), "order_id", "left"
    )
    violated_rules = array(
        *(when(expr(predicate), rule) for rule, predicate in ORDER_RULES.items())
    )
    output_columns = ["state", "total_units", "ordered_units", "received_units"]
    violations = orders.select(
        "order_id", explode(violated_rules).alias("rule"), *output_columns
    )
    return violations.filter("rule is not null")


def audit_master_data(
    products: DataFrame,
    supplier_terms: DataFrame,
    bundles: DataFrame,
    snapshots: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Find duplicate keys and orphaned references: one row per ``rule`` and key (``subject``)."""
    sku_key = text_key("sku")
    supplier_key = id_stem("supplier_id")
    order_key = col("order_id")
    sku_counts = _count_occurrences(
        in_products=(products, sku_key),
        in_bundles=(bundles, text_key("component_sku")),
        in_stock=(snapshots, sku_key),
    )
    supplier_counts = _count_occurrences(
        in_terms=(supplier_terms, supplier_key), in_products=(products, supplier_key)
    )
    order_counts = _count_occurrences(
        in_headers=(orders, order_key), in_lines=(lines, order_key)
    )
    return stack(
        [
            _find_violations(
                sku_counts,
                repeated_sku="if(in_products > 1, in_products, 0)",
                unknown_component="if(in_products = 0, in_bundles, 0)",
                unknown_stock_sku="if(in_products = 0, in_stock, 0)",
            ),
            _find_violations(
                supplier_counts,
                repeated_supplier="if(in_terms > 1, in_terms, 0)",
                unknown_supplier="if(in_terms = 0, in_products, 0)",
            ),
            _find_violations(
                order_counts,
                repeated_order="if(in_headers > 1, in_headers, 0)",
                order_without_lines="if(in_lines = 0, in_headers, 0)",
                lines_without_order="if(in_headers = 0, in_lines, 0)",
            ),
        ]
    )


def _count_occurrences(**sources: tuple[DataFrame, Column]) -> DataFrame:
    """Count each key's occurrences per source, using one aggregation instead of a join per rule."""
    occurrences = stack(
        table.select(key.alias("subject"), lit(1).alias(source_name))
        for source_name, (table, key) in sources.items()
    )
    counts = [count(source_name).alias(source_name) for source_name in sources]
    return occurrences.filter("subject is not null").groupBy("subject").agg(*counts)


def _find_violations(key_counts: DataFrame, **count_sql_by_rule: str) -> DataFrame:
    rule_columns = [
        expr(count_sql).alias(rule) for rule, count_sql in count_sql_by_rule.items()
    ]
    violations = key_counts.unpivot("subject", rule_columns, "rule", "row_count")
    return violations.filter("row_count > 0").select("rule", "subject", "row_count")
