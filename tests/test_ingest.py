"""Tests for sales, returns and stock ingestion, using synthetic valid and corrupt ERP responses."""

import pytest
from pyspark.sql.functions import udf

from sparestock.operators import sales_history, vouchers
from sparestock.operators.sales_history import get_revised_keys, with_revised_flag
from sparestock.plans import ingest, quality
from sparestock.sources.store import Store
from tests.comparison import assert_same_rows, get_single_row, collect_sorted_rows
from tests.tables import (
    at,
    day,
    append_source_file,
    listing,
    product,
    erp_response,
    sale,
    stock,
    stock_page,
    voucher_detail,
    voucher_page,
)


def test_vouchers_are_classified_by_type_and_state(spark, tables):
    kinds = {
        "fca": "sale",
        "NDB": "sale",
        "TK": "sale",
        " COT": "sale",
        "NCA": "return",
    }
    kinds |= {"TKA": "other", None: "other"}
    page = voucher_page(
        *(listing(n, code) for n, code in enumerate(kinds)),
        listing(7, "FCA", Estado="anulado"),
        listing("8", "NCA", Estado="ANULADO"),
        listing(0, "NCA"),
        listing(None),
    )
    headers = ingest.voucher_headers(spark, tables(erp_responses=[page]))
    expected = [*kinds.values(), "void", "return"]
    assert collect_sorted_rows(headers, "voucher_id", "kind") == list(
        enumerate(expected)
    )


def test_headers_are_filtered_by_date_range(spark, tables):
    issue_dates = [
        str(day(-2)),
        str(day(-1)),
        f"{day()}T23:59:00-03:00",
        str(day(1)),
        "soon",
    ]
    page = voucher_page(
        *(listing(n, FechaEmision=text) for n, text in enumerate(issue_dates))
    )
    headers = ingest.voucher_headers(
        spark, tables(erp_responses=[page]), day(-1), day()
    )
    assert collect_sorted_rows(headers, "voucher_id", "in_window") == [
        (1, False),
        (2, True),
    ]


@pytest.fixture
def one_load(tables):
    """A new sale with dirty items, an already ingested sale, a sale with no detail and a return."""
    items = [
        ("A", 0),
        ("A", "2"),
        ("A", 3),
        (" a ", 4.5),
        ("B", "2,5"),
        ("\t", 1),
        ("C", None),
    ]
    return tables(
        raw_sales=[sale("OLD", day(-1), 1, voucher_id=2)],
        products=[product("A")],
        erp_responses=[
            erp_response("voucher_page", '{"Items": [{"Id": 9, "TipoFc": "FCA"}'),
            voucher_page(listing(1), listing(2), listing(3), listing(4, "nca")),
            voucher_detail(1),
            voucher_detail(1, *items),
            voucher_detail(1, ("EDITED", 1)),
            voucher_detail(2, ("OLD", 5)),
            voucher_detail(4, ("A", -2), ("A", 0), ("A", 3)),
        ],
    )


def test_sales_keep_first_valid_item_per_sku(spark, one_load, store_dir):
    lines = ingest.ingest_sales(spark, one_load, store_dir)
    assert collect_sorted_rows(lines, "voucher_id", "sku", "quantity") == [
        (1, "A", 2),
        (1, "a", 4.5),
    ]
    assert Store(spark, one_load, store_dir).version.report["raw_sales"] == {
        "vouchers_found": 3,
        "vouchers_without_detail": 1,
        "unreadable_bodies": 1,
        "non_numeric_quantities": 1,
        "rows_written": 2,
    }


def test_returns_keep_duplicate_skus_and_use_absolute_quantities(spark, one_load):
    lines = ingest.ingest_returns(spark, one_load)
    assert collect_sorted_rows(lines, "voucher_type", "sku", "quantity") == [
        ("NCA", "A", 2),
        ("NCA", "A", 3),
    ]


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (ingest.ingest_sales, "raw_sales", 3),
        (ingest.ingest_returns, "raw_returns", 2),
        (ingest.orphan_report, "orphan_skus", 1),
    ],
)
def test_appends_are_idempotent_across_restarts_and_reruns(
    spark, one_load, tmp_path, store_dir, stop_before_writing, job, table, rows
):
    stop_before_writing(table)
    with pytest.raises(OSError):
        job(spark, one_load, store_dir)
    job(spark, one_load, store_dir)
    assert job(spark, one_load, store_dir).isEmpty()
    assert Store(spark, one_load, store_dir).read(table).count() == rows
    assert len([*(tmp_path / "store" / table).iterdir()]) == 1


def test_orphan_detection_uses_exact_sku_match(spark, one_load):
    orphans = ingest.orphan_report(spark, one_load)
    assert collect_sorted_rows(orphans, "detected_on", "sku", "units_sold") == [
        (day(1), "a", 4)
    ]


def test_stock_sync_uses_latest_run_and_overwrites_only_its_date(
    spark, tables, store_dir
):
    afternoon = at(day(1), 15)
    evening = at(day(1), 20)
    data_dir = tables(
        stock_snapshots=[stock("A", 1), stock("STALE", 1, day(1))],
        erp_responses=[
            stock_page(11, ("MORNING", 1, 0, 1)),
            stock_page(
                11, ("a", 0, 0, 9), (" a", 5, 1, 2.5), ("A", 7, 0, 7), run_at=afternoon
            ),
            stock_page(12, ("A", -1, None, -1), ("B", "many", 0, 1), run_at=afternoon),
            stock_page(19, ("A", 100, 0, 100), run_at=afternoon),
            erp_response("stock_page", "<html>", request_id="11", run_at=evening),
        ],
    )
    for _ in range(2):
        snapshots = ingest.sync_stock(spark, data_dir, store_dir)
    synced = collect_sorted_rows(snapshots, "warehouse", "sku", "available")
    assert synced == [("CENTRO", "a", 2.5), ("ONLINE", "A", -1)]

    store = Store(spark, data_dir, store_dir)
    stored = collect_sorted_rows(store.read("stock_snapshots"), "snapshot_date", "sku")
    assert stored == [(day(), "A"), (day(1), "A"), (day(1), "a")]
    report = store.version.report
    assert (report["unreadable_pages"], report["non_numeric_items"]) == (1, 1)
    assert (report["duplicates_removed"], report["rows"]) == (
        2,
        {"CENTRO": 1, "ONLINE": 1},
    )
    row = get_single_row(spark.table("consolidated_stock"))
    assert (row["available"], row["warehouse_detail"]) == (
        1.5,
        "shop/CENTRO:3 | shop/ONLINE:-1",
    )


def test_empty_extract_leaves_stock_unchanged(spark, tables, store_dir):
    data_dir = tables(
        stock_snapshots=[stock("A", 1, day(1))], erp_responses=[stock_page(11)]
    )
    assert ingest.sync_stock(spark, data_dir, store_dir).isEmpty()
    assert collect_sorted_rows(
        Store(spark, data_dir, store_dir).read("stock_snapshots"), "sku"
    ) == [("A",)]


def test_completeness_check_accepts_retried_pages_and_flags_missing_pages(
    spark, tables
):
    failed_page = erp_response("stock_page", "", request_id="11", page=0)
    data_dir = tables(
        erp_responses=[failed_page, stock_page(11), stock_page(12, page=2)]
    )
    downloads = quality.download_completeness(spark, data_dir)
    actual = collect_sorted_rows(
        downloads, "request_id", "unreadable", "missing_pages", "complete"
    )
    assert actual == [("11", 1, 0, True), ("12", 0, 2, False)]


def test_repair_archives_removed_rows_and_leaves_no_duplicates(spark, messy, store_dir):
    original = Store(spark, messy).read("raw_sales")
    ingest.repair_sales_history(spark, messy, store_dir)
    store = Store(spark, messy, store_dir)
    removed = [
        row
        for *row, count in collect_sorted_rows(store.read("removed_sales"))
        for _ in range(count)
    ]
    assert removed
    assert_same_rows(
        collect_sorted_rows(store.read("raw_sales")) + removed,
        collect_sorted_rows(original),
    )
    assert (
        ingest.repair_sales_history(spark, messy, store_dir)
        .filter("copies > 1")
        .isEmpty()
    )


def test_repair_rewrites_only_dates_with_duplicates(spark, tables, store_dir):
    duplicates = [
        sale("A", sale_date, 1, voucher_id=0) for sale_date in (None, day(-1))
    ]
    data_dir = tables(
        raw_sales=[*duplicates, sale("B", day(-1), 1), sale("C", day(), 1)]
    )
    repaired = ingest.repair_sales_history(spark, data_dir, store_dir)
    assert collect_sorted_rows(repaired, "sku", "copies") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
    ]
    store = Store(spark, data_dir, store_dir)
    assert collect_sorted_rows(store.written("raw_sales"), "sku") == [("A",), ("B",)]
    assert collect_sorted_rows(store.read("raw_sales"), "sku") == collect_sorted_rows(
        repaired, "sku"
    )


def test_repair_deduplicates_hot_key_and_keeps_null_key_rows(
    spark, tables, as_on_a_cluster
):
    duplicates = [
        sale("A", day(), quantity, voucher_id=1) for quantity in [None, 1, 2] * 30
    ]
    null_key_rows = [sale("A", day(), 5, voucher_id=None)] * 40
    repaired = ingest.repair_sales_history(
        spark, tables(raw_sales=duplicates + null_key_rows)
    )
    assert (
        collect_sorted_rows(repaired, "quantity", "copies") == [(2, 90)] + [(5, 1)] * 40
    )


def test_full_rewrite_limits_rows_sorted_per_task(
    spark, tables, store_dir, monkeypatch
):
    monkeypatch.setattr(sales_history, "LINES_PER_SORT", 200, raising=False)
    duplicates = [
        sale("TWICE", day(-n), 1) for n in range(ingest.MAX_INCREMENTAL_DEDUP_DAYS + 1)
    ]
    multi_date_rows = [sale("A", day(-(n % 100)), 1) for n in range(600)]
    single_voucher_rows = [sale(str(n), day(-7), 1, voucher_id=0) for n in range(600)]
    null_key_rows = [sale(None, None, 1, voucher_id=None)] * 600
    expected = duplicates + multi_date_rows + single_voucher_rows + null_key_rows
    data_dir = tables(raw_sales=expected + duplicates)
    ingest.repair_sales_history(spark, data_dir, store_dir)

    history = Store(spark, data_dir, store_dir).read("raw_sales")
    assert collect_sorted_rows(history) == collect_sorted_rows(
        Store(spark, tables(raw_sales=expected)).read("raw_sales")
    )
    dates_by_file = {}
    for row in history.selectExpr("*", "input_file_name() as file").collect():
        if row.sku != "TWICE":
            dates_by_file.setdefault(row.file, []).append(row.sale_date or day(-1000))
    assert max(map(len, dates_by_file.values())) < 400
    dates = [
        sale_date for file in sorted(dates_by_file) for sale_date in dates_by_file[file]
    ]
    assert dates == sorted(dates)


def test_full_rewrite_evaluates_unique_rows_once(spark, tables, monkeypatch):
    eval_count = spark.sparkContext.accumulator(0)
    original_split = sales_history.split_copies
    counting_udf = udf(
        lambda: eval_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def split_with_counter(sales):
        result = original_split(sales)
        return result._replace(single=result.single.filter(counting_udf()))

    monkeypatch.setattr(sales_history, "LINES_PER_SORT", 200)
    monkeypatch.setattr(sales_history, "split_copies", split_with_counter)
    duplicates = [
        sale("TWICE", day(-n), 1) for n in range(ingest.MAX_INCREMENTAL_DEDUP_DAYS + 1)
    ]
    unique_rows = [sale("A", day(-n), 1) for n in range(300)]
    ingest.repair_sales_history(spark, tables(raw_sales=unique_rows + duplicates * 2))
    assert eval_count.value == len(unique_rows)


def test_sort_by_date_preserves_null_dates_null_keys_and_duplicates(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(sales_history, "LINES_PER_SORT", 4)
    dates = [None, day(-30_000), day(), day(2_000_000)]
    lines = [
        sale(sku, dt, None, account=None) for dt in dates for sku in (None, "", "A")
    ]
    sales = Store(spark, tables(raw_sales=lines[::-1] * 2)).read("raw_sales")
    sorted_df = sales_history.sort_by_date(sales, sales)
    assert [row.sale_date for row in sorted_df.collect()] == [
        dt for dt in dates for _ in range(6)
    ]
    assert collect_sorted_rows(sorted_df) == collect_sorted_rows(sales)
    assert sales_history.sort_by_date(sales.limit(0), sales.limit(0)).isEmpty()


def test_removed_duplicates_are_materialized_for_reuse(spark, tables):
    sales = Store(spark, tables(raw_sales=[sale("A", None, 1)] * 3)).read("raw_sales")
    removed_df = sales_history.split_copies(sales).removed
    assert collect_sorted_rows(removed_df, "sku", "copies") == [("A", 2)]
    assert (
        "Aggregate" not in removed_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_deduplication_does_not_shuffle_unique_rows(spark, tables, as_on_a_cluster):
    lines = [sale("A", day(), 1, voucher_id=n) for n in range(200)]
    sales = Store(spark, tables(raw_sales=lines + lines[:20])).read("raw_sales")
    unique_df = sales_history.split_copies(sales).single
    assert [row.voucher_id for row in unique_df.collect()] == list(range(20, 200))


def test_saturated_bloom_filter_keeps_unique_rows(
    spark, tables, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(sales_history, "FILTER_WORDS", 1)
    lines = [sale("A", day(), 1, voucher_id=n) for n in range(300)]
    null_key_rows = [sale(None, day(), 1, voucher_id=300)] * 20
    sales = Store(spark, tables(raw_sales=lines + lines[:200] + null_key_rows)).read(
        "raw_sales"
    )
    unique_df, deduplicated_df, removed_df = sales_history.split_copies(sales)
    assert (
        collect_sorted_rows(unique_df, "voucher_id")
        == [(n,) for n in range(200, 300)] + [(300,)] * 20
    )
    assert collect_sorted_rows(deduplicated_df, "voucher_id", "copies") == [
        (n, 2) for n in range(200)
    ]
    assert collect_sorted_rows(removed_df, "voucher_id", "copies") == [
        (n, 1) for n in range(200)
    ]


@pytest.mark.parametrize(
    "job", [ingest.repair_sales_history, ingest.merge_voucher_revisions]
)
def test_failed_rewrite_leaves_history_unchanged(
    spark, messy, store_dir, stop_before_writing, job
):
    stop_before_writing("raw_sales", after=1)
    with pytest.raises(OSError):
        job(spark, messy, store_dir)
    stored = Store(spark, messy, store_dir)
    original = Store(spark, messy)
    assert collect_sorted_rows(stored.read("raw_sales")) == collect_sorted_rows(
        original.read("raw_sales")
    )


def test_revised_flags_match_with_and_without_broadcast(spark, messy):
    store = Store(spark, messy)
    latest = vouchers.assemble_vouchers(
        vouchers.union_headers_and_details(store.read("erp_responses")), latest=True
    )
    sales = store.read("raw_sales")
    keys = get_revised_keys(latest)
    flagged = collect_sorted_rows(with_revised_flag(sales, keys, max_broadcast=0))
    assert (
        flagged == collect_sorted_rows(with_revised_flag(sales, keys))
        and len(flagged) == sales.count()
    )
    assert {row[-1] for row in flagged} == {False, True}


def test_merge_replaces_and_voids_vouchers_idempotently(spark, tables, store_dir):
    data_dir = tables(
        raw_sales=[sale("OLD", day(), 1, voucher_id=n) for n in (None, 1, 2, 3, 4)],
        erp_responses=[
            voucher_page(
                listing(2), listing(3), listing(4), listing(3, Estado="ANULADO")
            ),
            voucher_detail(2, ("FIRST", 1)),
            voucher_detail(2, ("LAST", 1)),
        ],
    )
    for _ in range(2):
        ingest.merge_voucher_revisions(spark, data_dir, store_dir)
        history = collect_sorted_rows(
            Store(spark, data_dir, store_dir).read("raw_sales"), "voucher_id", "sku"
        )
        assert history == [(None, "OLD"), (1, "OLD"), (2, "LAST"), (4, "OLD")]


def test_voided_sales_are_not_reingested_and_merge_skips_unaffected_dates(
    spark, tables, store_dir
):
    voucher_dates = {1: day(-9), 2: None, 4: None, 5: day(-3)}
    data_dir = tables(
        raw_sales=[
            sale("OLD", sale_date, 1, voucher_id=n)
            for n, sale_date in voucher_dates.items()
        ],
        erp_responses=[
            voucher_page(listing(3), listing(5)),
            voucher_detail(3, ("NEW", 1)),
        ],
    )
    ingest.ingest_sales(spark, data_dir, store_dir)
    voided = [listing(n, Estado="ANULADO") for n in (2, 3, 5)]
    append_source_file(
        data_dir,
        "erp_responses",
        [voucher_page(*voided), voucher_detail(5, ("OLD", 1))],
    )
    ingest.merge_voucher_revisions(spark, data_dir, store_dir)
    assert ingest.ingest_sales(spark, data_dir, store_dir).isEmpty()
    store = Store(spark, data_dir, store_dir)
    assert collect_sorted_rows(store.read("raw_sales"), "voucher_id") == [(1,), (4,)]
    assert collect_sorted_rows(store.written("raw_sales"), "voucher_id") == [(4,)]

    # A later listing restores the voided voucher using the detail read by an earlier merge.
    append_source_file(data_dir, "erp_responses", [voucher_page(listing(3))])
    expected_sources = {1: "stored", 3: "feed", 4: "stored"}
    for _ in range(2):
        merged = ingest.merge_voucher_revisions(spark, data_dir, store_dir)
        assert (
            dict(collect_sorted_rows(merged, "voucher_id", "source"))
            == expected_sources
        )


def test_incremental_load_reads_only_new_files_and_completes_pending_vouchers(
    spark, tables, store_dir
):
    data_dir = tables(
        erp_responses=[
            voucher_page(
                listing(1), listing(2), listing(3, "NCA"), listing(4, Estado="ANULADO")
            ),
            *(voucher_detail(n, ("A", 1)) for n in (1, 3, 5)),
            erp_response("voucher_page", "<html>"),
            stock_page(11, ("A", 1, 0, 1), run_at=at(day(0))),
            stock_page(11, ("A", 2, 0, 2)),
        ]
    )
    ingest.ingest_sales(spark, data_dir, store_dir)
    ingest.sync_stock(spark, data_dir, store_dir)
    new_responses = [
        voucher_page(*map(listing, (1, 4, 5))),
        *(voucher_detail(n, ("B", 1)) for n in (2, 4)),
    ]
    append_source_file(
        data_dir,
        "erp_responses",
        [*new_responses, stock_page(12, ("A", 3, 0, 3))],
        days_old=30,
    )

    assert collect_sorted_rows(
        ingest.ingest_sales(spark, data_dir, store_dir), "voucher_id"
    ) == [(2,), (5,)]
    report = Store(spark, data_dir, store_dir).version.report["raw_sales"]
    assert (report["vouchers_found"], report["unreadable_bodies"]) == (2, 0)
    assert collect_sorted_rows(
        ingest.ingest_returns(spark, data_dir, store_dir), "voucher_id"
    ) == [(3,)]
    synced = ingest.sync_stock(spark, data_dir, store_dir)
    assert collect_sorted_rows(synced, "snapshot_date", "available") == [
        (day(1), 2),
        (day(1), 3),
    ]


def test_warehouses_can_be_configured_per_account(spark, tables):
    pages = [
        stock_page(n, ("A", 1, 0, 1), account=name) for n in (11, 19) for name in "xyz"
    ]
    warehouse_overrides = {"x": {"19": "SUR"}, "y": {}}
    synced = ingest.sync_stock(
        spark, tables(erp_responses=pages), warehouses=warehouse_overrides
    )
    assert collect_sorted_rows(synced, "account", "warehouse") == [
        ("x", "SUR"),
        ("z", "CENTRO"),
    ]
