"""Staging of stock snapshot files, so that streams only process complete snapshots."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.stock_feed import STOCK_KEY
from sparestock.sources.store import Change, Parts, Store

log = logging.getLogger(__name__)

PENDING_SCHEMA = """
    snapshot_date date, account string, warehouse_id bigint, sku string, available double"""

# Rows that arrived after a job had processed their date, tagged with the name of that ``job``.
LATE_ROWS_TABLE = "late_snapshot_rows"


class SnapshotFeed:
    """Tracks one job's snapshots, whether ingested from files or written by a stock sync.

    A file-based snapshot is complete once a later date exists, or once a run ends after reading
    all available files. A synced snapshot is complete immediately, and takes precedence over any
    file-based rows for the same date.
    """

    def __init__(self, job: str):
        self.job = job
        self._table = f"{job}_snapshots"
        self._mark = f"{job}.snapshot"

    def take(self, store: Store, batch_df: DataFrame) -> None:
        """Stage a micro-batch's new rows, partitioned by snapshot date.

        Late rows for an already processed date do not change its result. They are recorded in
        ``LATE_ROWS_TABLE``, and are included when the next snapshot is compared with theirs.
        """
        partitions = Parts.of(batch_df, "snapshot_date")
        watermark = store.marked_date(self._mark)
        if not partitions.values:
            return
        snapshots_df = batch_df.select("snapshot_date", *STOCK_KEY, "available")
        with store.change(self.job) as change:
            new_df = snapshots_df.subtract(
                store.written(self._table, PENDING_SCHEMA, partitions)
            )
            new_df = change.append(self._table, new_df, partitions.by)
            if partitions.values[0] <= watermark.isoformat():
                late_df = new_df.filter(col("snapshot_date") <= watermark)
                late_count = change.append(
                    LATE_ROWS_TABLE, late_df.withColumn("job", lit(self.job))
                ).count()
                change.report["late_rows"] = late_count
                if late_count:
                    log.warning(
                        "%s got %d rows of dates that it has judged",
                        self.job,
                        late_count,
                    )

    def due(self, store: Store, run_ends: bool) -> list[tuple[date | None, date]]:
        """Return ordered (previous date, date) pairs for complete, unprocessed snapshots."""
        synced_dates = store.written_days("stock_snapshots")
        dates = sorted({*store.written_days(self._table), *synced_dates})
        if dates and not run_ends and dates[-1] not in synced_dates:
            dates.pop()
        watermark = store.marked_date(self._mark)
        return [
            (prev_day, day)
            for prev_day, day in zip([None, *dates], dates)
            if day > watermark
        ]

    def levels(
        self, store: Store, date_pairs: list[tuple[date | None, date]]
    ) -> DataFrame:
        """Return ``available`` stock with its ``sku_key`` for each row on the given dates."""
        dates = {day for pair in date_pairs for day in pair if day}
        synced_dates = dates.intersection(store.written_days("stock_snapshots"))
        snapshots_df = stack(
            store.written(
                table, PENDING_SCHEMA, Parts("snapshot_date", sorted(map(str, days)))
            )
            for table, days in (
                (self._table, dates - synced_dates),
                ("stock_snapshots", synced_dates),
            )
        )
        return with_sku_key(snapshots_df).select(
            "sku_key", "snapshot_date", "available"
        )

    def mark_judged(self, change: Change, day: date) -> None:
        """Advance the processed-date watermark to ``day`` in the same commit as the output."""
        change.marks[self._mark] = day.isoformat()
