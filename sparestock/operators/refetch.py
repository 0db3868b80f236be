"""Identify vouchers that produce no lines during a load, and report the reason."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sparestock.functions.numbers import total
from sparestock.operators import vouchers
from sparestock.operators.keys import stack
from sparestock.operators.vouchers import BY_VOUCHER, VOUCHER_KEY


def filter_detail_responses(responses: DataFrame) -> DataFrame:
    """Return the voucher detail responses whose request id parses as a ``voucher_id``."""
    details = responses.filter("feed = 'voucher_detail'")
    details_with_id = details.withColumn(
        "voucher_id", expr("try_cast(request_id as bigint)")
    )
    return details_with_id.filter("voucher_id is not null")


def summarize_fetch_outcomes(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return each voucher's first ``header``, first usable ``detail`` and fetch attempt statistics."""
    attempts = details.groupBy(BY_VOUCHER).agg(
        count("*").alias("attempts"), F.max("run_at").alias("last_attempt")
    )
    valid_headers = headers.filter("voucher_id is not null").select(
        *VOUCHER_KEY, "header"
    )
    return (
        stack([valid_headers, vouchers.parse_details(details), attempts])
        .groupBy(BY_VOUCHER)
        .agg(
            F.min("header").alias("header"),
            F.min("detail").alias("detail"),
            total("attempts").alias("attempts"),
            total("unreadable").alias("unreadable"),
            F.max("last_attempt").alias("last_attempt"),
        )
    )


def find_missing_vouchers(
    outcomes: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the vouchers that are absent from history and produce no lines, with a ``reason``.

    ``outcomes`` is the materialized result of ``summarize_fetch_outcomes``. Vouchers with a header
    are checked against the history of their kind, and those without one against all histories.
    """
    new_by_kind = []
    without_header = outcomes.filter("header is null")
    for kind, history in histories.items():
        new_by_kind.append(
            vouchers.filter_new_vouchers(
                vouchers.filter_by_kind(outcomes, kind), history
            )
        )
    existing_keys = stack(history.select(VOUCHER_KEY) for history in histories.values())
    lines = stack([vouchers.sales_lines(outcomes), vouchers.return_lines(outcomes)])
    new_vouchers = stack(
        [*new_by_kind, vouchers.filter_new_vouchers(without_header, existing_keys)]
    )
    return new_vouchers.join(
        lines.select(VOUCHER_KEY).distinct(), BY_VOUCHER, "left_anti"
    ).selectExpr(
        *VOUCHER_KEY,
        "header",
        "attempts",
        "last_attempt",
        """case when header is null then 'unlisted'
            when attempts = 0 then 'no_detail'
            when attempts = unreadable then 'unreadable'
            when detail is null then 'no_items'
            else 'no_valid_line' end as reason""",
    )
