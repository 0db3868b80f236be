"""Parse raw ERP JSON responses with explicit schemas.

Scalars are read as strings because the ERP sometimes quotes numbers. Each reader returns one row
per response, with the parsed body in ``doc``, which is null if the body is malformed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, from_json, inline, lit

# The subset of fields used from each feed, with the ERP's original field names.
VOUCHER_PAGE_SCHEMA = """
    TotalItems string,
    Items array<struct<Id string, TipoFc string, Estado string, FechaEmision string,
                       FechaAlta string, Numero string, Origen string>>"""
VOUCHER_DETAIL_SCHEMA = """
    TipoFc string, Origen string,
    Items array<struct<Codigo string, Cantidad string, Nombre string>>"""
STOCK_PAGE_SCHEMA = """
    Items array<struct<Codigo string, StockActual string, StockReservado string,
                       StockConReservas string>>"""
FEED_SCHEMAS = {
    "voucher_page": VOUCHER_PAGE_SCHEMA,
    "voucher_detail": VOUCHER_DETAIL_SCHEMA,
    "stock_page": STOCK_PAGE_SCHEMA,
}
GENERIC_FEED_SCHEMA = "Items array<struct<Id string>>"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_bodies(responses: DataFrame, schema: str = GENERIC_FEED_SCHEMA) -> DataFrame:
    """Replace ``body`` with a parsed ``doc``, null unless it is exactly one complete JSON object.

    Spark stops parsing after the first JSON value, so the body is wrapped in an envelope whose
    last field is reached only if there is no trailing content. Using a generator function
    prevents the optimizer from duplicating ``from_json`` in every downstream filter.
    """
    metadata_cols = [name for name in responses.columns if name != "body"]
    envelope = concat(lit('{"docs":['), "body", lit('],"closed":true}'))
    parsed = from_json(
        envelope,
        f"docs array<struct<{schema}>>, closed boolean, error string",
        STRICT_JSON_OPTIONS,
    )
    documents = _repartition_for_parsing(responses).select(
        *metadata_cols, inline(array(parsed))
    )
    return documents.selectExpr(
        *metadata_cols,
        "if(closed and error is null and size(docs) = 1, docs[0], null) as doc",
    )


def _repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition the input if it is streaming or has no more partitions than cores.

    JSON compresses so well that a day's responses may fit in a single input split, and parsing
    them costs far more than shuffling them.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.isStreaming or responses.rdd.getNumPartitions() <= parallelism:
        return responses.repartition(parallelism, "response_id")
    return responses


def _read_feed(responses: DataFrame, feed: str) -> DataFrame:
    return parse_bodies(responses.filter(col("feed") == feed), FEED_SCHEMAS[feed])


def read_voucher_pages(responses: DataFrame) -> DataFrame:
    """Parse the paginated voucher search responses."""
    return _read_feed(responses, "voucher_page")


def read_voucher_details(responses: DataFrame) -> DataFrame:
    """Parse the detail responses that contain each voucher's line items."""
    return _read_feed(responses, "voucher_detail")


def read_stock_pages(responses: DataFrame) -> DataFrame:
    """Parse the paginated stock responses for each warehouse."""
    return _read_feed(responses, "stock_page")
