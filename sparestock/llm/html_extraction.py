"""Main-text extraction that infers each page layout's template from token equivalence classes.

Each host's pages are grouped by layout. A token's occurrence vector holds its count on each page of
a layout. Tokens with the same vector come from the same part of the template and form an
equivalence class. Classes nest, and the gaps between their tags are the slots that pages fill. The
slot with the most variable text is the article.

Vectors are compared by an order-independent digest, so a layout's pages never need to be collected
in one task, however many there are. Each page is joined only to the classes that occur on it.
"""

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from sparestock.llm import page_layouts
from sparestock.llm.frames import (
    fits_broadcast,
    join_with_skew_handling,
    stored,
    with_partition_id,
)
from sparestock.llm.host_rules import url_host
from sparestock.llm.html_tokens import tokenize
from sparestock.llm.page_templates import (
    Template,
    extract_article_text,
    slot_weights,
    text_weights,
)
from sparestock.llm.tasks import Batches, chunks, map_batches, make_chunked_udf

LISTS = ("roles", "weights", "counts", "layouts")
DIGESTS = ("outline", "story", "content")
SKELETON_TYPE = pa.struct(
    dict.fromkeys(LISTS, pa.list_(pa.int64())) | dict.fromkeys(DIGESTS, pa.int64())
)


def extract_articles(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Extract the main text from each row's full ``html``, as ``page_id``, ``url`` and ``text``.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed.
    Static template text and slots outside the article are removed, as is anything inside it marked
    up as a menu, header, footer, sidebar, notice, ad, form or comment. A layout or equivalence
    class must occur on at least ``min_pages`` distinct pages, regardless of host size. A class on
    less than ``min_share`` of its layout's pages, such as an occasional table, is treated as part
    of the enclosing slot.

    A page with a rarer layout is grouped with pages that share its outer containers. It falls back
    to single-page extraction if their template does not match, its host has too few pages or its
    URL is null. Null or empty HTML yields empty text, and malformed markup is closed as a browser
    would close it. Duplicate pages count once for template inference but each produce a row. Ids
    may be null or duplicated, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    pages = pages.select("page_id", "url", "html", url_host(pages["url"]).alias("host"))
    templates = infer_templates(pages.where("host is not null"), min_pages, min_share)
    if fits_broadcast(templates, _template_bytes()):
        return _extract_by_broadcast(pages, templates)
    return _extract_by_join(pages, templates)


def _extract_by_broadcast(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Broadcast the templates so that one parse per page serves both lookup and extraction."""
    broadcast_templates = pages.sparkSession.sparkContext.broadcast(
        {row.outline: (row.template, row.main_slot) for row in templates.collect()}
    )

    def extract_page(html: str | None, host_key: int) -> str:
        tokens = tokenize(html)
        outline = page_layouts.outline(tokens, page_layouts.extract_frame(tokens))
        template, main_slot = broadcast_templates.value.get(
            outline ^ host_key, (None, None)
        )
        return extract_article_text(tokens, Template.parse(template), main_slot)

    return _extract_text(
        pages.withColumn("host_key", _host_key()), extract_page, "host_key"
    )


def _extract_by_join(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract text by joining templates too large to broadcast. The join key costs a parse."""

    def extract_page(
        html: str | None, template: str | None, main_slot: str | None
    ) -> str:
        return extract_article_text(tokenize(html), Template.parse(template), main_slot)

    outline_udf = make_chunked_udf(pages.sparkSession, _compute_outlines, "long")
    pages = pages.withColumn("outline", outline_udf("html").bitwiseXOR(_host_key()))
    matched = _with_template(
        pages, templates, "outline", with_partition_id("page_id", "url")
    )
    return _extract_text(matched, extract_page, "template", "main_slot")


def infer_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return the JSON ``template``, ``main_slot`` and ``group_size`` per host ``outline``."""
    skeletons = stored(_distinct_skeletons(pages))
    tags = expr("filter(roles, (role, n) -> weights[n] < 0 and counts[n] > 0)")
    outlines = skeletons.groupBy(
        "outline", "layouts", sort_array(tags).alias("own_tags")
    )
    outlines = stored(outlines.agg(F.sum("copies").alias("copies")))
    outline_layouts = stored(_select_layouts(skeletons, outlines, min_pages))
    layouts = stored(outline_layouts.select("layout", "group_size").distinct())
    layout_pages = _join_layouts(skeletons, layouts, "page")
    classes = stored(_equivalence_classes(layout_pages, min_pages, min_share))
    templates = stored(
        _build_templates(_join_layouts(outlines, layouts, "outline"), classes)
    )

    matched = layout_pages.select("variant", "page", "roles", "weights")
    matched = _with_template(matched, templates, "variant", col("page"))
    matched = matched.where("template is not null").select(
        "layout", "roles", "weights", "template"
    )
    slot_totals = map_batches(
        matched, _sum_slot_weights, "layout long, slot string, weight long"
    )
    slot_totals = slot_totals.groupBy("layout", "slot").agg(
        F.sum("weight").alias("weight")
    )
    main_slots = slot_totals.groupBy("layout").agg(
        expr("max(struct(weight, slot)).slot main_slot")
    )
    main_slots = stored(main_slots.join(layouts, "layout"))
    slots = join_with_skew_handling(
        outline_layouts.drop("group_size"), main_slots, "layout", col("outline"), 96
    )
    templates = templates.join(slots.drop("group_size").dropna(), ["layout", "outline"])
    return stored(templates.select("outline", "group_size", "template", "main_slot"))


def _with_template(
    pages: DataFrame, templates: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    return join_with_skew_handling(pages, templates, key, salt_by, _template_bytes())


def _template_bytes() -> Column:
    return 128 + octet_length("template")


def _host_key() -> Column:
    """Return the hash that is XORed with an outline, in Spark or Python, to scope it to a host."""
    return xxhash64("host")


def _distinct_skeletons(pages: DataFrame) -> DataFrame:
    """Deduplicate page skeletons and count ``copies``. Outlines and layouts are scoped by host."""
    fields = [
        *(f"{name} array<long>" for name in LISTS),
        *(f"{name} long" for name in DIGESTS),
    ]
    skeleton_udf = make_chunked_udf(
        pages.sparkSession, _parse_skeletons, ", ".join(fields)
    )
    skeletons = pages.select("host", skeleton_udf("html").alias("page")).select(
        "host", "page.*"
    )
    keys = {
        "page": xxhash64("roles", "weights"),
        "outline": col("outline").bitwiseXOR(_host_key()),
        "layouts": transform("layouts", lambda layout: xxhash64("host", layout)),
    }
    grouped = skeletons.groupBy(*skeletons.drop("story").columns)
    return grouped.agg(expr("count(*) copies"), expr("min(story) story")).withColumns(
        keys
    )


def _parse_skeletons(pages: pa.Array) -> pa.StructArray:
    """Parse pages into tokens without text. A role's count is stored at its first occurrence."""
    skeletons = []
    for html in pages.to_pylist():
        tokens = tokenize(html)
        roles = [token.role for token in tokens]
        role_counts = Counter(roles)
        counts = [role_counts.pop(role, 0) for role in roles]
        frame = page_layouts.extract_frame(tokens)
        list_fields = roles, text_weights(tokens), counts, page_layouts.layouts(frame)
        text_digests = page_layouts.story(html, tokens), page_layouts.content(tokens)
        skeletons.append(
            (*list_fields, page_layouts.outline(tokens, frame), *text_digests)
        )
    return pa.array(skeletons, SKELETON_TYPE)


def _compute_outlines(pages: pa.Array) -> pa.Array:
    parsed = map(tokenize, pages.to_pylist())
    outlines = [
        page_layouts.outline(tokens, page_layouts.extract_frame(tokens))
        for tokens in parsed
    ]
    return pa.array(outlines, pa.int64())


def _select_layouts(
    skeletons: DataFrame, outlines: DataFrame, min_pages: int
) -> DataFrame:
    """Select each outline's deepest ``layout`` with enough pages, counted in ``group_size``.

    Layouts with at least ``min_pages`` distinct articles take priority, so that a duplicated
    article is not mistaken for a template. Pages that differ only in marked boilerplate count once
    towards a layout's support.
    """
    support = (
        skeletons.select(explode("layouts").alias("layout"), "story", "content")
        .groupBy("layout", "story")
        .agg(expr("count(*) pages"), expr("count(distinct content) texts"))
        .groupBy("layout")
        .agg(
            *map(
                expr, ("sum(pages) group_size", "count(*) stories", "sum(texts) texts")
            )
        )
        .where(col("texts") >= min_pages)
    )
    candidates = outlines.select(
        "outline", posexplode("layouts").alias("depth", "layout")
    )
    candidates = join_with_skew_handling(
        candidates, stored(support), "layout", col("outline")
    ).dropna()
    best = F.max(struct(col("stories") >= min_pages, "depth", "layout", "group_size"))
    selected = candidates.groupBy("outline").agg(best.alias("best"))
    return selected.select("outline", "best.layout", "best.group_size")


def _join_layouts(rows: DataFrame, layouts: DataFrame, salt_by: str) -> DataFrame:
    """Explode to one row per selected layout. ``variant`` identifies a (layout, outline) pair."""
    rows = rows.withColumn("layout", explode("layouts"))
    rows = join_with_skew_handling(rows, layouts, "layout", col(salt_by)).where(
        "group_size > 0"
    )
    rows = rows.withColumnRenamed("group_size", "pages")
    return rows.withColumn("variant", xxhash64("layout", "outline"))


def _equivalence_classes(
    layout_pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Find each layout's equivalence classes with at least two tags, keyed by layout and first tag.

    Tokens shared only by duplicates of one article are content and do not form a class.
    """
    zipped = posexplode(arrays_zip("roles", "weights", "counts"))
    vectors = (
        layout_pages.select("layout", "pages", "page", "story", zipped)
        .where("col.counts > 0")
        .groupBy("layout", "pages", expr("col.roles role"), expr("col.weights < 0 tag"))
        .agg(
            count("*").alias("support"),
            bit_xor(xxhash64("page", "col.counts")).alias("vector"),
            expr("if(min(col.counts) = max(col.counts), min(col.counts), 0)").alias(
                "times"
            ),
            F.sum("pos").alias("position"),
            expr("min(story) < max(story)").alias("in_several_stories"),
        )
    )
    classes = (
        vectors.where(col("support") >= min_pages)
        .where("in_several_stories or support = pages")
        .groupBy("layout", "pages", "support", "vector", "times")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, role)) filter (where tag)).role tags"
            ),
            expr("sort_array(collect_list(role) filter (where not tag)) texts"),
        )
        .where("size(tags) >= 2")
    )
    occurrences = when(
        col("support") >= min_share * col("pages"), col("times")
    ).otherwise(0)
    return classes.select(
        xxhash64("layout", get("tags", 0)).alias("key"),
        col("support").alias("group_size"),
        struct("vector", occurrences.alias("times"), "tags", "texts").alias("found"),
    )


def _build_templates(variants: DataFrame, classes: DataFrame) -> DataFrame:
    """Build each variant's ``template`` from its own classes, so it never exceeds a page's size."""
    tags = variants.select(
        "variant", "layout", "outline", "copies", explode("own_tags")
    )
    tags = tags.withColumn("key", xxhash64("layout", "col"))
    row_bytes = 128 + 8 * (size("found.tags") + size("found.texts"))
    return (
        join_with_skew_handling(tags, classes, "key", col("outline"), row_bytes)
        .where("group_size > 0")
        .groupBy("variant", "layout", "outline", "copies")
        .agg(to_json(sort_array(collect_list("found"))).alias("template"))
        .withColumnRenamed("copies", "group_size")
    )


def _sum_slot_weights(batches: Batches) -> Batches:
    schema = pa.schema(
        {"layout": pa.int64(), "slot": pa.string(), "weight": pa.int64()}
    )
    for chunk in chunks(batches, "roles"):
        totals = Counter()
        for layout, roles, weights, template in chunk.to_pandas().itertuples(
            index=False
        ):
            weight_by_slot = slot_weights(
                Template.parse(template), roles.tolist(), weights.tolist()
            )
            totals.update(
                {(layout, slot): weight for slot, weight in weight_by_slot.items()}
            )
        rows = [
            dict(zip(schema.names, (*key, weight))) for key, weight in totals.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_text(
    pages: DataFrame, extract_page: Callable[..., str], *columns: str
) -> DataFrame:
    """Compute ``text`` by applying ``extract_page`` to each page's HTML and ``columns``."""

    def extract_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches, "html"):
            values = (chunk[name].to_pylist() for name in ("html", *columns))
            texts = pa.array(list(map(extract_page, *values)), pa.string())
            yield chunk.select(["page_id", "url"]).append_column("text", texts)

    page_id_type = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", "html", *columns)
    return map_batches(
        pages, extract_batches, f"page_id {page_id_type}, url string, text string"
    )
