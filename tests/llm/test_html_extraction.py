"""Test that articles wrapped in synthetic page templates are extracted unchanged."""

import random
import re
import sys
from collections import Counter
from html import unescape
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparestock.llm import jobs
from sparestock.llm.frames import BROADCAST_SETTING
from sparestock.llm.html_extraction import extract_articles
from sparestock.llm.html_tokens import tokenize
from sparestock.llm.page_templates import Template, TokenClass, extract_article_text
from tests.llm.corpora import generate_text

SCHEMA = "page_id long, url string, html string"

# These layouts have no semantic markup, so their boilerplate can only be detected with a template.
OPAQUE_CLASS_LAYOUT = """<div class=a><a href=/>Home</a> Welcome to our site</div><div class=b>{advert}</div>
<div class=c><h1>{title}</h1>{body}<p>Please tell your friends about us.</p></div>
<div class=d>{replies}</div><div class=e>{small_print}</div>"""
CLASSLESS_LAYOUT = """<body><div>Start | About</div><div><h1>{title}</h1></div><div>{body}</div>
<div>{advert}</div><div>{small_print}</div></body>"""
TABLE_LAYOUT = """<table><tr><td>Start<td><h1>{title}</h1>{body}<div class=x>{advert}</div>
<tr><td>{small_print}</table>"""
SHIFTED_LAYOUT = """<body><div>Start | About</div><div>{advert}</div><div><h1>{title}</h1></div>
<div>{body}</div><div>{small_print}</div></body>"""

TAG_NAMES = (
    "a article b body br div h1 header li main nav p section table td tr ul".split()
)
HTML_FRAGMENTS = [
    *(f"<{slash}{name}>" for name in TAG_NAMES for slash in ("", "/")),
    "text ",
    "more",
    "<",
    "&",
]


def page(rng, layout):
    title, *blocks = (
        generate_text(rng, rng.randint(8, 60)) for _ in range(rng.randint(3, 7))
    )
    reply_layout = "<div class=r><div class=n>{}</div><p>{}</p></div>"
    replies = [
        reply_layout.format(generate_text(rng, 2), generate_text(rng, 60))
        for _ in range(rng.randint(0, 7))
    ]
    html = layout.format(
        advert=generate_text(rng, 12),
        title=title,
        body="".join(f"<p>{block}</p>" for block in blocks),
        replies="".join(replies),
        small_print="The same long terms of use stand on every page. " * 60,
    )
    return html, "\n".join([title, *blocks])


def extract_without_template(html):
    return extract_article_text(tokenize(html), Template([]), None)


def count_extraction_errors(table, cases):
    pages_df = table(
        [(n, f"//a.example/{n}", html) for n, (html, _) in enumerate(cases)], SCHEMA
    )
    rows = sorted(extract_articles(pages_df).collect())
    return sum(row.text != text for row, (_, text) in zip(rows, cases, strict=True))


def test_removes_template_boilerplate_per_host(table, either_join):
    rng = random.Random(1)
    host_layouts = (
        [("a", OPAQUE_CLASS_LAYOUT)] * 60
        + [("b", CLASSLESS_LAYOUT)] * 5
        + [("c", TABLE_LAYOUT)] * 4
    )
    cases = [
        (f"//{host}.example/{n}", *page(rng, layout))
        for n, (host, layout) in enumerate(host_layouts)
    ]
    pages_df = table([(n, url, html) for n, (url, html, _) in enumerate(cases)], SCHEMA)
    actual = {row.url: row.text for row in extract_articles(pages_df).collect()}
    assert actual == {url: text for url, _, text in cases}
    assert not any(extract_without_template(html) == text for _, html, text in cases)


def test_learns_one_template_per_layout_for_large_host(table, either_join):
    rng = random.Random(3)
    layouts = (
        [OPAQUE_CLASS_LAYOUT] * 800
        + [CLASSLESS_LAYOUT] * 200
        + [SHIFTED_LAYOUT] * 5
        + [TABLE_LAYOUT] * 3
    )
    layouts.append(
        CLASSLESS_LAYOUT.replace("{advert}", "<div class=once>{advert}</div>")
    )
    assert (
        count_extraction_errors(table, [page(rng, layout) for layout in layouts]) == 0
    )


def test_broadcast_templates_skip_extra_parse_and_match_join_results(table, setting):
    rng = random.Random(7)
    cases = [
        (n, f"//h{n % 4}.example/{n}", *page(rng, CLASSLESS_LAYOUT)) for n in range(20)
    ]
    html = cases[0][2]
    cases += [
        cases[0],
        (None, None, html, extract_without_template(html)),
        (0, "//other.example", html, extract_without_template(html)),
    ]
    cases += [(1, "//h1.example/1", None, ""), (None, "//h2.example", "", "")]
    pages_df = table([row[:3] for row in cases], SCHEMA)
    expected = Counter((page_id, url, text) for page_id, url, _, text in cases)

    articles_df = extract_articles(pages_df)
    plan = articles_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
    assert Counter(map(tuple, articles_df.collect())) == expected
    setting(BROADCAST_SETTING, "-1")
    assert Counter(map(tuple, extract_articles(pages_df).collect())) == expected


def test_collapses_all_unicode_whitespace():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        tokens = tokenize(f"<p>{space}a{space}b{space}<p>c{space}<b>{space}d<p>{space}")
        assert [token.text for token in tokens if token.text] == ["a b", "c d"]


def test_occasional_tables_and_duplicate_articles_are_not_treated_as_layouts(table):
    rng = random.Random(4)
    cases = [page(rng, OPAQUE_CLASS_LAYOUT) for _ in range(40)]
    for n in range(4):
        html, text = page(
            rng,
            OPAQUE_CLASS_LAYOUT.replace(
                "{body}", f"{{body}}<table><tr><td>{n}</table>"
            ),
        )
        cases.append((html, f"{text}\n{n}"))
    html, text = page(
        rng, OPAQUE_CLASS_LAYOUT.replace("{advert}", "<div class=once>OFFER</div>")
    )
    cases += [(html.replace("OFFER", generate_text(rng, 12)), text) for _ in range(4)]
    assert count_extraction_errors(table, cases) == 0


def test_boilerplate_markers_apply_inside_article_but_not_to_ancestors(table):
    rng = random.Random(5)
    post = "<h1>{title}</h1>{body}<div class=share><p>{advert}</p></div>"
    layouts = [
        f'<div class="content-sidebar-wrap">{OPAQUE_CLASS_LAYOUT}</div>',
        f'<div class="widget Blog">{post.replace("h1", "h3")}</div><div>{{small_print}}</div>',
        f"<form><div>{post}</div><div id=comments>{{replies}}</div></form>",
    ]
    assert (
        count_extraction_errors(table, [page(rng, layout) for layout in layouts * 20])
        == 0
    )


def test_preserves_article_when_pages_differ_only_in_ad_element(table):
    rng = random.Random(6)
    html, text = page(rng, "<div class=ad>OFFER</div><div><h1>{title}</h1>{body}</div>")
    near_duplicates = [
        (html.replace("OFFER", generate_text(rng, 12)), text) for _ in range(5)
    ]
    assert count_extraction_errors(table, near_duplicates) == 0


def test_preserves_text_shared_by_some_pages_and_duplicate_articles(table):
    rng = random.Random(2)
    layout = "<nav>Menu</nav><article><h1>{}</h1><p>{}</p><p>{}</p></article>"
    articles = [
        ("a", generate_text(rng, 5), "Often said." * (n % 3), generate_text(rng, 30))
        for n in range(12)
    ]
    articles += [
        ("b", "One story", "Told again and again.", f"Part {n}") for n in range(5)
    ]
    input_rows = [
        (n, f"//{host}", layout.format(*parts))
        for n, (host, *parts) in enumerate(articles)
    ]
    rows = sorted(extract_articles(table(input_rows, SCHEMA)).collect())
    assert [row.text for row in rows] == [
        "\n".join(filter(None, article[1:])) for article in articles
    ]


def test_rejects_interleaved_or_reordered_token_classes():
    template = Template(
        [TokenClass(1, 1, [1, 2, 3], [10]), TokenClass(2, 1, [4, 5], [20])]
    )
    positions, boilerplate = template.match([1, 4, 9, 5, 2, 9, 3])
    assert boilerplate == {10, 20} and (positions[2].slot, positions[5].slot) == (
        "4/1",
        "2/1",
    )
    assert (
        template.match([1, 4, 2, 5, 3])[1] == template.match([1, 5, 4, 2, 3])[1] == {10}
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain &amp;lt; 1 < 2 &#233;&eacute;", "plain &lt; 1 < 2 éé"),
        ("<p>one\n  <b>t</b>wo<br>3<p><i>4<ul><li>5<li>6</ul>", "one two\n3\n4\n5\n6"),
        (
            '<script>"</p>"</script><!-- <p>no --><P title="a>b">yes</P><style>p{}',
            "yes",
        ),
        (
            "<article><header><h1>T</h1>by A</header><p>x<form>f</form></article>",
            "T\nx",
        ),
        (
            "<main><p>x</p><div class='ad-box'>a</div><div id=comments><p>long reply</div>",
            "x",
        ),
        (
            "<body class=has-sidebar><aside>s</aside><p hidden>h<p><a href=/>link</a></p>",
            "link",
        ),
        ("<div><section><p>a</section><section><p>b c</section></div>", "a\nb c"),
        (
            "<div>Menu</div><div><div>one</div><div>the other</div></div>",
            "one\nthe other",
        ),
        (
            "<form>Search<article><p>x</p></article><aside><article>teaser</aside></form>",
            "x",
        ),
        ("<div class='widget Blog'><p>x</p><div class=widget>w</div></div>", "x"),
        (
            "Hi<div class=content-sidebar-wrap><h1>Top</h1><p>x<div class=sidebar>s",
            "Top\nx",
        ),
        ("<nav>only a menu</nav><p></p></b></div><a href='", ""),
    ],
)
def test_extracts_single_page_without_template(html, text):
    assert extract_without_template(html) == text


@settings(deadline=None, max_examples=500, database=None)
@given(parts=st.lists(st.sampled_from(HTML_FRAGMENTS)), data=st.data())
def test_malformed_html_yields_intact_text_blocks_with_any_template(parts, data):
    tokens = tokenize("".join(parts))
    tags = data.draw(
        st.permutations(sorted({token.role for token in tokens if not token.text}))
    )
    token_classes = [
        TokenClass(n, n % 3, [*tag_batch], [])
        for n, tag_batch in enumerate(batched(tags, 3))
    ]
    template = Template(
        [token_class for token_class in token_classes if len(token_class.tags) > 1]
    )
    slots = [
        position.slot
        for position in template.match([token.role for token in tokens])[0]
    ]
    text = extract_article_text(
        tokens, template, data.draw(st.sampled_from([None, *slots]))
    )
    assert set(filter(None, text.split("\n"))) <= {token.text for token in tokens}


def test_long_deeply_nested_pages_are_not_truncated():
    blocks = [f"block {n}" for n in range(50_000)]
    assert extract_without_template(
        "<p><b>".join(["<div>" * 20_000, *blocks])
    ) == "\n".join(blocks)


def test_handles_nulls_duplicates_and_empty_input(table):
    input_rows = [
        (None, None, "<p>a"),
        (1, "x", None),
        (2, "x", ""),
        *[(3, "x", "<p>b")] * 4,
    ]
    assert Counter(
        map(tuple, extract_articles(table(input_rows, SCHEMA)).collect())
    ) == Counter([(None, None, "a"), (1, "x", ""), (2, "x", ""), *[(3, "x", "b")] * 4])
    assert extract_articles(table([], SCHEMA)).collect() == []


def test_job_extracts_article_element_from_sample_pages(spark, sample):
    def extract_expected_text(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = jobs.read_corpus(spark, sample("sf0.1"), "pages").collect()
    rows = jobs.html_main_text(spark, sample("sf0.1")).collect()
    assert {row.page_id: row.text for row in rows} == {
        p.page_id: extract_expected_text(p.html) for p in pages
    }
    assert all(row.n_chars == len(row.text) for row in rows)
