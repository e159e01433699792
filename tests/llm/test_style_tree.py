"""Test that entropy- and markup-based boilerplate removal leaves article text intact."""

import html
import math
import re
from collections import Counter, defaultdict
from itertools import chain

import pytest

from recordfold.llm import queries, style_tree
from recordfold.llm.markup import Page
from recordfold.llm.style_tree import extract_main_text, build_site_style_tree
from recordfold.llm.tables import SCHEMAS, read_table
from tests.llm.support import collect_by_id, prose, with_clashing_columns
from tests.support.tables import read_rows

LONG_TEXT = prose("long", 200_000)
# Synthetic (HTML, expected main text) pairs. Each is the only page on its host.
SINGLE_PAGES = [
    (None, ""),
    ("", ""),
    ("just text", "just text"),
    ("<nav>Home</nav><article></article><footer>Imprint</footer>", ""),
    (f"<p>{LONG_TEXT}", LONG_TEXT),
    ("<div>" * 20_000 + "deep", "deep"),
    (
        "<header><h1>Site</h1></header><div id=cookieNotice>We bake</div><main><article>"
        "<header><h1>Title</h1></header><p>Body <a href=x>link</a><span class=ad>Buy</span>.</p>"
        "<div class='share-box'>Share</div><ul><li><a href=y>Source</a></ul></article>"
        "<section id=comments><article>First!</article></section><form>Name <input></form>"
        "<article>Teaser of another story</article></main><aside>More</aside><div>Loose</div>",
        "Title\nBody link.\nSource",
    ),
    (
        "<div class='content-sidebar-wrap'><div><a href=a>One</a> <a href=b>Another</a></div>"
        "<div><h1>Title</h1><p>The body of the page.</p></div><div class=sidebar>More</div></div>",
        "Title\nThe body of the page.",
    ),
    (
        "<article><h1>Title</h1><section id=related-work><h2 id=market-share>Shares</h2><p>Prose"
        "</section><section id=cookies>Baking</section><div class=related-reading><a href=x>More"
        "</a></div><pre>x <span class='token comment'># note</span></pre></article>",
        "Title\nShares\nProse\nBaking\nx # note",
    ),
    (
        "<form><nav>Home</nav><h2>Title</h2><p>The whole page is a form.<button>Go</button></form>",
        "Title\nThe whole page is a form.",
    ),
]


def make_templated_page(n, article):
    """Build a synthetic page with no markup hints that identify the boilerplate."""
    return (
        "<div class=x1><p>The site of all good things, since long ago</p></div>"
        f"<table><tr><td>{prose('left column', 90)}<td><h2>{article[0]}</h2><p>{article[1]}"
        f"<p>{article[2]}</table><div class=y><p>{prose('small print', 60)}</p><h6>Day {n}</div>"
    )


def make_site_pages():
    articles = [
        (prose(n, 5), prose(-n - 1, 40), "Thanks for reading.") for n in range(12)
    ]
    pages = [
        ("site", make_templated_page(n, parts), "\n".join(parts))
        for n, parts in enumerate(articles)
    ]
    duplicates = [
        ("echo", f"<h1>Same</h1><p>Story<div class=ad>{n}", "Same\nStory")
        for n in range(40)
    ]
    return [*pages, *[pages[0]] * 30, *duplicates]


def table(spark, cases):
    rows = [
        (n, host and f"http://{host}/{n}", page)
        for n, (host, page, _) in enumerate(cases)
    ]
    return spark.createDataFrame(rows, SCHEMAS["pages"])


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; &#x1F600;&nbsp;\n b</p>", ["a &lt; 😀 b"]),
        (
            "<P>un<b>closed<br><p>1 < 2 <i title='>'>x</I></b>y",
            ["unclosed", "1 < 2 xy"],
        ),
        ('<title>t</title><script>"</p>"</script>a<!-- <p> -->b<style>p{}', ["ab"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div>e", ["a", "b", "c", "d", "e"]),
        ("<b><div>a</b>b</div><p hidden>c</p><svg/>d<a href='", ["ab", "d"]),
    ],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [text for _, text in Page(markup).blocks] == blocks


@pytest.mark.parametrize("max_broadcast_nodes", [1000, 0])
def test_extracts_main_text(spark, max_broadcast_nodes):
    cases = [
        *make_site_pages(),
        *((f"host{n}", *case) for n, case in enumerate(SINGLE_PAGES)),
    ]
    cases.append((None, "<p>No address", "No address"))
    pages = table(spark, cases)
    pages = with_clashing_columns(pages.union(pages.limit(3)))
    rows = extract_main_text(pages, max_broadcast_nodes=max_broadcast_nodes).collect()
    assert len(rows) == len(cases) + 3
    for row in rows:
        assert row.text == cases[row.page_id][2]


@pytest.mark.parametrize(
    ("name", "is_kept"), [("text-widget", True), ("notice", True), ("comments", False)]
)
def test_entropy_overrides_weak_boilerplate_hints_on_main_content(spark, name, is_kept):
    def make_case(host, n, body, is_kept):
        page = f"<h1>Title {n}</h1><div class={name}><p>{body}</div>"
        page += f"<div class=widget>{prose('fixed')}"
        return host, page, f"Title {n}\n{body}" if is_kept else f"Title {n}"

    cases = [make_case("varied", n, prose(n), is_kept) for n in range(50)]
    cases += [make_case("fixed", n, prose(0), False) for n in range(50)]
    actual = extract_main_text(table(spark, cases)).orderBy("page_id").collect()
    assert [row.text for row in actual] == [text for _, _, text in cases]


def test_extracts_articles_with_obfuscated_tags_and_classes(spark):
    def make_page(host, n):
        parts = {
            "nav": prose(f"{host} menu", 8),
            "aside class=ad": prose(f"{host} advert {n % 2}", 60),
            "article": f"<h1>{prose(n, 5)}</h1><p>{prose(f'{host}{n}')}</p>",
            "footer": prose(f"{host} imprint", 90),
        }
        markup = "".join(
            f"<{tag}>{text}</{tag.split()[0]}>" for tag, text in parts.items()
        )
        obfuscated = re.sub(
            "<([^/][^>]*)>", lambda tag: f"<div class=x{tag[1][::-1][:3]}>", markup
        )
        return re.sub("</[^>]*>", "</div>", obfuscated)

    cases = [
        (h, make_page(h, n), f"{prose(n, 5)}\n{prose(f'{h}{n}')}")
        for h in "ab"
        for n in range(20)
    ]
    actual = extract_main_text(table(spark, cases)).orderBy("page_id").collect()
    assert [row.text for row in actual] == [text for _, _, text in cases]


def test_style_tree_matches_per_host_reference(spark, sample_dir):
    def entropy(counts):
        return -sum(
            n / counts.total() * math.log(n / counts.total()) for n in counts.values()
        )

    sites, expected = defaultdict(dict), {}
    keyed_df = style_tree._with_page_key(read_table(spark, sample_dir, "pages"))
    for page in keyed_df.orderBy("page_key").collect():
        sites[page.host].setdefault(
            *style_tree._build_page_outline(page.host, page.html)
        )
    for pages in sites.values():
        styles, texts = defaultdict(Counter), defaultdict(Counter)
        for node, _, _, in_article, (style, *node_texts) in chain(*pages.values()):
            styles[node, in_article][style] += 1
            texts[node].update(node_texts)
        for (node, in_article), style_counts in styles.items():
            n_pages, n_chars = style_counts.total(), sum(
                size for _, size in texts[node]
            )
            mean_log_freq = sum(
                size / n_chars * math.log(n) for (_, size), n in texts[node].items()
            )
            confidence = (n_pages - 1) / (n_pages - 1 + (8 if in_article else 0.5))
            content = 1 - confidence * mean_log_freq / (
                math.log(n_pages * len(pages)) / 2 or 1
            )
            presentation = entropy(style_counts) / (math.log(n_pages) or 1)
            expected[node] = pytest.approx((content, presentation), abs=1e-6)
    tree = build_site_style_tree(read_table(spark, sample_dir, "pages")).collect()
    assert {row.node: (row.content, row.presentation) for row in tree} == expected


def test_style_tree_scores_presentation_and_content_by_entropy(spark):
    tags = ("p", "p", "h2", "ul")
    cases = [
        ("a", f"<pre>same</pre><dl><{tag}>text {n}", "") for n, tag in enumerate(tags)
    ]
    nodes = collect_by_id(build_site_style_tree(table(spark, cases)), "label")
    assert (nodes["dl"]["n_pages"], nodes["dl"]["presentation"]) == (4, 0.75)
    assert (nodes["pre"]["presentation"], nodes["pre"]["content"]) == (
        0,
        round(0.5 / 3.5, 6),
    )
    assert (nodes["p"]["parent"], nodes["p"]["content"]) == (nodes["dl"]["node"], 1)


def test_page_texts_returns_article_for_each_sample_page(spark, sample_dir):
    actual = collect_by_id(queries.page_texts(spark, sample_dir), "page_id")
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == {**page, "text": text, "n_chars": len(text)}


def test_replaces_invalid_utf8_bytes(spark):
    # The malformed text is synthetic test data.
    page = spark.sql(
        "SELECT 1 AS page_id, string(X'FF') AS url, string(X'61FF62') AS html"
    )
    assert extract_main_text(page).select("text").first().text == "a\ufffdb"


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [])).count() == 0
