"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, in which elements with the same path share a node. Template
boilerplate has the same structure and text on every page, while page-specific content varies. Each
node is therefore scored by the entropy of its presentation and of its content, and low-scoring
branches are pruned from each page.

The tree is a table with one row per node, built by two aggregations, so a host is never collected
into a single task. Entropy gives no signal for a single-page host, so a branch's markup serves as
the prior. Entropy overrides it when it shows that the branch holds page-specific text. Only ads and
comments are classified by markup alone, since they vary as much as any article.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from recordfold.llm.markup import DECLARED, HINTED, PLAIN, Element, Page
from recordfold.llm.url_filter import extract_host
from recordfold.operators.dedupe import keep_first
from recordfold.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from recordfold.scratch import materialize, materialize_with_count

# Weight, in pages, of the prior that a node is important. The prior is stronger inside an article.
PRIOR_PAGES, PRIOR_PAGES_IN_ARTICLE = 0.5, 8.0
# Fraction of a branch's content penalty that a varied presentation can offset.
PRESENTATION_WEIGHT = 0.25
# Minimum share of the text a declared article needs to be treated as the entire main text.
MIN_ARTICLE_SHARE = 0.2
# These tags define the page layout, so the first few siblings and the last get separate nodes.
LAYOUT_TAGS = frozenset(("div", "section", "table", "tr", "td", "ul"))
N_PLACES = 3
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_UNDECLARED, _MAIN, _ARTICLE, _TITLED_ARTICLE = range(4)
_FEATURE_TYPE = pa.struct({"feature": pa.int64(), "n_chars": pa.int64()})
_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "label": pa.string(),
        "in_article": pa.bool_(),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_OUTLINE_TYPE = pa.struct({"fingerprint": pa.int64(), "nodes": pa.list_(_NODE_TYPE)})

# Maps a node id to (content importance, presentation importance).
Ratings = Mapping[int, tuple[float, float]]


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class _ElementContext:
    """An element's node in the site style tree and the signals from its enclosing markup.

    `suspicion` is the boilerplate level, and `suspect` is the element or ancestor it comes from.
    """

    node: int
    label: str
    declared: int = _UNDECLARED
    suspicion: int = PLAIN
    suspect: Element | None = None


def _build_element_contexts(page: Page, host: str) -> dict[Element, _ElementContext]:
    root, *descendants = page.elements
    subtree_chars = {element: element.n_chars for element in page.elements}
    headings = (element for element in descendants if element.tag in HEADINGS)
    title = min(headings, key=attrgetter("tag"), default=None)
    title_containers = set()
    last_child = {}
    for element in reversed(descendants):
        subtree_chars[element.parent] += subtree_chars[element]
        last_child.setdefault(element.parent, element)
        if (
            element in title_containers
            or element is title
            or element.tag in ("h1", "main")
        ):
            title_containers.update((element, element.parent))

    contexts = {root: _ElementContext(_hash(host), root.tag)}
    sibling_counts = Counter()
    for element in descendants:
        parent_ctx = contexts[element.parent]
        label = ".".join([element.tag, *sorted(element.words)])
        if element.tag in LAYOUT_TAGS and not element.words and not parent_ctx.declared:
            sibling_counts[element.parent, label] += 1
            is_last = last_child[element.parent] is element
            label += (
                ":last"
                if is_last
                else f":{min(sibling_counts[element.parent, label], N_PLACES)}"
            )
        # An element containing the title and most of the text is a wrapper, regardless of its name.
        is_wrapper = (
            element in title_containers
            and 2 * subtree_chars[element] > subtree_chars[root]
        )
        declared = parent_ctx.declared
        if element.tag == "article":
            has_title = element in title_containers and (
                title is None or title.tag == "h1"
            )
            declared = max(declared, _TITLED_ARTICLE if has_title else _ARTICLE)
        elif element.tag == "main":
            declared = max(declared, _MAIN)
        boilerplate_signal = parent_ctx.suspicion, parent_ctx.suspect
        if element.suspicion >= max(parent_ctx.suspicion, HINTED) and not is_wrapper:
            boilerplate_signal = element.suspicion, element
        contexts[element] = _ElementContext(
            _hash(label, parent_ctx.node), label, declared, *boilerplate_signal
        )
    return contexts


def _build_page_outline(host: str, html: str | None) -> tuple[int, list[tuple]]:
    """Return a page's fingerprint and nodes, each with a style (length 0) and text features."""
    page = Page(html or "")
    contexts = _build_element_contexts(page, host)
    nodes = {}
    styles = defaultdict(set)
    texts = defaultdict(dict)
    for element, ctx in contexts.items():
        parent = contexts[element.parent].node if element.parent else None
        nodes[ctx.node] = parent, ctx.label, ctx.declared > _UNDECLARED
        styles[ctx.node].add(" ".join(tag for tag, _ in groupby(element.tags)))
    fingerprint = _hash(host)
    for element, text in page.blocks:
        texts[contexts[element].node][_hash(text)] = len(text)
        if contexts[element].suspicion < DECLARED:
            fingerprint = _hash(text, fingerprint)
    return fingerprint, [
        (
            node,
            *attrs,
            [(_hash(",".join(sorted(styles[node]))), 0), *texts[node].items()],
        )
        for node, attrs in nodes.items()
    ]


def _build_outlines(pages: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def outline_udf(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        rows = (
            _build_page_outline(host.as_py(), html.as_py())
            for host, html in zip(hosts, htmls)
        )
        return pa.array(rows, _OUTLINE_TYPE)

    outlines = pages.select(
        "host", "page_key", outline_udf("host", "html").alias("outline")
    )
    return materialize(outlines.select("host", "page_key", "outline.*"), "outlines")


def _with_page_key(pages: DataFrame) -> DataFrame:
    html = F.make_valid_utf8("html")
    host = extract_host(F.make_valid_utf8("url"))
    with_host = pages.select("page_id", "url", html.alias("html"), host.alias("host"))
    return with_host.withColumn("page_key", F.xxhash64("page_id", "host", "html"))


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    node_cols = "host", "node", "parent", "label", "in_article"
    deduped = keep_first(outlines, ["fingerprint"], ["page_key"])
    host_counts = deduped.groupBy("host").agg(F.count("*").alias("host_pages"))
    features = deduped.select("host", F.inline("nodes")).select(
        *node_cols, F.inline("features")
    )
    feature_counts = features.groupBy(*node_cols, "feature", "n_chars").agg(
        F.count("*").alias("n")
    )

    is_style = F.col("n_chars") == 0
    n = F.col("n")
    log_n = F.log("n")
    nodes = feature_counts.groupBy(*node_cols).agg(
        F.sum(F.when(is_style, n)).alias("n_pages"),
        F.sum(F.when(is_style, n * log_n)).alias("style_sum"),
        F.try_divide(F.sum(F.col("n_chars") * log_n), F.sum("n_chars")).alias(
            "text_entropy"
        ),
    )
    n_pages = F.col("n_pages")
    style_entropy = F.log(n_pages) - F.col("style_sum") / n_pages
    # Factor in the host's page count, so a rare node is not boilerplate just because its pages match.
    entropy_scale = F.log(F.sqrt(n_pages.cast("double") * F.col("host_pages")))
    prior = F.when(F.col("in_article"), PRIOR_PAGES_IN_ARTICLE).otherwise(PRIOR_PAGES)
    confidence = (n_pages - 1) / (n_pages - 1 + prior)
    content = 1 - confidence * F.zeroifnull(F.try_divide("text_entropy", entropy_scale))
    presentation = F.zeroifnull(F.try_divide(style_entropy, F.log(n_pages)))
    return join_lookup(nodes, host_counts, ["host"]).select(
        *node_cols,
        "n_pages",
        F.round(content, 6).alias("content"),
        F.round(presentation, 6).alias("presentation"),
    )


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Build a style tree per host in `pages` (page_id, url, html), with one scored row per node.

    `presentation` is the entropy of the node's styles across pages, where a style is the sequence
    of tags inside it. `content` is 1 minus the mean entropy of its texts' distribution over pages.
    Both range from 0 to 1. Pages with the same host and text are counted once.
    """
    return _merge_outlines(_build_outlines(_with_page_key(pages)))


def _select_article_texts(
    texts: dict[Element, _ElementContext],
) -> dict[Element, _ElementContext]:
    """Select the declared article and its title if it is titled or large enough, else all texts."""
    max_level = max((ctx.declared for ctx in texts.values()), default=_UNDECLARED)
    article_chars = sum(
        e.n_chars for e, ctx in texts.items() if ctx.declared == max_level
    )
    if max_level == _TITLED_ARTICLE or article_chars >= MIN_ARTICLE_SHARE * sum(
        e.n_chars for e in texts
    ):
        title_tag = "h1" if max_level < _TITLED_ARTICLE else None
        return {
            e: ctx
            for e, ctx in texts.items()
            if ctx.declared == max_level or e.tag == title_tag
        }
    return texts


def _score_element(element: Element, ctx: _ElementContext, ratings: Ratings) -> float:
    """Score an element's direct text, penalising link density unless the text is prose."""
    content, _ = ratings.get(ctx.node, (1, 0))
    is_prose = (ctx.declared >= _ARTICLE or element.tag == "h1") and not ctx.suspicion
    link_density = 0 if is_prose else min(1, element.n_link_chars / element.n_chars)
    return content * math.sqrt(1 - link_density)


def _compute_importance(
    contexts: dict[Element, _ElementContext], ratings: Ratings, min_importance: float
) -> dict[Element, float]:
    """Score the direct text of each element that is a candidate for the main text.

    Boilerplate hints are ignored inside an article. Elsewhere, a suspected branch is included if it
    holds nearly all of the page's important text. A branch declared as boilerplate must hold all of
    it and also appear on other pages in the tree.
    """
    texts = {element: ctx for element, ctx in contexts.items() if element.n_chars}
    scores = {
        element: _score_element(element, ctx, ratings) for element, ctx in texts.items()
    }
    candidates = _select_article_texts(
        {
            e: ctx
            for e, ctx in texts.items()
            if ctx.suspicion <= (HINTED if ctx.declared else PLAIN)
        }
    )
    body = [e for e in texts if scores[e] >= min_importance and e.tag not in HEADINGS]
    candidate_chars = sum(e.n_chars for e in body if e in candidates)
    branch_chars = Counter()
    no_declared_content = not any(ctx.declared for ctx in contexts.values())
    for element in body:
        ctx = texts[element]
        can_override_markup = (
            ctx.suspicion == DECLARED and ctx.node in ratings and not candidate_chars
        )
        if (no_declared_content or ctx.declared) and (
            ctx.suspicion == HINTED or can_override_markup
        ):
            branch_chars[contexts[ctx.suspect].node] += element.n_chars
    for branch, n_chars in branch_chars.most_common(1):
        if candidate_chars < MIN_ARTICLE_SHARE * (candidate_chars + n_chars):
            flagged = {e: ctx for e, ctx in texts.items() if ctx.suspect}
            candidates |= {
                e: ctx
                for e, ctx in flagged.items()
                if contexts[ctx.suspect].node == branch
            }
    return {element: scores[element] for element in candidates}


def _prune_page(
    host: str, html: str | None, ratings: Ratings, min_importance: float
) -> str:
    """Return the page text after pruning low-importance branches, except the best text's path."""
    page = Page(html or "")
    contexts = _build_element_contexts(page, host)
    scores = _compute_importance(contexts, ratings, min_importance)
    n_chars = Counter({element: element.n_chars for element in scores})
    weighted_scores = Counter(
        {element: element.n_chars * scores[element] for element in scores}
    )
    important = [element for element in scores if scores[element] >= min_importance]
    retained = set()
    best = max(important, key=weighted_scores.get, default=None)
    while best:
        retained.add(best)
        best = best.parent

    for element in reversed(page.elements):
        n_chars[element.parent] += n_chars[element]
        weighted_scores[element.parent] += weighted_scores[element]
    for element in page.elements:
        if element.parent in retained and n_chars[element]:
            _, presentation = ratings.get(contexts[element].node, (1, 0))
            penalty = (1 - weighted_scores[element] / n_chars[element]) * (
                1 - PRESENTATION_WEIGHT * presentation
            )
            if 1 - penalty >= min_importance:
                retained.add(element)
    retained.intersection_update(important)
    return "\n".join(text for element, text in page.blocks if element in retained)


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.5,
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return page_id, url and the main `text` for each row of `pages` (page_id, url, html).

    The text has one line per block, with character references decoded and whitespace collapsed.
    Node ratings are broadcast if there are at most `max_broadcast_nodes`; otherwise each page is
    joined to the ratings of its own nodes. Both strategies give the same output.

    Null or empty HTML gives ''. Pages without a host are treated as one site. Duplicate pages never
    cause their text to be classified as boilerplate, and duplicate rows are preserved. Pages are
    never truncated, the `min_importance` threshold is inclusive, other columns are ignored, and
    empty input gives an empty result.
    """
    pages = _with_page_key(pages)
    outlines = _build_outlines(pages)
    node_ratings = (
        _merge_outlines(outlines)
        .where("n_pages > 1")
        .select("node", "content", "presentation")
    )
    node_ratings, n_nodes = materialize_with_count(node_ratings, "style-tree")
    rating = F.struct(*node_ratings.columns)
    if n_nodes <= max_broadcast_nodes:
        ratings_by_node = {
            node: (content, presentation)
            for node, content, presentation in node_ratings.collect()
        }
        pages = pages.withColumn(
            "ratings", F.lit(None).cast("array<struct<node: long>>")
        )
    else:
        ratings_by_node = {}
        nodes = outlines.dropDuplicates(["page_key"])
        nodes = nodes.select("page_key", F.explode("nodes.node").alias("node"))
        page_ratings = (
            nodes.join(node_ratings, "node")
            .groupBy("page_key")
            .agg(F.collect_list(rating))
        )
        pages = join_lookup(
            pages, page_ratings.toDF("page_key", "ratings"), ["page_key"]
        )
    broadcast_ratings = pages.sparkSession.sparkContext.broadcast(ratings_by_node)

    def extract_text(
        host: str, html: str | None, rating_rows: list[dict] | None
    ) -> str:
        ratings = {
            row["node"]: (row["content"], row["presentation"])
            for row in rating_rows or ()
        }
        return _prune_page(
            host, html, ratings or broadcast_ratings.value, min_importance
        )

    @F.arrow_udf("string")
    def prune_udf(hosts: pa.Array, htmls: pa.Array, ratings: pa.Array) -> pa.Array:
        rows = zip(hosts, htmls, ratings)
        return pa.array(
            (extract_text(*(value.as_py() for value in row)) for row in rows),
            pa.string(),
        )

    return pages.select(
        "page_id", "url", prune_udf("host", "html", "ratings").alias("text")
    )
