"""All pages are synthetic test data, and some are intentionally malformed."""

import html
import json
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redtag.llm import main_text, queries
from redtag.llm.dom import Node, parse_page
from redtag.llm.main_text import extract_main_text
from redtag.llm.tree_matching import Layouts, choose_models, generalise, extract_shape
from redtag.llm.wrapper import WeightedPage, outline, get_text_at
from tests.llm.corpus import (
    create_corpus_database,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def article(n):
    return [f"Title {n}", *(generate_text(100 * n + i, 25) for i in range(1 + n % 4))]


def page(layout, n):
    title, *lines = article(n)
    return layout.format(
        title=title,
        body="".join(f"<p>{line}</p>" for line in lines),
        lines="<br>".join(lines),
        sections="".join(f"<section><p>{line}</p></section>" for line in lines),
        other=generate_text(-n - 7000, 12),
        chatter="".join(
            f"<div><div>u{n}{i}</div><p>{generate_text(n * 9 + i + 5000, 40)}</div>"
            for i in (1, 2)
        ),
        slug="".join(chr(97 + int(digit)) for digit in str(n)),
        advert=f"Buy brand {n % 3}",
        optional="<div class=k9>We use biscuits</div>" * (n % 2),
    )


LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{other}</nav><main><article><header>"
    "<h1>{title}</h1></header>{body}<footer>{other}</footer></article>"
    "<section id=comments>{chatter}</section></main><aside>{other}</aside><form>{other}</form>",
    "nameless boxes": "<div>Welcome to our site</div>{optional}"
    "<div><div><h1>{title}</h1>{body}</div>"
    "<div><h3>Readers</h3>{chatter}</div></div><div>All rights {other}</div>",
    "template inside the article": "<article><h1>{title}</h1><div class=x1>{advert}</div>{body}"
    "<p>Tell your friends about us</p><div><h3>2 Comments</h3>{chatter}</div></article>",
    "flat": "<p class=a>Our site, since long ago</p><h1>{title}</h1>{body}<ul><li><a href=/>{other}"
    "</a></ul><p class=b>Imprint</p>",
    "table": "<table><tr><td>Banner of the site<tr><td><a href=/>{other}</a><td><b>{title}</b><br>"
    "{lines}<tr><td>Legal words</table>",
    "title apart": "<form><div class=has-sidebar><h1>{title}</h1><div class=q>{sections}</div>"
    "<div class=sideBar>{other}</div></div></form>",
}


SLUG_LAYOUT = f'<div class="page page-{{slug}}" id={{slug}}>{LAYOUTS["flat"]}</div>'

# Articles whose markup or repeated content could be misclassified as boilerplate or template text.
ARTICLE_BODIES = {
    "anchors": "<h1>Title {n}</h1><p>{a}</p><section id=discussion><p>{b}</p></section>"
    "<section id=related-work><p>{c}</p></section><h2 id=binary-search>Step {n}</h2><p>{a}</p>"
    "<div id=navigation><h2>Navigation {n}</h2><p>{b}</p></div>",
    "compound classes": "<h2>Title {n}</h2><p>{a}</p><div class='ad-free social-media'>{b}</div>",
    "sources": "<h1>Title {n}</h1><p>{a}</p><ul><li><a href=/>{b}</a><li><a href=/>{c}</a></ul>",
    "data": "<h1>Title {n}</h1><h2>Ingredients</h2><ul><li>Salt<li>{a}</ul><p>{b}</p>"
    "<table><tr><th>Vegan<td>{answer}</table>",
}
ARTICLE_CONTAINERS = [
    '<article class="post has-comments">{}</article>',
    "<div class=has-ads>{}</div>",
]

SINGLE_PAGE_CASES = [
    ("just  text", "just text"),
    (
        "<P>a &amp;lt;&nbsp;&#x1F600;\n b<I>c</i> 1 < 2<p><b>d<br>e",
        "a &lt; 😀 bc 1 < 2\nd\ne",
    ),
    (
        "<p title='>'>a<!-- <p>no --><script>'</p>'</script><style>p{}</style>b</div>c",
        "ab\nc",
    ),
    ("<p>a<span hidden>no<span>no</span>no</span><button>no</button><svg/>b", "ab"),
    ("<div style='display: none'><p>no</div><p class=not-hidden>a<p <", "a"),
    ("<div>" * 3000 + "deep<p>down" + "</div>" * 3000, "deep\ndown"),
    ("<h2>a</h2><p>b</p>" * 3000, "\n".join("ab" * 3000)),
    ("<nav>only a menu</nav>", ""),
    (f"&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};", "\ufffd A \ufffd"),
    ("<p>a<script src=//cdn.example/>no()</script><script src='x'/>b", "ab"),
    ("<p>a<!-- no --!>b<p>c", "ab\nc"),
    ("<div class=x><p>tied</div><div class=y><p>both</div>", "tied\nboth"),
    ("<div><ul><li><a href=/>Home</a></ul><h1>a</h1><p>b</div><footer>no", "a\nb"),
    ("<article><p>a<div class=share-buttons>no</div><div id=adSlot2>no</div>", "a"),
    ("<article><p>a<div id=discussion>" + "<div>name<p>no</div>" * 2, "a"),
]


def make_layout_cases(layouts, pages_per_layout=12):
    page_numbers = range(pages_per_layout * len(layouts))
    return [
        (page(layouts[n // pages_per_layout], n), "\n".join(article(n)))
        for n in page_numbers
    ]


def make_article_body_case(body_template, container, n):
    texts = {name: generate_text(7 * n + i, 12) for i, name in enumerate("abc")}
    body = body_template.format(n=n, answer=("Yes", "No")[n % 2], **texts)
    source = f"<div>Welcome</div>{container.format(body)}<div><p>Imprint</div>"
    return source, "\n".join(filter(None, re.split("<[^>]*>", body)))


def make_sectioned_case(n):
    sections = [(f"Part {i} of {n}", generate_text(1000 * n + i, 8)) for i in range(n)]
    body = "".join(f"<h2>{heading}</h2><p>{line}</p>" for heading, line in sections)
    source = LAYOUTS["flat"].format(title=f"Title {n}", body=body, other=n)
    return source, "\n".join([f"Title {n}", *map("\n".join, sections)])


UNCLOSED_TAGS_LAYOUT = (
    "<nav>{other}</nav><h1>{title}</h1>{body}<p hidden>{other}</p><button>{other}</button>"
    "<div class=comments><p>{other}</div><form>{other}</form><footer>{other}</footer>{optional}"
    "<p class=b>Imprint"
)
ARTICLE_CASE = page("<nav>menu</nav><div><h1>{title}</h1>{body}", 3), "\n".join(
    article(3)
)

# (HTML, expected text) pairs for each host.
CASES_BY_HOST = {
    **{name: make_layout_cases([layout]) for name, layout in LAYOUTS.items()},
    "several layouts": make_layout_cases(
        [LAYOUTS[name] for name in ("table", "flat", "template inside the article")]
    ),
    **{
        f"{name} in {container[1:4]}": [
            make_article_body_case(body, container, n) for n in range(12)
        ]
        for name, body in ARTICLE_BODIES.items()
        for container in ARTICLE_CONTAINERS
    },
    "sections": [make_sectioned_case(n) for n in range(100, 106)],
    "sections of all lengths": [make_sectioned_case(n) for n in (70, 150, 320, 700)],
    "copies": [ARTICLE_CASE] * 5,
    "versions": [
        (f"{ARTICLE_CASE[0]}<p>update {n}", f"{ARTICLE_CASE[1]}\nupdate {n}")
        for n in range(5)
    ],
    **{
        f"{n} open boxes": make_layout_cases(["<div>" * n + UNCLOSED_TAGS_LAYOUT], 4)
        for n in (200, 20_000)
    },
    **{f"single page {n}": [case] for n, case in enumerate(SINGLE_PAGE_CASES)},
    "a rare layout": make_layout_cases([LAYOUTS["flat"]] + [LAYOUTS["table"]] * 166),
    "names that differ by page": make_layout_cases([SLUG_LAYOUT], 8000),
}


def run_extraction(spark, hosts, **batch_options):
    rows = [
        (100_000 * host_index + n, f"https://{host_index}.example/{name}", source)
        for host_index, (name, cases) in enumerate(hosts.items())
        for n, (source, _) in enumerate(cases)
    ]
    pages = create_df(
        spark, "page_id long, url string, html string", *rows
    ).repartition(8)
    texts_by_host = {name: [] for name in hosts}
    for row in sorted(extract_main_text(pages, **batch_options).collect()):
        texts_by_host[row.url.rpartition("/")[2]].append(row.text)
    return texts_by_host


@pytest.fixture(scope="module")
def articles(spark):
    return run_extraction(spark, CASES_BY_HOST)


@pytest.mark.parametrize("host", CASES_BY_HOST)
def test_extracts_full_articles_without_boilerplate(articles, host):
    assert articles[host] == [text for _, text in CASES_BY_HOST[host]]


def test_batch_size_does_not_affect_extracted_text(spark, articles):
    hosts = {
        name: CASES_BY_HOST[name]
        for name in ("several layouts", "nameless boxes", "versions")
    }
    actual = run_extraction(spark, hosts, pages_per_lot=2, bytes_per_lot=500)
    assert actual == {name: articles[name] for name in hosts}


def test_candidate_models_are_pruned_per_batch(spark):
    def make_shape_row(n):
        source = f"<p>shared<div class=x{n}><h1>a</h1><p>b<ul><li>c</div>"
        return (
            "host",
            n // 4,
            n,
            *generalise(extract_shape(parse_page(source))[0], [f".x{n}"]),
        )

    schema = "host string, lot int, form int, model string, paths array<long>"
    shapes = create_df(spark, schema, *map(make_shape_row, range(400)))
    models = shapes.selectExpr("host", "form AS model_id", "model", "paths")
    candidates = main_text._find_candidate_models(shapes, models)
    assert_same_rows(candidates.select(F.size("models")), [(4,)] * 100)


def get_node_slots(pages):
    page_shapes = [extract_shape(root) for root in pages]
    layouts = Layouts(choose_models(shape for shape, _ in page_shapes))
    get_slots = cache(layouts.slots)
    return {
        node: get_slots(shape)[position]
        for root, (shape, positions) in zip(pages, page_shapes)
        for node, position in zip(root.walk(), positions)
    }


def test_nodes_stay_aligned_when_a_sibling_is_missing():
    sources = [
        "<div><h2>x</h2></div><div><p>a</div><div><ul><li>b</div>",
        "<div><p>c</div><div><ul><li>d",
    ]
    slots = {
        node.text: slot
        for node, slot in get_node_slots([*map(parse_page, sources)]).items()
    }
    assert slots["a"] == slots["c"] != slots["b"] == slots["d"]


@settings(deadline=None, max_examples=30)
@given(st.permutations(range(90)))
def test_aligned_sibling_count_matches_longest_increasing_subsequence(order):
    sources = (
        "".join(f"<p class={'x' * (n + 1)}>{n}" for n in ns)
        for ns in (range(90), order)
    )
    pages = [parse_page(f"{source}{'<h2>a</h2><p>b</p>' * 50}") for source in sources]
    slots = get_node_slots(pages)
    original_slots, permuted_slots = (
        {slots[node] for node in root.children[:90]} for root in pages
    )
    lis_lengths = {}
    for n in order:
        lis_lengths[n] = 1 + max(
            (length for last, length in lis_lengths.items() if last < n), default=0
        )
    assert len(original_slots & permuted_slots) == max(lis_lengths.values())


def simple_tree_matching(left_tree, right_tree, left_root=0, right_root=0):
    if left_tree[left_root][1:] != right_tree[right_root][1:]:
        return 0
    left = [index for index, entry in enumerate(left_tree) if entry[0] == left_root]
    right = [index for index, entry in enumerate(right_tree) if entry[0] == right_root]

    @cache
    def max_matches(i, j):
        if i == len(left) or j == len(right):
            return 0
        paired = simple_tree_matching(
            left_tree, right_tree, left[i], right[j]
        ) + max_matches(i + 1, j + 1)
        return max(paired, max_matches(i + 1, j), max_matches(i, j + 1))

    return 1 + max_matches(0, 0)


def _nodes(children):
    return st.lists(
        st.builds(Node, st.sampled_from("ab"), children=children), max_size=4
    )


_TREE_STRATEGY = st.recursive(st.just([]), _nodes).map(
    lambda nodes: extract_shape(Node("body", children=nodes))[0]
)


@settings(deadline=None, max_examples=300)
@given(_TREE_STRATEGY, _TREE_STRATEGY)
def test_nested_tree_alignment_matches_recursive_reference(model, shape):
    layouts = Layouts([model])
    nodes = json.loads(shape)
    match_count = simple_tree_matching(nodes, json.loads(model))
    if 2 * match_count < len(nodes):
        assert layouts.slots(shape) is None
    else:
        assert len(set(layouts.slots(shape)) & set(layouts.slots(model))) == match_count


def test_similarity_ties_resolve_to_last_model():
    first, last, shape = (
        extract_shape(parse_page(f"<p>a<h{n}>b"))[0] for n in (1, 2, 3)
    )
    for models in ([first, last], [last, first]):
        assert Layouts(models).slots(shape)[0] == Layouts([last]).slots(last)[0]


_TAGS = "p div li td tr table article main h1 a span svg script nav".split()
_HTML_FRAGMENTS = [
    *'<>"=&x ',
    "<!--",
    " hidden",
    *(f"<{s}{tag}>" for tag in _TAGS for s in ("", "/")),
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=40).map("".join),
    st.sets(st.integers(0, 40)),
)
def test_malformed_html_yields_trimmed_lines(source, repeated):
    page_outline = outline(parsed := parse_page(source))
    runs = [
        i
        for i, count in enumerate(page_outline.unlinked)
        if count is not None and i in repeated
    ]
    template = [(i, {"pages": 2 + i % 3, "everywhere": i % 2}) for i in runs]
    weighted = WeightedPage(
        page_outline.shape, page_outline.places, page_outline.unlinked, template
    )
    for positions in filter(
        None, weighted.choose(weighted.weights(), page_outline.chars)[:2]
    ):
        lines = get_text_at(parsed, positions).split("\n")
        assert all(line == " ".join(line.split()) != "" for line in lines)


def test_splits_large_host_and_preserves_duplicate_and_invalid_rows(spark):
    rows = [
        (n, f"https://www.big.example/{n}", page(LAYOUTS["flat"], n)) for n in range(90)
    ]
    expected = [(n, url, "\n".join(article(n))) for n, url, _ in rows]
    rows += [rows[0], (None, None, "<p>lost"), (91, "not a url", None), (92, "", "")]
    expected += [expected[0], (None, None, "lost"), (91, "not a url", ""), (92, "", "")]
    pages = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", *rows)
    )
    assert_same_rows(extract_main_text(pages, pages_per_lot=20), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracted_text_matches_article_elements_in_sample_pages(spark, sample_dir):
    def extract_article_text(source):
        body = re.search("<article>(.*)</article>", source, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", body)
        )
        text = "\n".join(filter(None, blocks))
        return text, len(text)

    pages = (
        create_corpus_database(sample_dir)
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    expected = [
        (page_id, url, *extract_article_text(source)) for page_id, url, source in pages
    ]
    assert_same_rows(queries.page_articles(spark, sample_dir), expected)
