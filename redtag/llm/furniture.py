"""Detect boilerplate from a single page's markup.

Alignment separates template from content, but comments and teasers vary across pages just as the
article does. They are detected by boilerplate tags, whole-selector matches and comment thread
structure. A keyword inside a longer selector, as in ``has-comments`` or ``related-work``, is not
sufficient.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from redtag.llm.dom import HEADING_TAGS, TEXT_TAG, ContentStats, Node

MAIN_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})

# Keywords in a class, id or role that indicate user comments, other boilerplate or the article
# itself, followed by generic words that only describe a container's type or position.
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply respond".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTAINER_WORDS = _ARTICLE_WORDS | set(
    "area articles bar block body bottom box buttons col column container form global icons inline "
    "inner item left links list main outer page panel posts primary reader right secondary section "
    "site slot stories thread top unit user wrap wrapper".split()
)

# Leading headings that mark their container as comments or boilerplate.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader\S* |user )?comments?\W*\d*\W*|\d+ (?:replies|responses)\W*"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"related (?:articles|posts|stories)|advertisement|share this(?: \w+)?\W*",
    re.IGNORECASE,
)

# The extra keywords can also name article sections, so they count only with a thread structure.
_THREAD_WORDS = _COMMENT_WORDS | {"discussion", "responses"}

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def iter_non_boilerplate_runs(page: Node) -> Iterator[Node]:
    """Yield the page's text runs in document order, skipping boilerplate subtrees."""
    stats = ContentStats()
    stack = [(child, False) for child in reversed(page.children)]
    while stack:
        node, in_main = stack.pop()
        if node.tag == TEXT_TAG:
            yield node
        elif not _is_boilerplate(node, in_main, page, stats):
            in_main = (
                in_main
                or node.tag in MAIN_TAGS
                or _has_selector_keyword(node, _ARTICLE_WORDS)
            )
            stack += [(child, in_main) for child in reversed(node.children)]


def _is_boilerplate(node: Node, in_main: bool, page: Node, stats: ContentStats) -> bool:
    if node.tag in HEADING_TAGS or (node.tag == "p" and not node.names):
        return False
    if node.tag in _BOILERPLATE_TAGS or _has_selector_keyword(
        node, _COMMENT_WORDS, anchors_too=True
    ):
        return True
    if node.tag in MAIN_TAGS:
        return False
    heading = _get_heading(node)
    if _COMMENTS_HEADING_PATTERN.fullmatch(heading) or _is_comment_thread(
        node, heading, stats
    ):
        return True
    if node.tag == "header" or _has_selector_keyword(node, {"header"}):
        return not (
            in_main
            or any(
                _ARTICLE_WORDS & set(_split_identifier(selector))
                for selector in node.names
            )
        )
    if node.tag == "form" or _has_selector_keyword(node, _BOILERPLATE_WORDS):
        return not _wraps_article(node, page, stats)
    return bool(_BOILERPLATE_HEADING_PATTERN.fullmatch(heading))


def _wraps_article(node: Node, page: Node, stats: ContentStats) -> bool:
    """Return whether a node that looks like boilerplate contains the main content.

    Some sites wrap the whole page in a form, or label the main column as a widget.
    """
    if stats.has(node, MAIN_TAGS if node.tag == "form" else {"main"}):
        return True
    has_prose = stats.has(node, HEADING_TAGS) and stats.has(node, {"p"})
    has_title = stats.has(node, {"h1"}) or not stats.has(
        page, {"h1", "article", "main"}
    )
    return has_prose and has_title and 2 * stats.chars[node] > stats.chars[page]


def _has_selector_keyword(
    node: Node, keywords: frozenset[str] | set[str], anchors_too: bool = False
) -> bool:
    """Return whether any selector contains a keyword and otherwise only container words.

    A section id, or an id that repeats the heading, is an anchor that only names the topic. It is
    ignored unless ``anchors_too`` is set.
    """
    for selector in node.names:
        words = _split_identifier(selector)
        non_keywords = set(words) - keywords
        if "".join(words) in keywords or (
            non_keywords < set(words) and non_keywords <= _CONTAINER_WORDS
        ):
            is_anchor = node.tag == "section" or set(words) <= set(
                _split_identifier(_get_heading(node))
            )
            if anchors_too or not (selector.startswith("#") and is_anchor):
                return True
    return False


def _is_comment_thread(node: Node, heading: str, stats: ContentStats) -> bool:
    """Return whether a node has a thread keyword and uniform entries (e.g. author and text)."""
    has_keyword = any(
        _THREAD_WORDS & set(_split_identifier(name)) for name in (*node.names, heading)
    )
    if not has_keyword or stats.has(node, {"h1", "main"}):
        return False
    entries = node.children[bool(heading) :]
    is_uniform = len(entries) > 1 and len({entry.kind for entry in entries}) == 1
    is_container_list = is_uniform and entries[0].tag in ("article", "div", "li")
    return is_container_list and all(
        stats.runs[entry] > 1 and not _get_heading(entry) for entry in entries
    )


def _get_heading(node: Node) -> str:
    first_child = node.children[0]
    return (
        first_child.children[0].text if first_child.tag in HEADING_TAGS - {"h1"} else ""
    )


def _split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(name)]
