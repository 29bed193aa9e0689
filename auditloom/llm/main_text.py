"""Main content extraction from web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
Each node is scored by characters per tag, with a penalty for link density. The node with the
highest sum of child densities is the core of the article. Siblings along the path from the core
to the body are included if their density is at least the minimum on that path.

Density cannot distinguish a long comment or notice from a paragraph, so elements that the markup
identifies as boilerplate are removed first. Pages are processed independently, with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from auditloom.llm.page_tree import Block, parse_blocks
from auditloom.llm.steps import valid_utf8_text

# Tags, ARIA roles and class name keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disclaimer footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Elements that can contain a whole article, unlike a paragraph, a list or a quotation.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())

_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_LINK_DENSITY_THRESHOLD = 0.7
_MAX_HEADLINE_CHARS = 300
_DECLARED_ARTICLE_WEIGHT = 4


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, one block per line, with whitespace collapsed.

    A ``<br>`` ends a block. Common cases of malformed HTML are repaired as in a browser, and there is
    no limit on length or nesting depth. Null or empty pages, and pages with no article, produce an
    empty string. Density ties go to the first subtree. Returns one row per input row, including
    duplicates, and preserves all columns except an existing ``text``, which is replaced.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html_batch], pa.string())

    return pages.withColumn("text", extract(valid_utf8_text(html_col)))


def main_text(html: str) -> str:
    body = parse_blocks(html)
    _remove_boilerplate(body)
    blocks = [block for block in body.measured() if block.chars]
    if not blocks:
        return ""
    densities = {block: composite_density(block, body) for block in blocks}

    def score_container(block: Block) -> float:
        weight = (
            _DECLARED_ARTICLE_WEIGHT if block.in_article or _has_headline(block) else 1
        )
        return weight * sum(densities.get(child, 0) for child in block.children)

    core = max(
        (block for block in blocks if block.tag in _CONTAINER_TAGS), key=score_container
    )
    return "\n".join(
        line
        for block in _collect_article_blocks(core, densities)
        for line in _iter_text_lines(block)
    )


def composite_density(block: Block, body: Block) -> float:
    """Return characters per tag, scaled by a log factor that penalises the share of link text and link tags."""
    chars, tags = block.chars, max(block.tags, 1)
    link_penalty = chars * (
        block.link_chars / max(chars - block.link_chars, 1)
        + body.link_chars / body.chars
    )
    # Keep the log base above 1; it would otherwise be exactly 1 on a page with no links.
    base = math.log(max(link_penalty, 1) + math.e)
    return (
        chars
        / tags
        * math.log(chars / max(block.link_chars, 1) * tags / max(block.links, 1), base)
    )


def _is_boilerplate(block: Block, body: Block) -> bool:
    words = set(
        map(
            str.lower,
            _CLASS_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", block.names)),
        )
    )
    markers = _BOILERPLATE_WORDS & words
    markers |= _BOILERPLATE_TAGS & {block.tag}
    # Per the HTML standard, a nested article represents a comment or similar related content.
    markers |= (
        {"comment"} if block.tag == "article" and block.parent.in_article else set()
    )
    if not markers or block.holds_main:
        return False
    # Wrappers such as <div class="sidebar-layout"> and article headers can contain main content.
    is_wrapper = 2 * block.chars > body.chars and block.tag in _CONTAINER_TAGS
    is_article_header = markers == {"header"} and (
        block.in_article or bool(_ARTICLE_WORDS & words)
    )
    return not (block.holds_headline and (is_wrapper or is_article_header))


def _remove_boilerplate(body: Block) -> None:
    for block in body.measured():
        block.children = [
            child
            for child in block.children
            if child.text or not _is_boilerplate(child, body)
        ]


def _is_headline(block: Block) -> bool:
    """Return whether the block is an ``h1``, or a short wrapper around one that is not site navigation."""
    is_wrapper = (
        block.chars < _MAX_HEADLINE_CHARS and 2 * block.link_chars < block.chars
    )
    return block.tag == "h1" or (block.holds_headline and is_wrapper)


def _has_headline(block: Block) -> bool:
    return (
        block.parent is not None
        and len(block.children) > 1
        and any(map(_is_headline, block.children))
    )


def _is_prose(block: Block) -> bool:
    """Return whether at most half the text is in child containers, which typically wrap teasers and comments."""
    return (
        2 * sum(child.chars for child in block.children if child.tag in _CONTAINER_TAGS)
        <= block.chars
    )


def _collect_article_blocks(core: Block, densities: dict[Block, float]) -> list[Block]:
    """Return the core block and the surrounding subtrees that are part of the article, in document order."""
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(densities[block] for block in path)
    article_blocks = [core]
    for node, parent in zip(path, path[1:]):
        if node.tag == "article" or (_has_headline(node) and not node.in_article):
            break
        parent_has_headline = _has_headline(parent)

        def is_article_content(sibling: Block) -> bool:
            if parent.in_article or sibling.tag == "h1":
                return True
            is_dense_prose = densities.get(sibling, -1) >= threshold and _is_prose(
                sibling
            )
            has_same_markup = (sibling.tag, sibling.names) == (node.tag, node.names)
            if parent_has_headline:
                is_paragraph = sibling.tag not in _CONTAINER_TAGS or _is_headline(
                    sibling
                )
                return (
                    is_paragraph
                    or is_dense_prose
                    or (has_same_markup and _is_prose(sibling))
                )
            return is_dense_prose and has_same_markup

        index = parent.children.index(node)
        before = parent.children[:index]
        after = parent.children[index + 1 :]
        article_blocks = [
            *filter(is_article_content, before),
            *article_blocks,
            *filter(is_article_content, after),
        ]
    return article_blocks


def _is_link_list(block: Block) -> bool:
    is_container = (
        block.tag in ("body", "div", "ol", "section", "table", "ul")
        and not block.holds_headline
    )
    return is_container and block.link_chars > _LINK_DENSITY_THRESHOLD * block.chars


def _iter_text_lines(root: Block) -> Iterator[str]:
    stack = [root]
    while stack:
        block = stack.pop()
        if block.text:
            yield block.text
        elif not _is_link_list(block):
            stack += reversed(block.children)
