"""Main text extraction using per-host templates inferred from equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element or a text block, identified by its path. Tokens emitted by the same part of a template occur
equally often on every page of the host: they share an *occurrence vector* and form an equivalence class. A frequent
class is valid if its tokens are consistently ordered and it is nested in a single gap of its parent class. The
nested valid classes form the template; all remaining content is data in a *slot*. A majority vote across pages then
selects the template element whose slots contain the article.

Vectors are compared by hash signatures that Spark aggregates page by page, so no task holds all of a host's pages.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsift.llm.arrays import split_batches
from fleetsift.llm.frames import text_or_empty
from fleetsift.llm.markup import CONTAINERS, HEADINGS, Block, Element, Page, parse
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
# Minimum fraction of a class's pages that must agree on its token order and position for it to be valid.
_MIN_AGREEMENT = 0.9
# Fraction of a page's non-link text an element needs to qualify as the article: with a semantic role, when it
# contains the title, and with no other signal, respectively.
_MARKED_SHARE = 0.1
_TITLED_SHARE = 0.2
_MAIN_SHARE = 2 / 3
_MENU_LINK_SHARE = 0.6
_ARTICLE_ROLES = ("article", "main")

_LAYOUT_SCHEMA = "class_id long, tokens array<long>, parent long, gap int"


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Infer each host's template, returning one row per valid equivalence class.

    Columns are `host`, `class_id`, the ordered `tokens` (element tokens appear twice), the `parent` class and the
    enclosing `gap` within it, the `pages` count, and the `article_tokens` chosen by a majority of those pages.

    A class must contain markup and occur on at least `min_pages` and `min_share` of the host's pages, which bounds
    the template size at `1 / min_share` times the host's average page size. Pages with identical HTML are
    deduplicated. URLs without a host, including nulls, are grouped as one host.
    """
    host_pages = _with_host(pages).select(
        "host", "html", xxhash64("html").alias("page")
    )
    classes = materialize(
        _find_frequent_classes(host_pages, min_pages, min_share)
    ).frame
    by_host = classes.groupBy("host").agg(
        collect_list(struct("class_id", "tokens")).alias("template")
    )
    candidates = join_dimension(host_pages, by_host, ["host"])
    observed = _map_pages(
        candidates,
        ["host", "page"],
        f"layouts array<struct<{_LAYOUT_SCHEMA}>>, vote long",
        _extract_class_layouts,
    )
    observed = materialize(observed.dropDuplicates(["host", "page"])).frame

    layouts = observed.select("host", inline("layouts"))
    layouts = (
        layouts.groupBy(*layouts.columns)
        .count()
        .join(classes.drop("tokens"), ["host", "class_id"])
    )
    valid_layouts = layouts.where(col("count") >= _MIN_AGREEMENT * col("pages"))
    class_tokens = classes.select(
        "host", "class_id", "pages", explode("tokens").alias("vote")
    )
    votes = (
        observed.groupBy("host", "vote").count().join(class_tokens, ["host", "vote"])
    )
    article_tokens = votes.where(2 * col("count") > col("pages")).groupBy(
        "host", "class_id"
    )
    article_tokens = article_tokens.agg(
        sort_array(collect_list("vote")).alias("article_tokens")
    )
    return materialize(
        valid_layouts.drop("count").join(article_tokens, ["host", "class_id"], "left")
    ).frame


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `text` (the space-joined article blocks) for every page, including duplicates.

    Excludes template text, slots outside the article, and boilerplate identified by markup, such as menus, ads and
    comments. Falls back to single-page heuristics if the host has no template or the page doesn't match it. Null or
    empty HTML yields empty text; HTML is never truncated.
    """
    return _map_pages(
        _with_templates(pages, templates),
        ["page_id", "url"],
        "text string",
        _extract_page_text,
    )


def extract_slots(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per non-template block: `page_id`, `url`, `position`, `text` and `slot` (the preceding template
    token, or null if there is none). A given slot holds the same kind of data on all pages of a host.
    """
    id_cols = ["page_id", "url"]
    df = _map_pages(
        _with_templates(pages, templates),
        id_cols,
        "slots array<struct<slot long, text string>>",
        _slots,
    )
    return df.select(*id_cols, posexplode("slots").alias("position", "slot")).select(
        *id_cols, "position", "slot.*"
    )


@dataclass(frozen=True)
class _Template:
    class_of: dict[int, int]
    article_tokens: frozenset[int]

    @classmethod
    def of(cls, classes: list[dict]) -> "_Template":
        token_to_class = {
            token: row["class_id"] for row in classes for token in row["tokens"]
        }
        return cls(
            token_to_class,
            frozenset(
                token for row in classes for token in row.get("article_tokens") or ()
            ),
        )


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(text_or_empty("url"), _HOST, 1))
    return pages.select(
        "page_id",
        "url",
        host.alias("host"),
        text_or_empty("html").cast("binary").alias("html"),
    )


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    classes = collect_list(struct("class_id", "tokens", "article_tokens"))
    return join_dimension(
        _with_host(pages),
        templates.groupBy("host").agg(classes.alias("template")),
        ["host"],
        "left",
    )


def _map_pages(
    pages: DataFrame,
    passthrough_cols: list[str],
    result_ddl: str,
    page_fn: Callable[[Page, _Template], tuple],
) -> DataFrame:
    """Apply `page_fn` to each page and its host's template, returning `passthrough_cols` and `result_ddl` columns."""
    schema = StructType(
        [*pages.select(*passthrough_cols).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, rows=1000):
            templates, results = {}, []
            for row_idx, host in enumerate(batch["host"].to_pylist()):
                if host not in templates:
                    classes = (
                        batch["template"][row_idx].as_py()
                        if "template" in batch.schema.names
                        else None
                    )
                    templates[host] = _Template.of(classes or [])
                page = parse(
                    batch["html"][row_idx].as_py().decode("utf-8-sig", "replace")
                )
                results.append(page_fn(page, templates[host]))
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *zip(*results)],
                schema=arrow_schema,
            )

    return pages.mapInArrow(process_batches, schema)


def _find_frequent_classes(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the frequent classes as `host`, `class_id` (the occurrence vector's signature), `pages` and `tokens`."""

    def count_tokens(page: Page, _: _Template) -> tuple:
        elements, blocks = (
            Counter(node.token for node in nodes)
            for nodes in (page.elements, page.blocks)
        )
        return (
            [*elements, *blocks],
            [*elements.values(), *blocks.values()],
            len(elements),
        )

    counts = _map_pages(
        pages,
        ["host", "page"],
        "tokens array<long>, counts array<int>, elements int",
        count_tokens,
    )
    occurrences = counts.dropDuplicates(["host", "page"]).select(
        "*", posexplode("tokens").alias("place", "token")
    )
    vectors = occurrences.groupBy(
        "host", "token", (col("place") < col("elements")).alias("is_markup")
    ).agg(
        count("*").alias("pages"),
        bit_xor(xxhash64("page", col("counts")[col("place")])).alias("class_id"),
    )
    frequent = materialize(vectors.where(col("pages") >= min_pages)).frame
    # Every page has a root element, so the highest per-token page count equals the host's page count.
    with_totals = join_dimension(
        frequent,
        frequent.groupBy("host").agg(F.max("pages").alias("host_pages")),
        ["host"],
    )
    classes = with_totals.where(col("pages") >= min_share * col("host_pages")).groupBy(
        "host", "class_id", "pages"
    )
    classes = classes.agg(
        collect_list("token").alias("tokens"), bool_or("is_markup").alias("has_markup")
    )
    return classes.where("has_markup").drop("has_markup")


def _extract_class_layouts(page: Page, candidates: _Template) -> tuple:
    """Return the layout of each ordered, properly nested class on the page, and the page's article token vote."""
    tokens = [node.token for node in page.sequence if node.token in candidates.class_of]
    by_class: dict[int, list[int]] = {}
    for token in tokens:
        by_class.setdefault(candidates.class_of[token], []).append(token)
    counts = Counter(
        node.token for nodes in (page.elements, page.blocks) for node in nodes
    )
    patterns = {
        class_id: seq[: len(seq) // counts[seq[0]]]
        for class_id, seq in by_class.items()
    }
    patterns = {
        class_id: seq
        for class_id, seq in patterns.items()
        if seq * counts[seq[0]] == by_class[class_id]
    }

    # `open_classes` tracks the number of tokens consumed by each open class occurrence, innermost last.
    open_classes: dict[int, int] = {}
    positions = {class_id: set() for class_id in patterns}
    interleaved = set()
    for class_id in filter(patterns.__contains__, map(candidates.class_of.get, tokens)):
        if class_id not in open_classes:
            positions[class_id].add(next(reversed(open_classes.items()), (None, None)))
        elif class_id != next(reversed(open_classes)):
            open_ids = list(open_classes)
            interleaved.update(open_ids[open_ids.index(class_id) + 1 :])
        open_classes[class_id] = open_classes.get(class_id, 0) + 1
        if open_classes[class_id] == len(patterns[class_id]):
            del open_classes[class_id]
    nested = (
        class_id
        for class_id, gaps in positions.items()
        if len(gaps) == 1 and class_id not in interleaved
    )
    layouts = [
        (class_id, patterns[class_id], *positions[class_id].pop())
        for class_id in nested
    ]
    return layouts, _find_article_element(page, _content_blocks(page), candidates).token


def _content_blocks(page: Page) -> list[Block]:
    """Return the non-boilerplate blocks. Wrappers of the main element or an article's title are not treated as
    boilerplate regardless of their name, nor are headings in the header of an article section.
    """
    articles = _collect_subtrees(page, lambda element: element.role in _ARTICLE_ROLES)
    title = next(
        (
            element
            for element in page.elements
            if element.tag == "h1" and element in articles
        ),
        None,
    )
    title_or_main = title or next(
        (element for element in page.elements if element.role == "main"), None
    )
    wrappers = {
        element
        for element in _self_and_ancestors(title_or_main)
        if element.tag != "header"
    }
    boilerplate = _collect_subtrees(
        page, lambda element: element.furniture and element not in wrappers
    )
    sections = {
        element for element in articles - boilerplate if element.tag == "section"
    }
    headings = (
        element
        for element in boilerplate
        if element.tag in HEADINGS and not element.furniture
    )
    boilerplate -= {
        node
        for node in headings
        if node.parent.tag == "header" and node.parent.parent in sections
    }
    return [block for block in page.blocks if block.element not in boilerplate]


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def _collect_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements matching `predicate` and all their descendants."""
    subtree_elements = set()
    for element in page.elements:
        if element.parent in subtree_elements or predicate(element):
            subtree_elements.add(element)
    return subtree_elements


def _find_article_element(
    page: Page, blocks: list[Block], template: _Template
) -> Element:
    """Find the element containing the article, scoring elements by the length of their non-link slot text.

    Prefer the `article`-role element containing the title, then the highest-scoring `article` or `main` element.
    Otherwise, use the title's innermost ancestor with enough text (the root if there is no title), narrowed to the
    innermost container holding most of the page's text, if there is one.
    """
    scores = dict.fromkeys(page.elements, 0)
    for block in [
        block for block in blocks if block.token not in template.class_of
    ] or blocks:
        scores[block.element] += max(len(block.text) - block.link_chars, 0)
    for element in page.elements[:0:-1]:
        scores[element.parent] += scores[element]
    root = page.elements[0]
    title, *other_titles = [
        block.element for block in blocks if block.element.tag == "h1"
    ] or [root]
    enclosing_article = next(
        (node for node in _self_and_ancestors(title) if node.role == "article"), None
    )
    if (
        enclosing_article
        and not other_titles
        and scores[enclosing_article] > scores[title]
    ):
        return enclosing_article
    for role in _ARTICLE_ROLES:
        best_match = max(
            (element for element in page.elements if element.role == role),
            key=scores.get,
            default=None,
        )
        if best_match and scores[best_match] >= _MARKED_SHARE * scores[root]:
            return best_match
    title_container = title
    while (
        title_container.parent
        and scores[title_container] - scores[title] < _TITLED_SHARE * scores[root]
    ):
        title_container = title_container.parent
    subtree = _collect_subtrees(page, lambda element: element is title_container)
    containers = (
        node
        for node in reversed(page.elements)
        if node.tag in CONTAINERS and node in subtree
    )
    return next(
        (node for node in containers if scores[node] > _MAIN_SHARE * scores[root]),
        title_container,
    )


def _extract_page_text(page: Page, template: _Template) -> tuple:
    blocks = _content_blocks(page)
    template_matches = (
        element for element in page.elements if element.token in template.article_tokens
    )
    article = next(template_matches, None) or _find_article_element(
        page, blocks, template
    )
    article_elements = _collect_subtrees(
        page, lambda element: element.token == article.token
    )
    selected = [block for block in blocks if block.element in article_elements]
    if article.role not in _ARTICLE_ROLES:
        # Without semantic markup, detect menus by link density.
        selected = [
            block
            for block in selected
            if block.link_chars < _MENU_LINK_SHARE * len(block.text)
        ]
    if (
        selected
        and not any(block.element.tag == "h1" for block in selected)
        and selected[0].element.tag != "h2"
    ):
        selected = (
            _find_preceding_title(page, selected[0], article, set(blocks)) + selected
        )
    full_text = " ".join(block.text for block in selected)
    slot_text = " ".join(
        block.text for block in selected if block.token not in template.class_of
    )
    # If most of the article is identical across pages, they are versions of one article, so keep the shared text.
    return (slot_text if 4 * len(slot_text) >= len(full_text) else full_text,)


def _find_preceding_title(
    page: Page, first_block: Block, article: Element, content: set[Block]
) -> list[Block]:
    """Return the title block, if any, from the article's own header or just before its container."""
    subtree, parent_tree = (
        _collect_subtrees(page, lambda node: node is root)
        for root in (article, article.parent)
    )
    headings = (
        block
        for block in page.blocks[: page.blocks.index(first_block)]
        if block.element.tag in ("h1", "h2")
    )
    return [
        h
        for h in headings
        if h.element in subtree or (h.element in parent_tree and h in content)
    ][-1:]


def _slots(page: Page, template: _Template) -> tuple:
    slots, slot = [], None
    for node in page.sequence:
        if node.token in template.class_of:
            slot = node.token
        elif isinstance(node, Block):
            slots.append((slot, node.text))
    return (slots,)
