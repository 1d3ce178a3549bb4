"""Extract the main text of web pages by inferring each host's page template.

Template inference follows ExAlg (Arasu and Garcia-Molina, 2003). Tokens are the tags of container
elements (``box``) and whole text blocks, each qualified by its DOM path. Tokens with the same
occurrence count on every page of a host form an *equivalence class*. A frequent class is valid if
its tokens always appear in the same order and it is properly nested within the other classes. The
nested valid classes form the template; all other page content fills its slots.

The article is the slot with the most prose across the host. Static template text is removed, along
with repeated records in that slot and containers labelled as ads or comments. Tables and sections
are retained with their headings, even if many pages share their structure. Ads and menus that vary
between pages are also slots, so markup that identifies them as boilerplate is used as well.

Occurrence vectors are compared using sums that can be aggregated across tasks, so a host's pages
are never collected into a single task.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    every,
    flatten,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    shiftright,
    struct,
    when,
    xxhash64,
)

from nestmill.llm.batches import map_slices, make_text_udf, as_valid_utf8
from nestmill.llm.html_pages import OPEN, TEXT, Block, Element, Page
from nestmill.llm.steps import materialize
from nestmill.operators.skew import join_skewed

# Minimum number of pages a paragraph in the article slot must appear on to count as template text.
MIN_PAGES_FOR_TEMPLATE_TEXT = 5

# A container or list with more than this fraction of its text in links is treated as a menu.
MAX_LINK_DENSITY = 0.7

# Multiplier applied to a container's prose score for each signal that it holds the article.
_SIGN_WEIGHT = 3

# Template text that labels ads or comments. Requires a full match, to exclude "Trading partners".
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"(?:(?:a|add|from|leave|our|post|readers?|to|user|word|your|subscribe|\d+)\W+)*"
    r"(?:ads?|advert(?:s|isements?)?|comments?|newsletter|(?<=our )partners?|promoted"
    r"|repl(?:y|ies)|sponsor(?:s|ed)?|related (?:articles|posts|stories))"
    r"(?: (?:by .+|content|links?))?\W*",
    re.IGNORECASE,
)

_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

_OUTLINE_DDL = "array<struct<token: bigint, kind: int, box: bigint, prose: int, is_first: boolean>>"
_OUTLINE_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "kind": pa.int32(),
            "box": pa.int64(),
            "prose": pa.int32(),
            "is_first": pa.bool_(),
        }
    )
)
_OCCURRENCE_TYPE = pa.struct(
    {
        "host": pa.string(),
        "class_id": pa.int64(),
        "parent_id": pa.int64(),
        "order": pa.int64(),
    }
)


def deduce_templates(pages: DataFrame, *, min_share: float = 0.1) -> DataFrame:
    """Infer the template tokens of each ``host`` from the ``url`` and ``html`` of all its pages.

    Each row contains a ``token``, its ``kind``, ``box`` and ``class_id``, the ``parent_id`` of that
    class, and the token's ``n_pages``, ``occurrences`` and ``prose`` totals. A class must appear on
    at least two pages and at least ``min_share`` of the host's pages, so a template has at most
    1 / ``min_share`` times the tokens of an average page. Invalid classes are split by container.
    """
    outline = make_text_udf(_extract_outlines, _OUTLINE_DDL)(
        as_valid_utf8("html")
    ).alias("outline")
    pages_with_host = pages.where(_extract_host().isNotNull())
    outlines = materialize(
        pages_with_host.select(_extract_host(), xxhash64("html").alias("page"), outline)
    )
    tokens = materialize(
        _keep_classes_with_container(_frequent_tokens(outlines, min_share))
    )

    class_map = map_from_entries(collect_list(struct("token", "class_id"))).alias(
        "classes"
    )
    class_occurrences = map_slices(
        join_skewed(
            outlines.drop("page"),
            materialize(tokens.groupBy("host").agg(class_map)),
            "host",
        ),
        _find_class_occurrences,
        "host string, class_id bigint, parent_id bigint, order bigint",
        sized_by="host",
    )
    is_valid = every(col("order").isNotNull()) & (F.min("order") == F.max("order"))
    class_validity = class_occurrences.groupBy("host", "class_id").agg(
        is_valid.alias("is_valid"), F.min("parent_id").alias("parent_id")
    )
    class_id = when(col("is_valid"), col("class_id")).otherwise(
        xxhash64("class_id", "box")
    )
    validated_tokens = tokens.join(class_validity, ["host", "class_id"]).withColumn(
        "class_id", class_id
    )
    return materialize(_keep_classes_with_container(validated_tokens).drop("is_valid"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, including duplicates.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. The text is empty if the HTML is null or contains no article. If a host
    is unknown or has only one page, extraction uses the page's markup alone. Ties are resolved in
    favour of the earlier container. By default, templates are inferred from ``pages``.
    """
    templates = deduce_templates(pages) if templates is None else templates
    df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        as_valid_utf8("html"),
        _extract_host(),
    )
    df = join_skewed(
        df, materialize(_summarize_templates(templates)), "host", keep_unmatched=True
    )
    return map_slices(
        df,
        _extract_articles,
        "page_id bigint, url string, text string",
        sized_by="html",
    )


def _extract_host() -> Column:
    host = regexp_extract(
        as_valid_utf8("url"), r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(lower(host), lit("")).alias("host")


def _extract_outlines(htmls: pa.Array) -> pa.Array:
    def build_outline(html: str) -> list[tuple]:
        first_positions: dict[int, int] = {}
        return [
            (
                token,
                *attributes,
                first_positions.setdefault(token, position) == position,
            )
            for position, (token, *attributes) in enumerate(Page(html).tokens())
        ]

    return pa.array([build_outline(html) for html in htmls.to_pylist()], _OUTLINE_TYPE)


def _frequent_tokens(outlines: DataFrame, min_share: float) -> DataFrame:
    """Return frequent tokens with a ``class_id`` that fingerprints their occurrence vector.

    Each page has two pseudorandom weights. A vector is identified by its dot products with them.
    """
    dot_products = [
        F.sum(shiftright("page", shift).bitwiseAND(0xFFFFFF)) for shift in (0, 24)
    ]
    tokens = (
        outlines.select("host", "page", inline("outline"))
        .groupBy("host", "token", "kind", "box")
        .agg(
            xxhash64(count("*"), *dot_products).alias("class_id"),
            count_if("is_first").alias("n_pages"),
            count("*").alias("occurrences"),
            F.sum("prose").alias("prose"),
        )
        .where(col("n_pages") > 1)
    )
    with_page_counts = join_skewed(
        materialize(tokens), materialize(outlines.groupBy("host").count()), "host"
    )
    return with_page_counts.where(col("n_pages") >= min_share * col("count")).drop(
        "count"
    )


def _keep_classes_with_container(tokens: DataFrame) -> DataFrame:
    """Drop classes with no container, such as text blocks that co-occur in duplicate articles."""
    n_containers = count_if(col("kind") == OPEN).over(
        Window.partitionBy("host", "class_id")
    )
    return tokens.withColumn("n_boxes", n_containers).where(col("n_boxes") > 0)


def _find_class_occurrences(pages: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct (host, class, parent, token order) combinations in a batch of pages."""
    classes_by_host, sequences = {}, set()
    for row, host in enumerate(pages["host"].to_pylist()):
        if host not in classes_by_host:
            classes_by_host[host] = dict(pages["classes"][row].as_py())
        tokens = pages["outline"][row].values.field("token").to_pylist()
        sequences.add(
            (host, tuple(token for token in tokens if token in classes_by_host[host]))
        )
    occurrences = {
        (host, *nesting)
        for host, tokens in sequences
        for nesting in _infer_class_nesting(tokens, classes_by_host[host])
    }
    return pa.RecordBatch.from_struct_array(
        pa.array(list(occurrences), _OCCURRENCE_TYPE)
    )


def _infer_class_nesting(
    tokens: tuple[int, ...], class_by_token: dict[int, int]
) -> list[tuple]:
    """Return each class with its parent class and a hash of its token order.

    The hash is None if the order is inconsistent or the class is not properly nested.
    """
    sequences = defaultdict(list)
    for token in tokens:
        sequences[class_by_token[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    invalid_classes = {
        class_id
        for class_id, order in orders.items()
        if sequences[class_id] != order * (len(sequences[class_id]) // len(order))
    }
    parents: dict[int, int | None] = {}
    open_classes: dict[int, None] = {}
    for token in tokens:
        current_class = class_by_token[token]
        parents.setdefault(current_class, next(reversed(open_classes), None))
        if current_class in invalid_classes:
            continue
        open_classes.setdefault(current_class)
        while next(reversed(open_classes)) != current_class:
            invalid_classes.add(open_classes.popitem()[0])
        if token == orders[current_class][-1]:
            del open_classes[current_class]
    return [
        (
            class_id,
            parents[class_id],
            None if class_id in invalid_classes else hash(tuple(order)),
        )
        for class_id, order in orders.items()
    ]


def _summarize_templates(templates: DataFrame) -> DataFrame:
    """Aggregate template tokens into one row per host with the data for a ``_Template``."""
    is_text = col("kind") == TEXT
    occurrences = col("occurrences")
    # Count static template text once rather than once per page.
    adjusted_prose = when(is_text, col("prose") / occurrences - col("prose")).otherwise(
        col("prose")
    )
    is_record = (col("n_boxes") > 1) & (occurrences > col("n_pages"))
    is_static = is_text & (col("n_pages") >= MIN_PAGES_FOR_TEMPLATE_TEXT)
    containers = templates.groupBy("host", "box").agg(
        (F.sum(adjusted_prose) / F.max(when(~is_text, occurrences))).alias("prose"),
        bool_or(is_record & ~is_text & col("parent_id").isNotNull()).alias("is_record"),
        collect_list(when(is_static, col("token"))).alias("fixed"),
    )
    return containers.groupBy("host").agg(
        collect_list(when(col("prose").isNotNull(), struct("box", "prose"))).alias(
            "slots"
        ),
        collect_list(when(col("is_record"), col("box"))).alias("records"),
        flatten(collect_list("fixed")).alias("fixed"),
    )


def _extract_articles(pages: pa.RecordBatch) -> pa.RecordBatch:
    templates, texts = {}, []
    for row, (host, html) in enumerate(
        zip(pages["host"].to_pylist(), pages["html"].to_pylist())
    ):
        if host not in templates:
            slots, records, static_tokens = (
                pages[name][row].as_py() or [] for name in ("slots", "records", "fixed")
            )
            prose = {slot["box"]: slot["prose"] for slot in slots}
            templates[host] = _Template(prose, set(records), set(static_tokens))
        texts.append(
            " ".join(block.text for block in templates[host].article(Page(html)))
        )
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


@dataclass(frozen=True)
class _Template:
    """A host's template: mean prose per slot, repeated-record containers and static text tokens."""

    prose: dict[int, float]
    records: set[int]
    fixed: set[int]

    def article(self, page: Page) -> list[Block]:
        """Return the text blocks that make up the page's article."""
        body = self._fullest_slot(page)
        ancestors = _self_and_ancestors(body)
        root = _article_root(page, ancestors)
        # If the slot has only static text, the pages are duplicates and that text is the article.
        body_tokens = [
            block.token for block in page.blocks if block.box.role == body.role
        ]
        static_tokens = (
            set() if body_tokens and self.fixed.issuperset(body_tokens) else self.fixed
        )

        ancestor_roles = {element.role for element in ancestors}
        subtree = {root}
        for element in page.elements:
            if element.parent in subtree:
                subtree.add(element)
        parts = self._parts(page, subtree, ancestor_roles)
        tables = {
            element: part for element, part in parts.items() if part.tag == "table"
        }
        labelled_boilerplate = _find_labelled_boilerplate(page, static_tokens, tables)

        content_elements = {root}
        for element in page.elements:
            if element.parent in content_elements and not element.is_furniture:
                is_record = element.role in self.records and element not in parts
                is_boilerplate = (
                    element in labelled_boilerplate or is_record or _is_menu(element)
                )
                if element.role in ancestor_roles or not is_boilerplate:
                    content_elements.add(element)

        headline = _find_headline(
            [block for block in page.blocks if block.token not in static_tokens],
            subtree,
        )
        blocks = [
            block
            for block in page.blocks
            if block.element in content_elements or block is headline
        ]
        return _remove_template_text(blocks, static_tokens, tables)

    def _parts(
        self, page: Page, subtree: set[Element], ancestor_roles: set[int]
    ) -> dict[Element, Element]:
        """Map article elements to their closest table or repeated section, including themselves."""
        parts = {}
        for element in page.elements:
            if (parent := element.parent) not in subtree:
                continue
            if (
                element.tag == "table"
                or element.tag == "section"
                and element.role in self.records
            ):
                parts[element] = element
            # A cell that wraps the article body is used for layout, not tabular data.
            elif parent in parts and not (
                parent.tag == "td" and parent.role in ancestor_roles
            ):
                parts[element] = parts[parent]
        return parts

    def _fullest_slot(self, page: Page) -> Element:
        """Return the container with the highest weighted prose score.

        Template containers use the host's mean prose; all others use their prose on this page.
        """
        h1_containers = {
            e.box for e in page.elements if e.tag == "h1" and not e.in_furniture
        }
        main_elements: set[Element] = set()
        for element in page.elements:
            if element.tag in ("article", "main") or element.parent in main_elements:
                main_elements.add(element)

        def score_container(container: Element) -> tuple[float, int]:
            n_signals = (container in main_elements) + (
                container in h1_containers or container.parent in h1_containers
            )
            return (
                self.prose.get(container.role, container.prose) + 1
            ) * _SIGN_WEIGHT**n_signals, container.prose

        return max(
            (e for e in page.elements if e.box is e and not e.in_furniture),
            key=score_container,
        )


def _self_and_ancestors(element: Element) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    ancestors = [element]
    while element := element.parent:
        ancestors.append(element)
    return ancestors


def _article_root(page: Page, ancestors: list[Element]) -> Element:
    """Return the body's closest ``article``, the parent of its repeated sections, or the body."""
    for element in ancestors:
        if element.tag == "article":
            return element
    sibling_counts = Counter(
        (element.parent, element.role) for element in page.elements
    )
    for element in ancestors[:2]:
        if element.box is element and sibling_counts[element.parent, element.role] > 1:
            return element.parent
    return ancestors[0]


def _find_labelled_boilerplate(
    page: Page, static_tokens: set[int], tables: dict[Element, Element]
) -> set[Element]:
    """Find containers labelled as ads or comments, and tables that follow such a label."""
    boilerplate = set()
    for block, next_block in zip(page.blocks, [*page.blocks[1:], None]):
        if (
            block.token not in static_tokens
            or not _BOILERPLATE_LABEL_PATTERN.fullmatch(block.text)
        ):
            continue
        if block.element not in tables:
            boilerplate.add(block.box)
            if (
                next_block
                and (table := tables.get(next_block.element))
                and table.box is block.box
            ):
                boilerplate.add(table)
        # A match that is the only text in its cell is a value or column header, not a label.
        elif block.box in tables and block.box.chars > len(block.text):
            boilerplate.add(block.box)
    return boilerplate


def _remove_template_text(
    blocks: list[Block], static_tokens: set[int], tables: dict[Element, Element]
) -> list[Block]:
    """Keep only page-specific blocks, their headings and the rest of any tables containing them."""
    content_tables = {
        tables.get(block.element)
        for block in blocks
        if block.token not in static_tokens
    } - {None}
    content_blocks, headings = set(), []
    for block in blocks:
        if (tag := block.element.tag) in _SUBHEADINGS:
            headings = [heading for heading in headings if heading.element.tag < tag]
            if not _BOILERPLATE_LABEL_PATTERN.fullmatch(block.text):
                headings.append(block)
        if (
            block.token not in static_tokens
            or tables.get(block.element) in content_tables
        ):
            content_blocks.add(block)
            content_blocks.update(
                heading
                for heading in headings
                if heading.box in _self_and_ancestors(block.element)
            )
            headings = []
    return [block for block in blocks if block in content_blocks]


def _is_menu(element: Element) -> bool:
    is_group = element.tag in ("div", "section", "ul", "ol", "table")
    return is_group and element.link_chars > MAX_LINK_DENSITY * element.chars


def _find_headline(blocks: list[Block], subtree: set[Element]) -> Block | None:
    """Return the article's first ``h1``, even in a header, or the last one before the article."""
    preceding_headline, article_started = None, False
    for block in blocks:
        article_started |= block.element in subtree
        if block.element.tag == "h1":
            if block.element in subtree:
                return block
            if not article_started and not block.element.in_furniture:
                preceding_headline = block
    return preceding_headline
