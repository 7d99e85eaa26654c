"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token is a block tag or a
text block at a given DOM path. Tokens with the same occurrence count on each page of a host form an equivalence
class. Large, frequent classes that are consistently ordered and properly nested make up the host's template; the
gaps between their tokens are slots. The article is the text of the slots under the template element holding most
of the host's non-link text, excluding blocks marked up as asides. Inside an explicit `article` or `main`, slots
are kept regardless of size or link density; menus there repeat across pages, so they are detected as template.

Occurrence vectors are never materialized. Each is reduced to a combined hash, so a host's pages stay distributed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    regexp_extract,
    xxhash64,
)

from chartlake.llm.corpus import ascii_lower, limit_arrow_batch_size, utf8_bytes
from chartlake.llm.markup import (
    CONTAINERS,
    HEADINGS,
    MAIN_ROLES,
    TextBlock,
    Element,
    parse_page,
)
from chartlake.operators.frames import lookup_join
from chartlake.session import as_scratch_table

# Weight multiplier for text inside an `article` or `main` element.
_ARTICLE_WEIGHT = 8

# Fallback for menus that template detection misses: blocks are a menu if their DOM path reaches this link density.
_MENU_RATIO = 2 / 3

_ROOT_TAGS = ("html", "body")


@dataclass(frozen=True)
class TemplateDetectionConfig:
    """Thresholds for including an equivalence class in a host's template.

    Attributes:
        min_pages, min_share: minimum number and fraction of the host's distinct pages that contain the class.
        min_text_share: minimum fraction for a class with no tags, since articles can also quote each other.
        min_valid_share: minimum fraction of its pages where the class has its usual order and is properly nested.
    """

    min_pages: int = 4
    min_share: float = 0.1
    min_text_share: float = 0.9
    min_valid_share: float = 0.9


def extract_main_text(
    pages: DataFrame, config: TemplateDetectionConfig = TemplateDetectionConfig()
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Pages are parsed in full, even if long or malformed. Null or empty HTML yields empty text. A page
    with no host, or whose host has too few pages, has no template and is scored on its own text. Duplicate
    pages count once for template detection, but each gets an output row. IDs do not affect extraction, other
    columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host = ascii_lower(regexp_extract("url", "://([^/?#]*)", 1))
    pages = pages.select(
        "page_id", "url", host.alias("host"), utf8_bytes("html").alias("html")
    )

    @arrow_udf("string")
    def extract_article_udf(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        texts = (
            _extract_article(
                parse_page(html.as_py().decode(errors="replace")), _as_dict(template)
            )
            for html, template in zip(htmls, templates)
        )
        return pa.array(texts, pa.string())

    with_templates = lookup_join(
        pages,
        as_scratch_table(_detect_templates(pages.filter("host != ''"), config)),
        ["host"],
        "left",
    )
    return with_templates.select(
        "page_id", "url", extract_article_udf("html", "template").alias("text")
    )


def _detect_templates(pages: DataFrame, config: TemplateDetectionConfig) -> DataFrame:
    """Return the `template` of each `host`: its tokens, each with the mean non-link text length of its slots per page.

    A template has at most `1 / min_share` times as many tokens as an average page.
    """
    schema = "host string, tokens array<long>, parents array<int>, prose array<int>"
    tokenized = (
        pages.select("host", "html")
        .mapInArrow(_tokenize_pages, schema)
        .withColumn("page", xxhash64("tokens"))
    )
    tokenized = as_scratch_table(tokenized.dropDuplicates(["host", "page"]))
    candidates = as_scratch_table(_frequent_classes(tokenized, config))
    stats_by_order = (
        lookup_join(tokenized, candidates, ["host"])
        .mapInArrow(
            _collect_token_stats,
            "host string, token long, order long, pages long, prose long",
        )
        .groupBy("host", "token", "order")
        .agg(F.sum("pages").alias("pages"), F.sum("prose").alias("prose"))
    )
    token_stats = stats_by_order.groupBy("host", "token").agg(
        expr("max(if(order IS NULL, 0, pages)) / sum(pages) AS valid_share"),
        expr("sum(prose) / sum(pages) AS prose"),
    )
    valid_tokens = token_stats.filter(col("valid_share") >= config.min_valid_share)
    return valid_tokens.groupBy("host").agg(
        expr("collect_list(struct(token, prose)) AS template")
    )


def _tokenize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's tokens in order, with their parent indices and non-link text lengths (-1 for tags)."""
    for batch in batches:
        tokens, parents, text_lengths = [], [], []
        for html in batch["html"]:
            nodes = parse_page(html.as_py().decode(errors="replace"))
            node_indices = {node: index for index, node in enumerate(nodes)}
            tokens.append(
                [
                    node.token if isinstance(node, TextBlock) else node.path
                    for node in nodes
                ]
            )
            parents.append([node_indices.get(node.parent, 0) for node in nodes])
            text_lengths.append(
                [
                    _non_link_length(node) if isinstance(node, TextBlock) else -1
                    for node in nodes
                ]
            )
        int_list_type = pa.list_(pa.int32())
        columns = [
            batch["host"],
            pa.array(tokens),
            pa.array(parents, int_list_type),
            pa.array(text_lengths, int_list_type),
        ]
        yield pa.record_batch(columns, names=["host", "tokens", "parents", "prose"])


def _frequent_classes(
    tokenized: DataFrame, config: TemplateDetectionConfig
) -> DataFrame:
    """Return the tokens of each host's large, frequent `classes`, numbered by ascending support and then size."""
    occurrences = (
        tokenized.selectExpr("host", "page", "inline(arrays_zip(tokens, prose))")
        .groupBy(
            "host", "page", col("tokens").alias("token"), expr("prose < 0 AS is_tag")
        )
        .count()
    )
    token_stats = occurrences.groupBy("host", "token", "is_tag").agg(
        count("*").alias("support"), bit_xor(xxhash64("page", "count")).alias("vector")
    )
    page_counts = tokenized.groupBy("host").agg(count("*").alias("pages"))
    classes = (
        lookup_join(
            token_stats.filter(col("support") >= config.min_pages),
            page_counts,
            ["host"],
        )
        .filter(col("support") >= config.min_share * col("pages"))
        .groupBy("host", "vector", "support", "pages")
        .agg(collect_list("token").alias("tokens"), bool_or("is_tag").alias("has_tag"))
        .filter(
            col("has_tag") | (col("support") >= config.min_text_share * col("pages"))
        )
    )
    ranked_sql = (
        "sort_array(collect_list(struct(support, size(tokens), vector, tokens)))"
    )
    numbered_sql = f"transform({ranked_sql}, (class, number) -> transform(class.tokens, token -> struct(token, number)))"
    return classes.groupBy("host").agg(expr(f"flatten({numbered_sql}) AS classes"))


def _collect_token_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate page count (`pages`) and slot text length (`prose`) by host, candidate token and class `order`."""
    for batch in batches:
        page_counts: Counter[tuple] = Counter()
        total_lengths: Counter[tuple] = Counter()
        for host, classes, *page_arrays in zip(
            *batch.select(["host", "classes", "tokens", "parents", "prose"]).columns
        ):
            host, token_to_class = host.as_py(), _as_dict(classes)
            tokens, parents, text_lengths = (
                values.values.to_numpy().tolist() for values in page_arrays
            )
            order_hashes = hash_class_orders(
                [token for token in tokens if token in token_to_class], token_to_class
            )
            for token, length in _slot_text_lengths(
                tokens, parents, text_lengths, token_to_class
            ).items():
                key = host, token, order_hashes[token_to_class[token]]
                page_counts[key] += 1
                total_lengths[key] += length
        if page_counts:
            hosts, *int_columns = zip(
                *((*key, page_counts[key], total_lengths[key]) for key in page_counts)
            )
            columns = [
                pa.array(hosts),
                *(pa.array(column, pa.int64()) for column in int_columns),
            ]
            yield pa.record_batch(
                columns, names=["host", "token", "order", "pages", "prose"]
            )


def _slot_text_lengths(
    tokens: list[int],
    parents: list[int],
    text_lengths: list[int],
    token_to_class: dict[int, int],
) -> Counter[int]:
    """Sum the non-link text lengths of the slots under each candidate token on a page."""
    subtree_lengths = [
        0 if token in token_to_class else max(length, 0)
        for token, length in zip(tokens, text_lengths)
    ]
    for index in range(len(tokens) - 1, 0, -1):
        subtree_lengths[parents[index]] += subtree_lengths[index]
    slot_lengths: Counter[int] = Counter()
    for token, length in zip(tokens, subtree_lengths):
        if token in token_to_class:
            slot_lengths[token] += length
    return slot_lengths


def hash_class_orders(
    tokens: list[int], token_to_class: dict[int, int]
) -> dict[int, int | None]:
    """Map each class on a page to a hash of its token order, or to None if the class is invalid on that page.

    A valid class always repeats its tokens in the same order, and each repetition either encloses an overlapping
    class or fits between two of its adjacent tokens. If two classes interleave, the lower-numbered one is invalid.
    """
    sequences = defaultdict(list)
    for token in tokens:
        sequences[token_to_class[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    valid_orders = {
        class_id: order
        for class_id, order in orders.items()
        if order * sequences[class_id].count(order[0]) == sequences[class_id]
    }
    open_classes: list[int] = []
    for token in tokens:
        class_id = token_to_class[token]
        if class_id in valid_orders and token == valid_orders[class_id][0]:
            open_classes.append(class_id)
        while class_id in valid_orders and open_classes[-1] != class_id:
            invalid_id = min(class_id, open_classes[-1])
            open_classes.remove(invalid_id)
            del valid_orders[invalid_id]
        if class_id in valid_orders and token == valid_orders[class_id][-1]:
            open_classes.pop()
    return {
        class_id: (
            hash(tuple(valid_orders[class_id])) if class_id in valid_orders else None
        )
        for class_id in sequences
    }


def _as_dict(pairs: pa.ListScalar) -> dict:
    return (
        dict(zip(*(field.to_numpy().tolist() for field in pairs.values.flatten())))
        if pairs.is_valid
        else {}
    )


def _non_link_length(block: TextBlock) -> int:
    """Score a block as main content by its non-link character count, upweighted inside an article and 0 for asides."""
    if block.is_aside:
        return 0
    return (len(block.text) - block.linked) * (
        _ARTICLE_WEIGHT if block.parent.in_article else 1
    )


def _extract_article(
    nodes: list[Element | TextBlock], template: dict[int, float]
) -> str:
    blocks = [
        node for node in nodes if isinstance(node, TextBlock) and not node.is_aside
    ]
    slots = [block for block in blocks if block.token not in template]
    if not any(block.parent.in_article for block in slots) and any(
        block.parent.in_article for block in blocks
    ):
        # An article repeated across a host's pages is misclassified as template, so ignore the template.
        slots, template = blocks, {}
    elements = [node for node in nodes if isinstance(node, Element)]
    main = _find_main_container(elements, slots, template)
    content_paths = {main.path}
    for element in elements[1:]:
        # A page-level header holds the site name. Only a header inside the article's container holds its title.
        if element.parent.path in content_paths and not (
            element.is_header and main.name in _ROOT_TAGS
        ):
            content_paths.add(element.path)
    # Measure link density per DOM path: one paragraph may be all links, but a path that is mostly links is a menu.
    non_link_scores: Counter[int] = Counter()
    for block in slots:
        non_link_scores[block.parent.path] += (
            len(block.text) * _MENU_RATIO - block.linked
        )
    has_main_role, selected, lead_blocks = _has_main_role(main), [], []
    for block in slots:
        if block.parent.path in content_paths:
            skip_link_check = has_main_role and (
                main.path in template or block.parent.name not in CONTAINERS
            )
            if (
                skip_link_check
                or non_link_scores[block.parent.path] > 0
                or block.parent.name in HEADINGS
            ):
                selected.append(block)
        elif block.parent.name == "h1" and not block.parent.is_header and not selected:
            lead_blocks = [block]
        elif (
            lead_blocks
            and not selected
            and non_link_scores[block.parent.path] > 0
            and _shares_title_wrapper(lead_blocks[0], main)
        ):
            lead_blocks.append(block)
    has_title = any(block.parent.name == "h1" for block in selected)
    return "\n\n".join(
        block.text for block in (selected if has_title else lead_blocks + selected)
    )


def _shares_title_wrapper(title: TextBlock, main: Element) -> bool:
    """Return whether the title and container share a non-root wrapper, making the text between them the lead."""
    wrapper = title.parent.parent
    return (
        wrapper.name not in _ROOT_TAGS
        and wrapper.path == main.parent.path
        and not _has_main_role(main)
    )


def _has_main_role(element: Element) -> bool:
    return element.name in MAIN_ROLES or element.role in MAIN_ROLES


def _find_main_container(
    elements: list[Element], slots: list[TextBlock], template: dict[int, float]
) -> Element:
    """Find the article's container by descending while one child container holds most of the non-link text.

    Template elements use host-wide average lengths, so a long advert does not outweigh a short article.
    Return the innermost explicit article or main element visited. Failing that, return the first container that
    looks like a complete article, with a title, paragraphs or sections alongside its largest child.
    """
    elements_by_path = {element.path: element for element in elements}
    text_lengths: Counter[int] = Counter()
    for block in slots:
        text_lengths[block.parent.path] += _non_link_length(block)
    children = defaultdict(list)
    for element in reversed(elements_by_path.values()):
        if element.parent:
            text_lengths[element.parent.path] += text_lengths[element.path]
            children[element.parent.path].append(element)

    def get_text_share(child: Element) -> float:
        weights = (
            template
            if child.path in template and template.get(child.parent.path)
            else text_lengths
        )
        return weights[child.path] / (weights[child.parent.path] or 1)

    def is_heading_or_paragraph(child: Element) -> bool:
        is_title = child.is_header and any(
            grandchild.name == "h1" for grandchild in children[child.path]
        )
        return is_title or child.name in ("h1", "h2", "p")

    visited = [elements[0]]
    while visited[-1].name != "article":
        best = max(
            (child for child in children[visited[-1].path] if child.name in CONTAINERS),
            key=get_text_share,
            default=None,
        )
        if best is None or get_text_share(best) <= 0.5:
            break
        visited.append(best)
    if main_elements := list(filter(_has_main_role, visited)):
        return main_elements[-1]
    for container, largest in pairwise(visited):
        siblings = [
            child
            for child in children[container.path]
            if child is not largest and text_lengths[child.path]
        ]
        has_sections = largest.name == "section" and any(
            child.name == "section" for child in siblings
        )
        if has_sections or (
            container.name not in _ROOT_TAGS
            and any(map(is_heading_or_paragraph, siblings))
        ):
            return container
    return visited[-1]
