"""Extract main text from web pages by inferring per-host templates (Arasu and Garcia-Molina, 2003).

A *token* is an element or text block, identified by its DOM path. Tokens that a template renders
together have the same count on every page of a host, so they are grouped by occurrence vector into
*equivalence classes*. A class is valid if it is frequent, includes a container and at least one
other token, is consistently ordered, and nests within other valid classes. The valid classes form
the template. The main text is the non-boilerplate content of the template *slot* with the highest
prose score across the host's pages.

Occurrence vectors are stored as order-independent hashes, which allows partial aggregation and
keeps a large host from being collected into a single task. Only a host's frequent tokens are
grouped into one task, and they amount to a few pages of data.
"""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    expr,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from driftmend.llm.batches import as_text, make_text_udf
from driftmend.llm.page_structure import CONTAINERS, Block, Element, parse_page
from driftmend.sources.scratch import ScratchDirectory, store

# Minimum fraction of a class's pages on which its tokens must appear in their most common order.
MIN_ORDERED_SHARE = 0.9

# Weights of a block's prose score for its own container and each successive ancestor container.
_PROSE_WEIGHTS = (1.0, 0.5, 0.25)

_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"

_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "container": pa.int64(),
        "kind": pa.string(),
        "count": pa.int32(),
        "prose": pa.float32(),
    }
)
_TOKENIZED_PAGE_TYPE = pa.struct(
    {"content": pa.int64(), "tokens": pa.list_(_TOKEN_TYPE)}
)
_TEMPLATE_TYPE = pa.struct(
    {"slots": pa.list_(pa.int64()), "fixed_texts": pa.list_(pa.int64())}
)


class Template(NamedTuple):
    """A host's slot tokens, sorted by descending prose score, and its boilerplate text tokens."""

    slots: list[int]
    fixed_texts: list[int]


def extract_main_text(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    min_pages: int = 5,
    min_share: float = 0.1,
) -> DataFrame:
    """Add or overwrite a ``text`` column with each page's main content, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Elements marked up
    as menus, ads, forms, comments and similar are excluded, even inside the selected slot. An
    equivalence class is frequent if it occurs on at least ``min_pages`` pages and on at least
    ``min_share`` of its host's pages.

    Pages with a null URL or no matching template fall back to their ``article`` or ``main``
    element, then to all blocks that are not link-only. Null and empty pages produce an empty
    string, and pages are never truncated. Pages are deduplicated by text for template inference,
    but the output has one row per input row.
    """
    templates = infer_templates(pages, url, html, min_pages, min_share)
    pages_with_host = pages.select(
        _extract_host(url), as_text(html).alias("html"), struct("*").alias("page")
    )
    passthrough_columns = [
        col("page")[name].alias(name) for name in pages.drop("text").columns
    ]
    main_text = arrow_udf(_extract_text_batch, "string")("html", "template").alias(
        "text"
    )
    return pages_with_host.join(templates, "host", "left").select(
        *passthrough_columns, main_text
    )


def infer_templates(
    pages: DataFrame, url: str, html: str, min_pages: int, min_share: float
) -> DataFrame:
    """Return a materialized (host, template) DataFrame for hosts with valid equivalence classes."""
    tokenize_udf = make_text_udf(_tokenize_batch, from_arrow_type(_TOKENIZED_PAGE_TYPE))
    tokenized = pages.select(
        _extract_host(url), tokenize_udf(as_text(html)).alias("page")
    ).where("host <> ''")
    with ScratchDirectory(pages.sparkSession, "templates") as scratch:
        distinct_pages = tokenized.groupBy("host", "page.content").agg(
            expr("min(page.tokens) tokens")
        )
        distinct_pages = scratch.store(distinct_pages)
        occurrences = distinct_pages.select(
            "host", "content", posexplode("tokens").alias("place", "t")
        )
        occurrences = occurrences.select("host", "content", "place", "t.*")

        host_page_counts = scratch.store(
            distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
        )
        candidate_tokens = scratch.store(
            _build_occurrence_vectors(occurrences).where(col("pages") >= min_pages)
        )
        frequent_tokens = candidate_tokens.join(host_page_counts, "host").where(
            f"pages >= {min_share} * host_pages"
        )
        frequent_tokens = scratch.store(frequent_tokens)
        members = frequent_tokens.join(
            _find_ordered_classes(occurrences, frequent_tokens), ["host", "vector"]
        )
        schema = (
            StructType()
            .add("host", "string")
            .add("template", from_arrow_type(_TEMPLATE_TYPE))
        )
        return store(
            members.groupBy("host").applyInArrow(_nest_classes, schema), "templates"
        )


def _extract_host(url: str) -> Column:
    return lower(regexp_extract(as_text(url), _HOST_PATTERN, 1)).alias("host")


def _build_occurrence_vectors(occurrences: DataFrame) -> DataFrame:
    """Aggregate by host and token, hashing the per-page counts into an occurrence vector."""
    return occurrences.groupBy("host", "token", "container", "kind").agg(
        bit_xor(xxhash64("content", "count")).alias("vector"),
        F.count("*").alias("pages"),
        (F.max("count") == 1).alias("is_single"),
        F.sum("prose").alias("prose"),
    )


def _find_ordered_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return (host, vector) for classes with the same first-occurrence order on nearly all pages."""
    order_hash = xxhash64(sort_array(collect_list(struct("place", "token")))["token"])
    return (
        occurrences.join(
            frequent_tokens.select("host", "token", "vector"), ["host", "token"]
        )
        .groupBy("host", "vector", "content")
        .agg(order_hash.alias("order"))
        .groupBy("host", "vector", "order")
        .count()
        .groupBy("host", "vector")
        .agg((F.max("count") / F.sum("count")).alias("ordered_share"))
        .where(col("ordered_share") >= MIN_ORDERED_SHARE)
    )


def _nest_classes(members: pa.Table) -> pa.Table:
    """Build one host's template top-down, repeatedly adding the classes fully nested within it."""
    classes: dict[int, list[dict]] = {}
    for member in members.to_pylist():
        classes.setdefault(member["vector"], []).append(member)
    pending = [
        {member["token"]: member for member in tokens}
        for tokens in classes.values()
        if len(tokens) > 1 and any(member["kind"] == "container" for member in tokens)
    ]

    template_tokens: dict[int, dict] = {}

    def is_nested(tokens: dict[int, dict]) -> bool:
        parent_containers = {member["container"] for member in tokens.values()} - {0}
        return all(
            container in tokens or container in template_tokens
            for container in parent_containers
        )

    while nested_classes := list(filter(is_nested, pending)):
        pending = [tokens for tokens in pending if not is_nested(tokens)]
        for tokens in nested_classes:
            template_tokens |= tokens
    template = pa.array([_build_template(template_tokens)], _TEMPLATE_TYPE)
    return pa.table({"host": members["host"][:1], "template": template})


def _build_template(template_tokens: dict[int, dict]) -> Template:
    """Identify a template's boilerplate text and rank its content slots.

    A text token is boilerplate if it has the same occurrence vector as its container. A slot is a
    container that occurs at most once per page and holds non-boilerplate prose.
    """
    prose_scores = Counter(
        {token: member["prose"] for token, member in template_tokens.items()}
    )
    fixed_texts = []
    for token, member in template_tokens.items():
        container = template_tokens.get(member["container"])
        if (
            member["kind"] == "text"
            and container
            and container["vector"] == member["vector"]
        ):
            fixed_texts.append(token)
            for weight in _PROSE_WEIGHTS:
                if container:
                    prose_scores[container["token"]] -= weight * member["prose"]
                    container = template_tokens.get(container["container"])
    scored_slots = [
        (prose_scores[token] / member["pages"], token)
        for token, member in template_tokens.items()
        if member["kind"] == "container"
        and member["is_single"]
        and prose_scores[token] > 0
    ]
    return Template(
        [token for _, token in sorted(scored_slots, reverse=True)], sorted(fixed_texts)
    )


def _tokenize_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_tokenize(parse_page(html)) for html in pages.to_pylist()],
        _TOKENIZED_PAGE_TYPE,
    )


def _tokenize(nodes: list[Element | Block]) -> tuple[int, list[tuple]]:
    """Return a hash of the page's text and its distinct tokens in first-occurrence order."""
    blocks = [node for node in nodes if isinstance(node, Block)]
    counts, prose_scores = Counter(), Counter()
    for container, score in _prose_by_container(blocks).items():
        prose_scores[container.token] += score
    for node in nodes:
        if isinstance(node, Block):
            token = node.token
            parent = node.element
            kind = "text"
            prose_scores[token] += node.prose
        else:
            token, parent = node.token, node.parent
            kind = "container" if node.tag in CONTAINERS else "element"
        counts[token, parent.container.token, kind] += 1
    content_hash = (
        xxh3_64_intdigest("\n".join(block.text for block in blocks).encode()) >> 1
    )
    return content_hash, [
        (*key, count, prose_scores[key[0]]) for key, count in counts.items()
    ]


def _prose_by_container(blocks: list[Block]) -> Counter[Element]:
    prose_scores = Counter()
    for block in blocks:
        for weight, container in zip(
            _PROSE_WEIGHTS, block.element.containers(), strict=False
        ):
            prose_scores[container] += weight * block.prose
    return prose_scores


def _extract_text_batch(pages: pa.Array, templates: pa.Array) -> pa.Array:
    texts = []
    for html, template_scalar in zip(pages, templates, strict=True):
        template = (
            Template(**template_scalar.as_py())
            if template_scalar.is_valid
            else Template([], [])
        )
        texts.append(_extract_page_text(parse_page(html.as_py()), template))
    return pa.array(texts, pa.string())


def _extract_page_text(nodes: list[Element | Block], template: Template) -> str:
    boilerplate_tokens = set(template.fixed_texts)
    elements = [node for node in nodes if isinstance(node, Element)]
    blocks = [
        node
        for node in nodes
        if isinstance(node, Block) and node.token not in boilerplate_tokens
    ]
    root = _find_article_element(elements, blocks, template)
    if root is None:
        return "\n".join(block.text for block in blocks if block.prose)
    subtree = {root}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return "\n".join(block.text for block in blocks if block.element in subtree)


def _find_article_element(
    elements: list[Element], blocks: list[Block], template: Template
) -> Element | None:
    """Return the top-ranked slot with prose, or its enclosing ``article`` to keep the headline."""
    prose_scores = _prose_by_container(blocks)
    prose_elements = {
        element.token: element for element in elements if prose_scores[element]
    }
    slot = next(
        (prose_elements[token] for token in template.slots if token in prose_elements),
        None,
    )
    # If no slot matches, use the highest-scoring container, doubling scores inside an article.
    best_container = slot or max(
        prose_scores, key=lambda e: prose_scores[e] * (1 + e.in_article), default=None
    )
    ancestors = list(best_container.containers()) if best_container else []
    article, main = (
        next((e for e in ancestors if e.tag == tag), None)
        for tag in ("article", "main")
    )
    return article or slot or main
