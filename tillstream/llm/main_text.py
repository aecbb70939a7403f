"""Extract the main text of web pages using wrappers induced from pages of the same host.

A wrapper separates a template's constant text from its variable slots. The article is the container
whose slots hold the most non-link text per occurrence. A short article is therefore located by the
longer ones in the same position on other pages, while a long comment thread is skipped because it
consists of many small, repeated containers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from tillstream.llm.corpus import map_blocks
from tillstream.llm.html_tokens import HEADINGS, PROSE_TAGS, Element, Text, parse_page
from tillstream.llm.wrappers import Node, Term, infer_wrapper
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_MAX_BROADCAST_HOSTS = 1_000_000
# Identical text on fewer distinct pages than this may be a coincidence.
_MIN_TEMPLATE_PAGES = 3
_PAGE_FINGERPRINTS_SCHEMA = (
    "host bigint, cohort bigint, version bigint, marks array<bigint>"
)
# Sentinel fingerprint added to every page, so its count is the host's page count.
_PAGE_COUNT_FINGERPRINT = 0
_MAX_SHORT_TEXT_LENGTH = 60
# Container score multiplier, applied once for a title and again for being in <article> or <main>.
_SIGNAL_WEIGHT = 4
_LIST_TAGS = frozenset(("ol", "ul"))
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

# The elements from a page's root down to one of its containers.
_Path = tuple[Element, ...]


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 64, cohort_bytes: int = 1 << 22
) -> DataFrame:
    """Return `page_id`, `url` and `text`, which holds the page's article with one block per line.

    Each host's pages are hash-partitioned into cohorts of roughly the given size, and each cohort
    infers its own wrapper. This uses every page while avoiding skew from very large hosts. Text
    frequencies are counted per host, so template text is detected even if a cohort has it only once.

    A null or empty `html`, or a page without an article, yields empty text. Long and malformed pages
    are parsed in full. Pages without a URL are treated as one host. Every row produces a result,
    including duplicates and rows with a null id. Other columns are ignored, and empty input yields
    an empty result.
    """
    host = xxhash64(lower(regexp_extract("url", _HOST_PATTERN, 1)))
    html = make_valid_utf8("html")
    pages = pages.select("page_id", "url", html.alias("html"), host.alias("host"))
    n_cohorts = greatest(
        F.count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    hosts = pages.groupBy("host").agg(ceil(n_cohorts).alias("cohorts"))
    large_hosts = materialize(hosts.where("cohorts > 1"))
    if large_hosts.count() <= _MAX_BROADCAST_HOSTS:
        large_hosts = broadcast(large_hosts)

    def extract_cohort(cohort: pa.Table, counts: pa.Table) -> pa.Table:
        cohort = cohort.sort_by([("page_id", "ascending"), ("html", "ascending")])
        host_counts = dict(zip(counts["mark"].to_pylist(), counts["count"].to_pylist()))
        texts = pa.array(
            extract_host_texts(cohort["html"].to_pylist(), host_counts), pa.string()
        )
        return cohort.select(["page_id", "url"]).append_column("text", texts)

    page_hash = xxhash64("page_id", "url", when(isnull("page_id"), col("html")))
    cohort_id = pmod(page_hash, coalesce("cohorts", lit(1)))
    salted_pages = lookup_join(pages, large_hosts, "host").withColumn(
        "cohort", cohort_id
    )
    counts = _count_host_fingerprints(salted_pages.where(isnotnull("cohorts")))
    cohorts = salted_pages.groupBy("host", "cohort").cogroup(
        counts.groupBy("host", "cohort")
    )
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return cohorts.applyInArrow(extract_cohort, schema)


def extract_host_texts(
    htmls: Sequence[str | None], host_counts: Mapping[int, int] | None = None
) -> list[str]:
    """Return the main text of each page in a batch from a single host.

    If the batch is a subset of the host, `host_counts` maps fingerprints to host-wide page counts.
    """
    pages = {html: parse_page(html or "") for html in dict.fromkeys(htmls)}
    extractor = _ArticleExtractor(list(pages.values()), host_counts or {})
    return [
        "\n".join(text.value for text in extractor.article(pages[html]))
        for html in htmls
    ]


def _count_host_fingerprints(pages: DataFrame) -> DataFrame:
    """Count the host's distinct pages containing each of a cohort's recurring fingerprints."""
    fingerprinted = map_blocks(
        pages.select("host", "cohort", "html"),
        _fingerprint_pages,
        _PAGE_FINGERPRINTS_SCHEMA,
    )
    fingerprinted = materialize(fingerprinted)
    fingerprint = explode("marks")
    join_key = xxhash64("host", "mark")
    merged_fingerprints = array_distinct(flatten(collect_set("marks")))
    distinct_pages = fingerprinted.groupBy("host", "version").agg(
        merged_fingerprints.alias("marks")
    )
    counts = (
        distinct_pages.withColumn("mark", fingerprint)
        .groupBy(join_key.alias("key"))
        .count()
    )
    recurring = materialize(counts.where(col("count") >= _MIN_TEMPLATE_PAGES))
    cohort_keys = fingerprinted.select(
        "host", "cohort", fingerprint.alias("mark")
    ).withColumn("key", join_key)
    return lookup_join(cohort_keys, recurring, "key", "inner").drop("key").distinct()


def _fingerprint_pages(block: pa.RecordBatch) -> list:
    content_hashes, fingerprints = [], []
    for html in block["html"].to_pylist():
        page = parse_page(html or "")
        text_fingerprints = _fingerprint_texts(page)
        content_hashes.append(
            _digest("\n".join(text.value for text in text_fingerprints))
        )
        fingerprints.append(
            sorted({_PAGE_COUNT_FINGERPRINT}.union(*text_fingerprints.values()))
        )
    return [block["host"], block["cohort"], content_hashes, fingerprints]


def _fingerprint_texts(page: Element) -> dict[Text, tuple[int, ...]]:
    """Map each text node to three hashes: tag path plus value, tag path, and container tag path."""
    paths = dict(_tag_paths(page, ""))
    return {
        text: tuple(
            map(
                _digest,
                (f"{paths[text]} {text.value}", paths[text], paths[container[-1]]),
            )
        )
        for text, container in _texts_with_containers((page,), (page,))
    }


def _tag_paths(node: Node, parent_path: str) -> Iterator[tuple[Node, str]]:
    yield node, (path := f"{parent_path}/{node.key}")
    if isinstance(node, Element) and not node.is_furniture:
        for child in node.children:
            yield from _tag_paths(child, path)


def _digest(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), signed=True)


def _min_pages_for_template(n_texts: int, n_containers: int) -> int:
    """Return the template page threshold, which is higher for text most of its containers lack."""
    return _MIN_TEMPLATE_PAGES * (3 if 2 * n_texts < n_containers else 1)


class _ArticleExtractor:
    """Locates the articles in a set of pages using the wrapper inferred from them."""

    def __init__(self, pages: Sequence[Element], host_counts: Mapping[int, int]):
        terms = [term for term in infer_wrapper(pages).walk() if not term.is_group]
        self._terms: dict[Node, Term] = {
            node: term for term in terms for node in term.matches
        }
        self._placed = {
            page: list(_texts_with_containers((page,), (page,))) for page in pages
        }
        self._on_host = {
            text: [host_counts.get(fingerprint, 0) for fingerprint in fingerprints]
            for page in (pages if host_counts else ())
            for text, fingerprints in _fingerprint_texts(page).items()
        }
        self._host_pages = host_counts.get(_PAGE_COUNT_FINGERPRINT, 0)
        self._template = self._template_terms() | self._host_template_terms()
        self._posts = {
            term
            for term in terms
            if term.repeated and all(map(_is_user_comment, term.matches))
        }

        self._mass: Counter[Term] = Counter()
        for texts in self._placed.values():
            for text, container in texts:
                term = self._terms[container[-1]]
                self._mass[term] += self._own_length(text) / len(term.matches)

    def article(self, page: Element) -> list[Text]:
        """Return the article's text nodes in order, including a title just outside its container."""
        page_texts = self._placed[page]
        candidates = dict.fromkeys(
            container
            for text, container in page_texts
            if self._own_length(text) or _depth_of(container, "article")
        )
        if not candidates:
            return []
        best_path = max(candidates, key=self._promise)
        path = self._widen(best_path)
        path_terms = {self._terms[element] for element in best_path}
        texts = [*self._title_before(path), *self._content(path[-1], path_terms)]
        return (
            self._without_frame(texts, set(_collect_titles(page)))
            if path[-1] is page
            else texts
        )

    def _without_frame(self, texts: list[Text], titles: set[Text]) -> list[Text]:
        """Trim links and site-wide text from both ends of an article that has no container."""
        content_indices = [
            i
            for i, text in enumerate(texts)
            if (text.key != "#links" or text in titles)
            and text.value not in self._usual_texts
        ]
        return (
            texts[content_indices[0] : content_indices[-1] + 1]
            if content_indices
            else texts
        )

    @cached_property
    def _usual_texts(self) -> set[str]:
        distinct_pages = {
            frozenset(text.value for text, _ in texts)
            for texts in self._placed.values()
        }
        counts = Counter(
            value for page_values in distinct_pages for value in page_values
        )
        min_pages = max(_MIN_TEMPLATE_PAGES, len(distinct_pages) // 2 + 1)
        common_on_host = {
            text.value
            for text, (n, *_) in self._on_host.items()
            if 2 * n > self._host_pages
        }
        return common_on_host | {
            value for value, count in counts.items() if count >= min_pages
        }

    def _template_terms(self) -> set[Term]:
        """Return the text terms that are constant across enough distinct pages to be template."""
        hashes_by_terms = defaultdict(set)
        for texts in self._placed.values():
            content_hash = hash(tuple(text.value for text, _ in texts))
            for text, container in texts:
                hashes_by_terms[self._terms[text], self._terms[container[-1]]].add(
                    content_hash
                )
        template = set()
        for (text, container), content_hashes in hashes_by_terms.items():
            min_pages = _min_pages_for_template(
                len(text.matches), len(container.matches)
            )
            if len(content_hashes) >= min_pages and not text.is_slot:
                template.add(text)
        return template

    def _host_template_terms(self) -> set[Term]:
        """Find template terms by host-wide counts. A tag path with mostly other text is a slot."""
        terms = {
            self._terms[text]
            for text, (n_texts, n_paths, n_containers) in self._on_host.items()
            if n_texts >= _min_pages_for_template(n_texts, n_containers)
            and 2 * n_texts > n_paths
        }
        return {term for term in terms if not term.is_slot}

    def _own_length(self, text: Text) -> int:
        """Count the characters of a text node that are neither template nor navigation."""
        if text.key == "#links" or self._terms[text] in self._template:
            return 0
        return len(text.value) - text.linked

    def _promise(self, container: _Path) -> tuple[bool, bool, float]:
        """Return a candidate container's ranking key. A title inside <article> takes priority."""
        in_semantic_tag = bool(
            _depth_of(container, "article") or _depth_of(container, "main")
        )
        has_title = len(container) > 1 and "h1" in map(_tag, container[-1].children)
        score = self._mass[self._terms[container[-1]]] * _SIGNAL_WEIGHT ** (
            in_semantic_tag + has_title
        )
        return (
            has_title and _depth_of(container, "article") > 0,
            not self._lists_posts(container[-1]),
            score,
        )

    def _widen(self, path: _Path) -> _Path:
        """Expand the best container, which may be a single section, to the whole article."""
        if depth := _depth_of(path, "article"):
            return path[: depth + 1]
        while len(path) > 1:
            container = self._terms[path[-1]]
            parent = self._terms[path[-2]]
            has_surrounding_text = (
                len(path) > 2 and 2 * self._mass[parent] > self._mass[container] > 0
            )
            if not (
                container.repeated or path[-1].tag == "section" or has_surrounding_text
            ):
                break
            path = path[:-1]
        return path

    def _title_before(self, path: _Path) -> list[Text]:
        if _collect_titles(path[-1]):
            return []
        for depth in range(len(path) - 1, 0, -1):
            siblings = path[depth - 1].children
            for node in reversed(siblings[: siblings.index(path[depth])]):
                is_site_header = (
                    depth == 1 and isinstance(node, Element) and node.is_furniture
                )
                titles = [
                    text for text in _collect_titles(node) if self._own_length(text)
                ]
                if titles and not is_site_header:
                    return titles
        return []

    def _content(self, container: Element, path_terms: set[Term]) -> Iterator[Text]:
        """Yield text nodes, skipping boilerplate, comment threads and template- or link-only blocks.

        `path_terms` holds the terms on the path to the article's best-ranked container.
        """
        for node in container.children:
            if isinstance(node, Text):
                yield node
            elif node.is_furniture:
                yield from () if container.tag == "body" else _collect_titles(node)
            elif self._belongs(node) and not self._is_thread(node, path_terms):
                yield from self._content(node, path_terms)

    def _belongs(self, element: Element) -> bool:
        """Return whether an element is article content.

        Plain paragraphs, lists and tables may be identical on every page; other blocks may not.
        """
        if element.tag == "h1" or element.tag in _TABLE_TAGS - {"table"}:
            return True
        if element.label or element.tag not in PROSE_TAGS | {"table"}:
            return any(map(self._own_length, _collect_texts(element)))
        return _is_leaf(element) or any(
            text.key != "#links" for text in _collect_texts(element)
        )

    def _is_thread(self, element: Element, path_terms: set[Term]) -> bool:
        """Return whether an element outside `path_terms` is or directly holds a comment thread."""
        if self._terms[element] in path_terms:
            return False
        terms = (
            self._terms[node]
            for node in (element, *element.children)
            if _tag(node) != "li"
        )
        return not self._posts.isdisjoint(terms) or self._lists_posts(element)

    def _lists_posts(self, container: Element) -> bool:
        """Return whether a container has a comment list with no sibling title or paragraph."""
        if container.tag in PROSE_TAGS or any(
            _tag(node) in ("h1", "p") for node in container.children
        ):
            return False
        lists = (node for node in container.children if _tag(node) in _LIST_TAGS)
        return any(
            self._terms[item] in self._posts for node in lists for item in node.children
        )


def _texts_with_containers(
    path: _Path, container: _Path
) -> Iterator[tuple[Text, _Path]]:
    """Yield each text node outside boilerplate elements with the path to its prose container."""
    children = path[-1].children
    leaf_counts = Counter(node.key for node in children if _is_layout_leaf(node))
    for node in children:
        if isinstance(node, Text):
            yield node, container
        elif not node.is_furniture:
            is_prose = (
                node.tag in PROSE_TAGS
                or leaf_counts[node.key] > 1
                or _is_data_table(node)
            )
            yield from _texts_with_containers(
                (*path, node), container if is_prose else (*path, node)
            )


def _is_leaf(element: Element) -> bool:
    return all(isinstance(child, Text) for child in element.children)


def _is_layout_leaf(node: Node) -> bool:
    return isinstance(node, Element) and node.tag not in PROSE_TAGS and _is_leaf(node)


def _is_data_table(node: Node) -> bool:
    """Return whether a node is a table, or part of one, whose cells hold only short text."""
    if isinstance(node, Text) or node.tag not in _TABLE_TAGS:
        return False
    if node.tag in ("td", "th", "caption"):
        return _is_leaf(node) and _is_short(node)
    return all(map(_is_data_table, node.children))


def _is_short(node: Node) -> bool:
    return (
        sum(len(text.value) for text in _collect_texts(node)) <= _MAX_SHORT_TEXT_LENGTH
    )


def _tag(node: Node) -> str | None:
    return node.tag if isinstance(node, Element) else None


def _is_user_comment(node: Node) -> bool:
    """Detect a user comment, which unlike a section starts with a short, non-heading byline."""
    if _tag(node) not in ("article", "div", "li") or len(node.children) < 2:
        return False
    first_child, second_child, *_ = node.children
    is_nested_list = node.tag == "li" and _tag(second_child) in _LIST_TAGS
    return (
        _is_short(first_child)
        and _tag(first_child) not in HEADINGS
        and not is_nested_list
    )


def _depth_of(path: _Path, tag: str) -> int:
    """Return the depth of the outermost `tag` element in the path, or 0 if there is none."""
    return next((depth for depth, element in enumerate(path) if element.tag == tag), 0)


def _collect_texts(node: Node) -> list[Text]:
    if isinstance(node, Text):
        return [node]
    return [text for child in node.children for text in _collect_texts(child)]


def _collect_titles(node: Node) -> list[Text]:
    if isinstance(node, Text):
        return []
    if node.tag == "h1":
        return _collect_texts(node)
    return [text for child in node.children for text in _collect_titles(child)]
