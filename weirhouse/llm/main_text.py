"""Extract the main text of web pages using per-host wrapper induction.

Each task deduplicates its pages by shape (DOM structure). A host's shapes are merged
in two stages, into a few partial wrappers and then into one, so no task processes a
whole host and no raw page is shuffled for this. Each wrapper slot holds statistics
over all pages, which distinguish template text and link lists from the article.

A wrapper too large for one row is stored as one row per slot instead. Spark
aggregates the slot statistics by host and path, then joins each page to the
statistics for its own slots.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.llm.markup import HEADING_TAGS, parse_page, split_label
from weirhouse.llm.rows import in_portions, map_texts, pack_rows, text_of, unpack_rows
from weirhouse.llm.wrappers import SLOT, SlotStats, Pattern, align
from weirhouse.operators.joins import lookup_join
from weirhouse.storage import materialize, materialize_with_metrics

# Tags, and words in class, id and role names, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline"
    " comment comments complementary consent contentinfo cookie cookies copyright disclaimer"
    " footer header hidden masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Words indicating that a name describes the page or its layout, e.g. "has-sidebar", "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_NAMES = frozenset("article article-body".split())
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl ol p pre ul".split())

_PARTIAL_WRAPPERS = 16
# Size limit for a single-row wrapper. Larger wrappers are stored as one row per slot.
_MAX_WRAPPER_NODES = 2_000
_WRAPPERS_PER_BATCH = 256
_TEMPLATE_PAGES = 3
_LINK_DENSITY_THRESHOLD = 0.7
_DOMINANT_SHARE = 0.6
_WRAPPER_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.string()})
_SLOT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.string(),
        **dict.fromkeys(SlotStats._fields, pa.int64()),
    }
)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host, or an empty string if the URL is null or has no host."""
    return F.lower(
        F.regexp_extract(text_of(url), r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages, as a JSON-serialized pattern.

    If it would exceed 2,000 nodes, ``wrapper`` is null and the host gets an additional
    row per slot, with the slot's ``path`` and its aggregated statistics in ``evidence``.
    """
    html_df = pages.select(
        extract_host(url_column).alias("host"), text_of(html_column).alias("html")
    )
    shapes = html_df.mapInArrow(
        _distinct_shapes, "host string, shape string, wrapper string"
    )
    shapes = materialize(shapes)
    salt = F.pmod(F.xxhash64("shape"), F.lit(_PARTIAL_WRAPPERS))
    partial = _align_patterns(shapes.withColumn("share", salt))
    merged = _align_patterns(
        partial.withColumns({"share": F.lit(0), "shape": F.col("wrapper")})
    )
    merged = materialize(merged)
    salted = shapes.select("host", "wrapper", F.xxhash64("wrapper").alias("draw"))
    oversized = lookup_join(
        salted, merged.where("wrapper IS NULL").select("host"), ["host"]
    )
    return merged.unionByName(
        _aggregate_slot_stats(oversized), allowMissingColumns=True
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line in document order.

    Character references are decoded and whitespace is collapsed. ``wrappers`` may
    come from an earlier crawl; by default they are inferred from ``pages``. If a host
    has no wrapper, extraction falls back to the page's own markup.

    Null or empty pages and pages with no article yield an empty string. Malformed or
    truncated HTML is parsed on a best-effort basis. Pages without a URL are grouped
    as one host. Duplicate pages produce duplicate rows and never cause their article
    to be classified as template text. Pages of any length are parsed in full, and ties
    between articles go to the first. Other columns pass through unchanged regardless
    of their names, and empty input returns no rows.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages, url_column, html_column))
    # The page hash lets the join salt skewed hosts.
    packed = pack_rows(
        pages, host=extract_host(url_column), draw=F.xxhash64(url_column, html_column)
    )
    hosts = wrappers.where("path IS NULL").selectExpr(
        "host", "wrapper", "wrapper IS NULL by_slot"
    )
    hosts, metrics = materialize_with_metrics(hosts, by_slot=F.bool_or("by_slot"))
    joined = lookup_join(packed, hosts, ["host"], "left")
    source = F.col("row")[html_column]
    enriched = joined.where("by_slot IS NOT TRUE").select(
        "row", "wrapper", F.lit("").alias("slots")
    )
    if metrics["by_slot"]:
        slots = wrappers.where("path IS NOT NULL").select("host", "path", "evidence")
        with_slot_stats = _with_slots(joined.where("by_slot"), source, slots)
        enriched = enriched.union(with_slot_stats.select(*enriched.columns))
    text = map_texts(_extract_main_texts, "string", source, "wrapper", "slots")
    return unpack_rows(enriched.withColumn("text", text), "text")


def _distinct_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes: dict[tuple[str, str], Pattern] = {}
        for hosts, sources in in_portions(*batch.columns):
            for host, source in zip(hosts.to_pylist(), sources.to_pylist()):
                page, _ = parse_page(source)
                if (existing := shapes.setdefault((host, str(page)), page)) is not page:
                    existing.absorb(page)
        rows = [(*key, pattern.to_json()) for key, pattern in shapes.items()]
        yield pa.record_batch([*map(list, zip(*rows))], ["host", "shape", "wrapper"])


def _align_patterns(patterns: DataFrame) -> DataFrame:
    """Merge patterns into one wrapper per host and salt (``share``), simplest shape first."""
    partitioned = patterns.repartition("host", "share").sortWithinPartitions(
        "host", "share", F.length("shape"), "shape"
    )
    sorted_patterns = partitioned.select("host", "share", "wrapper")
    return sorted_patterns.mapInArrow(_align_runs, from_arrow_schema(_WRAPPER_SCHEMA))


def _align_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    wrappers = (
        {"host": host, "wrapper": _generalise_patterns(row["wrapper"] for row in group)}
        for (host, _), group in groupby(rows, lambda row: (row["host"], row["share"]))
    )
    while chunk := [*islice(wrappers, _WRAPPERS_PER_BATCH)]:
        yield pa.RecordBatch.from_pylist(chunk, _WRAPPER_SCHEMA)


def _generalise_patterns(patterns: Iterator[str | None]) -> str | None:
    """Return one pattern matching all inputs, or ``None`` if it or any input is oversized."""
    wrapper = None
    for pattern_json in patterns:
        if pattern_json is None:
            return None
        if wrapper is None:
            wrapper = Pattern.from_json(pattern_json)
        else:
            wrapper.absorb(Pattern.from_json(pattern_json))
        if wrapper.size() > _MAX_WRAPPER_NODES:
            return None
    return wrapper.to_json()


def _aggregate_slot_stats(shapes: DataFrame) -> DataFrame:
    """Aggregate ``SlotStats`` fields by ``host`` and ``path`` into an ``evidence`` array."""

    def constant_or_null(name: str) -> Column:
        return F.when(
            (F.count(name) == F.count("*")) & (F.min(name) == F.max(name)), F.min(name)
        )

    slots = shapes.select("host", "wrapper").mapInArrow(
        _slot_rows, from_arrow_schema(_SLOT_SCHEMA)
    )
    sums = map(F.sum, ("pages", "characters", "link_characters"))
    stats = F.array(*sums, constant_or_null("text"), constant_or_null("story"))
    return slots.groupBy("host", "path").agg(stats.alias("evidence"))


def _slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for hosts, shapes in in_portions(*batch.columns):
            rows = [
                (host, path, *slot.evidence)
                for host, shape in zip(hosts.to_pylist(), shapes.to_pylist())
                for path, slot in Pattern.from_json(shape).slots_by_path().items()
            ]
            if rows:
                yield pa.record_batch([*map(list, zip(*rows))], schema=_SLOT_SCHEMA)


def _with_slots(df: DataFrame, source: Column, slots: DataFrame) -> DataFrame:
    """Add a ``slots`` JSON column mapping each of the page's paths to its host-level statistics."""
    join_keys = ["host", "digest"]
    df = df.withColumn("digest", F.sha2(text_of(source), 256))
    paths = df.select(
        *join_keys, map_texts(_slot_paths, "array<string>", source).alias("paths")
    )
    exploded = paths.dropDuplicates(join_keys).select(
        *join_keys, F.xxhash64("digest").alias("draw"), F.explode("paths").alias("path")
    )
    grouped = lookup_join(materialize(exploded), slots, ["host", "path"]).groupBy(
        *join_keys
    )
    stats_json = F.to_json(
        F.map_from_entries(F.collect_list(F.struct("path", "evidence")))
    )
    return lookup_join(
        df, materialize(grouped.agg(stats_json.alias("slots"))), join_keys, "left"
    )


def _slot_paths(sources: pa.Array) -> pa.Array:
    paths = [[*parse_page(source)[0].slots_by_path()] for source in sources.to_pylist()]
    return pa.array(paths, pa.list_(pa.string()))


def _extract_main_texts(
    sources: pa.Array, wrappers: pa.Array, slots: pa.Array
) -> pa.Array:
    serialized = wrappers.to_pylist()
    roles = _LabelRoleCache()
    texts = []
    parsed = {text: Pattern.from_json(text) for text in set(serialized) if text}
    for source, wrapper_json, stats_json in zip(
        sources.to_pylist(), serialized, slots.to_pylist()
    ):
        page, blocks = parse_page(source)
        if wrapper_json:
            _copy_slot_stats(page, parsed[wrapper_json])
        elif stats_json:
            page_slots = page.slots_by_path()
            for path, stats in json.loads(stats_json).items():
                page_slots[path].evidence = SlotStats(*stats)
        texts.append(
            "\n".join(
                blocks[block]
                for block in _ArticleExtractor(page, roles).article_blocks()
            )
        )
    return pa.array(texts, pa.string())


def _copy_slot_stats(page: Pattern, wrapper: Pattern) -> None:
    """Align a page with a wrapper and copy the wrapper's statistics to the matching slots."""
    pairs = [(wrapper, page)]
    for wrapper_node, page_node in pairs:
        if page_node.label == SLOT:
            page_node.evidence = wrapper_node.evidence
        else:
            pairs += filter(all, align(wrapper_node, page_node))


class _LabelRoleCache(dict):
    """Memoized mapping from an element's label to its role in the page."""

    def __missing__(self, label: str) -> str:
        tag, names = split_label(label)
        word_sets = [set(re.split("[-_]", name)) for name in names]
        has_boilerplate_name = any(
            words & _BOILERPLATE_WORDS and not words & _QUALIFIERS
            for words in word_sets
        )
        if label[0] == "(" or label == SLOT:
            role = "prose"
        elif tag in ("main", "h1"):
            role = tag
        elif tag == "header" or any("header" in words for words in word_sets):
            role = "header"
        elif tag in _BOILERPLATE_TAGS or has_boilerplate_name:
            role = "furniture"
        elif tag == "article" or _ARTICLE_NAMES.intersection(names):
            role = "article"
        else:
            role = (
                "prose" if tag in _PROSE_TAGS else "main" if "main" in names else "box"
            )
        return self.setdefault(label, role)


class _ArticleExtractor:
    """Finds the article in a page whose slots are annotated with host-level statistics."""

    def __init__(self, page: Pattern, roles: _LabelRoleCache) -> None:
        self.page, self.roles = page, roles
        self.host_pages = max((slot.evidence.pages for slot in page.slots()), default=0)
        self.weights: dict[int, float] = {}
        self.landmarks: dict[str, list[Pattern]] = {"article": [], "main": []}
        self.held: dict[int, set[str]] = {}
        for node in reversed(page.nodes()):
            descendant_roles = self.held[id(node)] = set()
            for child in node.parts:
                descendant_roles.add(roles[child.label])
                descendant_roles |= self.held[id(child)]

    def article_blocks(self) -> list[int]:
        self._weigh()
        nodes = [self._article(self._weight(self.page))]
        for node in nodes:
            nodes += filter(self._weight, node.parts)
        return sorted(block for node in nodes for block in node.blocks)

    def _weight(self, node: Pattern) -> float:
        return self.weights.get(id(node), 0)

    def _weigh(self) -> None:
        """Weight each node by the non-boilerplate text under it, averaged over the host's pages."""
        candidates = []
        stack = [(self.page, self.page, False)]
        while stack:
            node, parent, in_article = stack.pop()
            role = self.roles[node.label]
            is_boilerplate = role == "furniture" or role == "header" and not in_article
            if not is_boilerplate or self._wraps(node):
                candidates.append((node, parent, role))
                stack += [
                    (child, node, in_article or role == "article")
                    for child in node.parts
                ]
        # Iterating in reverse visits children in document order and before their parent.
        for node, parent, role in reversed(candidates):
            if node.label == SLOT:
                weight = self._slot_weight(node.evidence, parent)
            else:
                weight = sum(map(self._weight, node.parts))
            if weight and role in self.landmarks:
                self.landmarks[role].append(node)
            self.weights[id(node)] = weight

    def _slot_weight(self, stats: SlotStats, parent: Pattern) -> float:
        tag = parent.label.partition(".")[0]
        is_common = stats.pages >= max(_TEMPLATE_PAGES, self.host_pages / 4)
        is_template = (
            is_common and stats.text is not None and stats.story is None and tag != "h1"
        )
        is_prose = tag == "p" or tag in HEADING_TAGS
        if (
            is_template
            or stats.link_characters > _LINK_DENSITY_THRESHOLD * stats.characters
            and not is_prose
        ):
            return 0
        return 1 + (stats.characters - stats.link_characters) / stats.pages

    def _holds(self, node: Pattern, role: str) -> bool:
        return role in self.held[id(node)]

    def _wraps(self, node: Pattern) -> bool:
        """Return whether an apparent boilerplate node, such as a form, contains the whole article."""
        return (
            self._holds(node, "main")
            or self._holds(node, "article")
            and self._holds(node, "h1")
        )

    def _article(self, total_weight: float) -> Pattern:
        """Return the top-weighted article landmark, or the innermost container of most of the text."""
        node = self.page
        for nodes in self.landmarks.values():
            candidates = [
                n
                for n in nodes
                if self._weight(n) >= total_weight / 4 or self._holds(n, "h1")
            ]
            if candidates:
                node = max(candidates, key=self._weight)
                break
        while node.parts and self.roles[node.label] != "article":
            best_child = max(node.parts, key=self._weight)
            has_title = any(self.roles[child.label] == "h1" for child in node.parts)
            is_container = (
                self.roles[best_child.label] not in ("prose", "h1")
                and not best_child.repeated
            )
            is_dominant = self._weight(best_child) > _DOMINANT_SHARE * self._weight(
                node
            )
            if has_title or not is_container or not is_dominant:
                break
            node = best_child
        return node
