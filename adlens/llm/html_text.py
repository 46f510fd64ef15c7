"""Article extraction using tag-path ratios (Wu et al., "Web news extraction via path ratios", 2013).

An article's blocks share a few root-to-leaf tag paths with high text and punctuation density. Both ratios are computed
per path and fused into one score, which is down-weighted outside the headline's subtree. Smoothing then boosts paths
surrounded by content, such as headings, lists and quotations. Paths that reach a given fraction of the maximum score
make up the article.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from adlens.llm.tasks import map_text_batches

# Tags and class/id/role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
_ITEM_TAGS = frozenset("caption dd dt figcaption li tbody td tfoot th thead tr".split())

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

# Weight for text outside the subtree that contains the headline and its body text.
_OUTSIDE_HEADLINE_WEIGHT = 0.1

# Gaussian weights for runs of blocks at distances 1 to 4.
_SMOOTHING_KERNEL = [math.exp(-(distance**2) / 18) for distance in range(1, 5)]


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path with aggregate statistics for its blocks. ``article`` is the outermost ``<article>`` on the path."""

    tag: str
    parent: "_Path | None"
    furniture: bool = False
    article: "_Path | None" = None
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def fused_score(self) -> float:
        """Return the geometric mean of average and total text length, boosted by punctuation and reduced by links."""
        plain_chars = self.chars - self.link_chars
        text_ratio = plain_chars / self.blocks
        punctuation_ratio = self.punctuation / self.blocks
        return (
            math.sqrt(text_ratio * plain_chars)
            * math.log2(2 + punctuation_ratio)
            * plain_chars
            / self.chars
        )


def extract_articles(pages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Apply ``extract_main_text`` to each row's full ``html`` and return ``page_id``, ``url`` and ``text``.

    Null or empty pages and pages without an article yield an empty string. Malformed markup is parsed best-effort.
    Runtime is linear in page size, regardless of nesting depth. Null and duplicate ids and URLs pass through, other
    columns are ignored, and empty input yields empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [
            extract_main_text(page or "", threshold)
            for page in batch["html"].to_pylist()
        ]
        return batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )

    pages = pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
    return map_text_batches(
        pages, extract_batch, "page_id bigint, url string, text string", column="html"
    )


def extract_main_text(page: str, threshold: float = 0.25) -> str:
    """Return the blocks whose path scores at least ``threshold`` times the maximum, one per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    elements, blocks = parse_blocks(page)
    paths = _build_tag_paths(elements, blocks)
    nodes = [
        (path, block)
        for block in blocks
        if not (path := paths[block.element]).furniture and not _is_link(block)
    ]
    for path, block in nodes:
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.punctuation += len(_PUNCTUATION.findall(block.text))
    runs = [path for path, _ in groupby(path for path, _ in nodes)]
    scores = _smooth_scores(
        runs, _weight_by_headline_proximity(list(dict.fromkeys(paths.values())), runs)
    )
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text
        for path, block in nodes
        if scores[path] >= min_score and scores[path] > 0
    )


def _is_link(block: Block) -> bool:
    """Check for a link-only, non-prose block such as a menu item, which must not dilute the score of a list's path."""
    return block.link_chars == len(block.text) and block.element.tag not in _PROSE_TAGS


def _build_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _Path]:
    """Map each element to its tag path. Elements with the same tags and labels from the body down share a path.

    Prose elements are keyed by tag only. An unlabelled ``div`` or ``td`` with multiple blocks gets its own path.
    """
    wrappers = _find_content_wrappers(elements, blocks)
    n_blocks = _sum_subtree_counts(elements, Counter(block.element for block in blocks))
    paths = {elements[0]: _Path("body", None)}
    path_cache: dict[tuple, _Path] = {}
    for element in elements[1:]:
        parent = paths[element.parent]
        is_page_header = not parent.article and (
            element.tag == "header" or "header" in element.names
        )
        is_suspect = (
            is_page_header
            or element.tag == "form"
            or not _BOILERPLATE_NAMES.isdisjoint(element.names)
        )
        is_boilerplate = (
            element.hidden
            or element.tag in _BOILERPLATE_TAGS
            or (is_suspect and element not in wrappers)
        )
        needs_own_path = (
            element.tag in ("div", "td") and not element.label and n_blocks[element] > 1
        )
        label = (
            element
            if needs_own_path
            else "" if element.tag in _PROSE_TAGS else element.label
        )
        if (key := (parent, element.tag, label, is_boilerplate)) not in path_cache:
            path = path_cache[key] = _Path(
                element.tag, parent, parent.furniture or is_boilerplate
            )
            path.article = parent.article or (
                path if element.tag == "article" else None
            )
        paths[element] = path_cache[key]
    return paths


def _find_content_wrappers(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the elements that contain an ``h1`` or ``main`` and most of the text, regardless of class, id or role."""
    chars: Counter[Element] = Counter()
    for block in blocks:
        chars[block.element] += (
            0
            if block.element.tag in HEADING_TAGS
            else len(block.text) - block.link_chars
        )
    chars = _sum_subtree_counts(elements, chars)
    markers = _sum_subtree_counts(
        elements,
        Counter(element for element in elements if element.tag in ("h1", "main")),
    )
    return {
        element
        for element in +markers
        if element.tag != "header" and 2 * chars[element] > chars[elements[0]]
    }


def _sum_subtree_counts(
    elements: list[Element], counts: Counter[Element]
) -> Counter[Element]:
    for element in reversed(elements[1:]):
        counts[element.parent] += counts[element]
    return counts


def _weight_by_headline_proximity(
    paths: list[_Path], runs: list[_Path]
) -> dict[_Path, float]:
    """Return fused scores, down-weighted outside the smallest subtree that contains the headline and body text.

    This separates the article from teasers and comments that score just as well. ``paths`` must list parents first.
    """
    scores = {path: path.fused_score() for path in runs}
    subtree_max: dict[_Path | None, float] = defaultdict(float)
    for path in reversed(paths):
        subtree_max[path] = max(
            subtree_max[path], 0 if path.tag in HEADING_TAGS else scores.get(path, 0)
        )
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])

    root = max(
        (path for path in runs if path.tag == "h1"),
        key=lambda path: subtree_max[path.parent],
        default=paths[0],
    )
    while (
        root is not root.article
        and subtree_max[root] < _OUTSIDE_HEADLINE_WEIGHT * subtree_max[paths[0]]
    ):
        root = root.parent
    article_paths = {root.article or root}
    for path in paths:
        if path.parent in article_paths:
            article_paths.add(path)
    return {
        path: score * (1 if path in article_paths else _OUTSIDE_HEADLINE_WEIGHT)
        for path, score in scores.items()
    }


def _smooth_scores(runs: list[_Path], scores: dict[_Path, float]) -> dict[_Path, float]:
    """Boost each prose path towards its container's maximum score and the scores of nearby related paths.

    ``runs`` holds one path per run of consecutive blocks. Propagated scores are discounted by link density.
    """
    container_max: dict[_Path | None, float] = defaultdict(float)
    for path, score in scores.items():
        for container in (_find_container(path), path.article):
            if container and container.parent:
                container_max[container] = max(container_max[container], score)

    propagated = {}
    for path in scores:
        sources = (
            [path]
            if _find_container(path) is path
            else [path.article, *_get_ancestors(path)]
        )
        propagated[path] = max(container_max[source] for source in sources)
    for i, path in enumerate(runs):
        for neighbour, weight in zip(
            runs[i + 1 : i + 1 + len(_SMOOTHING_KERNEL)],
            _SMOOTHING_KERNEL,
            strict=False,
        ):
            same_container = _find_container(path) is _find_container(neighbour)
            if same_container:
                propagated[neighbour] = max(
                    propagated[neighbour], weight * scores[path]
                )
            if same_container or path.tag == "h1":
                propagated[path] = max(propagated[path], weight * scores[neighbour])
    return {
        path: max(
            score,
            propagated[path]
            * (1 if path.tag == "h1" else 1 - path.link_chars / path.chars),
        )
        for path, score in scores.items()
    }


def _get_ancestors(path: _Path, max_depth: int = 6) -> list[_Path]:
    """Return the path and its nearest ancestors. The default depth reaches a table's container from a cell."""
    ancestors = [path]
    while ancestors[-1].parent and len(ancestors) < max_depth:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _find_container(path: _Path) -> _Path:
    """Return the parent of the path's paragraph, list or table, or else its nearest non-item prefix (often itself)."""
    enclosing = next(
        (prefix for prefix in _get_ancestors(path) if prefix.tag not in _ITEM_TAGS),
        path,
    )
    return enclosing.parent if enclosing.tag in _PROSE_TAGS else enclosing
