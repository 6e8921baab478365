"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by its ratio of non-link characters to tags, or zero if the markup identifies
it as boilerplate. The ratios are smoothed with a Gaussian kernel and split into two clusters to
find text-dense regions. The highest-scoring region is then expanded to the boundaries of its
container, so that the article keeps its headings and short paragraphs.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from chartwright.llm.batches import map_texts
from chartwright.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Block, Line, read_lines

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts aside banner "
    "breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus "
    "feedback foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo recommended related replies reply share sharing side sidebar signup "
    "social sponsor sponsored subscribe teaser toolbar topbar trending widget".split()
)
# Class names that describe an element's state or topic, as in "has-sidebar" or "tag-social".
_DESCRIPTIVE_NAME = re.compile(r"\S*\b(?:category|has|no|tag|with|without)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that identify an article or its parts, as in "entry-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Comment section headings, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(comentarios|commentaires|(reader )?comments|kommentare|leave a (comment|reply))"
    r"( \(\d+\))?:?",
    re.IGNORECASE,
)

_LINK_DENSITY_THRESHOLD = 0.8
_ARTICLE_BONUS = 4
_MAX_HEADLINE_DISTANCE = 4


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    html_col: str = "html",
    carry: tuple[str, ...] = (),
    sigma: float = 1.0,
) -> DataFrame:
    """Return the id, the ``carry`` columns and the extracted main ``text`` for each input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. ``sigma`` is the smoothing width, in lines. Null, empty and
    boilerplate-only pages produce an empty string. There is no limit on page length or nesting
    depth. Ties between regions go to the first. Duplicate rows and null ids get no special
    handling, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """

    def extract_batch(html_batch):
        return [[main_text(html, sigma) for html in html_batch.to_pylist()]]

    return map_texts(pages, id_col, html_col, extract_batch, "text string", carry)


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines, blocks = read_lines(html)
    eligible = ~_detect_boilerplate(lines, blocks)
    ratios = eligible * [
        max(0, len(x.text) - x.link_chars) / max(1, x.n_tags) for x in lines
    ]
    if not ratios.any():
        return ""
    dense = _upper_cluster(_smooth(np.sqrt(ratios), sigma)) & (ratios > 0)
    dense[ratios.argmax()] = True
    content = _expand_content_region(
        lines, blocks, dense, eligible
    ) & ~_detect_link_lists(lines, eligible)
    return "\n".join(lines[i].text for i in np.flatnonzero(content))


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def _upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return the upper-cluster mask from exact 1-D 2-means, maximizing between-cluster variance."""
    sorted_values = np.sort(values)
    n_low = np.arange(len(values))
    deviations = np.cumsum(sorted_values) - sorted_values - n_low * sorted_values.mean()
    between_variance = deviations**2 / np.maximum(1, n_low * (len(values) - n_low))
    return values >= sorted_values[between_variance.argmax()]


def _detect_boilerplate(lines: list[Line], blocks: list[Block]) -> np.ndarray:
    """Return a mask of the lines that the markup identifies as boilerplate.

    A misleading name or a missing end tag can cause the article itself to be flagged. To recover
    it, the headline section with the most flagged text is exempted if that text is longer than all
    unflagged text and there is no unflagged headline outside the section.
    """
    mask = _boilerplate_line_mask(lines, blocks, freed=set())
    headlines = [i for i, line in enumerate(lines) if line.block.tag == "h1"]
    char_counts = np.array(
        [max(0, len(line.text) - line.link_chars) for line in lines], int
    )
    cum_flagged = np.append(0, np.cumsum(char_counts * mask))
    sections = filter(None, (_find_headline_section(i, lines) for i in headlines))
    best = max(
        sections,
        key=lambda block: cum_flagged[block.end] - cum_flagged[block.first],
        default=None,
    )
    if (
        not best
        or cum_flagged[best.end] - cum_flagged[best.first] <= char_counts[~mask].sum()
    ):
        return mask
    unflagged_headlines = (i for i in headlines if char_counts[i] and not mask[i])
    if any(not best.first <= i < best.end for i in unflagged_headlines):
        return mask
    return _boilerplate_line_mask(lines, blocks, freed=_ancestors([best]))


def _find_headline_section(headline_idx: int, lines: list[Line]) -> Block | None:
    """Find a nearby ancestor spanning a headline and a paragraph, stopping at boilerplate tags/roles."""
    lookahead = range(
        headline_idx + 1, min(headline_idx + 1 + _MAX_HEADLINE_DISTANCE, len(lines))
    )
    paragraph_idx = next(
        (i for i in lookahead if lines[i].block.tag == "p"), len(lines)
    )
    block = lines[headline_idx].block
    for _ in range(_MAX_HEADLINE_DISTANCE):
        block = block.parent
        if not block.parent or _has_boilerplate_tag_or_role(block):
            return None
        if block.end > paragraph_idx and block.tag in (
            "article",
            "div",
            "main",
            "section",
        ):
            return block
    return None


def _has_boilerplate_tag_or_role(block: Block) -> bool:
    return (
        block.tag in _BOILERPLATE_TAGS
        or block.attributes.get("role") in _BOILERPLATE_ROLES
    )


def _boilerplate_line_mask(
    lines: list[Line], blocks: list[Block], freed: set[Block]
) -> np.ndarray:
    """Return a mask of boilerplate lines, ignoring boilerplate markers on the ``freed`` blocks."""
    cum_chars = [0, *accumulate(len(line.text) - line.link_chars for line in lines)]
    cum_headlines = [0, *accumulate(line.block.tag == "h1" for line in lines)]
    main_ancestors = _ancestors(filter(_is_main, blocks))
    comments = _find_comment_blocks(lines, blocks)
    flagged, in_header, in_main, in_titled_article, in_article = (
        set() for _ in range(5)
    )
    has_headings = any(line.block.tag in HEADING_TAGS for line in lines)
    for block in blocks:
        words = _name_words(block.attributes, block.tag)
        has_headline = cum_headlines[block.end] > cum_headlines[block.first]
        # Some sites wrap the whole page in a form, or name the wrapper after a sidebar it contains.
        text_fraction = (cum_chars[block.end] - cum_chars[block.first]) / max(
            1, cum_chars[-1]
        )
        has_last_headline = (
            has_headline and cum_headlines[block.end] == cum_headlines[-1]
        )
        wraps_article = (
            block in main_ancestors
            or (has_last_headline and text_fraction > 0.5)
            or (has_headings and text_fraction == 1)
        )
        is_aria_hidden = block.attributes.get("aria-hidden") == "true"
        has_hint = (
            block.tag == "form"
            or is_aria_hidden
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_boilerplate = (
            _has_boilerplate_tag_or_role(block)
            or block in comments
            or (has_hint and not wraps_article)
        )
        if block.parent in flagged or (is_boilerplate and block not in freed):
            flagged.add(block)
            continue
        is_header = block.tag == "header" or ("header" in words and not wraps_article)
        if block.parent in in_header or (is_header and block not in freed):
            in_header.add(block)
        if block.parent in in_main or _is_main(block):
            in_main.add(block)
        if block.parent in in_titled_article or (
            block.tag == "article" and has_headline
        ):
            in_titled_article.add(block)
        if (
            block.parent in in_article
            or block.tag == "article"
            or words & _ARTICLE_WORDS
        ):
            in_article.add(block)
    scope = in_titled_article or in_main

    def is_boilerplate_line(line: Line) -> bool:
        block = line.block
        if block in flagged or (scope and block not in scope):
            return True
        if (
            line.inline
            and block.tag not in PROSE_TAGS
            and _name_words(line.inline) & _BOILERPLATE_WORDS
        ):
            return True
        # Keep the title in the article's own header, but drop bylines and buttons.
        return block in in_header and not (
            block.tag in HEADING_TAGS and (scope or block in in_article)
        )

    return np.array([is_boilerplate_line(line) for line in lines], bool)


def _is_main(block: Block) -> bool:
    return "main" in (block.tag, block.attributes.get("role"))


def _ancestors(blocks: Iterable[Block]) -> set[Block]:
    """Return the given blocks and all their ancestors."""
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


def _find_comment_blocks(lines: list[Line], blocks: list[Block]) -> set[Block]:
    """Find reader comments without relying on class names.

    Matches blocks that start with a comments heading, and nested articles that follow the last
    paragraph of their enclosing article, which is the HTML convention for comments.
    """
    nearest_article = {}
    for block in blocks:
        nearest_article[block] = (
            block if block.tag == "article" else nearest_article.get(block.parent)
        )
    last_paragraph = {
        nearest_article[x.block]: i for i, x in enumerate(lines) if x.block.tag == "p"
    }
    nested = (
        block
        for block in blocks
        if block.tag == "article" and nearest_article[block.parent]
    )
    comment_sections = {
        line.block.parent
        for i, line in enumerate(lines)
        if line.block.tag in HEADING_TAGS and line.block.tag != "h1"
        if 0 < i == line.block.parent.first and _COMMENTS_HEADING.fullmatch(line.text)
    }
    return comment_sections | {
        x
        for x in nested
        if x.first > last_paragraph.get(nearest_article[x.parent], len(lines))
    }


def _name_words(attributes: dict[str, str], tag: str | None = None) -> set[str]:
    if not attributes:
        return set()
    # A heading's id is usually generated from its text, so it does not indicate its purpose.
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    names = f"{attributes.get('class', '')} {element_id} {attributes.get('itemprop', '')}".split()
    # A single-word label indicates the element's purpose; a longer one may be a title.
    names += filter(str.isalpha, [attributes.get("aria-label", "")])
    names += ("ad" for name in attributes if name == "data-ad-slot")
    structural_names = (name for name in names if not _DESCRIPTIVE_NAME.match(name))
    return {
        word.lower() for name in structural_names for word in _NAME_WORD.findall(name)
    }


def _expand_content_region(
    lines: list[Line], blocks: list[Block], dense: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a line mask for the container with the most dense text, similar siblings and the title."""
    headlines = [i for i in np.flatnonzero(eligible) if lines[i].block.tag == "h1"]
    container_of, article_of = {}, {}
    for block in blocks:
        is_layout = block.tag not in PROSE_TAGS or block.tag == "td"
        is_container = not block.parent or (is_layout and block.end - block.first > 1)
        container_of[block] = block if is_container else container_of[block.parent]
        article_of[block] = _enclosing_article(
            block, article_of.get(block.parent), headlines
        )

    # An article contains or follows its headline. A linked headline is usually the site name.
    titled_containers = {
        container_of[line.block]
        for i in headlines
        if not lines[i].link_chars
        for line in lines[i : i + 2]
    }
    scores, longest_line = Counter(), {}
    for line in (lines[i] for i in np.flatnonzero(dense)):
        container = article_of[line.block] or container_of[line.block]
        bonus = (
            _ARTICLE_BONUS
            if article_of[container] or container in titled_containers
            else 1
        )
        scores[container] += (len(line.text) - line.link_chars) * bonus
        longest_line[container] = max(
            longest_line.get(container, line), line, key=lambda x: len(x.text)
        )
    best = max(scores, key=scores.get)

    first, end = best.first, best.end
    if not article_of[best]:
        containers = {
            x for x in blocks if x is best or _is_continuation(x, best, x in scores)
        }
        body_candidates = _body_blocks(blocks, longest_line[best].block, containers)
        body = {block for block in body_candidates if container_of[block] in containers}
        body_indices = [i for i in np.flatnonzero(eligible) if lines[i].block in body]
        first, end = body_indices[0], body_indices[-1] + 1
    region = np.zeros(len(lines), bool)
    region[first:end] = True
    preceding_headlines = [
        i for i in headlines if 0 < first - i <= _MAX_HEADLINE_DISTANCE
    ]
    if preceding_headlines and not region[headlines].any():
        region[preceding_headlines[-1]] = True
        for i in range(preceding_headlines[-1] + 1, first):
            region[i] = dense[i] and lines[i].block.tag == "p"
    return region & eligible


def _enclosing_article(
    block: Block, outer: Block | None, headlines: list[int]
) -> Block | None:
    """Return the enclosing element that is marked up as a single article, if any."""
    if block.tag == "article":
        return block
    if outer and outer.tag == "article":
        return outer
    has_headline = bisect_left(headlines, block.first) < bisect_left(
        headlines, block.end
    )
    names = [*block.attributes.get("class", "").split(), block.attributes.get("id")]
    is_named_article = has_headline and not _ARTICLE_WORDS.isdisjoint(names)
    is_body = not outer and block.attributes.get("itemprop") == "articleBody"
    return block if is_named_article or is_body or _is_main(block) else outer


def _is_continuation(container: Block, best: Block, is_dense: bool) -> bool:
    """Check if a container continues ``best``: same style key and at least two of three signals."""
    if _style_key(container) != _style_key(best):
        return False
    # Strip numeric suffixes so that ids such as "part-1" and "part-2" match.
    container_id, best_id = (
        x.attributes.get("id", "").rstrip("0123456789") for x in (container, best)
    )
    signals = container_id == best_id, container.tag == "section", is_dense
    return sum(signals) >= 2


def _body_blocks(
    blocks: list[Block], reference: Block, containers: set[Block]
) -> list[Block]:
    """Return blocks directly inside a container or with the same wrapper style as ``reference``."""
    wrappers = {}
    for block in blocks:
        is_inner = block.tag in PROSE_TAGS and block not in containers
        wrappers[block] = wrappers[block.parent] if is_inner else block
    body_style = _style_key(wrappers[reference])
    return [
        x
        for x, wrapper in wrappers.items()
        if wrapper in containers or _style_key(wrapper) == body_style
    ]


def _style_key(block: Block) -> tuple:
    return block.tag, block.attributes.get("class"), block.parent


def _detect_link_lists(lines: list[Line], eligible: np.ndarray) -> np.ndarray:
    """Return a mask of lines with high link density, except isolated paragraphs, headings or cells."""
    link_heavy = eligible & [
        line.link_chars >= _LINK_DENSITY_THRESHOLD * len(line.text) for line in lines
    ]
    has_link_neighbor = np.append(link_heavy[1:], False) | np.append(
        False, link_heavy[:-1]
    )
    return link_heavy & (
        has_link_neighbor | [line.block.tag not in PROSE_TAGS for line in lines]
    )
