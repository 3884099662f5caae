"""Main-text extraction from web pages using tag-path ratios (based on Wu et al., CIKM 2013).

Text blocks with the same role in a page share a tag path from the root. Prose paths have high
character and punctuation counts, in total and per block, while menus and captions have low ones.
These four ratios are smoothed over the path tree, so that headings and lists benefit from adjacent
paragraphs, and combined into one score. Paths scoring close to the page's maximum are content.
The headline's ancestors get their own paths, which separates the article from its siblings even
when all of them are plain ``div`` or ``td`` elements.

Semantic markup is trusted: paths through a menu, advert or comment section are excluded, and when a
page marks up its article, paths outside it are down-weighted. A class name such as ``sidebar-left``
is ignored only on an element that wraps both the headline and the article body. Unlabelled user
comments are detected by structure: they repeat, have bylines and sit outside the article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from math import prod, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starcast.llm.html_blocks import Block, Element, Page

THRESHOLD = 0.2

# HTML tag categories.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer label menu nav select textarea".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p"}
_POST_TAGS = set("article div li section".split())
_FLOW_TAGS = _PROSE_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol pre table tbody tr ul".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(ad|advert|advertisement|advertising|banner|breadcrumb"
    r"|comment|complementary|consent|contentinfo|cookie|dialog|footer|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|share"
    r"|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)s?(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])header(?![a-z])")
_PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、！？]")

# Fraction of a ratio that smoothing propagates across a layout container boundary.
_CROSS_CONTAINER_WEIGHT = 0.25
_WEIGHT_OUTSIDE_ARTICLE = 0.05
# An article must be longer than a site tagline; a byline holds at most a name and a date.
_MIN_ARTICLE_CHARS = 200
_BYLINE_CHARS = 48
_MIN_MENU_LINKS = 3


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    A path is content if it scores at least ``threshold`` times the page's maximum. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a space in page
    order. Pages are processed independently without a shuffle, so null and duplicate ids pass
    through. Malformed HTML is parsed best-effort. A null, empty or content-free page yields "".
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        texts = [
            _extract_page_text(html.as_py() or "", threshold) for html in html_batch
        ]
        return pa.array(texts, pa.string())

    return pages.select("page_id", "url", extract_text_udf("html").alias("text"))


@dataclass(eq=False)
class _Path:
    """A tag path, with aggregate statistics for the blocks that share it."""

    tag: str = ""
    parent: "_Path | None" = field(default=None, repr=False)
    in_article: bool = False
    is_furniture: bool = False
    in_form: bool = False
    is_main: bool = False
    has_furniture_name: bool = False
    is_headline: bool = False
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def below(
        self, tag: str, names: str, is_hidden: bool, has_headline: bool
    ) -> "_Path":
        is_main = tag == "main" or "articlebody" in names
        is_article = is_main or tag == "article"
        names = "" if is_main or tag in ("html", "body") else names
        is_page_header = not self.in_article and (
            tag == "header" or _HEADER_NAME_PATTERN.search(names)
        )
        is_marked_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS or is_page_header
        # Some sites wrap the whole page in one form.
        in_form = tag == "form" or (self.in_form and not is_article)
        is_boilerplate = bool(is_marked_boilerplate) or (
            self.is_furniture and not is_main
        )
        in_article = self.in_article or is_article
        has_boilerplate_name = bool(_BOILERPLATE_NAME_PATTERN.search(names))
        is_headline = has_headline and tag in _HEADING_TAGS
        return _Path(
            tag,
            self,
            in_article,
            is_boilerplate,
            in_form,
            is_main,
            has_boilerplate_name,
            is_headline,
        )

    @property
    def may_be_content(self) -> bool:
        is_link_list = self.tag not in _PROSE_TAGS and 2 * self.link_chars > self.chars
        return self.blocks > 0 and not (
            self.is_furniture or self.in_form or is_link_list
        )

    @property
    def prose_chars(self) -> int:
        return (
            self.chars if self.may_be_content and self.tag not in _HEADING_TAGS else 0
        )

    def signs(self, post: "_Path") -> bool:
        """Return whether this path is a byline: a short non-heading line in each repeated post."""
        is_short = (
            self.tag not in _HEADING_TAGS and self.chars <= _BYLINE_CHARS * self.blocks
        )
        return is_short and post.tag in _POST_TAGS and 1 < post.elements <= self.blocks

    @property
    def closeness_to_parent(self) -> float:
        return (
            1.0
            if self.tag in _FLOW_TAGS or self.parent.in_article
            else _CROSS_CONTAINER_WEIGHT
        )

    @property
    def ratios(self) -> list[float]:
        punctuation_count = self.punctuation + 1
        return [
            self.chars,
            self.chars / self.blocks,
            punctuation_count,
            punctuation_count / self.blocks,
        ]


def _extract_page_text(html: str, threshold: float) -> str:
    page = Page(html, _BOILERPLATE_NAME_PATTERN)
    path_by_element = _build_tag_paths(page)
    scores = _score_paths(list(dict.fromkeys(path_by_element.values())))
    min_score = threshold * max(scores.values(), default=0)
    path_texts = [(path_by_element[block.element], block.text) for block in page.blocks]
    content_paths = {path for path, score in scores.items() if score >= min_score}
    content_paths |= (
        _find_preceding_headline(content_paths, [path for path, _ in path_texts])
        & scores.keys()
    )
    return " ".join(text for path, text in path_texts if path in content_paths)


def _build_tag_paths(page: Page) -> dict[Element, _Path]:
    """Map each element to its tag path and aggregate block statistics per path."""
    headline_elements = _find_headlines_and_ancestors(page.elements)
    menus = {block.element for block in page.blocks if _is_menu(block)}
    root, *descendants = page.elements
    path_by_element, path_by_key = {root: _Path()}, {}
    for element in descendants:
        tag = "nav" if element in menus else element.tag
        key = (
            path_by_element[element.parent],
            tag,
            element.names,
            element.is_unseen,
            element in headline_elements,
        )
        if key not in path_by_key:
            path_by_key[key] = _Path.below(*key)
        path_by_element[element] = path_by_key[key]
        path_by_key[key].elements += 1
    for block in page.blocks:
        path = path_by_element[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.punctuation += len(_PUNCTUATION_PATTERN.findall(block.text))
    return path_by_element


def _find_headlines_and_ancestors(elements: list[Element]) -> set[Element]:
    """Return every ``h1`` (or the first ``h2`` if there is none) and all of their ancestors."""
    h1_elements, h2_elements = (
        [e for e in elements if e.tag == tag] for tag in ("h1", "h2")
    )
    headline_elements = set(h1_elements or h2_elements[:1])
    for element in reversed(elements[1:]):
        if element in headline_elements:
            headline_elements.add(element.parent)
    return headline_elements


def _is_menu(block: Block) -> bool:
    """Return whether a block is a paragraph of links with no words between them."""
    if block.element.tag != "p" or block.links < _MIN_MENU_LINKS:
        return False
    return sum(map(str.isalpha, block.text)) <= block.link_chars


def _find_preceding_headline(
    content_paths: set[_Path], ordered_paths: list[_Path]
) -> set[_Path]:
    """Return the headline before the content, if any. One above a menu is skipped as the site name."""
    headline = set()
    for path in ordered_paths:
        if path in content_paths:
            return set() if path.is_headline else headline
        if path.is_headline:
            headline = {path}
        elif path.link_chars and not path.may_be_content:
            headline = set()
    return set()


def _find_subtree_paths(paths: list[_Path], roots: set[_Path]) -> set[_Path]:
    """Return the roots and their descendants, stopping before any element marked as main content."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths and not path.is_main:
            subtree_paths.add(path)
    return subtree_paths


def _find_boilerplate_by_name(paths: list[_Path]) -> set[_Path]:
    """Return paths through a boilerplate-named element, unless it wraps the headline and article."""
    boilerplate_roots = {path for path in paths if path.has_furniture_name}
    flagged_paths = _find_subtree_paths(paths, boilerplate_roots)
    char_threshold = max(
        _MIN_ARTICLE_CHARS,
        sum(path.prose_chars for path in paths if path not in flagged_paths),
    )
    subtree_chars = {path: path.prose_chars for path in paths}
    has_headline = {path: path.tag == "h1" and path.may_be_content for path in paths}
    for path in reversed(paths[1:]):
        if has_headline[path] and subtree_chars[path] > char_threshold:
            boilerplate_roots.discard(path)
        if path not in boilerplate_roots:
            subtree_chars[path.parent] += subtree_chars[path]
            has_headline[path.parent] |= has_headline[path]
    return _find_subtree_paths(paths, boilerplate_roots)


def _find_user_comment_paths(paths: list[_Path], candidates: list[_Path]) -> set[_Path]:
    """Return paths through repeated posts with bylines, outside the headline and article container."""
    subtree_chars = Counter({path: path.prose_chars for path in candidates})
    for path in reversed(paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
    headline_parents = {path.parent for path in candidates if path.is_headline}
    articles = {
        p
        for p in headline_parents
        if subtree_chars[p] > (0 if p.in_article else _MIN_ARTICLE_CHARS)
    }
    if not articles:
        return set()
    protected_paths = _find_subtree_paths(paths, articles)
    for path in reversed(paths[1:]):
        if path in protected_paths:
            protected_paths.add(path.parent)
    posts = {
        post
        for byline in paths[1:]
        for post in (byline, byline.parent)
        if byline.signs(post) and subtree_chars[post] > byline.prose_chars
    }
    return _find_subtree_paths(paths, posts - protected_paths)


def _find_candidate_paths(paths: list[_Path]) -> list[_Path]:
    boilerplate_paths = _find_boilerplate_by_name(paths)
    candidates = [
        path for path in paths if path.may_be_content and path not in boilerplate_paths
    ]
    comment_paths = _find_user_comment_paths(paths, candidates)
    return [path for path in candidates if path not in comment_paths]


def _score_paths(paths: list[_Path]) -> dict[_Path, float]:
    """Score each candidate path from its smoothed ratios. Parents must precede their children."""
    candidates = _find_candidate_paths(paths)
    has_article = any(path.in_article for path in candidates)
    smoothed = dict.fromkeys(paths, [0.0] * 4)
    for path in candidates:
        weight = _WEIGHT_OUTSIDE_ARTICLE if has_article and not path.in_article else 1.0
        smoothed[path] = [weight * ratio for ratio in path.ratios]

    def propagate_ratios(source: _Path, target: _Path, decay: float) -> None:
        decayed = (decay * ratio for ratio in smoothed[source])
        smoothed[target] = list(map(max, smoothed[target], decayed))

    for path in reversed(paths[1:]):
        propagate_ratios(path, path.parent, path.closeness_to_parent)
    # Decay less going down: descendants of content are more likely to be content than its ancestors.
    for path in paths[1:]:
        propagate_ratios(path.parent, path, sqrt(path.closeness_to_parent))
    return {path: sqrt(prod(smoothed[path])) for path in candidates}
