"""Extract the visible lines of an HTML page and label each one from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels: boilerplate, no signal from the markup, or prose in the page's declared main content.
FURNITURE, UNMARKED, ARTICLE = range(3)

# HTML elements grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PROSE_TAGS = frozenset(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Classes such as has-sidebar or tag-cookies describe an element's surroundings or topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# How strongly the markup identifies an element as main content, from weakest to strongest.
_UNDECLARED, _MAIN, _ARTICLE = range(3)


class _ElementContext(NamedTuple):
    tag: str = ""
    unseen: bool = False
    furniture_depth: int = 0
    byline: bool = False
    declared: int = _UNDECLARED
    prose: bool = False
    link: bool = False


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """Return the whitespace-collapsed text and the label of each block, in document order.

    If the page declares an article or main element, everything outside it is boilerplate. Otherwise,
    link-only lines count as boilerplate. Malformed and unclosed markup is parsed on a best-effort basis.
    """
    parser = _LineParser()
    # Marked sections are comments in HTML, and the standard parser rejects unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_line()
    contexts = [context for _, context in parser.lines]
    # If all text looks like boilerplate, assume the outermost article is inside a misleadingly named wrapper.
    content_depth = min(
        (c.furniture_depth for c in contexts if c.declared or not c.furniture_depth),
        default=0,
    )
    strongest_signal = max(
        (c.declared for c in contexts if c.furniture_depth == content_depth),
        default=_UNDECLARED,
    )

    def classify_line(context: _ElementContext) -> int:
        if (
            context.furniture_depth != content_depth
            or context.byline
            or context.declared < strongest_signal
        ):
            return FURNITURE
        if strongest_signal and context.prose:
            return ARTICLE
        return FURNITURE if context.link and not strongest_signal else UNMARKED

    return [text for text, _ in parser.lines], list(map(classify_line, contexts))


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, _ElementContext]] = []
        self._open = [_ElementContext()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._line_context: _ElementContext | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_line_at(tag)
        if tag in _VOID_TAGS:
            return
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        elif (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].unseen
        ):
            self._close("p")
        self._open.append(_build_child_context(self._open[-1], tag, dict(attrs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_line_at(tag)
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.unseen:
            self._parts.append(data)
            if self._line_context is None:
                self._line_context = context if data.strip() else None
            elif self._line_context.link and any(map(str.isalnum, data)):
                self._line_context = context

    def end_line(self) -> None:
        if self._line_context:
            self.lines.append(
                (" ".join("".join(self._parts).split()), self._line_context)
            )
        self._parts, self._line_context = [], None

    def _end_line_at(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].unseen
        ):
            self.end_line()

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    role = attributes.get("role")
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        content_signal = _ARTICLE
    else:
        content_signal = _MAIN if "main" in (tag, role) else _UNDECLARED

    hints = {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    is_hidden = tag in _HIDDEN_TAGS
    if attributes and tag not in ("html", "body", "main"):
        class_and_id = _DESCRIPTIVE_CLASS.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        )
        hints |= _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_WORD.findall(class_and_id))
        )
        is_hidden |= "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style") or "")
        )

    # An article's header contains its headline, which is content, and bylines, which are boilerplate.
    is_article_header = parent.declared == _ARTICLE and hints == {"header"}
    return _ElementContext(
        tag,
        unseen=parent.unseen or is_hidden or (tag in _INLINE_TAGS and bool(hints)),
        furniture_depth=(
            0
            if content_signal == _MAIN
            else parent.furniture_depth + (bool(hints) and not is_article_header)
        ),
        byline=(parent.byline or is_article_header) and tag not in ("h1", "h2", "h3"),
        declared=max(parent.declared, content_signal),
        prose=tag in _PROSE_TAGS or (tag in _INLINE_TAGS and parent.prose),
        link=tag == "a" or parent.link,
    )
