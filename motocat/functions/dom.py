"""Lenient HTML element scanner: the small per-row helper behind page_elements.

Spark has no HTML parser, so each page crosses to a Python worker once and is
scanned with the standard library's ``html.parser``.  A tag stack closes
elements the way a browser does for the markup the rules care about: void
tags never open, an end tag closes every element opened after its match,
stray end tags are ignored, some start tags close an open paragraph or list
item, and whatever is open at the end of input ends there.  Comments and the
contents of ``script`` and ``style`` hold no elements and no text.

Only the elements a caller selects are reported, because the source slice of
every ``div`` of a deep page would grow with the square of its depth.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    ("address article aside blockquote center details dialog dir div dl fieldset figcaption "
     "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section "
     "summary table ul dd dt").split())
# Elements that bound the search for an element to close implicitly.
DEFAULT_SCOPE = frozenset("applet caption html table td th marquee object template".split())
# Start tags that close an open element of the same kind (and what sits above
# it), looking down the stack no further than the given boundaries.
SELF_CLOSING_SIBLINGS = {
    "li": (frozenset({"li"}), DEFAULT_SCOPE | {"ul", "ol"}),
    "dt": (frozenset({"dt", "dd"}), DEFAULT_SCOPE | {"dl"}),
    "dd": (frozenset({"dt", "dd"}), DEFAULT_SCOPE | {"dl"}),
    "option": (frozenset({"option"}), DEFAULT_SCOPE | {"select", "optgroup", "datalist"}),
    "tr": (frozenset({"tr", "td", "th"}), frozenset({"table", "tbody", "thead", "tfoot", "html"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table", "html"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table", "html"})),
    "a": (frozenset({"a"}), DEFAULT_SCOPE),
}
# An open <p> is closed by the start tags above only within button scope.
P_SCOPE = DEFAULT_SCOPE | {"button"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose contents are never visible text.
RAW_TEXT_TAGS = frozenset({"script", "style"})
# Elements that hold text only: tags inside them are no elements.
TEXT_ONLY_TAGS = ("script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes")
# Text-only elements in which character references still count.
ESCAPED_TEXT_TAGS = frozenset({"textarea", "title"})


class Selector:
    """Which elements to report: a tag (``*``: any), optionally with one attribute test.

    ``op`` is ``None`` (any element of the tag), ``"has"`` (attribute
    present), ``"eq"`` (attribute equals ``value``) or ``"token"``
    (white-space separated attribute value contains ``value``).
    """

    __slots__ = ("tag", "attr", "op", "value")

    def __init__(self, tag: str, attr: str | None = None, op: str | None = None,
                 value: str | None = None):
        self.tag, self.attr, self.op, self.value = tag, attr, op, value

    def matches(self, tag: str, attrs: dict) -> bool:
        if self.tag not in (tag, "*"):
            return False
        if self.op is None:
            return True
        v = attrs.get(self.attr)
        if v is None:
            return False
        if self.op == "has":
            return True
        if self.op == "eq":
            return v == self.value
        if self.op == "token":
            return self.value in v.split()
        raise ValueError(f"unknown selector op {self.op!r}")

    def to_tuple(self):
        return (self.tag, self.attr, self.op, self.value)


class _Scanner(HTMLParser):
    CDATA_CONTENT_ELEMENTS = TEXT_ONLY_TAGS

    def __init__(self, source: str, selectors, want_html: bool, want_text: bool):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.selectors = selectors
        self.want_html = want_html
        self.want_text = want_text
        # Offset of the start of every line, for getpos() -> absolute offset.
        starts = [0]
        find = source.find
        i = find("\n")
        while i >= 0:
            starts.append(i + 1)
            i = find("\n", i + 1)
        self.line_starts = starts
        self.stack: list[list] = []   # [tag, report index or -1]
        self.out: list[list] = []     # [ordinal, tag, attrs, start, end, texts, texts before]
        self.n_texts = 0              # text nodes given to elements
        self.ordinal = 0
        self.open_reported = 0        # reported elements currently open
        self.text: list[str] = []     # pieces of the text node being read

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _close_top(self, end: int) -> None:
        tag, idx = self.stack.pop()
        if idx >= 0:
            self.out[idx][4] = end
            self.open_reported -= 1

    def _close_through(self, depth: int, end: int) -> None:
        while len(self.stack) > depth:
            self._close_top(end)

    def _find_open(self, names, boundaries=frozenset()) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag in names:
                return i
            if tag in boundaries:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        self._end_text()
        start = self._offset()
        if tag == "p" or tag in CLOSES_P:
            i = self._find_open(("p",), P_SCOPE)
            if i >= 0:
                self._close_through(i, start)
        if tag in SELF_CLOSING_SIBLINGS:
            names, boundaries = SELF_CLOSING_SIBLINGS[tag]
            i = self._find_open(names, boundaries)
            if i >= 0:
                self._close_through(i, start)
        if tag in HEADINGS and self.stack and self.stack[-1][0] in HEADINGS:
            self._close_top(start)
        self.ordinal += 1
        amap = {}
        for k, v in attrs:
            if k not in amap:          # the first of repeated attributes wins
                amap[k] = "" if v is None else v
        idx = -1
        for sel in self.selectors:
            if sel.matches(tag, amap):
                raw = self.get_starttag_text() or ""
                end = start + len(raw)
                idx = len(self.out)
                self.out.append([self.ordinal, tag, amap, start, end, [], self.n_texts])
                break
        if tag in VOID_TAGS:
            return
        if idx >= 0:
            self.open_reported += 1
        self.stack.append([tag, idx])

    def handle_startendtag(self, tag, attrs):
        # "<div/>" does not close a non-void element in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end_text()
        i = self._find_open((tag,))
        if i < 0:
            return                      # stray end tag
        start = self._offset()
        close = self.source.find(">", start)
        end = len(self.source) if close < 0 else close + 1
        self._close_through(i + 1, start)
        self._close_top(end)

    def handle_comment(self, data):
        self._end_text()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_data(self, data):
        # The parser reports one text node in pieces, cut at every bare "<".
        self.text.append(data)

    def _end_text(self) -> None:
        """Give the text node that ends here to all open reported elements."""
        text, self.text = "".join(self.text), []
        inside = self.stack[-1][0] if self.stack else None
        if not self.want_text or self.open_reported == 0 or inside in RAW_TEXT_TAGS:
            return
        text = (unescape(text) if inside in ESCAPED_TEXT_TAGS else text).strip()
        if not text:
            return
        self.n_texts += 1
        for _, idx in self.stack:
            if idx >= 0:
                self.out[idx][5].append(text)

    def finish(self):
        self.close()
        self._end_text()
        self._close_through(0, len(self.source))
        return self.out


def scan(source: str | None, selectors, want_html: bool = True, want_text: bool = True):
    """Selected elements of one page in document order.

    Returns a list of ``(ordinal, tag, attrs, outer_html, texts)``: ``ordinal``
    counts every start tag of the page from 1, ``outer_html`` is the source
    slice from the start tag to where the element ends (``None`` unless
    ``want_html``), and ``texts`` holds the element's stripped, non-empty,
    entity-decoded text nodes.
    """
    if not source:
        return []
    scanner = _Scanner(source, selectors, want_html, want_text)
    scanner.feed(source)
    rows = scanner.finish()
    return [(o, tag, attrs, source[s:e] if want_html else None, texts)
            for o, tag, attrs, s, e, texts, _ in rows]


def named_values(source: str | None, container: Selector, first_only: bool, item: Selector, name: Selector):
    """(name, value) texts of every ``item`` in a ``container`` whose first child element is a ``name``.

    The value is all text of the item outside that child.  Items are in document
    order and each is listed once, however many containers enclose it;
    ``first_only`` looks into the page's first container alone.
    """
    if not source:
        return []
    scanner = _Scanner(source, [container, item, name], False, True)
    scanner.feed(source)
    rows = scanner.finish()
    # A child element that comes first has the next ordinal and starts before the item ends.
    following = {row[0] - 1: row for row in rows}
    found, inside = [], None
    for ordinal, tag, attrs, start, end, texts, before in rows:
        if container.matches(tag, attrs) and (inside is None or not first_only):
            inside = max(inside or 0, end)
        child = following.get(ordinal)
        if (inside is None or start >= inside or not item.matches(tag, attrs)
                or child is None or child[3] >= end or not name.matches(child[1], child[2])):
            continue
        at = child[6] - before
        found.append((" ".join(child[5]), " ".join(texts[:at] + texts[at + len(child[5]):])))
    return found
