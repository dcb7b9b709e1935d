"""A small element tree over the standard library's HTML tokenizer.

Used inside pandas batches on executors to pull fields out of stored pages.
It supports matching by tag, id and class, which is all the page profiles
need.  Script and style contents are raw text to the tokenizer, so markup
inside them never becomes elements.  Void tags never hold children and an end
tag closes the nearest open element of that name, so unclosed tags do not
swallow the rest of the page.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def matches(self, tag: str | None = None, cls: str | None = None, id_: str | None = None) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if id_ is not None and self.attrs.get("id") != id_:
            return False
        if cls is not None and cls not in self.classes():
            return False
        return True

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def find_all(self, tag=None, cls=None, id_=None) -> list["Element"]:
        return [e for e in self.iter() if e.matches(tag, cls, id_)]

    def find(self, tag=None, cls=None, id_=None) -> "Element | None":
        for e in self.iter():
            if e.matches(tag, cls, id_):
                return e
        return None

    def texts(self, skip=None) -> list[str]:
        """Text nodes below this element in order, leaving out raw-text
        elements and any element for which ``skip`` is true."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag in RAW_TEXT_TAGS or (skip is not None and skip(node)):
                continue
            else:
                stack.extend(reversed(node.children))
        return out


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(el)
        if tag not in VOID_TAGS:
            self.cur = el

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(el)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Element:
    """Parse a page into an element tree; never raises on malformed markup."""
    b = _Builder()
    if html:
        try:
            b.feed(html)
            b.close()
        except Exception:
            pass
    return b.root


def text_joined_stripped(el: Element | None, missing: str | None = "N/A",
                         empty: str | None = None) -> str | None:
    """Each text node stripped, joined with nothing.

    An absent element gives ``missing``; empty text gives ``empty``, which
    defaults to ``missing``.
    """
    if el is None:
        return missing
    s = "".join(t.strip() for t in el.texts())
    if s:
        return s
    return missing if empty is None else empty


def has_ancestor(el: Element, tag: str, cls: str) -> bool:
    """True when some enclosing element matches ``tag`` and ``cls``."""
    node = el.parent
    while node is not None:
        if node.matches(tag, cls):
            return True
        node = node.parent
    return False


def text_words(el: Element | None, skip=None) -> str:
    """Each text node stripped, empty ones dropped, joined by one space."""
    if el is None:
        return ""
    return " ".join(t for t in (t.strip() for t in el.texts(skip)) if t)


def text_raw_stripped(el: Element) -> str:
    """Text nodes joined as they are, then stripped once."""
    return "".join(el.texts()).strip()
