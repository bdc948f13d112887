"""A forgiving HTML tree and the small CSS selector subset the site profiles use.

Runs inside ``mapInPandas`` tasks, one parse per page. Stored pages are dirty
(unclosed tags, markup inside scripts, truncated documents), so the tree is
built the way browsers recover: a block start closes an open paragraph, an
end tag closes everything opened after its start tag, and an end tag with no
open start is ignored. Supported selectors: tag, ``.class``, ``[attr]``,
``[attr=v]``, ``[attr*=v]``, ``[attr^=v]``, compound forms of these, and the
descendant (space) and child (``>``) combinators, with ``,`` for alternatives.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Start tags that end an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
            "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
HIDDEN_TEXT = {"script", "style", "template", "noscript"}
# Elements that rendered text sets apart from what stands before and after them.
APART = CLOSES_P | {"br", "li", "dt", "dd", "tr", "td", "th", "option"}
# An open element that a start tag closes, and the elements that shield it: a list in an item, a table in a cell.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}
_WS = re.compile(r"[ \t\n\r\f]+")
_TRIM = " \t\n\r\f   "


class Element:
    __slots__ = ("tag", "attrs", "parent", "children", "start", "end")

    def __init__(self, tag: str, attrs: dict, parent: Element | None, start: int = 0):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []
        self.start, self.end = start, None

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and all descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text_nodes(self, own: bool = False):
        stack = self.children[::-1]
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                yield c
            elif not own and c.tag not in HIDDEN_TEXT:
                apart = [" "] if c.tag in APART else []
                stack += apart + c.children[::-1] + apart

    def text(self) -> str:
        """Rendered-style text: descendant text, runs of white space collapsed, trimmed (NBSP too)."""
        return _WS.sub(" ", "".join(self.text_nodes())).strip(_TRIM)

    def own_text(self) -> list[str]:
        return list(self.text_nodes(own=True))


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.root = Element("#root", {}, None)
        self.stack = [self.root]

    def _close_to(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def _close_open(self, tags: set[str], shields: set[str]) -> None:
        """Closes the innermost open element of ``tags`` unless a shield was opened inside it."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in shields:
                return
            if self.stack[i].tag in tags:
                del self.stack[i:]
                return

    def _open_tags(self):
        return [e.tag for e in self.stack]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_open({"p"}, {"td", "th", "caption", "button"})
        elif tag in CLOSES:
            self._close_open(*CLOSES[tag])
        parent = self.stack[-1]
        el = Element(tag, {}, parent, self.getpos()[0])
        for k, v in attrs:
            el.attrs.setdefault(k, v if v is not None else "")
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in self._open_tags()[1:]:
            self._close_to(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Element:
    """Parse a page; broken or truncated markup still yields everything before the break."""
    builder = _TreeBuilder(html or "")
    try:
        builder.feed(html or "")
        builder.close()
    except Exception:
        pass
    return builder.root


# ------------------------------------------------------------------ selectors

_COMPOUND = re.compile(r"""
    (?P<tag>[a-zA-Z][a-zA-Z0-9-]*|\*)?
    (?P<rest>(?:\.[\w-]+|\[[^\]]+\])*)
""", re.X)
_PART = re.compile(r"\.([\w-]+)|\[\s*([\w:-]+)\s*(?:([*^$~|]?=)\s*(?:\"([^\"]*)\"|'([^']*)'|([^\]\s]+)))?\s*\]")


def _parse_compound(text: str):
    m = _COMPOUND.fullmatch(text)
    if not m:
        raise ValueError(f"unsupported selector: {text}")
    tag = m.group("tag")
    classes, attrs = [], []
    for p in _PART.finditer(m.group("rest") or ""):
        if p.group(1):
            classes.append(p.group(1))
        else:
            val = next((g for g in (p.group(4), p.group(5), p.group(6)) if g is not None), None)
            attrs.append((p.group(2), p.group(3), val))
    return (tag if tag and tag != "*" else None, classes, attrs)


def _split_outside_brackets(text: str, sep: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        depth += ch == "["
        depth -= ch == "]"
        if ch == sep and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return parts


def _tokens(text: str) -> list[str]:
    """Compound selectors and '>' combinators; spaces inside brackets do not split."""
    out, cur, depth = [], [], 0
    for ch in text.strip():
        if ch == "[":
            depth += 1
        elif ch == "]":
            depth -= 1
        if depth == 0 and (ch.isspace() or ch == ">"):
            if cur:
                out.append("".join(cur))
                cur = []
            if ch == ">":
                out.append(">")
            continue
        cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


@lru_cache(maxsize=1000)
def compile_selector(selector: str):
    """A selector as alternatives of [(combinator, compound), ...], rightmost last."""
    alternatives = []
    for alt in _split_outside_brackets(selector, ","):
        tokens = _tokens(alt)
        chain, comb = [], " "
        for tok in tokens:
            if tok == ">":
                comb = ">"
                continue
            chain.append((comb, _parse_compound(tok)))
            comb = " "
        alternatives.append(chain)
    return alternatives


def _matches_compound(el: Element, compound) -> bool:
    tag, classes, attrs = compound
    if tag and el.tag != tag.lower():
        return False
    if classes:
        have = el.classes
        if any(c not in have for c in classes):
            return False
    for name, op, val in attrs:
        got = el.attrs.get(name)
        if got is None:
            return False
        if op == "=" and got != val:
            return False
        if op == "*=" and val not in got:
            return False
        if op == "^=" and not got.startswith(val):
            return False
        if op == "$=" and not got.endswith(val):
            return False
        if op == "~=" and val not in got.split():
            return False
    return True


def _matches_chain(el: Element, chain, idx: int, scope: Element) -> bool:
    comb, compound = chain[idx]
    if not _matches_compound(el, compound):
        return False
    if idx == 0:
        return True
    prev_comb = chain[idx][0]
    node = el.parent
    if prev_comb == ">":
        return node is not None and node is not scope.parent and _matches_chain(node, chain, idx - 1, scope)
    while node is not None and node is not scope.parent:
        if _matches_chain(node, chain, idx - 1, scope):
            return True
        node = node.parent
    return False


def select(scope: Element, selector) -> list[Element]:
    """All descendants of ``scope`` matching ``selector``, in document order."""
    alternatives = compile_selector(selector) if isinstance(selector, str) else selector
    out = []
    for el in scope.iter():
        if el is scope or el.tag == "#root":
            continue
        if any(_matches_chain(el, chain, len(chain) - 1, scope) for chain in alternatives):
            out.append(el)
    return out


def select_one(scope: Element, selector) -> Element | None:
    found = select(scope, selector)
    return found[0] if found else None


def outer_html(el: Element) -> str:
    """Markup of an element rebuilt from the tree (attributes in source order)."""
    parts, stack = [], [el]
    while stack:
        c = stack.pop()
        if isinstance(c, str):
            parts.append(c)
            continue
        parts.append(f"<{c.tag}" + "".join(f' {k}="{v}"' for k, v in c.attrs.items()) + ">")
        if c.tag not in VOID:
            stack += [f"</{c.tag}>", *reversed(c.children)]
    return "".join(parts)


def following_text(el: Element) -> str:
    """Text of the siblings after ``el`` inside its parent (a label's value)."""
    parent = el.parent
    if parent is None:
        return ""
    idx = next(i for i, c in enumerate(parent.children) if c is el)
    parts = []
    for c in parent.children[idx + 1:]:
        parts.append(c if isinstance(c, str) else "".join(c.text_nodes()))
    return _WS.sub(" ", "".join(parts)).strip(_TRIM)
