"""Reading HTML in one pass, as browsers do with pages that leave elements open or end early."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

_TAG = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*(?:>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(>|\Z)|/[^>]*(?:>|\Z))", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start on a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split())

_CELLS = frozenset(["td", "th", "caption", "table"])
# For a start tag: the open elements that it ends, and those that it doesn't look beyond.
_ENDS = {name: (frozenset(["p"]), _CELLS) for name in BLOCKS - {"html", "body", "option", "tr", "td", "th"}} | {
    "a": (frozenset(["a"]), _CELLS),
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
}


def attributes(text: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name; of several with one name the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def walk(html: str) -> Iterator[tuple[str, str, str]]:
    """``("open", name, attribute text)``, ``("close", name, "")`` and ``("text", text, "")`` in page order.

    Every element is closed once, within its parent: end tags that a page leaves out are added, and
    those that close nothing are dropped. Character references in texts are decoded, white space
    stays. Comments are left out, and so are the contents of scripts and styles.
    """
    stack: list[str] = []
    count: Counter[str] = Counter()

    def pop_to(names: frozenset[str], limits: frozenset[str]) -> Iterator[tuple[str, str, str]]:
        if not any(count[name] for name in names):
            return
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth] in names:
                while len(stack) > depth:
                    count[stack[-1]] -= 1
                    yield "close", stack.pop(), ""
                return
            if stack[depth] in limits:
                return

    at, size = 0, len(html)
    while at < size:
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else size]
        if text:
            yield "text", unescape(text) if "&" in text else text, ""
        if not tag:
            break
        at = tag.end()
        if not tag[4]:
            # A comment, or a tag that the page's end cuts off.
            continue
        name = tag[2].lower()
        if tag[1]:
            yield from pop_to(frozenset([name]), frozenset() if name in BLOCKS else BLOCKS)
            continue
        if name in _ENDS:
            yield from pop_to(*_ENDS[name])
            if name in ("li", "dt", "dd"):
                yield from pop_to(frozenset(["p"]), _CELLS | {"ul", "ol", "menu", "dl"})
        yield "open", name, tag[3]
        if name in RAW:
            end = _RAW_ENDS[name].search(html, at)
            content = html[at:end.start() if end else size]
            at = end.start() if end else size
            if content and name in ("title", "textarea"):
                yield "text", unescape(content), ""
        if name in VOID:
            yield "close", name, ""
        else:
            stack.append(name)
            count[name] += 1
    while stack:
        yield "close", stack.pop(), ""
