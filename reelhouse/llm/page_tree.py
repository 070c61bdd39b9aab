"""Reading HTML as a forgiving stream of text with its open elements."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]{0,9999}\"|'[^']{0,9999}')*)>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NUMBER = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose start ends an open one of the listed names.
ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements deeper than this count as parts of the one at this depth.
DEEPEST = 100
ENDS |= dict.fromkeys("article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header main nav ol pre section table ul".split(), "p")
SCOPES = frozenset("article aside body div footer form header main nav ol section table td ul".split())


def label_of(name: str, attributes: str) -> str:
    """An element's name with its classes, role and #id, such as `div.post-body.#top`; numbers, which differ from page to page, read 0."""
    found = ["#" * (kind.lower() == "id") + next(filter(None, m), "").strip() for kind, *m in NAMES.findall(attributes)] if attributes else []
    return ".".join([name, *NUMBER.sub("0", " ".join(found).lower()).split()])


def text_of(html: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """(labels of the open block elements, decoded text, whether it lies in a link); a block's end yields an empty text."""
    names: list[str] = []
    path: tuple[str, ...] = ()
    paths: list[tuple[str, ...]] = []

    def close(upto: int) -> None:
        nonlocal path
        del names[upto:]
        path = paths[upto]
        del paths[upto:]

    for token in TOKEN.finditer(html):
        name = token[3]
        if name is None:
            if token[1] is None and not token[0].startswith(("<!", "<?")):
                yield path, unescape(token[0]), "a" in names
            continue
        name = name.lower()
        if name in VOID:
            if name != "wbr":
                yield path, " ", False
            continue
        if token[2]:
            for i in range(len(names) - 1, -1, -1):
                if names[i] == name:
                    close(i)
                    break
                if name in INLINE and names[i] not in INLINE:
                    break
        else:
            ended = ENDS.get(name, "").split()
            for i in range(len(names) - 1, -1, -1):
                if names[i] in ended:
                    close(i)
                    break
                if names[i] in SCOPES:
                    break
            names.append(name)
            paths.append(path)
            if name not in INLINE:
                if len(path) < DEEPEST:
                    path = (*path, label_of(name, token[4]))
        if name not in INLINE:
            yield path, "", False
