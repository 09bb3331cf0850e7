"""Pull the text of single elements out of a stored HTML page.

A small helper over the standard library's `html.parser`, run per page
inside Arrow batches on the executors. Script and style contents are raw
text to that parser, so markup inside them is never matched.
"""

from __future__ import annotations

from html.parser import HTMLParser


class _FirstElement:
    """The text inside the first `tag` whose `attr` equals `value` exactly."""

    def __init__(self, tag: str, attr: str, value: str):
        self.tag, self.attr, self.value = tag, attr, value
        self.depth = 0  # nesting depth of `tag` inside the matched element
        self.state = "searching"  # searching -> inside -> done
        self.parts: list[str] = []

    def start(self, tag, attrs, closed: bool) -> None:
        if tag != self.tag:
            return
        if self.state == "searching" and (self.attr, self.value) in attrs:
            # A self-closed element holds no text.
            self.state, self.depth = ("done", 0) if closed else ("inside", 1)
        elif self.state == "inside" and not closed:
            self.depth += 1

    def end(self, tag) -> None:
        if self.state == "inside" and tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.state = "done"

    def text(self) -> str | None:
        return None if self.state == "searching" else "".join(self.parts).replace("\n", "")


class _ElementTexts(HTMLParser):
    """Collect several elements in one pass over a page."""

    def __init__(self, wanted: list[_FirstElement]):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted

    def handle_starttag(self, tag, attrs):
        for w in self.wanted:
            w.start(tag, attrs, closed=False)

    def handle_startendtag(self, tag, attrs):
        for w in self.wanted:
            w.start(tag, attrs, closed=True)

    def handle_endtag(self, tag):
        for w in self.wanted:
            w.end(tag)

    def handle_data(self, data):
        for w in self.wanted:
            if w.state == "inside":
                w.parts.append(data)


def element_texts(html: str | None, *selectors: tuple[str, str, str]) -> list[str | None]:
    """For each `(tag, attribute, value)`, the text of the first such element.

    Entities are decoded and LF removed; None where there is no such element.
    """
    wanted = [_FirstElement(*s) for s in selectors]
    if html is not None:
        parser = _ElementTexts(wanted)
        parser.feed(html)
        parser.close()
    return [w.text() for w in wanted]


def element_text(html: str | None, tag: str, attr: str, value: str) -> str | None:
    """Text of the first matching element, entities decoded, LF removed; None if absent."""
    return element_texts(html, (tag, attr, value))[0]
