"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. The first pass judges each block alone: by the part
of the page it stands in, by the share of its text inside links, by its length and by the density
of stop words. Long running text with stop words is content, link lists and page furniture are
not, and short blocks or ones without stop words stay open. In the second pass an open block takes
the label of its nearest decided neighbours, so headings and short paragraphs follow the article
they stand in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he her his in is it its not of on or she that the their they this to was
were will with you au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ou par pas pour
qui que sa se ses son sur un une vous aber als am auch auf aus bei das dem den der die ein eine einen er es für hat
ich im ist mit nach nicht sich sie sind um und von war wie wird zu zum al como con del el ella era esta este fue ha las
lo los más me muy no o para pero por si sin su sus también y ya
""".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead title tr ul""".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template svg math iframe object canvas head select option textarea button".split())
#: Elements that hold page furniture; a header inside an article belongs to the article.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
#: Words in class, id or role that mark page furniture, reader comments and adverts.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?(?=$|\s)|popup|promo\w*|related|replies|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
#: The few names that count on an article too: comments are often marked up as articles.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies)(?=$|\s)", re.I)
#: From here on a name tells what a wrapper has or lacks, as in has-sidebar, and not what it is.
_TRAITS = re.compile(r"(?:(?<=\s)|^|[_-])(?:has|with|without|no)[_-]\S*", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OPEN = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
_CONTENT = frozenset(("article", "main"))
_IN_HEAD = frozenset("base link meta title style script noscript template".split())  # others end a head
_WORD = re.compile(r"[^\W\d_]+")

GOOD, BAD, OPEN = 1, -1, 0


@dataclass
class Block:
    """A stretch of text between block-level tags."""

    text: list[str] = field(default_factory=list)
    linked: int = 0
    furniture: bool = False
    content: bool = False
    heading: bool = False


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self.open: list[tuple[str, bool, bool]] = []  # tag, furniture, content
        self.silent = self.links = 0

    def _cut(self, tag: str = "") -> None:
        _, furniture, content = self.open[-1] if self.open else ("", False, False)
        if self.blocks[-1].text:
            self.blocks.append(Block())
        last = self.blocks[-1]
        last.furniture, last.content, last.heading = furniture, content, tag in ("h1", "h2", "h3", "h4", "h5", "h6")

    def _close(self, at: int) -> None:
        self.silent -= sum(tag in SILENT for tag, _, _ in self.open[at:])
        del self.open[at:]

    def _close_implied(self, tag: str) -> None:
        """Close what HTML closes by itself before ``tag``: a head, a paragraph, or an element of the same kind."""
        if self.open and self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self._close(-1)
        if self.open and self.open[-1][0] == "p" and tag in BLOCKS:
            self._close(-1)
        if self.open and self.open[-1][0] == tag and tag in _LEFT_OPEN:
            self._close(-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        if tag in _VOID:
            if tag == "hr":
                self._cut()
            elif tag == "br":
                self.handle_data(" ")
            return
        self.silent += tag in SILENT
        self.links += tag == "a"
        if tag in BLOCKS or tag in SILENT:
            _, furniture, content = self.open[-1] if self.open else ("", False, False)
            names = [_TRAITS.sub("", v) for k, v in attrs if k in ("class", "id", "role") and v]
            marks = COMMENT_NAMES if tag in _CONTENT else FURNITURE_NAMES
            named = tag not in ("html", "body") and any(map(marks.search, names))
            furniture = furniture or tag in FURNITURE or named or (tag == "header" and not content)
            self.open.append((tag, furniture, content or tag in _CONTENT))
            self._cut(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS or tag in SILENT:
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                self._close(at)
            self._cut()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self._close(-1)
        if not self.silent:
            self.blocks[-1].text.append(data)
            if self.links:
                self.blocks[-1].linked += len(data.strip())


def page_blocks(html: str | None) -> list[tuple[str, Block]]:
    """Text, with white space collapsed, and context of each non-empty block."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    found = ((" ".join("".join(b.text).split()), b) for b in parser.blocks)
    return [(t, b) for t, b in found if t]


def judge(text: str, block: Block, short: int = 70, long: int = 200, stop_density: float = 0.2,
          link_density: float = 0.5) -> int:
    """First pass: content, not content, or open, from the block alone."""
    if block.furniture:
        return BAD
    if block.linked > link_density * len(text) and not block.content:
        return BAD
    if block.heading or len(text) < short:
        return OPEN
    words = _WORD.findall(text.lower())
    density = sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))
    if density >= stop_density:
        return GOOD
    return OPEN if len(text) < long or density > 0 or block.content else BAD


def settle(labels: list[int], inside: list[bool]) -> list[bool]:
    """Second pass: open blocks follow their nearest decided neighbours.

    Inside an article only the article's own blocks count as neighbours, and an article without a
    decided block is content. Elsewhere a block between two kinds follows the nearer one, and
    content if both are equally near; a page without any decided block is content.
    """
    def nearest(order: range) -> list[tuple[int, int]]:
        seen, out = {}, {}
        for i in order:
            if labels[i] != OPEN and not (inside[i] and labels[i] == BAD):
                seen[inside[i]] = i
            at = seen.get(inside[i])
            out[i] = (abs(i - at), labels[at]) if at is not None else (len(labels) + 1, OPEN)
        return [out[i] for i in range(len(labels))]

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    kept = []
    for label, a, b in zip(labels, before, after):
        if label == OPEN:
            near = min(a[0], b[0])
            label = max((x[1] for x in (a, b) if x[0] == near))
        kept.append(label >= OPEN)
    return kept


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, joined by a blank line; empty if there is none."""
    found = page_blocks(html)
    if any(b.content and not b.furniture for _, b in found):
        found = [(t, b) for t, b in found if b.content]
    kept = settle([judge(t, b) for t, b in found], [b.content for _, b in found])
    return "\n\n".join(t for (t, _), k in zip(found, kept) if k)


def extract(pages: DataFrame, html_col: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; null and empty pages have an empty text.

    An existing column called ``text`` is replaced. Repeated rows give repeated results.
    """
    @F.pandas_udf(T.StringType())
    def run(pages_html: pd.Series) -> pd.Series:
        return pages_html.map(main_text, na_action=None)

    return pages.withColumn(text, run(F.col(html_col).cast("string")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages`` with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
