"""The main text of web pages: a linear-chain conditional random field over the pages' blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.labelled_pages import labelled_pages
from shelterlake.llm.storage import read_table

UNSEEN = frozenset("script style template noscript head title svg math iframe object select option textarea button".split())
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that can stand inside a sentence, seen or unseen: they don't end its block.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big br button canvas cite code data del dfn em embed font i iframe img input ins kbd label link map "
    "mark math meta meter nobr noscript object output picture progress q rp rt ruby s samp script select small source span strike strong "
    "style sub sup svg template textarea time track tt u var video wbr".split()
)
# Elements nested deeper than this stand beside each other, as in browsers.
MAX_DEPTH = 512
# Elements that a new one of the same group ends, up to the nearest element that may hold both.
ENDS = {
    **dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), {"p"}),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
}
HOLDERS = frozenset("ul ol dl table article aside blockquote body div footer form header main nav section".split())


@dataclass
class Block:
    """A leaf block: its text, the marks of the elements around it, and how much of it are links."""

    text: str
    marks: frozenset[str]
    parent: str
    linked: int
    is_main: bool


@dataclass
class _Open:
    tag: str
    marks: frozenset[str]
    is_main: bool


@dataclass
class BlockReader(HTMLParser):
    """Reads a page's blocks in page order, the whole page being fed at once; markup errors never stop it."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", frozenset(), False)]
        self.words: list[str] = []
        self.linked = self.unseen = 0

    def parse_html_declaration(self, i: int) -> int:
        """Markup such as ``<![x y>`` counts as a comment, as in browsers."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes the rest of the page."""
        end = self.rawdata.find("-->", i + 2)
        return len(self.rawdata) if end < 0 else end + 3

    def parse_starttag(self, i: int) -> int:
        """A tag without an end takes the rest of the page."""
        return len(self.rawdata) if i > self.rawdata.rfind(">") else super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        return len(self.rawdata) if i > self.rawdata.rfind(">") else super().parse_endtag(i)

    def finish_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            around = next((e for e in reversed(self.open) if e.tag not in INLINE), self.open[0])
            self.blocks.append(Block(text, around.marks, around.tag, self.linked, around.is_main))
        self.words, self.linked = [], 0

    def leave_head(self) -> None:
        """End a head whose end tag is left out, as HTML allows."""
        if self.open[-1].tag == "head":
            self.close_from(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag not in INLINE and not self.unseen:
            self.finish_block()
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        for i in range(len(self.open) - 1 if tag in ENDS else 0, 0, -1):
            if self.open[i].tag in ENDS[tag]:
                self.close_from(i)
            elif self.open[i].tag in HOLDERS or self.open[i].tag in UNSEEN:
                break
        if len(self.open) > MAX_DEPTH:
            self.close_from(MAX_DEPTH)
        named = dict(attrs)
        names = re.findall("[a-z]+", " ".join(named.get(a) or "" for a in ("class", "id", "role")).lower())
        above = self.open[-1]
        marks = above.marks | {f"in:{tag}"} | {f"name:{n}" for n in names} if tag not in INLINE else above.marks
        self.open.append(_Open(tag, marks, above.is_main or "data-main" in named))
        self.unseen += tag in UNSEEN

    def close_from(self, i: int) -> None:
        self.unseen -= sum(e.tag in UNSEEN for e in self.open[i:])
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and not self.unseen:
            self.finish_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if tag not in INLINE and not any(e.tag in UNSEEN for e in self.open[1 : i + 1]):
                    self.finish_block()
                self.close_from(i)
                return
            if tag in INLINE and tag not in UNSEEN and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.unseen:
            self.words.append(data)
            if any(e.tag == "a" for e in self.open[-3:]):
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """All blocks with text of a whole page; null has none."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.finish_block()
    return reader.blocks


def describe(block: Block) -> list[str]:
    """A block's features: what it stands in, and what its text looks like."""
    words = block.text.count(" ") + 1
    return [
        *block.marks,
        f"parent:{block.parent}",
        f"words:{min(words.bit_length(), 7)}",
        f"linked:{min(4, 4 * block.linked // len(block.text))}",
        f"sentence:{block.text[-1] in '.!?'}",
        f"copyright:{'©' in block.text}",
        "always",
    ]


@dataclass(frozen=True)
class Chain:
    """Weights of the features for each of the two labels, and of each label after the other."""

    known: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def label(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks of a page together, by Viterbi."""
        scores = [self.weights[[self.known[f] for f in describe(b) if f in self.known]].sum(0) for b in blocks]
        best, back = np.zeros(2), []
        for score in scores:
            options = best[:, None] + self.steps
            back.append(options.argmax(0))
            best = options.max(0) + score
        at = int(best.argmax()) if blocks else 0
        labels = []
        for choice in reversed(back):
            labels.append(bool(at))
            at = int(choice[at])
        return labels[::-1]


def train_chain(pages: list[str], turns: int = 150, rate: float = 0.2, decay: float = 1e-3) -> Chain:
    """Fit to pages whose main elements carry ``data-main``, by gradient ascent on the likelihood of their labels."""
    read = [b for b in map(read_blocks, pages) if b]
    known = {f: i for i, f in enumerate(sorted({f for page in read for b in page for f in describe(b)}))}
    length = max(map(len, read))
    x = np.zeros((len(read), length, len(known)), np.float32)
    y = np.zeros((len(read), length, 2))
    there = np.zeros((len(read), length, 1))
    for p, page in enumerate(read):
        for t, block in enumerate(page):
            x[p, t, [known[f] for f in describe(block)]] = 1
            y[p, t, int(block.is_main)] = there[p, t] = 1
    weights, steps = np.zeros((len(known), 2)), np.zeros((2, 2))
    moments = [np.full(w.shape, 1e-8) for w in (weights, steps)]
    for _ in range(turns):
        score = (x @ weights) * there
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            reached = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + score[:, t]
            forward[:, t] = np.where(there[:, t] > 0, reached, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            ahead = np.logaddexp.reduce(steps + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1] > 0, ahead, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        marginal = np.exp(forward + backward - total) * there
        pairs = forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - total[..., None]
        expected = (np.exp(np.minimum(pairs, 0)) * there[:, 1:, :, None]).sum((0, 1))
        seen = np.einsum("pti,ptj->ij", y[:, :-1], y[:, 1:])
        slopes = (np.einsum("ptf,ptl->fl", x, y - marginal, optimize=True), seen - expected)
        for value, slope, moment in zip((weights, steps), slopes, moments):
            slope = slope / len(read) - decay * value
            moment += slope**2
            value += rate * slope / np.sqrt(moment)
    return Chain(known, weights, steps)


@lru_cache(maxsize=1)
def default_chain() -> Chain:
    """The model trained on the library's labelled pages, once in a process."""
    return train_chain(labelled_pages())


def main_text(html: str | None, chain: Chain) -> str:
    """The blocks labelled as main text, in page order, one on each line."""
    blocks = read_blocks(html)
    return "\n".join(b.text for b, is_main in zip(blocks, chain.label(blocks)) if is_main)


def extract_main_text(pages: DataFrame, chain: Chain | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends. Pages that are null, empty or
    hold no main text give an empty text. Repeated rows are read each; an
    empty table gives an empty result.
    """
    chain = chain or default_chain()

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([main_text(h, chain) for h in htmls], dtype=object)

    return pages.withColumn("text", text_of("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
