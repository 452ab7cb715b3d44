"""Extract the main text of web pages with a conditional random field.

A page is a sequence of leaf blocks: runs of text between block-level tags,
in page order. A linear-chain conditional random field labels each block as
main text or not, from the tags and class words of its ancestors, its own
text (length, sentences, share of links) and the label of the block before.
It is trained on the labelled pages of :mod:`.labelled_pages`; Viterbi
decoding finds the best labels of a page as a whole.

The text of a page is its main blocks joined by line feeds, with character
references decoded and white space inside a block reduced to single spaces.
Scripts, styles and form fields are never text. Null, empty and text-free
pages give an empty text; broken markup is read as far as it goes: the head
ends where content starts, and a control without an end tag at the next block.
Pages are judged one by one, so repeated rows agree, and extra columns are
ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.llm.labelled_pages import labelled_pages
from petalwise.sources.tables import read_table

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("head title script style noscript template textarea select svg iframe object button".split())
CLOSED_BY_BLOCKS = "p"
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
CONTROLS = frozenset("button select object svg noscript".split())
BLOCK_LEVEL = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hgroup li main menu nav ol p pre search section table tbody td tfoot th thead tr ul""".split()
)
CLASS_WORDS = frozenset(
    """ad ads advert advertisement article author banner body breadcrumb comment comments consent content cookie
    copyright disqus entry footer form header login main menu meta modal nav navbar navigation newsletter notice popup
    post promo related reply share sidebar signup social sponsor sponsored story subscribe tags text toolbar widget""".split()
)
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+")
_SENTENCE_END = re.compile(r"[.!?…。](?:\s|$)")


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


def _text_features(text: str, linked: int) -> list[str]:
    words, sentences = len(text.split()), len(_SENTENCE_END.findall(text))
    return [
        "words:" + ("1" if words < 4 else "4" if words < 11 else "11" if words < 26 else "26"),
        "sentences:" + str(min(sentences, 3)),
        "links:" + ("none" if not linked else "some" if 2 * linked < len(text) else "most"),
        *(["sign:copyright"] if "©" in text else []),
    ]


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page with the features of their surroundings.

    ``unclosed`` gathers the positions of controls without an end tag, which
    shows only later in the page. A second reading gets them as ``cut_short``.
    """

    def __init__(self, cut_short: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.cut_short = cut_short
        self.unclosed: set[tuple[int, int]] = set()
        self.blocks: list[Block] = []
        self.open: list[tuple[str, list[str], tuple[int, int]]] = []
        self.active: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = [name for name, n in self.active.items() if n]
            main = bool(self.active.get("@main")) and not self.active.get("@other")
            self.blocks.append(Block(text, ["any", *around, *_text_features(text, self.linked)], main))
        self.parts, self.linked = [], 0

    def end_head(self, tag: str) -> None:
        """Close the head at a tag that cannot be in it."""
        if tag in IN_HEAD or not self.active.get("tag:head") or self.active.get("tag:template"):
            return
        if tag == "body" or not self.active.get("tag:noscript"):
            self.close_tag("head")

    def end_controls(self) -> None:
        """Close the controls that have no end tag, with all that is open in them."""
        first = next((i for i, (_, _, at) in enumerate(self.open) if at in self.cut_short), len(self.open))
        while len(self.open) > first:
            self.close_last()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_head(tag)
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag != "br":
            self.flush()
            if self.cut_short and tag in BLOCK_LEVEL:
                self.end_controls()
            if self.active.get("tag:" + CLOSED_BY_BLOCKS):
                self.close_tag(CLOSED_BY_BLOCKS)
        if tag in VOID:
            return
        names = ["tag:" + tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += {"class:" + w.lower() for w in _CLASS_WORD.findall(value) if w.lower() in CLASS_WORDS}
            elif key in ("data-main", "data-other"):
                names.append("@" + key[5:])
        self.open.append((tag, names, self.getpos()))
        for name in names:
            self.active[name] = self.active.get(name, 0) + 1

    def close_last(self) -> None:
        for name in self.open.pop()[1]:
            self.active[name] -= 1

    def close_tag(self, tag: str) -> None:
        if not self.active.get("tag:" + tag):
            return
        while self.open[-1][0] != tag:
            self.note_unclosed(*self.open[-1])
            self.close_last()
        self.close_last()

    def note_unclosed(self, tag: str, names: list[str], at: tuple[int, int]) -> None:
        if tag in CONTROLS:
            self.unclosed.add(at)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.close_tag(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self.close_tag("head")
        if not any(self.active.get("tag:" + tag) for tag in NEVER_TEXT):
            self.parts.append(data)
            if self.active.get("tag:a"):
                self.linked += len(data)


def _read(html: str, cut_short: frozenset[tuple[int, int]] = frozenset()) -> _Blocks:
    parser = _Blocks(cut_short)
    parser.feed(html)
    parser.close()
    parser.flush()
    for element in parser.open:
        parser.note_unclosed(*element)
    return parser


def leaf_blocks(html: str | None) -> list[Block]:
    page = _read(html or "")
    return _read(html or "", frozenset(page.unclosed)).blocks if page.unclosed else page.blocks


@dataclass(frozen=True)
class MainTextModel:
    """Weights for the label "main": per feature, and per pair of neighbouring labels."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of all blocks together (Viterbi)."""
        (aa, ab), (ba, bb) = self.moves
        other, main, came_from = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                came_from.append((main + ba > other + aa, main + bb > other + ab))
                other, main = max(other + aa, main + ba), max(other + ab, main + bb)
            main += score
        labels = [main > other] if blocks else []
        for step in reversed(came_from):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train_main_text(pages: list[list[Block]], rounds: int = 300, penalty: float = 0.0005) -> MainTextModel:
    """Maximise the penalised conditional likelihood of the labels by gradient ascent."""
    names = sorted({f for page in pages for block in page for f in block.features if f[0] != "@"})
    column = {name: i for i, name in enumerate(names)}
    pages = [page for page in pages if page]
    n, longest = len(pages), max(map(len, pages))
    x = np.zeros((n, longest, len(names)))
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, page in enumerate(pages):
        for t, block in enumerate(page):
            x[i, t, [column[f] for f in block.features if f in column]] = 1
            y[i, t], real[i, t] = block.main, True
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)

    w = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        moves = np.exp(w[-4:].reshape(2, 2))
        score = np.stack([np.ones((n, longest)), np.exp(np.clip(x @ w[:-4], -30, 30))], axis=2)
        ahead, back = np.ones((n, longest, 2)), np.ones((n, longest, 2))
        for t in range(longest):
            ahead[:, t] = score[:, t] * (ahead[:, t - 1] @ moves if t else 1)
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            following = (score[:, t + 1] * back[:, t + 1]) @ moves.T
            back[:, t] = np.where(real[:, t + 1, None], following / following.sum(axis=1, keepdims=True), 1)
        main = ahead * back
        main = main[:, :, 1] / main.sum(axis=2)
        joint = ahead[:, :-1, :, None] * moves * (score[:, 1:] * back[:, 1:])[:, :, None, :]
        joint = (joint / joint.sum(axis=(2, 3), keepdims=True))[real[:, 1:]].sum(axis=0)
        gradient = np.append(np.einsum("nt,ntf->f", (y - main) * real, x), (pairs - joint).ravel()) / real.sum() - penalty * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    (aa, ab), (ba, bb) = w[-4:].reshape(2, 2).tolist()
    return MainTextModel(dict(zip(names, w[:-4].tolist())), ((aa, ab), (ba, bb)))


def main_text(html: str | None, model: MainTextModel) -> str:
    blocks = leaf_blocks(html)
    return "\n".join(block.text for block, main in zip(blocks, model.label(blocks)) if main)


def extract_main_text(html: str | Column, model: MainTextModel | None = None) -> Column:
    """Column of the main text of a column of HTML pages."""
    fitted = model or train_main_text([leaf_blocks(page) for page in labelled_pages()])

    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page, fitted) for page in pages.to_pylist()], pa.string())

    return F.arrow_udf(extracted, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
