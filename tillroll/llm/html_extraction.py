"""Main text of web pages by a recurrent network over their blocks.

A page is cut into blocks of text.  Each is described by the tags and classes
around it and by its words, both hashed, and a bidirectional LSTM reads the
whole sequence, so that a block is judged in the context of its document.

No page is labelled by hand.  The network learns from sampled pages whose own
markup says what is article and what is not, and from the same texts set in
other layouts, where containers, order and neighbours (comments, notices,
forms, side bars) vary and class names are often missing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import texts

SAMPLE = 200
PATH, WORDS, HIDDEN = 24, 12, 24
FEATURES = PATH + WORDS + 6
EPOCHS = 16
# Pages that the network reads side by side, and the blocks that they may have
# with padding; a longer page is read alone.
TOGETHER, SIDE_BY_SIDE = 64, 1 << 14
# Blocks of a page that the network reads in one go.
STRETCH = 1 << 12
# Bytes of pages that are parsed at once, at least one page.
PARSED = 2 << 20
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|title|noscript|template|svg|iframe|textarea|select|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)([^>]*)>", re.DOTALL | re.IGNORECASE)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")

# Tags that don't begin a block of their own.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# What the markup of a training page says about a block.
ARTICLE = {"article", "main"}
# Found in every page that may have such a block.
_MARK = r"(?i)<[^<>]*(?<![a-z])(?:article|main)(?![a-z])"
OTHER = set("nav header footer aside form menu button ad ads advert advertisement banner comment comments cookie cookies "
            "consent notice newsletter promo related share sidebar social sponsor subscribe widget breadcrumb".split())


@dataclass(slots=True)
class Block:
    path: tuple[str, ...]  # tags and class words, outermost first
    text: str
    linked: float  # part of the text inside links


def blocks(page: str | None) -> list[Block]:
    """The blocks of text of a page, in order.

    Scripts, styles, the title and comments have no text.  The head holds no
    other, so it needs no end tag.  Character references
    are decoded and every run of white space is one space.
    """
    out: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                out.append(Block(tuple(w for _, words in open_tags for w in words), text, min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    page, at = page or "", 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        end, tag, attributes = token.group(2, 3, 4) if token.group(3) else token.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not end
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        in_link = False
        if end:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
        elif tag not in VOID and tag != "head":
            if tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            words = [w for groups in _CLASS.findall(attributes) for w in _NAME.findall("".join(groups).lower())]
            open_tags.append((tag, (tag, *words)))
    if at < len(page):
        pieces.append(page[at:])
    close()
    return out


def marked_main(block: Block) -> bool:
    """Whether the markup names the block part of an article and of nothing else."""
    return not ARTICLE.isdisjoint(block.path) and OTHER.isdisjoint(block.path)


def _vector(word: str, size: int, cache: dict[str, np.ndarray] = {}) -> np.ndarray:
    """A fixed random vector for a tag or class word."""
    if word not in cache:
        cache[word] = np.random.default_rng(crc32(word.encode())).standard_normal(size).astype(np.float32)
        if len(cache) > 100_000:
            cache.clear()
            return _vector(word, size)
    return cache[word]


_WORD_TABLE = np.random.default_rng(1).standard_normal((1 << 12, WORDS)).astype(np.float32)


def features(page: list[Block]) -> np.ndarray:
    """Input of the network: one row per block."""
    out = np.zeros((len(page), FEATURES), np.float32)
    if not page:
        return out
    paths: dict[tuple[str, ...], np.ndarray] = {}
    for row, block in zip(out, page):
        if block.path not in paths:
            paths[block.path] = sum((_vector(w, PATH) for w in set(block.path)), np.zeros(PATH, np.float32)) / 2
        row[:PATH] = paths[block.path]
    for first, data, offsets in texts.slices(pa.array([b.text for b in page])):
        hashes, starts = texts.words(data, offsets)
        total = np.concatenate([np.zeros((1, WORDS)), np.cumsum(_WORD_TABLE[hashes & np.uint64(len(_WORD_TABLE) - 1)], 0, np.float64)])
        counts, summed = np.diff(starts), total[starts[1:]] - total[starts[:-1]]
        out[first:first + len(counts), PATH:PATH + WORDS] = summed / (np.linalg.norm(summed, axis=1, keepdims=True) + 1e-6)
        out[first:first + len(counts), -6] = np.log1p(counts) / 3
    place = np.arange(len(page)) / len(page)
    out[:, -5] = [b.linked for b in page]
    out[:, -4] = [b.text[-1] in ".!?" for b in page]
    out[:, -3], out[:, -2], out[:, -1] = place, 1 - place, 1
    return out


class Network:
    """A bidirectional LSTM layer and a logistic output, in numpy."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        size = FEATURES + HIDDEN
        self.gates = [(rng.standard_normal((size, 4 * HIDDEN)) / np.sqrt(size)).astype(np.float32) for _ in range(2)]
        self.bias = [np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN) for _ in range(2)]
        self.out = (rng.standard_normal(2 * HIDDEN + 1) / 10).astype(np.float32)

    def _pass(self, side: int, x: np.ndarray, mask: np.ndarray, trace: list | None = None,
              last: tuple | None = None) -> tuple[np.ndarray, tuple]:
        """States over time (time, pages, HIDDEN), from the state ``last``, and
        the last of them; padding leaves a state as it is."""
        h, c = last or (np.zeros((x.shape[1], HIDDEN), np.float32),) * 2
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        inputs = x @ self.gates[side][:FEATURES] + self.bias[side]
        for t in range(len(x)) if side == 0 else range(len(x) - 1, -1, -1):
            z = inputs[t] + h @ self.gates[side][FEATURES:]
            s = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
            i, f, o = s[:, :HIDDEN], s[:, HIDDEN:2 * HIDDEN], s[:, 2 * HIDDEN:]
            g = np.tanh(z[:, 3 * HIDDEN:])
            m = mask[t][:, None]
            new = m * (f * c + i * g) + (1 - m) * c
            squashed = np.tanh(new)
            if trace is not None:
                trace.append((t, h, c, i, f, o, g, squashed, m))
            c, h = new, m * o * squashed + (1 - m) * h
            states[t] = h
        return states, (h, c)

    def _chance(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(score + self.out[-1], -30, 30)))

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance of being main text of every block (time, pages)."""
        score = np.zeros(mask.shape, np.float32)
        starts = range(0, len(x), STRETCH)
        for side in range(2):
            last = None
            for start in starts if side == 0 else reversed(starts):
                at = slice(start, start + STRETCH)
                states, last = self._pass(side, x[at], mask[at], None, last)
                score[at] += states @ self.out[side * HIDDEN:(side + 1) * HIDDEN]
        return self._chance(score)

    def learn(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of ``parameters``."""
        traces: tuple[list, list] = ([], [])
        states = np.concatenate([self._pass(side, x, mask, traces[side])[0] for side in range(2)], 2)
        chance = self._chance(states @ self.out[:-1])
        error = (chance - truth) * mask / mask.sum()
        by_out = np.append(np.einsum("tb,tbh->h", error, states), error.sum())
        by_gates, by_bias = [], []
        for side in range(2):
            to_state = error[:, :, None] * self.out[side * HIDDEN:(side + 1) * HIDDEN]
            w, b = np.zeros_like(self.gates[side]), np.zeros_like(self.bias[side])
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, squashed, m in reversed(traces[side]):
                dh = dh + to_state[t]
                down = dh * m
                inner = dc * m + down * o * (1 - squashed ** 2)
                dz = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                                     down * squashed * o * (1 - o), inner * i * (1 - g ** 2)], 1)
                w[:FEATURES] += x[t].T @ dz
                w[FEATURES:] += h.T @ dz
                b += dz.sum(0)
                dh = dz @ self.gates[side][FEATURES:].T + dh * (1 - m)
                dc = inner * f + dc * (1 - m)
            by_gates.append(w)
            by_bias.append(b)
        return [*by_gates, *by_bias, by_out]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.gates, *self.bias, self.out]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), FEATURES), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def fit(examples: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS) -> Network:
    """Learn from pages given as (features, whether each block is main text)."""
    network, rng = Network(), np.random.default_rng(0)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), 32):
            batch = [examples[i] for i in order[start:start + 32]]
            x, mask = _padded([f for f, _ in batch])
            truth = np.zeros_like(mask)
            for k, (_, t) in enumerate(batch):
                truth[:len(t), k] = t
            step += 1
            for p, g, (m, v) in zip(network.parameters, network.learn(x, mask, truth), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def relayout(page: list[Block], strangers: list[str], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page's texts in another layout, with reader comments and notices whose
    sentences come from other pages, and which blocks are main text."""
    pick = lambda *options: options[rng.integers(len(options))]
    sections = rng.random() < 0.5
    own = [b for b in page if marked_main(b)]
    if rng.random() < 0.4:  # a short article
        own = own[:rng.integers(1, 7)]
    main = []
    for block in own:
        if sections and main and rng.random() < 0.3:
            main.append(None)  # a heading, made up below
        main.append(block)
    menu = [b for b in page if not marked_main(b)]
    frame = ("html", "body", *pick((), ("div",), ("div", "page"), ("div", "wrapper")))
    body = pick(("div",), ("div", "div"), ("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post", "body"), ("div", "article", "text"),
                ("section", "story"), ("div", "entry"), ("main", "div"), ("article", "div", "text"))
    out, truth = [], []

    def add(path: tuple[str, ...], some: list[Block], is_main: bool) -> None:
        for b in some:
            leaf = b.path[-1:] if b.path and b.path[-1] in ("p", "li", *HEADINGS) else (pick("p", "p", "div"),)
            out.append(Block((*frame, *path, *leaf), b.text, b.linked))
            truth.append(is_main)

    def stranger() -> str:
        return strangers[rng.integers(len(strangers))]

    def heading() -> Block:
        """A made-up heading of a section, as articles and what surrounds them have."""
        return Block((pick("h2", "h2", "h3", "h4"),), " ".join(stranger().rstrip(".!?").split()[:rng.integers(1, 8)]) or "-", 0.0)

    def aside(*paths: tuple[str, ...]) -> None:
        some = [Block((), stranger(), float(rng.random() < 0.2)) for _ in range(rng.integers(1, 5))]
        add(pick(*paths), [heading()] * (rng.random() < 0.4) + some, False)

    main = [b or heading() for b in main]
    add(pick(("nav", "ul"), ("header",), ("div", "menu"), ("header", "nav"), ("ul", "nav")), menu[:rng.integers(len(menu) + 1)], False)
    if rng.random() < 0.4:
        aside(("div", "cookie", "notice"), ("div", "ad"), ("div", "banner"), ("aside",), ("form",), ("div", "notice"), ("header",))
    cut = rng.integers(len(main) + 1) if rng.random() < 0.3 else len(main)
    add(body, main[:cut], True)
    if cut < len(main):
        aside((*body, "aside"), (*body, "div", "ad"), (*body, "div", "advert"), (*body, "form", "newsletter"), (*body, "div", "related"))
        add(body, main[cut:], True)
    if rng.random() < 0.6:
        aside(("section", "comments"), ("div", "comments", "comment"), (*body, "section", "comments"), ("aside", "sidebar"),
              ("div", "sidebar"), ("form",), ("div", "related"), ("ol", "comment", "list"), ("aside",))
    add(pick(("footer",), ("div", "footer"), ("footer", "div")), menu[-1:], False)
    return out, np.array(truth, np.float32)


def train(pages: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Learn from about ``sample`` pages, drawn by a hash of ``page_id``, that
    mark an article.  None if there are none."""
    marks = F.col("html").rlike(_MARK)
    share = min(1.0, sample / max(1, pages.where(marks).count()))
    drawn = pages.where((F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000) & marks) \
        .select("page_id", "html").orderBy("page_id").collect()
    marked = [p for p in (blocks(r["html"]) for r in drawn) if any(map(marked_main, p))]
    if not marked:
        return None
    rng = np.random.default_rng(0)
    strangers = [b.text for p in marked for b in p]
    examples = [(features(p), np.array([marked_main(b) for b in p], np.float32)) for p in marked]
    for page in marked * max(2, 600 // len(marked)):
        layout, truth = relayout(page, strangers, rng)
        examples.append((features(layout), truth))
    return fit(examples)


def _side_by_side(pages: list[list[Block]]) -> Iterator[list[int]]:
    """Places of the pages that have blocks, in runs that the network reads together."""
    some: list[int] = []
    for i in sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i])):
        if some and (len(some) == TOGETHER or (len(some) + 1) * len(pages[i]) > SIDE_BY_SIDE):
            yield some
            some = []
        some.append(i)
    if some:
        yield some


def _extract(batches: Iterator[pa.RecordBatch], network: Network | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in texts.slices(batch.column("html"), PARSED):
            part = batch.slice(row, len(offsets) - 1)
            pages = [blocks(data[start:end].tobytes().decode()) for start, end in zip(offsets[:-1], offsets[1:])]
            if network is None and any(pages):
                raise ValueError("no page marks an article to learn from; pass a trained network")
            text = [""] * len(pages)
            for some in _side_by_side(pages):
                chance = network.predict(*_padded([features(pages[i]) for i in some]))
                for k, i in enumerate(some):
                    text[i] = " ".join(b.text for b, c in zip(pages[i], chance[:, k]) if c >= 0.5)
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(text, pa.string()), pa.array([len(t) for t in text], pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, network: Network | None = None) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Without a ``network`` one is trained on a sample of the pages;
    if none of them marks an article, the job fails.
    Blocks are joined by a space.  A null or blank page has an empty text.
    """
    network = network or train(pages)
    return pages.select("page_id", "url", "html").mapInArrow(
        partial(_extract, network=network), "page_id long, url string, text string, n_chars long")
