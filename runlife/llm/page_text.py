"""Main text of web pages, found by a recurrent network that labels every block.

A page is cut into blocks: runs of text between tags other than inline ones. Each
block enters the network as the mean vector of its tag path (tags, classes and ids of
all elements around it) and the mean vector of its words, both found by hashing. Two
long short-term memories read the page's blocks from either end, so each block is
judged with the whole page in view, and the blocks labelled as main text are joined.

The network learns from composed pages: random words in the page furniture and
article markup that sites commonly use, so the label of each block is known.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.llm.recurrent import Adam, lstm, lstm_gradient, sigmoid
from runlife.llm.workers import ship

PATH_BUCKETS, WORD_BUCKETS = 1024, 1024
INPUTS, STATES = 12, 16

INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style template noscript svg head title iframe select option textarea button".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|template|noscript|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")
# Elements that end an open paragraph or list item of the same kind.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Blocks of a page in order: the names on the way to each, and its text with single spaces; without hidden elements."""
    out, parts, at = [], [], 0
    stack: list[tuple[str, tuple[str, ...]]] = []
    page = page or ""

    def close() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            out.append((tuple(name for _, names in stack for name in names), text))
        parts.clear()

    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        close()
        if token[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack and stack[-1][0] in _ENDS.get(tag, ()):
                stack.pop()
            found = _NAMES.findall(token[4]) if "=" in token[4] else ()
            stack.append((tag, (f"<{tag}>", *_PARTS.findall(" ".join(map("".join, found)).lower()))))
    parts.append(page[at:])
    close()
    return [block for block in out if not HIDDEN.intersection(name.strip("<>") for name in block[0] if name[0] == "<")]


@functools.lru_cache(maxsize=200_000)
def _bucket(text: str, buckets: int) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) % buckets


def _encoded(page: list[tuple[tuple[str, ...], str]]) -> list[tuple[list[int], list[int]]]:
    return [([_bucket(name, PATH_BUCKETS) for name in path] or [0], [_bucket(word, WORD_BUCKETS) for word in text.lower().split()]) for path, text in page]


class Labeller:
    """Weights of the network; scores and training."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.w = {"path": normal(0.3, PATH_BUCKETS, INPUTS), "word": normal(0.1, WORD_BUCKETS, INPUTS)}
        for side in ("ahead", "back"):
            self.w |= {f"in_{side}": normal(0.3, 2 * INPUTS, 4 * STATES), f"bias_{side}": np.zeros(4 * STATES, np.float32), f"u_{side}": normal(0.2, STATES, 4 * STATES)}
        self.w |= {"out": normal(0.2, 2 * STATES), "direct": normal(0.2, 2 * INPUTS), "bias": np.zeros(1, np.float32)}

    def _read(self, pages: list, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(page) for page in pages])
        every = [block for page in pages for block in page]
        inputs = np.zeros((len(every), 2 * INPUTS), np.float32)
        for i, table in enumerate(("path", "word")):
            counts = np.array([len(block[i]) for block in every])
            flat = np.fromiter((x for block in every for x in block[i]), dtype=np.int64, count=int(counts.sum()))
            mean = np.add.reduceat(self.w[table][flat], np.cumsum(counts) - counts, axis=0) / counts[:, None].astype(np.float32)
            inputs[:, i * INPUTS : (i + 1) * INPUTS] = mean
            if keep is not None:
                keep[table] = flat, counts
        mask = np.arange(sizes.max()) < sizes[:, None]
        x = np.zeros((*mask.shape, 2 * INPUTS), np.float32)
        x[mask] = inputs
        states = []
        for side in ("ahead", "back"):
            kept = keep.setdefault(side, []) if keep is not None else None
            states.append(lstm(x @ self.w[f"in_{side}"] + self.w[f"bias_{side}"], mask, self.w[f"u_{side}"], side == "back", kept))
        states = np.concatenate(states, axis=2)
        return sigmoid(states @ self.w["out"] + x @ self.w["direct"] + self.w["bias"]), mask, x, states

    def main_text(self, pages: list[str | None]) -> list[str]:
        """Main text of each page, its blocks joined by single spaces."""
        cut = [blocks(page) for page in pages]
        out = [""] * len(pages)
        order = sorted((i for i, page in enumerate(cut) if page), key=lambda i: len(cut[i]))
        while order:
            # Pages of similar length go together, so many at a time that memory stays bounded.
            number = next((n for n in range(min(len(order), 256), 0, -1) if n * len(cut[order[n - 1]]) <= 40_000), 1)
            batch, order = order[:number], order[number:]
            scores, *_ = self._read([_encoded(cut[i]) for i in batch])
            for i, row in zip(batch, scores, strict=True):
                out[i] = " ".join(text for (_, text), score in zip(cut[i], row.tolist(), strict=False) if score >= 0.5)
        return out

    def fit(self, pages: list, labels: list[np.ndarray], rounds: int, seed: int = 2) -> None:
        rng, adam = np.random.default_rng(seed), Adam(self.w, 0.01)
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for a in range(0, len(order), 64):
                batch, keep = order[a : a + 64], {}
                score, mask, x, states = self._read([pages[i] for i in batch], keep)
                error = np.zeros_like(score, dtype=np.float32)
                error[mask] = score[mask] - np.concatenate([labels[i] for i in batch])
                error /= mask.sum()
                out = {"out": np.einsum("nt,nth->h", error, states), "direct": np.einsum("nt,nti->i", error, x), "bias": error.sum(keepdims=True).reshape(1)}
                d_states, d_x = error[:, :, None] * self.w["out"], error[:, :, None] * self.w["direct"]
                for i, side in enumerate(("ahead", "back")):
                    d_gates, out[f"u_{side}"] = lstm_gradient(d_states[:, :, i * STATES : (i + 1) * STATES], mask, self.w[f"u_{side}"], keep[side])
                    out[f"in_{side}"], out[f"bias_{side}"] = np.einsum("nti,ntg->ig", x, d_gates), d_gates.sum(axis=(0, 1))
                    d_x = d_x + d_gates @ self.w[f"in_{side}"].T
                for i, table in enumerate(("path", "word")):
                    flat, counts = keep[table]
                    out[table] = np.zeros_like(self.w[table])
                    np.add.at(out[table], flat, np.repeat(d_x[mask][:, i * INPUTS : (i + 1) * INPUTS] / counts[:, None], counts, axis=0))
                adam.step(out)


# Furniture around articles: opening tag, whether its text comes as links, and typical words.
FURNITURE = [
    ('<header class="{}">', True, "home about contact login search menu", "site-header header masthead top-bar branding"),
    ("<nav>", True, "home news sport more next previous", "nav"),
    ('<div class="{}">', True, "home products blog archive tags", "nav menu navbar breadcrumb navigation toc pagination"),
    ('<div class="{}">', False, "advertisement sponsored buy now offer", "ad ads advert advertisement banner sponsored promo"),
    ('<aside class="{}">', True, "related popular trending recommended also read", "sidebar related widget trending recommended"),
    ('<div id="{}">', True, "related popular latest", "sidebar related more-stories secondary"),
    ('<div class="{}">', False, "cookies privacy accept consent policy use", "cookie notice consent gdpr cookie-banner alert popup modal"),
    ('<form class="{}">', False, "subscribe newsletter email name submit", "newsletter subscribe signup search login"),
    ('<section class="{}">', False, "reply says comment posted ago", "comments comment-list discussion responses reader-comments"),
    ('<div id="{}">', False, "reply says comment posted ago", "comments disqus respond comment"),
    ('<div class="{}">', True, "share facebook twitter print", "share social share-buttons tools"),
    ('<footer class="{}">', False, "© copyright all rights reserved terms ·", "footer site-footer bottom colophon"),
    ("<footer>", False, "© copyright · terms", "footer"),
]
ARTICLES = ["<article>", "<main>", '<main><article class="post">', '<div class="content">', '<div id="content"><div class="entry-content">', '<div class="article-body">', '<section class="post-content">', '<div id="main">', "<div>", ""]


def composed_page(rng: np.random.Generator) -> tuple[str, set[str]]:
    """A page put together from common parts with random words, and the texts of its main blocks."""
    main: set[str] = set()

    def words(low: int, high: int, typical: str = "") -> str:
        some = ["".join(rng.choice(list("abcdefghijklmnoprstuvwäéñ"), rng.integers(1, 10))) for _ in range(rng.integers(low, high))]
        return " ".join([*rng.permutation(some + (list(rng.choice(typical.split(), 2)) if typical else []))]).capitalize() + rng.choice([".", "", "!"])

    def furniture(part: int) -> str:
        opening, links, typical, names = FURNITURE[part]
        opening = opening.format(rng.choice(names.split()))
        tag = re.match(r"<(\w+)", opening)[1]
        if links:
            inner = "<ul>" + "".join(f'<li><a href="/x">{words(1, 4, typical if rng.random() < 0.4 else "")}</a></li>' for _ in range(rng.integers(2, 9))) + "</ul>"
        else:
            wrap = rng.choice(["p", "div", "none", "none"])
            inner = "".join(words(3, 30, typical if rng.random() < 0.6 else "") if wrap == "none" else f"<{wrap}>{words(3, 30, typical)}</{wrap}>" for _ in range(rng.integers(1, 4)))
        return f"{opening}{inner}</{tag}>"

    def block() -> str:
        tag, text = rng.choice(["p"] * 12 + ["h2", "h3", "li", "blockquote", "pre", "td"]), words(1, int(rng.choice([4, 12, 60])))
        main.add(text)
        inner = f"<b>{text}" if rng.random() < 0.1 else text
        inner += "<br>" if rng.random() < 0.1 else ""
        wrapped = {"li": f"<ul><li>{inner}</li></ul>", "td": f"<table><tr><td>{inner}</td></tr></table>"}
        return wrapped.get(tag, f"<{tag}>{inner}" + (f"</{tag}>" if rng.random() < 0.9 else ""))

    before = [furniture(i) for i in rng.choice(7, rng.integers(0, 5), replace=False)]
    after = [furniture(i) for i in sorted(rng.choice(np.arange(3, len(FURNITURE)), rng.integers(0, 6), replace=False))]
    title = words(2, 12)
    main.add(title)
    body = [f"<h1>{title}</h1>", *(block() for _ in range(rng.integers(0, 16)))]
    if rng.random() < 0.3:
        body.insert(rng.integers(1, len(body) + 1), furniture(int(rng.choice([3, 4, 7, 8, 9, 10]))))
    opening = ARTICLES[rng.integers(len(ARTICLES))]
    closing = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))
    return f"<html><head><title>{title}</title></head><body>{''.join(before)}{opening}{''.join(body)}{closing}{''.join(after)}</body></html>", main


@functools.lru_cache(maxsize=2)
def trained(pages: int = 900, rounds: int = 14) -> Labeller:
    """Labeller trained on composed pages; the same in every run, and trained once per process."""
    rng = np.random.default_rng(1)
    made = [composed_page(rng) for _ in range(pages)]
    cut = [blocks(page) for page, _ in made]
    labels = [np.array([text in main for _, text in page], dtype=np.float32) for page, (_, main) in zip(cut, made, strict=True)]
    network = Labeller()
    network.fit([_encoded(page) for page in cut], labels, rounds)
    return network


def extract_main_text(pages: DataFrame, column: str = "html", target: str = "text") -> DataFrame:
    """Add the main text of each page.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by one space. A null or empty page, or one without main
    text, gives an empty text. A column already named ``target`` is replaced.
    """
    ship(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(trained())

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for start in range(0, len(batch), 512):
                out += shared.value.main_text(batch.slice(start, 512).to_pylist())
            yield pa.array(out, pa.string())

    return pages.withColumn(target, texts(F.col(f"`{column}`")))
