"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks, each main text or not. Features are the tags and
names of the elements around a block and the form of its text; weights of features and of
steps from block to block are trained on labelled pages by likelihood. The most
likely labels of a whole page follow by Viterbi decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.common import read, whole_text
from corpuslab.llm.labelled_pages import labelled_pages
from corpuslab.llm.page_blocks import Block, page_blocks

TRAINING_PAGES = 800
STEPS = 120


def _form(block: Block) -> set[str]:
    """Features of a block's text."""
    text = block.text
    length = next((n for n in (2, 5, 15, 40) if text.count(" ") < n), 99)
    found = {"any", f"under {length} words", f"linked {int(block.linked * 2)}"}
    if re.search(r"[.!?…。]$", text[-1:]):
        found.add("sentence")
    if "©" in text:
        found.add("copyright")
    return found


@dataclass
class BlockLabeller:
    """Weights in favour of main text; ``steps[a][b]`` is for label b after a, ``first`` for the first label."""

    weights: dict[str, float]
    steps: list[list[float]]
    first: list[float]
    _known: dict[frozenset[str], float] = field(default_factory=dict)

    def _around(self, names: frozenset[str]) -> float:
        if names not in self._known:
            if len(self._known) > 50_000:
                self._known.clear()
            self._known[names] = sum(self.weights.get(x, 0.0) for x in names)
        return self._known[names]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of all blocks of a page together."""
        other, main, back = self.first[0], self.first[1], []
        for i, block in enumerate(blocks):
            if i:
                (oo, om), (mo, mm) = self.steps
                from_other, from_main = (other + oo >= main + mo), (other + om >= main + mm)
                back.append((from_other, from_main))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += self._around(block.around) + sum(self.weights.get(x, 0.0) for x in _form(block))
        out = [main > other] if blocks else []
        for steps in reversed(back):
            out.append(not steps[out[-1]])
        return out[::-1]

    def text(self, html: str) -> str:
        blocks = page_blocks(html)
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def _marked(html: str) -> tuple[list[Block], list[bool]]:
    """Blocks of a labelled page without their marks, and whether each is main text."""
    blocks = page_blocks(html)
    return [Block(b.text.replace("\x01", ""), b.around, b.linked) for b in blocks], ["\x01" in b.text for b in blocks]


def train(pages: list[str], steps: int = STEPS, penalty: float = 1e-3) -> BlockLabeller:
    """Fit a labeller to labelled pages, in which each block of main text holds a U+0001."""
    chains = [x for x in map(_marked, pages) if x[0]]
    seen = [[b.around | _form(b) for b in blocks] for blocks, _ in chains]
    names = sorted({x for page in seen for found in page for x in found})
    place, longest = {x: i for i, x in enumerate(names)}, max(map(len, seen))
    x, y, there = np.zeros((longest, len(seen), len(names)), np.float32), np.zeros((longest, len(seen))), np.zeros((longest, len(seen)), bool)
    for p, (page, (_, labels)) in enumerate(zip(seen, chains)):
        for t, found in enumerate(page):
            x[t, p, [place[f] for f in found]] = 1
        y[: len(page), p], there[: len(page), p] = labels, True
    labels = np.stack([1 - y, y], 2) * there[..., None]
    wanted_steps = np.einsum("tpa,tpb->ab", labels[:-1], labels[1:])
    theta, mean, square = np.zeros(len(names) + 6), 0.0, 0.0
    for step in range(1, steps + 1):
        w, a, first = theta[:-6], theta[-6:-2].reshape(2, 2), theta[-2:]
        main = x @ w.astype(np.float32)
        node = np.exp(np.stack([-main / 2, main / 2], 2).clip(-30, 30))
        move = np.exp(a)
        ahead, behind = np.empty_like(node), np.ones_like(node)  # forward and backward sums, scaled at each block
        ahead[0] = node[0] * np.exp(first)
        ahead[0] /= ahead[0].sum(1, keepdims=True)
        for t in range(1, longest):
            now = (ahead[t - 1] @ move) * node[t]
            ahead[t] = np.where(there[t][:, None], now / now.sum(1, keepdims=True), ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            now = (behind[t + 1] * node[t + 1]) @ move.T
            behind[t] = np.where(there[t + 1][:, None], now / now.sum(1, keepdims=True), 1.0)
        chance = ahead * behind
        chance *= there[..., None] / chance.sum(2, keepdims=True)
        both = ahead[:-1, :, :, None] * move * (behind[1:] * node[1:])[:, :, None, :]
        both *= there[1:, :, None, None] / both.sum((2, 3), keepdims=True)
        slope = np.r_[
            np.tensordot(y * there - chance[..., 1], x, 2), (wanted_steps - both.sum((0, 1))).ravel(), (labels[0] - chance[0]).sum(0)
        ] / len(seen) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2  # Adam
        theta = theta + 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return BlockLabeller(dict(zip(names, theta[:-6].tolist())), theta[-6:-2].reshape(2, 2).tolist(), theta[-2:].tolist())


@lru_cache(maxsize=1)
def default_labeller() -> BlockLabeller:
    return train(labelled_pages(TRAINING_PAGES))


def main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``, from the whole ``html``.

    ``text`` has one line per block of main text, white space of any kind turned into single blanks;
    it is empty for null and empty pages and those without main text. Rows are taken one by
    one, repeated ones too; time and memory grow with a page's length. Other columns aren't used.
    """
    model = pages.sparkSession.sparkContext.broadcast(labeller or default_labeller())  # a few hundred weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.value.text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", whole_text(F.col("html")).alias("html"))
    found = rows.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(read(spark, tables_dir, "pages"))
