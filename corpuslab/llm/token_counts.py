"""Token counts that follow edits without encoding the whole text again.

A text is cut into stretches of about ``LEAF_CHARS`` characters, each ending where no
token can go on: after a word and before the single space that leads the next. A
segment tree per document holds characters and tokens below each node. An edit
encodes the stretches it touches, with two characters of context, and updates the
sums above them; all other counts stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import whole_text
from corpuslab.llm.token_ids import PieceEncoder, encoder

LEAF_CHARS = 512
CUT = re.compile(r"\S(?= \S)")
TREE_SQL = "struct<chars:array<long>,tokens:array<long>>"
TREE = pa.struct([("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    out, start = [], 0
    while m := CUT.search(text, start + size - 1):
        out.append(text[start : m.end()])
        start = m.end()
    return [*out, text[start:]]


class CountTree:
    """Sums of characters and tokens; node i has the children 2i and 2i + 1, node 1 is the whole text."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @staticmethod
    def of(chars: list[int], tokens: list[int]) -> CountTree:
        n = 1 << max(0, len(chars) - 1).bit_length()
        sums = []
        for values in (chars, tokens):
            nodes = [0] * n + values + [0] * (n - len(values))
            for i in range(n - 1, 0, -1):
                nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
            sums.append(nodes)
        return CountTree(*sums)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; past the end, the last leaf with text."""
        node, start, position = 1, 0, max(0, min(position, self.chars[1] - 1))
        while node < len(self.chars) // 2:
            left = self.chars[2 * node]
            node, start = (2 * node, start) if position < start + left or left == self.chars[node] else (2 * node + 1, start + left)
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2


def edit(text: str, tree: CountTree, start: int, length: int, replacement: str, encode: PieceEncoder) -> tuple[str, int]:
    """Replace ``length`` characters at ``start`` and update the tree; the new text and how many characters were encoded."""
    start = max(0, min(start, len(text)))
    end = min(len(text), start + max(0, length))
    # A cut holds as long as the characters around it do: one before it, two after.
    first, first_start = tree.leaf_at(start - 2)
    last, last_start = tree.leaf_at(end)
    last_end = last_start + tree.chars[last]
    region = text[first_start:start] + replacement + text[end:last_end]
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    tree.put(first, len(region), len(next(encode.encode([region]))) // 4)
    return text[:start] + replacement + text[end:], len(region)


def _mapped(df: DataFrame, new: dict[str, str], compute, tokenizer_file: str) -> DataFrame:
    """``df`` with the columns ``new`` (name to type) set to what ``compute`` returns for a batch."""
    tokenizer = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())  # a vocabulary file: a few MB
    kept = [c for c in df.columns if c not in new]
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = compute(batch, encoder(tokenizer.value))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *arrays], [*kept, *new])

    return df.mapInArrow(run, ", ".join([*types, *(f"{k} {v}" for k, v in new.items())]))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_tree`` of the column ``text``; a null or empty text has no tokens.

    Every row is counted by itself, repeated rows too. All other columns pass
    through; columns already named like the new ones are replaced.
    """

    def compute(batch: pa.RecordBatch, encode: PieceEncoder) -> list[pa.Array]:
        parts = [leaves(x.as_py()) for x in batch.column("text")]
        counts = (len(x) // 4 for x in encode.encode(chain.from_iterable(parts)))
        trees = [CountTree.of([len(x) for x in own], list(islice(counts, len(own)))) for own in parts]
        return [pa.array([t.tokens[1] for t in trees], pa.int64()), pa.array([vars(t) for t in trees], TREE)]

    return _mapped(docs.withColumn("text", whole_text(F.col("text"))), {"n_tokens": "long", "token_tree": TREE_SQL}, compute, tokenizer_file)


def apply_edits(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply ``edits`` to counted documents: new ``text``, ``n_tokens`` and ``token_tree``, and ``n_chars_encoded``.

    ``edits`` is an array of ``start, length, replacement`` (code points), applied in
    order, each to the text that the one before it left; positions beyond the text
    mean its end, and a null replacement deletes. Null or empty ``edits`` change nothing.
    """

    def compute(batch: pa.RecordBatch, encode: PieceEncoder) -> list[pa.Array]:
        rows = []
        for text, tree, edits in zip(*(batch.column(c) for c in ("text", "token_tree", "edits"))):
            text, tree, encoded = text.as_py(), CountTree(**tree.as_py()), 0
            for e in edits.as_py() or []:
                text, n = edit(text, tree, e["start"] or 0, e["length"] or 0, e["replacement"] or "", encode)
                encoded += n
            rows.append((text, tree.tokens[1], vars(tree), encoded))
        return [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), TREE, pa.int64()))] if rows else [pa.array([], t) for t in (pa.string(), pa.int64(), TREE, pa.int64())]

    new = {"text": "string", "n_tokens": "long", "token_tree": TREE_SQL, "n_chars_encoded": "long"}
    return _mapped(docs, new, compute, tokenizer_file)
