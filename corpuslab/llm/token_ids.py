"""Token ids of texts with a tokenizers-library file, fast enough for whole corpora.

A byte-level BPE tokenizer never lets a token span the end of a word and the white
space after it. Text is cut there, and each distinct piece goes through the
tokenizer once per Python worker; the joined ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

#: White space as tokenizers know it, with all up to the next; Python's also has the separators 1C to 1F.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A line end, a word of plain letters and ASCII marks: no token spans two of them.
WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
MAX_PIECES = 1_000_000
#: Byte-level tokenizers write each byte as a character: printable ones of Latin-1 as they are, all others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in _PRINTED)}
GROUP_CHARS = 1 << 19


def _cut(text: str) -> list[str]:
    """Pieces of a text; but for the first, a piece that doesn't begin with white space stands for one after a space."""
    if text[:1] == " " and text[1:2].strip():
        return ["", *_cut(text[1:])]
    words = text.split()
    if words and text.count(" ") + text.count("\n") == len(words) - 1 == len(text) - len("".join(words)):
        # Between words are single spaces and line ends only.
        return text.replace("\n", " \n").split(" ")
    pieces = PIECE.findall(text)
    return pieces[:1] + [x[1:] if x[0] == " " and x[1:2] not in ("", " ") and not x[1].isspace() else x for x in pieces[1:]]


class PieceEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str) -> None:
        # A Spark task has one core; the tokenizer's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenize = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        self._marks = {"": b"", "\n": next(self._ids(["\n"]))}

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        return (struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def _word_ids(self, word: str) -> bytes:
        """Ids of letters, also after a space, which the model takes as one piece."""
        written = word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [t.id for t in self._tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, pieces: set[str]) -> None:
        known, marks, others = self._known, self._marks, []
        for piece in pieces:
            if not (m := WORD.fullmatch(piece)):
                others.append(piece)
                continue
            line_end, word, after = m.groups()
            if (ids := known.get(line_end + word)) is None:
                ids = marks["\n"] + self._word_ids(word) if line_end else self._word_ids(f" {word}")
                known[line_end + word] = ids
            if after:
                if after not in marks:
                    marks[after] = next(self._ids([after]))
                known[piece] = ids + marks[after]
        known |= zip(others, self._ids([x if x[0].isspace() else f" {x}" for x in others]))

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self._known) > MAX_PIECES:  # bounds memory; the pieces met first are mostly the common ones
            self._known = dict(islice(self._known.items(), MAX_PIECES // 2))
            self._marks = dict(islice(self._marks.items(), 1000))
        pieces = [_cut(x) for x in texts]
        starts = list({x[0] for x in pieces if x and x[0]})
        firsts = dict(zip(starts, self._ids(starts))) if starts else {}
        found, new = [list(map(self._known.get, x[1:])) for x in pieces], set()
        for ids, own in zip(found, pieces):
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                new.add(own[at + 1])
        if new:
            self._learn(new)
        for ids, own in zip(found, pieces):
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                ids[at] = self._known[own[at + 1]]
            yield (firsts[own[0]] if own and own[0] else b"") + b"".join(ids)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return PieceEncoder(tokenizer_json)
