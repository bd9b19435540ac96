"""Token counts after edits equal counting the edited text anew."""

import random

from tokenizers import Tokenizer

from corpuslab.llm import token_counts
from corpuslab.llm.token_files import default_tokenizer
from corpuslab.llm.token_ids import PieceEncoder

PARTS = ["the", " word", " ", "  ", "\n", "é", " 12", "'s", "!", "漢", " don't", ".", "\x1c", "😀", "\xa0"]


def test_trees_follow_random_edits():
    path, r = default_tokenizer(), random.Random(5)
    whole, encode = Tokenizer.from_file(path), PieceEncoder(open(path).read())
    count = lambda x: len(whole.encode(x, add_special_tokens=False).ids)
    for _ in range(150):
        text = "".join(r.choices(PARTS, k=r.choice([0, 1, 30, 300])))
        parts = token_counts.leaves(text, 16)
        assert "".join(parts) == text
        tree = token_counts.CountTree.of([len(x) for x in parts], [count(x) for x in parts])
        for _ in range(12):
            at, n = r.randint(0, len(text) + 2), r.choice([0, 1, 2, 5, 80])
            new = "".join(r.choices(PARTS, k=r.choice([0, 1, 3])))
            before = text
            text, _ = token_counts.edit(text, tree, at, n, new, encode)
            assert text == before[:at] + new + before[at + n :]
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))


def test_edited_table(spark):
    schema = "doc_id long, text string, n_tokens string, edits array<struct<start:long,length:long,replacement:string>>"
    long = "some words here " * 2000
    rows = [(1, None, "x", None), (2, "", "x", [(0, 0, "new text")]), (3, long, "x", [(20000, 5, None), (0, 0, "A")]), (3, long, "x", []), (None, "a b", "x", [(9, 9, " c")])]
    counted = token_counts.count_tokens(spark.createDataFrame(rows, schema), default_tokenizer())
    out = token_counts.apply_edits(counted, default_tokenizer()).collect()
    count = lambda x: len(Tokenizer.from_file(default_tokenizer()).encode(x, add_special_tokens=False).ids)
    want = ["", "new text", "A" + long[:20000] + long[20005:], long, "a b c"]
    assert sorted((r["text"], r["n_tokens"]) for r in out) == sorted((x, count(x)) for x in want)
    assert max(r["n_chars_encoded"] for r in out) < 3000
    assert token_counts.count_tokens(spark.createDataFrame([], schema), default_tokenizer()).count() == 0
