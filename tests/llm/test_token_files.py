"""Token ids: equal to the tokenizer's own, exact round trip, and access by key."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpuslab.llm import token_files
from corpuslab.llm.key_index import KeyIndex
from corpuslab.llm.token_ids import PieceEncoder


def test_pieces_give_the_ids_of_the_whole_text():
    path = token_files.default_tokenizer()
    whole, pieces = Tokenizer.from_file(path), PieceEncoder(open(path).read())
    r = random.Random(1)
    parts = [*"aZéß漢½²٣1 .,'!_-\n\t\r\x0b\x1c\x1f\x85\xa0 　́😀", "'s", "'re", "  ", "   ", " the", "word", "<|endoftext|>", "'LL", " \n"]
    texts = ["", *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(20000))]
    for text, got, want in zip(texts, pieces.encode(texts), whole.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(got, "<u4").tolist() == want.ids, repr(text)


def test_key_index_is_minimal_perfect_and_knows_foreign_keys():
    for n in (0, 1, 2, 1000, 50000):
        keys = np.unique(np.random.default_rng(n).integers(-(2**63), 2**63 - 1, n))
        index = KeyIndex.build(keys)
        assert sorted(index.slots(keys)) == list(range(n))
        assert (index.slots(keys + 1)[~np.isin(keys + 1, keys)] == -1).mean() > 0.99 if n > 2 else True


def test_a_look_up_reads_only_the_words_of_its_key():
    keys = np.arange(10000) * 977
    index = KeyIndex.build(keys)
    slots = index.slots(keys)
    index.bits[0] = 0
    assert (index.slots(keys) == slots).mean() > 0.99


def test_places_come_from_the_index(spark, scratch):
    docs = spark.createDataFrame([(i // 2, "word " * i) for i in range(50)] + [(None, "no key")], "doc_id long, text string")
    token_files.write_ids(docs, f"{scratch}/ids", token_files.default_tokenizer())
    spark.read.parquet(f"{scratch}/ids").withColumn("keys", F.reverse("keys")).write.parquet(f"{scratch}/reversed")
    found = [sorted(map(str, token_files.documents_in(spark, f"{scratch}/{x}").collect())) for x in ("ids", "reversed")]
    assert found[0] == found[1] and len(found[0]) == 51


def test_files_round_trip(spark, scratch):
    texts = ["", None, "The word of it.", "é😀 " * 50, "long " * 9000, " \n"]
    rows = [(i * 7 - 50, texts[i % 6], 1) for i in range(200)] + [(6, "again", 1), (6, "again twice", 1), (None, "no key", 1)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    token_files.write_ids(docs, f"{scratch}/ids", token_files.default_tokenizer(), segment_ids=5000)
    out = sorted((tuple(r) for r in token_files.documents_in(spark, f"{scratch}/ids").collect()), key=lambda r: r[1])
    encode, at = Tokenizer.from_file(token_files.default_tokenizer()).encode, 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for (key, text, _), found in zip(ordered, out, strict=True):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert [len(x) for x in token_files.ids_of(spark, f"{scratch}/ids", 6)] == [n for k, _, n, _ in out if k == 6]
    assert len(token_files.ids_of(spark, f"{scratch}/ids", 6)) == 3 and token_files.ids_of(spark, f"{scratch}/ids", 5) == []


def test_empty_table(spark):
    assert token_files.written_and_read(spark.createDataFrame([], "doc_id long, text string")).count() == 0
