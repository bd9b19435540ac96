"""Tokenisers against a brute-force Python version on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import letter_tokens, word_tokens

ASCII_WS = " \t\n\x0b\x0c\r"
# Random text is drawn from this alphabet: ASCII letters, accented letters, CJK
# inside and outside U+4E00..U+9FFF, digits, punctuation, a no-break space and
# every ASCII whitespace character. Characters whose lower-casing differs between
# Java and Python (dotted I, final sigma) are left out.
ALPHABET = list("abcXYZ") + list("éÉñçöß") + ["年", "報", "㐀", "가"] + list("0129") + list("-'$,.:%()_") + [" "] + list(ASCII_WS)


def brute_letter_tokens(text, stop_words=()):
    kept = "".join(ch for ch in (text or "") if (ch.isalpha() or ch in ASCII_WS) and not ("一" <= ch <= "鿿"))
    tokens = re.split("[" + re.escape(ASCII_WS) + "]+", kept.lower())
    return [t for t in tokens if len(t) >= 3 and t not in set(stop_words)]


def brute_word_tokens(text):
    return [t.lower() for t in re.findall("[A-Za-z0-9_]+", text or "")]


texts = st.lists(st.text(alphabet=ALPHABET, max_size=40) | st.none(), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_tokenisers_match_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    rows = df.select(
        "i",
        letter_tokens("text").alias("lt"),
        letter_tokens("text", stop_words=ENGLISH_STOP_WORDS).alias("ls"),
        word_tokens("text").alias("wt"),
    ).orderBy("i").collect()
    for row, value in zip(rows, values):
        assert row["lt"] == brute_letter_tokens(value), repr(value)
        assert row["ls"] == brute_letter_tokens(value, ENGLISH_STOP_WORDS), repr(value)
        assert row["wt"] == brute_word_tokens(value), repr(value)
