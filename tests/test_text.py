"""Tokenisers, base names and the stop-word list on worked examples."""

from pyspark.ml.feature import StopWordsRemover

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import file_basename, letter_tokens, token_lengths, word_tokens

# Sentences made up for the test, with the expected letter and word tokens.
CASES = [
    ("The Group's year-end profit: HK$1,200m in 2023.", ["the", "groups", "yearend", "profit", "hkm"],
     ["the", "group", "s", "year", "end", "profit", "hk", "1", "200m", "in", "2023"]),
    ("年報 annual報告report", ["annualreport"], ["annual", "report"]),
    ("Café net_profit Q4", ["café", "netprofit"], ["caf", "net_profit", "q4"]),
    ("net profit", ["netprofit"], ["net", "profit"]),
    ("  ", [], []),
    (None, [], []),
    ("\tTabbed\x0bvertical\x0cform\rreturn", ["tabbed", "vertical", "form", "return"], ["tabbed", "vertical", "form", "return"]),
    ("ab abc ABCD 12345", ["abc", "abcd"], ["ab", "abc", "abcd", "12345"]),
]


def test_letter_and_word_tokens(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    rows = df.select("i", letter_tokens("text").alias("lt"), word_tokens("text").alias("wt")).orderBy("i").collect()
    for row, (text, letters, words) in zip(rows, CASES):
        assert row["lt"] == letters, text
        assert row["wt"] == words, text


def test_stop_words_removed_before_length_filter(spark):
    df = spark.createDataFrame([("The Group and the board of THE company",)], "text string")
    got = df.select(letter_tokens("text", stop_words=ENGLISH_STOP_WORDS).alias("t")).first()["t"]
    assert got == ["group", "board", "company"]


def test_stop_word_list_is_sparks_default():
    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(ENGLISH_STOP_WORDS) == 181


def test_token_lengths_count_characters(spark):
    df = spark.createDataFrame([(["café", "ñandú", "abc"],)], "t array<string>")
    assert df.select(token_lengths("t").alias("n")).first()["n"] == [4, 5, 3]


def test_file_basename(spark):
    df = spark.createDataFrame([("hdfs://h:9000/a/b/notice.txt",), ("plain.TXT",), ("dir/with space.txt",)], "p string")
    got = [r[0] for r in df.select(file_basename("p")).collect()]
    assert got == ["notice.txt", "plain.TXT", "with space.txt"]
