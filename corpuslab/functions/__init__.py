"""Column expressions used across the jobs."""

from corpuslab.functions.hashing import key_hash
from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import (
    clean_letters,
    file_basename,
    letter_tokens,
    token_lengths,
    word_tokens,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "clean_letters",
    "file_basename",
    "key_hash",
    "letter_tokens",
    "token_lengths",
    "word_tokens",
]
