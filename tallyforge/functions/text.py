"""Normalisation, tokenisation and count features for short texts. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_divide,
    when,
)

SEPARATOR_TOKEN = "[SEP]"

# Unicode whitespace plus U+001C to U+001F: the 29 characters that Python's str.split() splits on.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
_WORD_CHARS = r"\p{L}\p{N}_"

# Symbols to count, including their full-width and language-specific variants.
_HASH_SIGNS = "#＃"
_AT_SIGNS = "@＠"
_QUESTION_MARKS = "?¿؟？"


def decode_keyword(keyword: Column) -> Column:
    """Replace each ``%20`` with a space, leaving other escapes and ``+`` unchanged."""
    return replace(keyword, lit("%20"), lit(" "))


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters without inserting spaces."""
    return regexp_replace(text, r"\p{Punct}", "")


def lowercase(text: Column) -> Column:
    """Lowercase text using the default Unicode case mapping."""
    return lower(text)


def split_words(text: Column) -> Column:
    """Split text on runs of whitespace. Blank text returns an empty array."""
    return regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)


def plain_words(text: Column) -> Column:
    """Split text into lowercase words without punctuation: ``Don't`` becomes ``dont``."""
    return split_words(lowercase(strip_punctuation(text)))


def join_with_separator(first: Column, second: Column) -> Column:
    """Concatenate two texts with the separator token between them, adding no spaces."""
    return concat(first, lit(SEPARATOR_TOKEN), second)


def count_chars(text: Column) -> Column:
    """Count code points, including spaces."""
    return length(text)


def count_words(words: Column) -> Column:
    """Count words, including duplicates."""
    return array_size(words)


def count_unique_words(words: Column) -> Column:
    """Count distinct words."""
    return array_size(array_distinct(words))


def avg_word_length(char_count: Column, word_count: Column) -> Column:
    """Return characters per word, including spaces, or null if there are no words."""
    return try_divide(char_count, word_count)


def _count_tags(text: Column, prefixes: str, first_char_class: str) -> Column:
    pattern = f"(?:^|[^{_WORD_CHARS}])[{prefixes}][{first_char_class}]"
    # A substring check rules out most texts much faster than the regex.
    has_no_prefix = ~(text.contains(prefixes[0]) | text.contains(prefixes[1]))
    return when(has_no_prefix, 0).otherwise(regexp_count(text, lit(pattern)))


def count_hashtags(text: Column) -> Column:
    """Count hash signs that start a word: ``a#b`` has none, and ``#one#two`` has one."""
    return _count_tags(text, _HASH_SIGNS, _WORD_CHARS)


def count_mentions(text: Column) -> Column:
    """Count at signs that start an ASCII username, excluding those inside email addresses."""
    return _count_tags(text, _AT_SIGNS, "A-Za-z0-9_")


def count_question_marks(text: Column) -> Column:
    """Count individual question marks: ``why??`` has two."""
    return regexp_count(text, lit(f"[{_QUESTION_MARKS}]"))


def count_urls(text: Column) -> Column:
    """Count words starting with lowercase ``http``, so URLs still match after text cleaning."""
    return regexp_count(text, lit(f"http(?<![^{_WHITESPACE_CHARS}]http)"))


def entity_counts(text: Column) -> dict[str, Column]:
    """Return ``hashtag``, ``mention``, ``question`` and ``url`` counts for ``withColumns``."""
    return {
        "hashtag": count_hashtags(text),
        "mention": count_mentions(text),
        "question": count_question_marks(text),
        "url": count_urls(text),
    }
