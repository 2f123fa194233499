"""Tokens of text lines, as the word counts define them.

A line is split at every single space (U+0020) and nowhere else: doubled,
leading and trailing spaces give empty tokens, tabs never split. Cleaning
steps are whole-token tests; nothing is stripped from inside a token.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words matched against whole lower-cased tokens (174 words, alphabetical).
STOP_WORDS = (
    "a", "about", "above", "after", "again", "against", "all", "am", "an", "and",
    "any", "are", "aren't", "as", "at", "be", "because", "been", "before", "being",
    "below", "between", "both", "but", "by", "can't", "cannot", "could", "couldn't",
    "did", "didn't", "do", "does", "doesn't", "doing", "don't", "down", "during",
    "each", "few", "for", "from", "further", "had", "hadn't", "has", "hasn't",
    "have", "haven't", "having", "he", "he'd", "he'll", "he's", "her", "here",
    "here's", "hers", "herself", "him", "himself", "his", "how", "how's", "i",
    "i'd", "i'll", "i'm", "i've", "if", "in", "into", "is", "isn't", "it", "it's",
    "its", "itself", "let's", "me", "more", "most", "mustn't", "my", "myself",
    "no", "nor", "not", "of", "off", "on", "once", "only", "or", "other", "ought",
    "our", "ours", "ourselves", "out", "over", "own", "same", "shan't", "she",
    "she'd", "she'll", "she's", "should", "shouldn't", "so", "some", "such", "than",
    "that", "that's", "the", "their", "theirs", "them", "themselves", "then",
    "there", "there's", "these", "they", "they'd", "they'll", "they're", "they've",
    "this", "those", "through", "to", "too", "under", "until", "up", "very", "was",
    "wasn't", "we", "we'd", "we'll", "we're", "we've", "were", "weren't", "what",
    "what's", "when", "when's", "where", "where's", "which", "while", "who",
    "who's", "whom", "why", "why's", "with", "won't", "would", "wouldn't", "you",
    "you'd", "you'll", "you're", "you've", "your", "yours", "yourself", "yourselves",
)

# The 32 ASCII punctuation characters; a token that is a substring of it is dropped.
PUNCTUATION = string.punctuation


def split_tokens(line: str | Column, lower: bool = False) -> Column:
    """Array of tokens of ``line`` split at single spaces, empties kept."""
    text = F.col(line) if isinstance(line, str) else line
    if lower:
        text = F.lower(text)
    return F.split(text, " ", -1)


def is_stop_word(token: Column, words=STOP_WORDS) -> Column:
    """True when the whole token is in the stop list."""
    return token.isin(list(words))


def is_punctuation(token: Column, punctuation: str = PUNCTUATION) -> Column:
    """True when the token is a contiguous substring of ``punctuation``.

    So ``,`` and ``()`` count as punctuation, while ``--``, ``...`` and
    ``end.`` do not. The empty token is a substring of anything.
    """
    return F.lit(punctuation).contains(token)


def kept_after_stop_words(token: Column, words=STOP_WORDS) -> Column:
    """Keep non-empty tokens outside the stop list."""
    return (token != F.lit("")) & ~is_stop_word(token, words)


def kept_after_cleaning(token: Column, words=STOP_WORDS, punctuation: str = PUNCTUATION) -> Column:
    """Keep non-empty, non-stop-word, non-punctuation tokens."""
    return kept_after_stop_words(token, words) & ~is_punctuation(token, punctuation)
