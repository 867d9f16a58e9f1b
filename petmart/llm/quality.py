"""Line-first cleaning: drop lines that fail a rule, then documents that lose too much.

Each line with a word is held against three rules in turn:

- punctuation: it must end a sentence, and few of its words may carry doubled marks;
- navigation: separators such as ``|`` may not stand between most of its words;
- boilerplate: it may not contain a stock phrase of web pages or licence notices.

Failing lines are removed. A document is rejected when the removed lines held
more than half of its words, when it has under ten words, or when more than a
fifth of its words lie in repeated five-word runs.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from petmart.llm.tasks import add_columns

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 50
MAX_MARKED_PERCENT = 20
MAX_SEPARATOR_PERCENT = 20
RUN_WORDS = 5

SYMBOLS = b"#*$%&|<>"
# marks that end a sentence, also inside closing quotes or brackets
SENTENCE_ENDS = tuple(m.encode() for m in ".!?…。！？؟।:;")
CLOSERS = "\"')]}»”’›".encode()
SEPARATORS = {s.encode() for s in ("|", ">", "»", "·", "•", "/", "-", "–", "::")}
DOUBLED_MARKS = re.compile(rb"([!?#$%&*~^=_|<>])\1")
# stock phrases of web pages and licence notices, in lower case
BOILERPLATE = re.compile(b"|".join(re.escape(p) for p in (
    b"all rights reserved", b"click here", b"cookie policy", b"enable javascript", b"follow us on", b"licensed under",
    b"log in", b"lorem ipsum", b"privacy policy", b"read more", b"released under the", b"sign up", b"skip to content",
    b"subscribe to our", b"terms of service", b"terms of use", b"this work is licensed", b"we use cookies")))

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "lost_words long, base_failed boolean, kept boolean, clean_text string")


def line_failure(line: bytes, words: list[bytes]) -> str | None:
    """The first rule that a line with words fails, or None."""
    end = line.rstrip().rstrip(CLOSERS)
    if not end.endswith(SENTENCE_ENDS):
        return "punctuation"
    if 100 * len(DOUBLED_MARKS.findall(line)) > MAX_MARKED_PERCENT * len(words):
        return "punctuation"
    if 100 * sum(w in SEPARATORS for w in words) > MAX_SEPARATOR_PERCENT * len(words):
        return "navigation"
    if BOILERPLATE.search(line.lower()):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], run: int = RUN_WORDS) -> int:
    """Words that lie in a run of ``run`` words found at least twice."""
    last = dict(zip(words, range(len(words))))
    word = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    runs = word
    for i in range(1, run):
        if len(words) <= i:
            return 0
        found, runs, counts = np.unique(runs[:len(words) - i] * len(words) + word[i:], return_inverse=True, return_counts=True)
        if len(found) == len(runs):
            return 0
    covered, repeated = np.zeros(len(words), bool), counts[runs] > 1
    for i in range(run):
        covered[i:i + len(repeated)] |= repeated
    return int(covered.sum())


def clean(text: bytes) -> tuple:
    """The values of FIELDS for one text."""
    lost = duplicates = 0
    lines, words, seen = [], [], set()
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            words += own
            duplicates += line in seen
            seen.add(line)
            if line_failure(line, own):
                lost += len(own)
                continue
        lines.append(line)
    n_words = len(words)
    repeats = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words
    kept = not failed and 100 * lost <= MAX_LOST_PERCENT * n_words
    return (n_words, len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            duplicates, repeats, lost, failed, kept, b"\n".join(lines).decode("utf-8", "replace"))


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its counts, verdict (``kept``) and ``clean_text``, the text without failing lines.

    A NULL text counts as empty and is not kept. Columns of ``docs`` named like
    one of the new columns are replaced; every row, repeated or not, gets its own verdict.
    """
    return add_columns(docs, text_col, lambda: clean, FIELDS)
