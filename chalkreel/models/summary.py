"""Prompt construction for a summarization model, and an offline extractive summarizer (title plus key sentence)."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkreel.functions.text import WORD_CHARACTERS, coalesce_to_empty
from chalkreel.models.key_sentence import select_key_sentence, sentences

PROMPT_TEMPLATE = "Summarize this video in a few sentences.\n\nTitle: {title}\n\nDescription: {description}"

# Maximum input length of the summarization model, in code points.
MAX_PROMPT_LENGTH = 1_024

MAX_SUMMARY_WORDS = 60


def build_prompt(
    template: str = PROMPT_TEMPLATE, max_length: int = MAX_PROMPT_LENGTH
) -> Column:
    """Fill each ``{column}`` placeholder in the template and truncate the prompt to ``max_length``."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts += [F.lit(literal_text), *([coalesce_to_empty(column)] if column else [])]
    return F.substring(F.concat(*parts), 1, max_length)


def summarize_offline(
    prompt: Column, template: str = PROMPT_TEMPLATE, max_words: int = MAX_SUMMARY_WORDS
) -> Column:
    """Strip the template text and return the first line (the title) plus the most central remaining sentence."""
    content = prompt
    for index, (literal_text, *_) in enumerate(Formatter().parse(template)):
        if literal_text:
            escaped = literal_text.replace("\\E", "\\E\\\\E\\Q")
            content = F.regexp_replace(
                content, rf"(?s)\A(.*?)\Q{escaped}\E", "$1\n" if index else "$1"
            )
    title = F.substring_index(content, "\n", 1)
    candidates = sentences(F.regexp_extract(content, r"(?s)\n(.*)", 1))
    key_sentence = F.get(candidates, select_key_sentence(title, candidates).place)
    return _truncate_words(
        F.coalesce(F.concat(title, F.lit(" "), key_sentence), content), max_words
    )


def _truncate_words(content: Column, max_words: int) -> Column:
    # Remove standalone symbols first so the limit holds whether words are split on whitespace or punctuation.
    content = F.regexp_replace(
        content, rf"(?U)(?<!\S)[^\s{WORD_CHARACTERS}]+(?!\S)", " "
    )
    word_pattern = f"[^{WORD_CHARACTERS}]*+[{WORD_CHARACTERS}]++"
    truncated = F.regexp_extract(
        content, rf"\A(?:{word_pattern}){{0,{max_words}}}[^\s{WORD_CHARACTERS}]*", 0
    )
    return F.trim(F.regexp_replace(truncated, r"(?U)\s+", " "))
