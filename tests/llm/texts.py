"""Helpers for generating synthetic text and tokenizing it in pure Python."""

import random
import re
import string

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghaeiouéß", k=rng.randint(6, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, count))


def text_with_edits(words: list[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and join the result with spaces."""
    edited_words = list(words)
    for i, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(seed, num_edits),
    ):
        edited_words[i] = word
    return " ".join(edited_words)
