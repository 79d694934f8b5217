"""Invented texts for the tests of this folder."""

import random

#: Texts with odd content, all made up: nulls, blanks, very short and very long ones, repeats.
ODD_TEXTS = [None, "", " \t\n ", "one", "one two three four", "one two three four", "Ünïcode wörds ßtay 漢字 かな　x",
             "a\x00b \x0b c", "long" * 20_000, "word " * 12_000, "\n\n\nline\nline\nline"]


def sentences(seed: int, n_docs: int, n_words: int = 60, vocabulary: int = 500) -> list[str]:
    """Invented texts of random words."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(vocabulary)]
    return [" ".join(pick.choices(words, k=pick.randint(1, n_words))) for _ in range(n_docs)]


def edited(text: str, seed: int, edits: int) -> str:
    """A text with some words replaced."""
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(1000)}"
    return " ".join(words)
