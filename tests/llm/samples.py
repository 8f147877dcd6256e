"""Small documents for the tests, odd ones among them. All texts are made up."""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, component_id string, tokens int"


def documents(spark, texts: list[str | None], sources: list[str | None] = ("web",)):
    """A table of documents whose extra columns clash with names that operators use."""
    rows = [(i * 3 + 1, text, "en", sources[i % len(sources)], len(text or ""), True, "x", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def changed(text: str, every: int, seed: int) -> str:
    """The text with one word in ``every`` replaced."""
    rng = random.Random(seed)
    return " ".join("zz" + str(rng.randrange(999)) if rng.randrange(every) == 0 else w for w in text.split())


ODD = [None, "", " \n\t ", "one", "One two THREE", "a" * 900, "ab " * 400, "é́ßΣς 中文 ﬁ x\x1cy", "😀\0_- it's 12 <|endoftext|>x",
       prose(60, 1), prose(60, 1), prose(60, 1).upper(), "  two  spaces\n\nlines  "]
