"""Small corpora that the tests make up, with rows that upstream systems get wrong."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, part int"


def made_up_texts(count: int, seed: int = 1) -> list[str | None]:
    """Random words; some texts share passages, some are near copies or exact ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeéñß") for _ in range(rnd.randint(1, 7)))
    passage = " ".join(word() for _ in range(30))
    texts: list[str | None] = [None, "", "   \n ", "One", "12 34 --", passage, passage]
    while len(texts) < count:
        text = " ".join(word() for _ in range(rnd.choice([3, 40, 150])))
        kind = rnd.randrange(5)
        if kind == 0:
            text = f"{text} {passage[rnd.randrange(50):]} {text[:20]}"
        elif kind == 1 and texts[-1]:
            text = texts[-1] + " end"
        elif kind == 2 and texts[-1]:
            text = texts[-1]
        texts.append(text)
    return texts


def corpus(spark, texts, ids=None):
    """Documents with extra columns whose names operators use inside."""
    ids = ids or range(len(texts))
    rows = [(i, t, "en", "s", len(t or ""), "x", 7) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
