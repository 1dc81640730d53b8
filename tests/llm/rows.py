"""Small document tables made up for the tests, with copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents of random words; ``score`` is an extra column whose name clashes with a result's."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñABC", k=rng.randint(1, 6))) + rng.choice(["", "", ".", ","]) for _ in range(150)]
    passage = " ".join(rng.choices(words, k=120))
    texts: list[str | None] = [None, "", " \t\n ", "x", "x", "é" * 900, "go on " * 200, passage]
    while len(texts) < n:
        text = " ".join(rng.choices(words, k=rng.randint(1, 200)))
        kind = rng.randrange(6)
        if kind == 0:
            text += "\n" + passage[rng.randrange(40) :] + "\n" + " ".join(rng.choices(words, k=9))
        elif kind == 1 and len(texts) > 12:
            text = texts[rng.randrange(8, len(texts))]
        elif kind == 2 and len(texts) > 12:
            text = texts[rng.randrange(8, len(texts))] + " " + rng.choice(words)
        texts.append(text)
    texts.append(" ".join(rng.choices(words, k=30_000)))
    ids = rng.sample(range(10 * n), len(texts))
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b"]), len(t or ""), "own") for i, t in zip(ids, texts)]
