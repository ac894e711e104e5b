"""Rows made up for the tests of the operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, empty, null, long, repeated and non-ASCII ones."""
    rng = random.Random(7)
    words = [f"w{k}" for k in range(150)] + ["é", "漢字", " x", "a b", "😀"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, texts = say(90), []
    for k in range(60):
        own = say(rng.randint(1, 120))
        texts.append(own)
        if k % 4 == 0:
            texts.append(f"{own[: len(own) // 2]}\n{shared}\t {say(20)}")
        if k % 6 == 0:
            texts += [own, own.replace("w1", "v1", 1), f"  {own}\r\n"]
    return [*texts, None, "", " \n\t", "x", "same " * 400, "same " * 390, say(9000), shared, "é" * 900, "é" * 700]
