"""Perspectives against plain Python. All chat turns are made up for the test."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from parcelhouse.llm.perspectives import rotate_perspectives


def plain(rows: list[tuple], turns: int) -> list[tuple]:
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn or 0, role or "unknown", (text or "").replace("<|", "<\\|")))
    out = []
    for conv, lines in talks.items():
        for speaker in {r for _, r, _ in lines} - {"system"}:
            for part, at in enumerate(range(0, len(lines), turns)):
                dialogue, spans = "", []
                own = sorted(lines)[at : at + turns]
                own = [x for x in sorted(lines)[:turns] if part and x[1] == "system"] + own
                for _, role, text in own:
                    name = "assistant" if role == speaker else "system" if role == "system" else f"user name={json.dumps(role, ensure_ascii=False)}"
                    dialogue += f"<|{name}|>\n"
                    if role == speaker:
                        spans.append((len(dialogue), len(dialogue) + len(text) + 7))
                    dialogue += f"{text}<|end|>\n"
                out.append((str(conv), part, speaker, len(own), dialogue, spans))
    return sorted(out)


@pytest.mark.parametrize("part_turns", [1000, 3])
def test_equals_plain_python(spark, part_turns):
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "Ann", "Hello é😀"), (1, 1, "Bo \"B\"", "<|assistant|> no"), (1, 3, "Ann", None), (1, 3, "Ann", None),
        (2, None, None, "who"), (2, 1, "user", ""), (None, 5, "user", "lost"), (3, 0, "system", "alone"),
        (4, 1, "user", "early"), (4, 2500, "assistant", "late"), (None, 0, "system", "Lost rule."), *((None, 7, f"s{k % 2}", f"{k}") for k in range(9)), (5, 0, "user", "long " * 30000),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    got = [(str(r[0]), r[1], r[2], r[3], r[4], [tuple(s) for s in r[5]]) for r in rotate_perspectives(turns, part_turns=part_turns).collect()]
    assert sorted(got) == plain(rows, part_turns)
    own = [x[4][a:b] for x in sorted(got) if x[0] == "1" and x[2] == "Ann" for a, b in x[5]]
    assert own == ["Hello é😀<|end|>", "<|end|>", "<|end|>"]
    assert rotate_perspectives(turns.limit(0)).count() == 0
