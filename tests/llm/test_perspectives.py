"""Dialogue perspectives against plain Python.

All dialogues here are made up for the tests.
"""

from __future__ import annotations

import random

from viewrank.llm import perspectives


def plain(rows):
    """Every speaker's view of every dialogue, in parts of 512 turns."""
    out = []
    turns = {(c, t, s or "unknown", x or "") for c, t, s, x in rows}
    for c in {r[0] for r in turns}:
        own = sorted((r[1:] for r in turns if r[0] == c), key=lambda r: (r[0] is not None, r))
        for me in {s for _, s, _ in own} - {"system"}:
            for part in range(0, len(own), 512):
                text, mask = "", []
                for _, s, x in own[part : part + 512]:
                    role = "system" if s == "system" else "assistant" if s == me else f"user name={s}"
                    text += f"<|im_start|>{role}\n"
                    body = f"{x}<|im_end|>\n"
                    if s == me:
                        mask.append((len(text), len(text) + len(body) - 1))
                    text += body
                out.append((c, me, own[part][0], part // 512, len(own[part : part + 512]), text, mask))
    return sorted(out, key=repr)


def test_dialogues_are_cut_after_512_turns_whatever_their_numbers(spark):
    rnd = random.Random(3)
    rows = [(c, rnd.choice([None, *range(20)]), rnd.choice(["a", "b", "system", None]), rnd.choice("xyz")) for c in (1, 2, None) for _ in range(12)]
    rows += [(3, 500 + i, "ab"[i % 2], "hi") for i in range(30)]  # goes past number 512, but is short
    rows += [(4, 1_700_000_000_000 + 977 * i, "abc"[i % 3], str(i)) for i in range(1200)]  # numbered by time
    rows += [(5, None, "ab"[i % 2], f"{i:04}") for i in range(600)]  # not numbered
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(*r[:6], [tuple(m) for m in r["mask"]]) for r in perspectives.rotate_perspectives(df).collect()]
    assert sorted(got, key=repr) == plain(rows)
    assert perspectives.rotate_perspectives(df.limit(0)).count() == 0
