"""Conversation repair against a search through all lists of edits; all chat turns are made up."""

from __future__ import annotations

import functools
import random
import re

import pytest

from tidemark.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, fault int, cost string, place string"
TURNS = [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi."), ("user", "cut short"), ("assistant", " \n"), ("tool", "x!"),
         ("user", "Bye."), ("assistant", "well,"), (None, "Who?"), ("user", None)]


def judge(rows):
    """(role, text, fault) of turns in order."""
    seen, out = set(), []
    for role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        out.append((role, text, "blank" if not visible else "duplicate" if (role, text) in seen else
                    None if visible[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, edits, result) by trying every list of edits with few insertions."""
    @functools.cache
    def best(at, last):
        options = []
        if at == len(turns):
            if last in ("", "assistant"):
                options.append((0, "", ()))
        else:
            role, text, fault = turns[at]
            extra = 5 * (fault == "truncated")
            choices = [("D", 2, None)]
            if fault not in ("blank", "duplicate"):
                choices += [("K", extra, role), ("R", 1 + extra, "user"), ("R", 1 + extra, "assistant")]
            for edit, cost, now in choices:
                if edit == "D" or allowed(last, now):
                    c, e, r = best(at + 1, now if now else last)
                    options.append((c + cost, edit + e, ((now, text), *r) if now else r))
        for now in ("user", "assistant"):  # never more than two in a row
            if allowed(last, now) and inserted[0] < 2:
                inserted[0] += 1
                c, e, r = best.__wrapped__(at, now)
                inserted[0] -= 1
                options.append((c + 5, "I" + e, ((now, ""), *r)))
        return min(options, default=(10**9, "", ()), key=lambda o: o[:2])
    inserted = [0]
    return best(0, "")


def allowed(last, now):
    return (last, now) in {("", "system"), ("", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}


@pytest.mark.parametrize("block", [1, 3, 500])
def test_cheapest_edits(spark, monkeypatch, block):
    monkeypatch.setattr(dialogues, "BLOCK_TURNS", block)
    rng = random.Random(block)
    talks = {i: [rng.choice(TURNS) for _ in range(rng.randrange(1, 8))] for i in range(250)}
    talks[1000] = [("user", f"Question {i}?") if i % 2 else ("assistant", f"Answer {i}.") for i in range(300)]
    rows = [(i, n, *t, 1, "x", "y") for i, turns in talks.items() for n, t in enumerate(turns)]
    rng.shuffle(rows)
    code = dialogues._repair  # the block size reaches the workers with the function
    monkeypatch.setattr(dialogues, "_repair", lambda batches, n=block: (setattr(dialogues, "BLOCK_TURNS", n), code(batches))[1])
    got = {}
    for r in sorted(dialogues.repair(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.conv_id, r.place)):
        got.setdefault(r.conv_id, []).append(r)
    for i, turns in talks.items():
        judged = judge(turns)
        cost, edits, result = cheapest(judged)
        assert (sum(r.cost for r in got[i]), "".join(r.edit for r in got[i])) == (cost, edits)
        assert [(r.role, r.text) for r in got[i] if r.edit != "D"] == [*result]
        assert [(r.role, r.text, r.fault) for r in got[i] if r.edit != "I"] == [
            (("assistant" if r.role == "assistant" else "user") if r.edit == "R" else role, text, fault)
            for r, (role, text, fault) in zip([r for r in got[i] if r.edit != "I"], judged, strict=True)]
        initials = [(role or "")[:1] for role, _ in turns]
        assert sum(bool(r.misplaced) for r in got[i]) == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 2, "user", "Hm."), (1, None, "user", "First?"), (1, 0, "assistant", "Yes."), (1, 0, "assistant", "Yes."),
            (2, 5, "user", "word " * 50_000 + "."), (2, 6, "assistant", "ß.")]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    got = {}
    for r in sorted(dialogues.repair(docs).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        got[r.conv_id] = got.get(r.conv_id, "") + r.edit
    assert got == {None: "DD", 1: "KKD", 2: "KK"}
    assert dialogues.repair(docs.limit(0)).count() == 0
