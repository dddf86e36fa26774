"""Conversation repair against a search through all edits.  All turns are made up."""

import hashlib
import heapq
import random
import re

from tillroll.llm import turn_repair

PRICES = {"K": 0, "R": 2, "D": 3, "I": 2}


def cheapest(turns):
    """Cost, letters and roles of the best edits of (role letter, must go, cut short) turns."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        options = [("I", at, role, 2) for role in "ua"]
        if at < len(turns):
            letter, gone, short = turns[at]
            options.append(("D", at + 1, "", 3))
            if not gone:
                options += [("K", at + 1, letter, short), *(("R", at + 1, role, 2 + short) for role in "ua")]
        for edit, new, role, price in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, audit + edit, new, roles + role))


def test_edits_against_search():
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 5, 8, 13] * 60:
        turns = [(rng.choice("suuaax"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(size)]
        codes = "".join("!" if gone else letter.upper() if short else letter for letter, gone, short in turns)
        edits = "".join(e for e, _ in turn_repair.cheapest_edits(codes))
        assert edits == cheapest(turns)[1], codes


def test_repaired_conversations(spark):
    long = [(9, i, "ua"[i % 2] + "x", f"Turn {i}.") for i in range(3000)]
    rows = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "And now"),
            (2, None, None, None), (2, 7, "tool", "x?"), (3, 0, "system", "Be brief.\n"), (None, 1, "user", "Who?"), *long]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int")
    faults = turn_repair.find_faults(table)
    found = {r.conv_id: r for r in turn_repair.summarise(faults, turn_repair.repair(faults)).collect()}
    digest = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    values = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
    assert values(found[1]) == (2, 0, 1, 1, 1, 6, "KKDD", digest("user:Hi.", "assistant:Hello!"))
    assert values(found[2]) == (0, 1, 0, 0, 1, 6, "DD", digest(""))
    assert values(found[3]) == (0, 0, 0, 0, 0, 3, "D", digest(""))
    assert values(found[None]) == (0, 0, 0, 0, 0, 2, "KI", digest("user:Who?", "assistant:"))
    assert values(found[9]) == (0, 0, 0, 0, 0, 0, "K" * 3000, digest(*(f"{r}:{t}" for _, _, r, t in long)))
    assert turn_repair.repair(turn_repair.find_faults(table.limit(0))).count() == 0
