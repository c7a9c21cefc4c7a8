import re
from itertools import product
from random import Random

from ordermart.llm import repair

SPACE = "[ \t-\r]"


def by_definition(rows):
    """Faults, and the cheapest repair found by trying every edit of every turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        bare = re.sub(f"{SPACE}+$", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    # All ways to edit one turn: cost, initial and the turn it leaves.
    ways = [[(2, "D", None)] + ([] if fault in ("blank", "duplicate") else [
        (c + 5 * (fault == "truncated"), e, f"{r}:{text}")
        for c, e, r in [(0, "K", role), (1, "R", "user"), (1, "R", "assistant")]])
        for fault, (_, role, text) in zip(faults, rows)]
    inserts = [(), ("user:",), ("assistant:",), ("user:", "assistant:"), ("assistant:", "user:")]
    best = None
    for own in product(*ways):
        cost = sum(w[0] for w in own)
        if best and cost > best[0]:
            continue
        for extra in product(inserts, repeat=len(own) + 1):
            total = cost + 5 * sum(map(len, extra))
            if best and total > best[0]:
                continue
            audit, left = "I" * len(extra[0]), list(extra[0])
            for (_, edit, line), more in zip(own, extra[1:]):
                audit += edit + "I" * len(more)
                left += ([line] if line is not None else []) + list(more)
            initials = "".join(line[:1] for line in left)
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (total, audit) < best[:2]):
                best = total, audit, "\n".join(left)
    turns = [r[0] for r in rows if r[0] is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), *best)


def test_cheapest_repairs(spark, monkeypatch):
    """Short made-up chats with every fault, against all possible edits."""
    monkeypatch.setattr(repair, "SEGMENT", 3)  # longer chats are repaired in several parts
    random = Random(4)
    chats = {}
    for conv in range(160):
        chats[conv] = [(random.choice([0, 1, 2, 3, 5, None]),
                        random.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                        random.choice(["Yes.", "No!", "And then", " ", "", None, "Why? ", "So.\n\n"]))
                       for _ in range(random.randint(1, 4))]
    rows = [(conv, *turn, "x") for conv, chat in chats.items() for turn in chat]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    report = repair.repair_report(repair.repair_conversations(turns))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {conv: by_definition(chat) for conv, chat in chats.items()}


def test_parts_agree_with_the_whole(monkeypatch):
    random = Random(9)
    chats = ["".join(random.choice("suauaUAoxS") for _ in range(random.randint(1, 40))) for _ in range(150)]
    whole = [repair.repair_plan(chat) for chat in chats]
    monkeypatch.setattr(repair, "SEGMENT", 7)
    assert [repair.repair_plan(chat) for chat in chats] == whole


def test_odd_tables(spark):
    schema = "conv_id string, turn long, role string, text string"
    # A made-up chat far longer than a part of the search, one without an id, and repeated rows.
    long = [("long", i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)]
    rows = long + [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello.")] * 2
    report = {r.conv_id: r for r in repair.repair_report(
        repair.repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert report["long"].audit == "K" * 3000 and report["long"].cost == 0
    assert (report[None].audit, report[None].duplicate, report[None].cost) == ("KDKD", 2, 4)
    assert report[None].dialogue == "user:Hi.\nassistant:Hello."
    assert repair.repair_conversations(spark.createDataFrame([], schema)).count() == 0
