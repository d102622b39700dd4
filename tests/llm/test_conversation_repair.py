import random
from itertools import product

from scorebook.llm.conversation_repair import cheapest_edits, repair_conversations, report_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),
    (2, 0, "assistant", "Hello."), (2, 2, "user", " "), (2, 5, "user", "And now?"), (2, 5, "user", "And now?"),
    (3, None, None, None),
]


def _all_repairs(turns, most_inserts=2):
    """Every way of mending ``turns`` with few insertions, as (cost, edits)."""
    costs = {"K": 0, "D": 4, "R": 3}
    for edits in product("KDR", repeat=len(turns)):
        for gaps in product(range(most_inserts + 1), repeat=len(turns) + 1):
            roles, cost, letters = [], 3 * sum(gaps), []
            for turn, edit, gap in zip([*turns, ""], [*edits, ""], gaps):
                roles += ["?"] * gap
                letters += ["I"] * gap + [edit]
                if not edit:
                    break
                cost += costs[edit] + (3 if turn.isupper() and edit != "D" else 0)
                if edit != "D":
                    roles.append("?" if edit == "R" else "x" if turn == "x" else turn.lower())
            head = len(roles) % 2
            wanted = ["s"] * head + ["u", "a"] * (len(roles) // 2)
            removed = all(e == "D" for t, e in zip(turns, edits) if t == "x")
            if removed and len(roles) != 1 and all(r == w or (r == "?" and w != "s") for r, w in zip(roles, wanted)):
                yield cost, "".join(letters)


def test_edits_equal_the_best_of_all_repairs():
    for size in range(4):
        for turns in product("suaUox", repeat=size):
            assert cheapest_edits("".join(turns)) == min(_all_repairs(turns)), turns


def test_long_conversations_cost_as_much_as_their_parts():
    rng = random.Random(4)
    cost, edits = cheapest_edits("ua" * 20_000)
    assert (cost, set(edits)) == (0, {"K"})
    turns = "".join(rng.choices("uaUAox", k=5_000))
    cost, edits = cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns)
    assert cost == sum({"K": 0, "D": 4, "R": 3, "I": 3}[e] for e in edits) + 3 * sum(
        t.isupper() and e != "D" for t, e in zip(turns, edits.replace("I", "")))


def test_mended_turns_and_report(spark):
    rows = spark.createDataFrame([(*t, "other") for t in TURNS], SCHEMA + ", EDIT string")
    turns = {(r.conv_id, r.place): (r.role, r.text, r.edit) for r in repair_conversations(rows).collect()}
    assert turns == {
        (1, 0): ("system", "Be brief.", "K"), (1, 1): ("user", "Hi?", "K"), (1, 2): ("assistant", "Yes.", "K"),
        (2, 0): ("user", "", "I"), (2, 1): ("assistant", "Hello.", "K"),
        (2, 2): ("user", "And now?", "K"), (2, 3): ("assistant", "", "I")}
    report = {r.conv_id: r for r in report_conversations(rows).collect()}
    assert report[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert report[2][1:8] == (3, 1, 1, 0, 2, 14, "IKDKDI")
    assert report[3][1:8] == (0, 1, 0, 0, 0, 4, "D")


def test_empty_table(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(rows).count() == 0
    assert report_conversations(rows).count() == 0
