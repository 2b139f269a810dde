"""Cheapest repairs of conversations against a search through all edits, and whole results
on small turns that the tests make up."""

import hashlib
import random

import pytest

from reelhouse.llm import conversation_repair as repair

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place STRING, fault STRING"


def turns(spark, rows):
    """Rows of id, number, role and text, with columns named as the operator names its own."""
    return spark.createDataFrame([(*r, "p", "f") for r in rows], TURNS)


def cheapest_by_search(letters):
    """Least cost and first edits among all that lead to a sound conversation."""
    ways = {("", ""): 0}

    def with_inserts(ways):
        for _ in range(2):
            more = {(said + "a" if said.endswith("u") else said + "u", edits + "I"): cost + 5
                    for (said, edits), cost in ways.items()}
            ways = {**more, **ways}
        return ways

    def sound(said):
        turns = said.removeprefix("s")
        return turns == ("ua" * len(said))[:len(turns)]

    for letter in letters:
        after = {}
        for (said, edits), cost in with_inserts(ways).items():
            options = [(said, "D", 2)]
            if letter != "x":
                extra = 5 if letter.isupper() else 0
                options += [(said + r, "R", 1 + extra) for r in "ua"] + [(said + letter.lower(), "K", extra)]
            for now, edit, more in options:
                if sound(now):
                    key = now, edits + edit
                    after[key] = min(after.get(key, 10**6), cost + more)
        ways = {key: cost for key, cost in after.items() if cost <= 2 * len(letters)}
    return min((cost, edits) for (said, edits), cost in with_inserts(ways).items()
               if said == "" or sound(said) and said.endswith("a"))


@pytest.mark.parametrize("rules", [[], [("ua", "0"), ("Ux", "1"), ("00", "2"), ("su", "3"), ("aa", "4"), ("2a", "5")]])
def test_repairs_are_the_cheapest_with_and_without_a_grammar(rules):
    rng = random.Random(3)
    matrices = repair.rule_matrices(rules)
    for _ in range(400):
        letters = "".join(rng.choice("uauasoUAx") for _ in range(rng.randint(0, 6)))
        assert repair.cheapest_repair(letters, rules, matrices) == cheapest_by_search(letters), letters


def test_a_long_conversation_is_as_costly_with_a_grammar():
    rng = random.Random(4)
    letters = "s" + "".join(rng.choices(["ua", "uxa", "uua", "UA", "a"], k=20_000))
    rules = [("ua", "0"), ("00", "1"), ("11", "2"), ("0U", "3")]
    plain = repair.cheapest_repair(letters, [], repair.rule_matrices([]))
    assert repair.cheapest_repair(letters, rules, repair.rule_matrices(rules)) == plain
    assert sum(c != "I" for c in plain[1]) == len(letters)


def test_faults_repair_and_digest(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "cut off"),
            (2, None, None, None), (2, 3, "user", "Why?"), (3, 5, "assistant", "Yes. \n"), (None, 1, "system", "Be kind."),
            (None, 2, "user", "Ok!"), (None, 3, "assistant", "Fine.")]
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(turns(spark, rows)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDD", digest("user:Hi.\nassistant:Hello.")),
        2: (0, 1, 0, 0, 1, 4, "DD", digest("")),
        3: (0, 0, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Ok!\nassistant:Fine."))}
    assert repair.repair_report(turns(spark, [])).count() == 0


def test_inserted_and_reroled_turns(spark):
    rows = [(1, t, "user", f"Turn {t}.") for t in range(4)]
    marked = repair.mark_faults(turns(spark, rows))
    plans = repair.plan_repairs(marked)
    assert plans.first()["audit"] == "KRKR"
    made = spark.createDataFrame([((1,), "IRKIDD")], "who struct<conv_id: bigint>, audit string")
    got = [tuple(r) for r in repair.repaired_turns(marked, made).orderBy("line").collect()]
    assert got == [(1, 1, "user", ""), (1, 2, "assistant", "Turn 0."), (1, 3, "user", "Turn 1."), (1, 4, "assistant", "")]


def test_common_pairs_become_rules(spark):
    sequences = spark.createDataFrame([("s" * n + "ua" * (n % 7 + 1),) for n in range(60)], "letters string")
    rules = repair.shared_rules(sequences)
    assert ("ua" in {pair for pair, _ in rules}) and len({symbol for _, symbol in rules}) == len(rules)
