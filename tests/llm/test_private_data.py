"""Personal data in invented texts: base rules against the regex engine, and the learned spans."""

from __future__ import annotations

import random
import re

from commentlens.llm import private_data as private

# All names, numbers and keys below are made up for the tests.
RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(d := re.sub(r"\D", "", s)) <= 19 and private.luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
}


def test_base_spans_equal_the_plain_rules():
    rng = random.Random(8)
    pieces = ["a", "é", "@", ".", "-", " ", "+", "1", "25", "255", "300", "0", "(", ")", "4111 1111 1111 1111", "x.y", "+49 30 1234567", "a@b.co", "\n", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        want = sorted(((m.start(), list(RULES).index(k), m.end()) for k, (rule, ok) in RULES.items() for m in re.finditer(rule, text) if ok(m[0])))
        assert [(a, private.KINDS.index(k), b) for a, k, b in private.base_spans(text)] == want, text


def made_up_text(rng, secret):
    words = " ".join(rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(20))
    key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    return f'{words} token = "{key}" {words}' if secret else f"{words} {rng.choice(['article-2024-overview', '1234567890123', 'route66-west-side'])} {words}", key


def test_learned_spans(spark):
    rng = random.Random(3)
    made = [made_up_text(rng, i % 2 == 0) for i in range(200)]
    rows = [(i, t) for i, (t, _) in enumerate(made)] + [(900, None), (901, ""), (902, "mail a@b.co"), (902, "9" * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 spans").repartition(2)
    got = {r["doc_id"]: r for r in private.find_private(df).collect()}
    right = sum([made[i][0][s["start"]:s["end"]] for s in got[i]["spans"]] == ([made[i][1]] if i % 2 == 0 else []) for i in range(200))
    assert right >= 190
    assert got[900]["spans"] == [] and got[901]["base"] == []
    masked = {r["doc_id"]: r["text"] for r in private.masked(df.filter("doc_id < 902")).collect()}
    assert made[0][1] not in masked[0] and "<secret>" in masked[0] and masked[1] == made[1][0] and masked[900] is None


def test_short_and_grouped_secrets(spark):
    # Made up for the test, like all numbers and passwords here.
    secrets = ["123-45-6789", "DE89 3704 0044 0532 0130 00", "C01X00T47", "hunter2"]
    told = ["My SSN is {}.", "IBAN: {} FOR rent", "passport number {} expires", 'the password: "{}" works']
    rng = random.Random(5)
    texts = [t.format(s) for t, s in zip(told, secrets)] + ["call 555-12-34567 or see part 12-345-678", "The secret garden, a key to 2024 and a token of love"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, made_up_text(rng, i % 2 == 0)[0]) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["spans"]] for r in private.find_private(df).join(df, "doc_id").collect()}
    assert [got[i] for i in range(6)] == [*([s] for s in secrets), [], []]
    assert {r["text"] for r in private.masked(df.filter("doc_id < 1")).collect()} == {"My SSN is <secret>."}


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 100_000, "1 " * 150_000):
        private.base_spans(text)
    for text in ("password " * 30_000, "key: a1b2 " * 3_000, "DE89 3704 " * 20_000, "123-45-" * 40_000):
        list(private.candidates(text, []))


def test_empty_table(spark):
    assert private.find_private(spark.createDataFrame([], "doc_id long, text string")).count() == 0
