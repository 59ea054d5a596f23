"""Reply trees, and an exact round trip of made-up chat turns."""

from __future__ import annotations

from commentlens.llm import chat


def test_paths_of_a_tree(spark):
    # Made-up messages: a tree with three leaves, a reply to an unknown message, a circle with a tail.
    rows = [(1, 1, None, "q", 0.0), (1, 2, 1, "a", 1.0), (1, 3, 1, "b", 5.0), (1, 4, 2, "c", None), (1, 5, 3, "d", 1.0), (1, 6, 3, "e", 2.0),
            (1, 6, 3, "e", 2.0), (2, 1, 99, "lost", 0.0), (3, 1, 2, "x", 0.0), (3, 2, 1, "y", 0.0), (3, 3, 1, "z", 0.0), (None, 1, None, "n", 0.0)]
    df = spark.createDataFrame([(c, n, p, "user", t, s) for c, n, p, t, s in rows],
                               "conv_id long, node long, parent long, role string, text string, score double")
    found = {}
    for r in sorted(chat.paths(df).collect(), key=lambda r: r["depth"]):
        found.setdefault((r["conv_id"], r["rank"]), []).append(r["text"])
    assert found == {(1, 1): ["q", "b", "e"], (1, 2): ["q", "b", "d"], (1, 3): ["q", "a", "c"], (2, 1): ["lost"], (None, 1): ["n"]}
    assert {r["leaf"] for r in chat.paths(df, best=1).filter("conv_id = 1").collect()} == {6}


def test_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    texts = ["\\### Assistant: </turn> ok", "", None, "a\\", "\\\\/turn> </turn>\n### user: x</turn>\n", "é\n\n$1 \\$", "<\\/turn>", "###" * 5, "\n"]
    rows = [(7, i, ["user", "assistant", "odd: \\role"][i % 3], t) for i, t in enumerate(texts)] + [(8, i, "assistant", str(i)) for i in range(70)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_paths(chat.paths(chat.chained(df)))
    got = {r["conv_id"]: r for r in formatted.select("*", chat.parse(formatted["formatted"]).alias("turns")).collect()}
    for conv in (7, 8):
        want = [(role, text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == want
        text = got[conv]["formatted"]
        assert text.count("</turn>") == len(want)
        loss = [text[s["start"] - 1:s["start"] - 1 + s["length"]] for s in got[conv]["loss"]]
        plain = {r["conv_id"]: r for r in chat.digests(df).collect()}[conv]
        assert len(loss) == sum(role == "assistant" for role, _ in want)
        assert plain["loss_chars"] == sum(len(t) for role, t in want if role == "assistant")


def test_empty_table(spark):
    assert chat.digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
