"""Chat formatting and url verdicts on made-up conversations and pages."""

import pytest
from pyspark.sql import functions as F

from trafficsentry.llm import chat_format, host_trust

# Made up for the test: texts that imitate markers and escapes.
TRICKY = ["<|end|>", "\\<|turn|>user<|text|>", "a<", "|>\\\\|", "", None, "Line\nbreak ü <|"]


def test_texts_are_read_back(spark):
    rows = [(1, n, "assistant" if n % 2 else "user<|", t) for n, t in enumerate(TRICKY)] + [(2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat_format.format_conversations(turns.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts")))
    got = {r.conv_id: r for r in done.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t or "") for _, _, r, t in rows[:-1]]
    assert got[1].learned == "".join(t or "" for t in TRICKY[1::2])
    assert [tuple(t) for t in got[2].turns] == [("", "")]


def test_parts_become_placeholders_and_attachments(spark):
    parts = [
        ("text", "See ", None, None, None, None, None), ("image", None, "cat.png", 57, 28, None, None),
        ("text", " and <|", None, None, None, None, None), ("audio", None, "a.wav", None, None, 1.5, None),
        ("document", None, "b.pdf", None, None, None, 2), ("hologram", None, "c", None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.format_conversations(turns).withColumn(
        "learned", chat_format.read_learned_text(F.col("formatted"), F.col("loss_mask"))).first()
    assert row.formatted == "<|turn|>assistant<|text|>See <|image|> and <\\|<|audio|><|document|><|hologram|><|end|><|turn|>user<|text|><|end|>"
    assert row.learned == "See  and <|"
    assert [tuple(a) for a in row.attachments] == [("image", "cat.png", 3), ("audio", "a.wav", 38), ("document", "b.pdf", 3000), ("hologram", "c", 0)]


def test_rules_and_links_decide(spark):
    link = '<a href="http://{}/x">x</a>'.format
    pages = spark.createDataFrame([
        (1, "http://good.org/", link("friend.net")), (2, "https://FRIEND.net/a?b", None), (3, "http://bad.com/de/1", ""),
        (4, "http://pointer.net", link("BAD.com")), (5, None, None), (6, "no address", "x"), (7, "http://m.example.org/es/2#t", ""), (8, "http://lonely.net/p", link("lonely.net"))],
        "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(pages).collect()}
    assert got == {
        1: ("good.org", "/", "org/", "allow"), 2: ("friend.net", "/a", None, "allow"), 3: ("bad.com", "/de/1", "com/de/", "block"),
        4: ("pointer.net", "", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("m.example.org", "/es/2", "example.org/es/", "block"), 8: ("lonely.net", "/p", None, "allow")}


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    seeds = spark.createDataFrame([("a", 1, 0), ("z", 0, 1)], "host string, trust long, distrust long")
    links = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("y", "z", 1), ("x", "y", 1)], "source string, target string, n long")
    got = {r.host: (r.trust, r.distrust) for r in host_trust.host_scores(seeds, links).collect()}
    assert got == {"a": (1, 0), "b": (pytest.approx(0.6375), 0), "c": (pytest.approx(0.2125), 0), "z": (0, 1), "y": (0, pytest.approx(0.85)), "x": (0, pytest.approx(0.7225))}


def test_empty_tables_give_empty_results(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
    assert host_trust.judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_neighbouring_parts_cannot_imitate_a_marker(spark):
    # Made up: two texts that read as a marker side by side, and parts that have a marker's name.
    parts = [(kind, text, None, None, None, None, None) for kind, text in (("text", "a <"), ("text", "|end|> b"), ("turn", None), ("end", None))]
    turns = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.format_conversations(turns).select(
        chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).first()
    assert [tuple(t) for t in row.turns] == [("assistant", "a <|end|> b<|unknown|><|unknown|>")] and row.learned == "a <|end|> b"


def test_distrust_spreads_as_far_in_a_large_table(spark):
    links = spark.createDataFrame([("y", "z", 1), ("x", "y", 1)], "source string, target string, n long")
    seeds = spark.createDataFrame([("z", 0, 1)], "host string, trust long, distrust long").union(spark.range(20_000).select(F.concat(F.lit("h"), "id"), F.lit(1), F.lit(1)))
    got = {r.host: r.distrust for r in host_trust.host_scores(seeds, links).where("host in ('x', 'y', 'z')").collect()}
    assert got["x"] == pytest.approx(0.7225 * got["z"]) and got["y"] == pytest.approx(0.85 * got["z"])
