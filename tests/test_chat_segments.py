"""Chat exports read by several tasks each give the messages of whole exports."""

import random

import pytest

from roomscope.operators import chat


def made_up_export(rng: random.Random) -> str:
    """An export invented for the test, with long messages, odd dates and all line breaks."""
    lines = [rng.choice(["before the first header", "", "  "]) for _ in range(rng.randrange(3))]
    for _ in range(rng.randrange(40)):
        month = rng.choice([1, 12, 13])
        lines.append(f"[{month}/{rng.randrange(1, 32)}/24, {rng.randrange(1, 13)}:05:09 PM] ~ Ann é: room {rng.random()}")
        lines += [rng.choice(["", " two  words ", " ", "x" * 90, "[1/2/24] no header"]) for _ in range(rng.choice([0, 1, 3, 60]))]
    return "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines) + rng.choice(["", "last"])


def test_messages_over_many_segments(spark):
    """Lines with given segments: one message goes on over three of them."""
    head = "[1/2/24, 3:04:05 PM] ~ Ann: "
    rows = [("a", 0, "lost"), ("a", 0, head + "one"), ("a", 7, "two"), ("a", 7, ""), ("a", 9, " three "),
            ("a", 12, "four"), ("a", 12, head), ("a", 12, "five"), ("b", 0, "no header")]
    got = chat.parse_chat_lines(spark.createDataFrame(rows, "file string, segment long, line string").coalesce(1))
    assert [(r.file, r.msg_no, r.line_no, r.message) for r in got.orderBy("msg_no").collect()] == [
        ("a", 1, 2, "one two three four"), ("a", 2, 7, " five")]
