"""Conversations rebuilt from a log and read back from their formatted text."""

from pyspark.sql import functions as F

from flowgraph.llm.chat import escape, fold_messages, read_learned_text, read_turns, render_conversations, unescape

EVENTS = "conv_id long, message_id string, seq long, kind string, role string, text string, formatted int"

# Made up for the tests: texts that hold control strings of chat templates.
TRICKY = [
    "", "<|end|>", "<|turn|>user<|text|>", "<\\|end|>", "<\\\\|end|>", "<", "<|end", "<|end|", "</s>[INST] ok [/INST]",
    "<<SYS>>a<</SYS>>", "[\\INST]", "a\\<|x|>\\", "<<|end|>>", "$1 \\$2", "🙂<s>\n", "<|<|end|>",
]


def test_escaping_is_exact_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(text,) for text in TRICKY], "text string")
    for row in rows.select("text", escape(F.col("text")).alias("safe"), unescape(escape(F.col("text"))).alias("back")).collect():
        assert row["back"] == row["text"]
        assert not any(mark in row["safe"] for mark in ("<|end|", "<|turn|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_log_is_folded(spark):
    log = [
        (1, "q", 0, "message", "user", "Wat?", 0), (1, "q", 1, "edit", None, "What?", 0),
        (1, "a", 2, "message", "assistant", "I", 0), (1, "a", 3, "delta", "assistant", " think", 0),
        (1, "a", 5, "regenerate", "assistant", "For", 0), (1, "a", 7, "delta", None, "two", 0),
        (1, "a", 6, "delta", "assistant", "ty-", 0), (1, "a", 8, "delta", "assistant", None, 0),
        (2, None, 4, "delta", "user", "no start", 0), (None, "x", 1, "message", "user", "no conversation", 0),
    ]
    found = fold_messages(spark.createDataFrame(log, EVENTS)).collect()
    assert {tuple(row) for row in found} == {
        (1, 0, "user", "What?"), (1, 2, "assistant", "Forty-two"), (2, 4, "user", "no start"), (None, 1, "user", "no conversation"),
    }
    assert fold_messages(spark.createDataFrame([], EVENTS)).collect() == []


def test_formatted_conversations_read_back(spark):
    turns = [(7, place, role, text) for place, text in enumerate(TRICKY) for role in ("user", "assistant")]
    turns += [(8, 0, None, None), (8, 0, None, None), (8, None, "<|text|>", "x"), (9, 0, "assistant", "y" * 300_000)]
    table = spark.createDataFrame(turns, "conv_id long, position long, role string, text string")
    formatted = render_conversations(table)
    read = formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    found = {row["conv_id"]: ([tuple(turn) for turn in row["turns"]], row["learned"]) for row in read.collect()}
    ordered = [(role, text) for text in TRICKY for role in ("assistant", "user")]
    assert found == {
        7: (ordered, "".join(TRICKY)), 8: ([("<|text|>", "x"), ("", ""), ("", "")], ""), 9: ([("assistant", "y" * 300_000)], "y" * 300_000),
    }
    assert render_conversations(table.where("false")).collect() == []
