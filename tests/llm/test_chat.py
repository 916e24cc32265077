"""Examples from conversations against a plain-Python version. All turns are made up for these tests."""

from __future__ import annotations

from hashlib import sha256

from shelterlake.llm.chat import conversation_digests, reply_examples

SCHEMA = "conv_id long, turn long, role string, text string, example string"
TURNS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi </turn> there", None), (1, 2, "assistant", "Hé <turn>user<says>", None),
    (1, 3, "user", None, None), (1, 4, "assistant", r"a\b <\turn> <\\/turn>", None), (1, 5, "user", "Bye", None),
    (2, 0, "user", "Anyone?", None), (3, None, None, "first", None), (3, 0, "assistant", "", None), (3, 0, "assistant", "", None),
    (4, 0, "assistant", "</turn", None), (4, 1, "assi<says>stant", "<", None), (None, 0, "assistant", "é" * 100_000, None),
]


def _talks() -> dict:
    talks = {}
    for conv, turn, role, text, _ in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    return talks


def test_one_example_for_each_reply(spark):
    out = reply_examples(spark.createDataFrame(TURNS[:6], SCHEMA)).orderBy("example").collect()
    assert [r["example"] for r in out] == [3, 5, 6]
    assert out[0]["text"] == r"<turn>system<says>Be brief.</turn><turn>user<says>Hi <\/turn> there</turn><turn>assistant<says>Hé <\turn>user<\says></turn>"
    assert [r["loss_start"] and r["text"][r["loss_start"] : r["loss_end"]] for r in out] == [r"Hé <\turn>user<\says>", r"a\b <\\turn> <\\\/turn>", None]
    assert out[2]["text"].startswith(out[1]["text"]) and out[1]["text"].startswith(out[0]["text"])


def test_texts_are_read_back_whole(spark):
    out = {r["conv_id"]: r for r in conversation_digests(reply_examples(spark.createDataFrame(TURNS, SCHEMA))).collect()}
    talks = _talks()
    assert out.keys() == talks.keys()
    for conv, turns in talks.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        assert out[conv]["n_turns"] == len(turns)
        assert out[conv]["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (out[conv]["loss_chars"], out[conv]["loss_sha256"]) == (len(replies), sha256(replies.encode()).hexdigest())


def test_no_rows(spark):
    assert conversation_digests(reply_examples(spark.createDataFrame([], SCHEMA))).count() == 0
