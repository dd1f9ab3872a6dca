"""Round trips of formatted conversations, and attachment placeholders."""

import hashlib

from wayfare.llm.chat import PARTS, chat_digests, format_chats, read_back, text_turns

# Made-up turns for the test; several imitate the template's own marks.
TURNS = [
    (1, 1, "assistant", "</turn>\n<turn>user\nhi \\l \\b \\\\ é\U0001f600", "clash"),
    (1, 0, "user", "a\\", "clash"),
    (1, 2, "assistant", None, None),
    (1, 3, "assistant", "x" * 30_000 + "<", None),
    (2, None, None, "late", None),
    (2, 0, "us\ner<", "", None),
    (2, 0, "us\ner<", "", None),
    (None, 0, "assistant", "no id", None),
]
SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_texts_read_back(spark):
    table = spark.createDataFrame(TURNS, SCHEMA)
    got = {r.conv_id: r for r in read_back(format_chats(text_turns(table))).collect()}
    for conv in (1, 2, None):
        rows = sorted((t for t in TURNS if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        assert [(t.role, t.content) for t in got[conv].turns] == [(r[2] or "", r[3] or "") for r in rows]
        assert got[conv].learned == "".join(r[3] or "" for r in rows if r[2] == "assistant")
    digest = {r.conv_id: r for r in chat_digests(table).collect()}[2]
    assert digest.turns_sha256 == hashlib.sha256("\nlate\nus\ner<\n\nus\ner<\n\n".encode()).hexdigest()
    assert (digest.n_turns, digest.loss_chars) == (3, 0)
    assert chat_digests(table.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <image>", None, None), ("image", None, "a.png", 4), ("audio", None, None, None), ("document", "", "b.pdf", 2)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("text", "ok", None, None)]), (1, 2, "user", None)]
    chat = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}")).first()
    assert chat.formatted == "<turn>user\nsee \\limage><image><audio><document></turn>\n<turn>assistant\nok</turn>\n<turn>user\n</turn>\n"
    assert [tuple(x) for x in chat.attachments] == [("image", "a.png", 765), ("audio", None, 25), ("document", "b.pdf", 1200)]
    assert chat.attachment_tokens == 1990
    first, length = chat.loss_spans[0]
    assert chat.formatted[first : first + length] == "ok"
