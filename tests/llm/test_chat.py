"""Conversations against a plain replay of their logs. All chat turns and logs are made up for the tests."""

import random
from hashlib import sha256

from crawlbase.llm import chat

TEXTS = ["", "</s>[INST] ok [/INST]", "[\\INST] [\\\\/INST]", "ends in [", "<", "\\", "[ROLE]user[INST]", "two\nlines 🎉 é", "<s", "/s>", "[/INST]"]


def test_texts_are_read_back_exactly():
    messages = [(role, text) for role in ("user", "assistant", "system", "", "a\n[INST]") for text in TEXTS]
    formatted, loss = chat.render(messages)
    assert chat.parse(formatted) == messages
    assert [chat.unescape(formatted[s["start"]:s["start"] + s["length"]]) for s in loss] == TEXTS


def plain_replay(log):
    """The final messages of one conversation, replayed on one list for the whole conversation."""
    messages = []
    for _, kind, turn, role, text in log:
        if kind == "regenerate":
            messages = [m for m in messages if m[0] < turn]
            continue
        own = [m for m in messages if m[0] == turn]
        if kind == "message" or not own:
            messages.append([turn, role, text])
        elif kind == "edit":
            own[-1][2] = text
        else:
            own[-1][2] += text
    return [(role, text) for _, role, text in sorted(messages, key=lambda m: m[0])]


def summary(messages):
    said = "".join(text for role, text in messages if role == "assistant")
    return (len(messages), sha256("".join(f"{r}\n{t}\n" for r, t in messages).encode()).hexdigest(),
            len(said), sha256(said.encode()).hexdigest(), len(chat.render(messages)[0]))


def test_logs_equal_a_plain_replay(spark):
    rng, logs = random.Random(5), {}
    for conv in (1, 2, 3, None):
        # Conversation 1 reaches over several parts.
        log, last = [], 900 if conv == 1 else 6
        for seq in range(3 * last):
            kind = rng.choices(["message", "delta", "edit", "regenerate"], [2, 6, 1, 0.02 if conv == 1 else 0.3])[0]
            log.append((seq, kind, rng.randrange(last), rng.choice(["user", "assistant", "system"]), rng.choice(TEXTS)))
        logs[conv] = log
    rows = [(conv, *event) for conv, log in logs.items() for event in log]
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, "conv_id long, seq long, kind string, turn long, role string, text string").repartition(4)
    found = {row[0]: tuple(row)[1:] for row in chat.summarise(chat.format_conversations(log)).collect()}
    # A conversation whose last event drops everything has no text, but keeps its row.
    assert found == {conv: summary(plain_replay(log)) for conv, log in logs.items()}


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "user", "last"), (1, 2, "assistant", None), (1, 1, None, "x"), (1, 1, None, "x"), (2, 5, "assistant", "é" * 100_000)]
    table = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, part string")
    formatted = chat.format_conversations(chat.whole_messages(table))
    found = {row[0]: tuple(row)[1:] for row in chat.summarise(formatted).collect()}
    assert found == {1: summary([("", "x"), ("", "x"), ("assistant", ""), ("user", "last")]), 2: summary([("assistant", "é" * 100_000)])}
    assert chat.summarise(chat.format_conversations(chat.whole_messages(table.limit(0)))).count() == 0
