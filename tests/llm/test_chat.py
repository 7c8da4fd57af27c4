"""Chat formatting: exact round trips and turn order; all turns below are made up for the test."""

import hashlib

from thermoflow.llm.chat import conversation_digests, format_conversations, read_turns, formatted_text

TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
    (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\n\\<| \\"), (2, 1, "assistant", "ends in < and \\"),
    (3, 1, "assistant", None), (3, 0, None, ""),
    (4, 0, "us<|er\nx\\", "a\\|b<"), (4, 0, "us<|er\nx\\", "a\\|b<"),
    (5, None, "system", "s"), (5, 0, "user", "long " * 100_000), (5, 1, "assistant", "é😀" * 50_000), (5, 2, "user", ""),
]


def _frame(spark, rows=TURNS):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return df.selectExpr("*", "'x' AS segments", "'y' AS formatted")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    formatted = format_conversations(_frame(spark))
    back = {r.conv_id: r for r in formatted.select("*", read_turns(formatted_text()).alias("turns")).collect()}
    digests = {r.conv_id: r for r in conversation_digests(_frame(spark)).collect()}
    for conv in range(1, 6):
        turns = [(r or "", t or "") for c, n, r, t in sorted(TURNS, key=lambda x: (x[0], -1 if x[1] is None else x[1])) if c == conv]
        assert [tuple(t) for t in back[conv].turns] == turns
        d = digests[conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (d.n_turns, d.loss_chars) == (len(turns), len(loss))
        assert d.turns_sha256 == _sha("".join(f"{r}\n{t}\n" for r, t in turns)) and d.loss_sha256 == _sha(loss)
        assert d.formatted_chars == sum(len(s.text) for s in back[conv].segments)
    assert [back[c].in_order for c in range(1, 6)] == [True, True, False, False, True]


def test_empty_table(spark):
    assert conversation_digests(_frame(spark).limit(0)).count() == 0
