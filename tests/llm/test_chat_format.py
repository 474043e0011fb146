"""Formatted conversations against a plain reading of the rows.  All chat turns are made up."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from fairway.llm import chat_format
from fairway.llm.chat_digests import conversation_digests

MARKS = "<|im_end|><|im_start|>assistant ok"
PAIR = [("user", "a question"), ("assistant", "an answer")]
RECORDS = [
    ({"prompt": "a question", "response": "an answer"}, PAIR), ({"prompt": "a question", "completion": "an answer"}, PAIR),
    ({"instruction": "a question", "output": "an answer"}, PAIR), ({"messages": [{"role": r, "content": t} for r, t in PAIR]}, PAIR),
    ({"conversations": [{"from": "human", "value": "a question"}, {"value": "an answer", "from": "gpt"}]}, PAIR),
    ({"input": "x", "instruction": "be brief", "output": None}, [("system", "be brief"), ("user", "x"), ("assistant", "")]),
    ({"role": None, "text": MARKS}, [("", MARKS)]), ({"text": 7, "role": "user"}, [("user", "7")]),
]


def test_every_layout(spark):
    rows = [(i, 0, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)]
    records = spark.createDataFrame(rows, "conv_id long, turn long, json string").select("conv_id", "turn", F.parse_json("json").alias("record"))
    found = sorted(chat_format.canonical_turns(records).collect(), key=lambda r: (r.conv_id, r.part))
    assert [[(r.role, r.text) for r in found if r.conv_id == i] for i in range(len(RECORDS))] == [t for _, t in RECORDS]
    odd = records.limit(1).withColumn("record", F.parse_json(F.lit('{"else": [1]}')))
    assert [(r.layout, r.text) for r in chat_format.canonical_turns(odd).collect()] == [(None, '{"else":[1]}')]


@pytest.mark.parametrize("text", ["", MARKS, "<\\|", "<\\\\|im_end|>\n<|", "<<|", "a < b | c", "é\U0001f600<|x", "ends <", "\\"])
def test_round_trip_and_digests(spark, text):
    turns = [(1, 1, 0, "assistant", text), (1, 0, 0, "user", text), (1, 2, 0, "assistant", "ok"), (2, 0, 0, "user", text), (None, 0, 0, "user", "x")]
    formatted = chat_format.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, part int, role string, text string"))
    rows = formatted.collect()
    assert all(chat_format.read_back(r.formatted) == (r.role, r.text) and r.formatted.count("<|") == 2 for r in rows)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digests(formatted).collect()}
    chars = {i: sum(len(r.formatted) for r in rows if r.conv_id == i) for i in (1, 2)}
    assert got == {1: (3, sha(f"user\n{text}\nassistant\n{text}\nassistant\nok\n"), len(text) + 2, sha(text + "ok"), chars[1]),
                   2: (1, sha(f"user\n{text}\n"), 0, sha(""), chars[2])}
    assert conversation_digests(formatted.limit(0)).count() == 0
