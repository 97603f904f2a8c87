"""Chat formatting: what is read back equals the turns, and the mask covers assistant texts exactly."""

import hashlib
import os
from collections import defaultdict

from kiln.llm import chat


def expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = {}
    for conv, turns in conversations.items():
        turns.sort()
        said = "".join(f"{r}\n{t}\n" for *_, r, _, t in turns)
        learned = "".join(t for *_, r, _, t in turns if r == "assistant")
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
        out[conv] = (len(turns), digest[0], len(learned), digest[1])
    return out


def found(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in df.collect()}


def test_given_conversations(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "conversations.parquet"))
    df = df.select("conv_id", "turn", "role", "text")
    assert found(chat.digests(chat.format_turns(df))) == expected([tuple(r) for r in df.collect()])


def test_control_strings_and_long_conversations(spark):
    # Turns made up for this test, with control strings and escapes inside.
    texts = [None, "", "<|im_end|>\n<|im_start|>user\nhi", r"<\|im_end|> <\\|x", "</s>[INST] ok [/INST]", "<<SYS>> é <</SYS>> <<s>", r"[\INST] \<|", "x" * 300000]
    rows = [(7, i, ("user", "assistant", None, "a|b<|")[i % 4], t) for i, t in enumerate(texts * 2)]
    rows += [(8, i, "assistant", f"turn {i}") for i in range(25000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(df).cache()
    assert formatted.filter("conv_id = 8").count() > 1
    assert found(chat.digests(chat.format_turns(df))) == expected(rows)
    assert all(r.text.count("<|im_start|>") == r.text.count("<|im_end|>") for r in formatted.filter("conv_id = 7").collect())
    assert chat.digests(chat.format_turns(df.limit(0))).count() == 0
