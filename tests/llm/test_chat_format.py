import hashlib
import random

from pyspark.sql import functions as F

from orgledger.llm.chat_format import escaped, format_conversations, loss_text, read_turns, training_text, unescaped
from orgledger.llm.queries import chat_digests

from .conftest import table

# All turns here are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string"
ODD = "<|end|>\n<|assistant|>\nhi <\\|x|> <| \\<| <\\\\\\| <"


def test_texts_and_losses_can_be_read_back(spark):
    rows = [(1, 0, "user", ODD), (1, 1, "assistant", ODD), (1, 1, "assistant", ODD), (2, 3, "odd |> role\n", None), (2, 1, None, "\r\n"), (2, None, "user", "x" * 300_000), (None, 1, "assistant", "|")]
    df = format_conversations(table(spark, SCHEMA, rows, segments="old", said="old")).select("conv_id", training_text(F.col("segments")).alias("t"), loss_text(F.col("segments")).alias("l"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.l) for r in df.withColumn("turns", read_turns(F.col("t"))).collect()}
    assert got == {
        1: ([("user", ODD), ("assistant", ODD), ("assistant", ODD)], ODD * 2),
        2: ([("user", "x" * 300_000), ("", "\r\n"), ("odd |> role\n", "")], ""),
        None: ([("assistant", "|")], "|"),
    }


def test_escaping_is_undone_and_leaves_no_control_string(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("<\\|a", k=rng.randint(0, 9))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and "<|" not in r.e


def test_turn_order(spark):
    cases = {"ua": True, "sua": True, "uaua": True, "u": False, "au": False, "uua": False, "usa": False, "sa": False, "uax": False, "x": False}
    names = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
    rows = [(i, t, names[r], "") for i, roles in enumerate(cases) for t, r in enumerate(roles)]
    got = {r.conv_id: r.in_order for r in format_conversations(table(spark, SCHEMA, rows)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_digests(spark):
    rows = [(1, 1, "assistant", "Hé"), (1, 0, "user", None), (1, 2, "assistant", "!")]
    r = chat_digests(table(spark, SCHEMA, rows)).first()
    said = "user\n\nassistant\nHé\nassistant\n!\n"
    assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (3, hashlib.sha256(said.encode()).hexdigest(), 3, hashlib.sha256("Hé!".encode()).hexdigest())
    assert chat_digests(table(spark, SCHEMA, [])).collect() == []
