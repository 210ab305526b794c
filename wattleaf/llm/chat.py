r"""Format conversations into training examples, one for each assistant turn.

Every assistant turn becomes an example whose context is all turns before it
and in which only that reply is trained on. A conversation that goes on after
its last reply, or has none, gets one more example without a trained part, so
the output holds every turn.

A turn reads ``### role: text</turn>`` and a line break. A backslash in front
of a character in a role or text marks it as ordinary: backslashes, the end mark, ``###``
and, in roles, colons are written so, which ``unescape`` undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "</turn>"


def escape(text: Column) -> Column:
    """Write a text so that it holds neither the end mark nor ``###``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    ended = F.replace(doubled, F.lit(END), F.lit("<\\/turn>"))
    return F.regexp_replace(ended, "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, target_turn, text, loss_start, loss_length.

    ``turns`` has conv_id, turn, role and text. The trained characters are
    ``loss_length`` characters of ``text`` from the 0-based ``loss_start``. In the extra
    example without a trained part, target_turn is null and the length 0.
    ``target_turn`` is the 1-based place of the reply in the conversation.
    Null texts and roles count as empty. Turns with equal or null numbers are
    ordered by role and text (null numbers first) and all kept. Rows without conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit("### "), F.replace(escape(t.role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    written = talks.select(
        "conv_id", F.col("turns.role").alias("roles"),
        F.transform("turns", head).alias("heads"), F.transform("turns", lambda t: escape(t.text)).alias("texts"))
    whole = F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END + "\n")))
    size = F.size("roles")
    targets = F.filter(F.sequence(F.lit(1), size), lambda i: F.element_at("roles", i) == "assistant")
    rest = F.when(F.element_at("roles", -1) != "assistant", F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    examples = written.select("conv_id", "heads", "texts", size.alias("size"), whole.alias("whole"),
                              F.explode(F.concat(targets, rest)).alias("target"))
    last = F.when(F.col("target") > 0, F.col("target")).otherwise(F.col("size"))
    context = F.array_join(F.slice("whole", F.lit(1), last - 1), "")
    return examples.select(
        "conv_id", F.when(F.col("target") > 0, F.col("target")).alias("target_turn"),
        F.array_join(F.slice("whole", F.lit(1), last), "").alias("text"),
        (F.length(context) + F.length(F.element_at("heads", last))).alias("loss_start"),
        F.when(F.col("target") > 0, F.length(F.element_at("texts", last))).otherwise(0).alias("loss_length"))


def read_examples(examples: DataFrame) -> DataFrame:
    r"""Read the conversations back from their examples: conv_id, turns, losses, formatted_chars.

    ``turns`` are structs of role and text, ``losses`` the trained texts in
    order. The longest example of a conversation holds all its turns.
    """
    loss = F.struct("target_turn", unescape(F.expr("substring(text, loss_start + 1, loss_length)")).alias("text"))
    talks = examples.groupBy("conv_id").agg(
        F.max(F.struct(F.length("text").alias("n"), "text")).getField("text").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("target_turn").isNotNull(), loss))).getField("text").alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"))
    pieces = F.split("text", END + "\n")
    head = lambda s: F.regexp_extract(s, r"(?s)\A### ((?:[^\\:]|\\.)*+): ", 1)
    turn = lambda s: F.struct(unescape(head(s)).alias("role"),
                              unescape(F.substring(s, F.length(head(s)) + 7, F.length(s))).alias("text"))
    return talks.select("conv_id", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).alias("turns"),
                        "losses", "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return a digest row for each.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of
    every turn), loss_chars, loss_sha256 (all trained text), formatted_chars.
    """
    read = read_examples(format_examples(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("losses", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"),
                       F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
