"""Chat formatting: rebuild conversations from their event log, then render them for training.

A log has one row per event.  ``message`` starts a message; ``delta`` adds streamed text to
it; ``edit`` replaces its text; ``regenerate`` discards its text and every later message of
the conversation that was there before, so the answer can be streamed anew.

A rendered turn reads ``<|turn:ROLE|>TEXT<|end|>`` and a line break.  Control strings of this
and other common templates inside roles and texts are broken by a backslash, and backslashes
are doubled, so a text can neither end its turn nor start another, and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: First characters of the control strings <| |> <s> </s> [INST] [/INST], where these follow.
CONTROL = r"<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])"
TURN = r"(?s)<\|turn:(.*?)\|>(.*?)<\|end\|>\n"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def events_of_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The event log of a table of finished turns: one ``message`` event per row.

    Rows of one turn stand side by side, ordered by role and text, nulls first.
    """
    place = F.row_number().over(Window.partitionBy(conversation).orderBy(turn, role, text)).cast("bigint")
    columns = [F.col(conversation).alias("conversation"), place.alias("sequence"), place.alias("message")]
    return turns.select(*columns, F.lit("message").alias("kind"), F.col(role).alias("role"), F.col(text).alias("text"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold each message's events into ``conversation, message, role, text``.

    ``events`` has ``conversation, sequence, message`` (the number of the message that the
    event is about), ``kind, role, text``.  The role is that of the message's last event that
    names one.  Null text is empty; unknown kinds count as ``delta``.
    """
    regenerated = F.max(F.when(F.col("kind") == "regenerate", F.col("sequence")))
    earlier = Window.partitionBy("conversation").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    current = events.withColumn("cut", regenerated.over(earlier)).where("cut IS NULL OR sequence > cut")
    restart = F.max(F.when(F.col("kind").isin("message", "edit", "regenerate"), F.col("sequence")))
    own = Window.partitionBy("conversation", "message")
    current = current.withColumn("restart", restart.over(own)).where("restart IS NULL OR sequence >= restart OR role IS NOT NULL")
    fresh = F.col("restart").isNull() | (F.col("sequence") >= F.col("restart"))
    pieces = F.sort_array(F.collect_list(F.when(fresh, F.struct("sequence", F.coalesce("text", F.lit("")).alias("text")))))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("sequence")))
    return current.groupBy("conversation", "message").agg(role.alias("role"), F.array_join(pieces["text"], "").alias("text"))


def rendered(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """Render each conversation as one string: ``conversation, n_turns, formatted, loss_spans``.

    ``loss_spans`` are the code points (start, end exclusive) of the texts whose role is
    ``learn``, in order.  A conversation is one training example, so its turns do meet in one row.
    """
    head = F.concat(F.lit("<|turn:"), escaped(F.col("role")), F.lit("|>"))
    parts = messages.select("conversation", "message", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    parts = parts.withColumn("turn", F.concat("head", "body", F.lit("<|end|>\n")))
    before = Window.partitionBy("conversation").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    placed = parts.withColumn("start", start)
    span = F.when(F.col("role") == learn, F.struct("start", (F.col("start") + F.length("body")).alias("end")))
    turns = F.sort_array(F.collect_list(F.struct("message", "turn")))
    return placed.groupBy("conversation").agg(
        F.count("*").alias("n_turns"), F.array_join(turns["turn"], "").alias("formatted"), F.sort_array(F.collect_list(span)).alias("loss_spans")
    )


def read_back(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``role, text``."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda role, text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))
