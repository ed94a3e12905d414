"""Chat formatting from every speaker's point of view.

A dialogue of several people yields one training text per speaker: that
speaker's turns become the assistant's, everyone else's become those of a user
with a name, and a mask marks the characters to learn from.  System turns stay
system turns and have no point of view of their own.

A dialogue is rendered in parts of SEGMENT_TURNS turn numbers, so no group of
rows grows with the length of a dialogue.  Each later part starts with the system
turns that the dialogue opened with (those of the first part that has any), so
that it can be learned from by itself; the other turns in order make up the whole.

Defined results: rows without a conversation id are left out; a row that
repeats another in all of conversation, turn, role and text is rendered once;
turns with equal numbers go by role, then text, and turns without a number
come first, in part 0; a null role is ``unknown`` and a null text is empty; dialogues with
system turns only yield nothing.  Markers inside texts are broken up, so a text
cannot start or end a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"


def _messages(turns: Column, speaker: Column) -> Column:
    """Each turn as its header, its content up to the end marker, and whether
    the speaker said it."""

    def message(turn: Column) -> Column:
        own = turn["role"] == speaker
        header = F.when(own, "assistant").when(turn["role"] == "system", "system").otherwise(
            F.concat(F.lit("user name="), turn["role"])
        )
        return F.struct(
            F.concat(F.lit(START), header, F.lit("\n")).alias("header"),
            F.concat(turn["text"], F.lit(END)).alias("content"),
            own.alias("own"),
        )

    return F.transform(turns, message)


def _mask(messages: Column) -> Column:
    """Start and end of the speaker's own contents in the rendered text."""
    spans = F.array().cast("array<struct<start:long,end:long>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["header"])
        end = start + F.length(m["content"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).cast("long").alias("at"), spans.alias("spans"))
    return F.aggregate(messages, first, step, lambda state: state["spans"])


def render_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation, speaker and segment: the rendered text, its
    mask (character ranges to learn from) and its number of turns, repeated system
    turns included."""
    clean = lambda c: F.replace(c, F.lit("<|im_"), F.lit("<| im_"))
    said = turns.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"),
        F.coalesce(F.floor(F.col(turn) / SEGMENT_TURNS), F.lit(0)).cast("long").alias("segment"),
        F.col(turn).alias("turn"),
        F.regexp_replace(clean(F.coalesce(F.col(role), F.lit("unknown"))), "\\s+", " ").alias("role"),
        clean(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    ).distinct()
    segments = said.groupBy("conversation", "segment").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    system = segments.select("conversation", "segment", F.filter("turns", lambda t: t["role"] == "system").alias("turns"))
    openings = system.filter(F.size("turns") > 0).groupBy("conversation").agg(F.min(F.struct("segment", "turns")).alias("opening"))
    repeated = F.when(F.col("opening.segment") < F.col("segment"), F.concat("opening.turns", "turns")).otherwise(F.col("turns"))
    segments = segments.join(openings, "conversation", "left").withColumn("turns", repeated)
    speakers = said.filter(F.col("role") != "system").select("conversation", F.col("role").alias("speaker")).distinct()
    messages = segments.join(speakers, "conversation").withColumn("messages", _messages(F.col("turns"), F.col("speaker")))
    pieces = F.transform("messages", lambda m: F.concat(m["header"], m["content"], F.lit("\n")))
    return messages.select(
        F.col("conversation").alias(conversation), "speaker", "segment",
        F.array_join(pieces, "").alias("text"), _mask(F.col("messages")).alias("mask"),
        F.size("turns").alias("n_turns"),
    )


def conversations_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its speakers would learn it."""
    return render_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
