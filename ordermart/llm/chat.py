"""Chats rendered once per participant, with that speaker as the assistant.

A dialogue of several parties is several training examples: each time another
speaker is the assistant, whose turns are learned, and the others are users
with names. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """A text in which nothing reads as a marker: its ``<|`` and ``|>`` are set apart."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def _head(speaker: Column, role: Column, system_role: str) -> Column:
    """What opens a turn, seen by ``speaker``."""
    return (F.when(role == speaker, F.lit("<|assistant|>\n"))
            .when(role == system_role, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), _plain(role), F.lit("|>\n"))))


def _openings(rows: DataFrame) -> DataFrame:
    """The earlier system turns that each segment of a conversation opens with.

    A segment gets those of two other segments at most, however many there are.
    """
    spoken = F.sort_array(F.collect_list("system"))
    segments = rows.groupBy("conv", "segment").agg(spoken.alias("system")).select(
        "conv", "segment", F.when(F.size("system") > 0, F.struct("segment", "system")).alias("given"))
    order = Window.partitionBy("conv").orderBy("segment")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    first, latest = F.col("first.segment"), F.col("latest.segment")
    elsewhere = (first < F.col("segment")) | ((F.col("segment") < 0) & (first != F.col("segment")))
    none = F.filter("first.system", lambda turn: F.lit(False))
    opening = F.concat(F.when(elsewhere, F.col("first.system")).otherwise(none),
                       F.when(latest > first, F.col("latest.system")).otherwise(none))
    return segments.select(
        "conv", "segment", F.first("given", ignorenulls=True).over(everything).alias("first"),
        F.last("given", ignorenulls=True).over(before).alias("latest")).select(
        F.col("conv").alias("opened_conv"), F.col("segment").alias("opened_segment"),
        F.coalesce(opening, F.array().cast("array<struct<turn:bigint,role:string,text:string>>"))
        .alias("opening"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text",
                        system_role: str = "system", segment_turns: int = 1024) -> DataFrame:
    """One row per conversation and participant: the dialogue as that speaker learns it.

    Returns ``conv_col``, segment, participant, n_turns, text and learned: the
    (start, end) character spans of the participant's own words in ``text``,
    each with its end mark.

    ``system_role`` gives instructions and is no participant; a conversation
    where nobody else speaks has rows, without participant or spans. A null role is
    a speaker named "unknown", a null text an empty turn. Markers inside a text or a
    speaker's name are broken up, so that nobody can write another's turn. Turns with one number
    are ordered by role and text, and exact repeats of a row count once. A
    conversation is cut into segments of ``segment_turns`` turn numbers, so that
    no row grows without bound. Turns without a number form one more segment,
    before the others, or several by hash where they are more than that. Each
    segment opens with the conversation's first instructions and the latest ones:
    the system turns of the first segment that has any (for turns without a number,
    wherever it is) and of the last one before it. It is rendered for every participant
    of the conversation, also for those silent in it. An empty table gives an empty result.
    """
    number = F.col(turn_col).cast("long")
    rows = turns.select(
        F.col(conv_col).alias("conv"), number.alias("turn"),
        F.coalesce(role_col, F.lit("unknown")).alias("role"),
        _plain(F.coalesce(text_col, F.lit(""))).alias("text"))
    rows = rows.distinct()
    unnumbered = (rows.where("turn IS NULL").groupBy(F.col("conv").alias("long_conv"))
                  .agg(F.ceil(F.count("*") / segment_turns).alias("parts")).where("parts > 1"))
    rows = (
        rows.join(unnumbered, F.col("turn").isNull() & F.col("conv").eqNullSafe(F.col("long_conv")),
                  "left")
        .withColumn("segment", F.coalesce(
            F.floor(F.col("turn") / segment_turns),
            -1 - F.pmod(F.xxhash64("role", "text"), F.coalesce("parts", F.lit(1))))))
    is_system = F.col("role") == system_role
    speakers = rows.groupBy(F.col("conv").alias("whole_conv")).agg(
        F.array_sort(F.collect_set(F.when(~is_system, F.col("role")))).alias("speakers"))
    said = F.struct("turn", "role", "text")
    dialogues = (
        rows.groupBy("conv", "segment").agg(F.sort_array(F.collect_list(said)).alias("turns"))
        .join(speakers, F.col("conv").eqNullSafe(F.col("whole_conv")))
        .join(_openings(rows.select("conv", "segment", F.when(is_system, said).alias("system"))),
              F.col("conv").eqNullSafe(F.col("opened_conv"))
              & (F.col("segment") == F.col("opened_segment")))
        .withColumn("turns", F.concat("opening", "turns"))
        .withColumn("participant", F.explode_outer("speakers")))
    # A participant that is nobody can't equal any role.
    speaker = F.coalesce("participant", F.lit(""))

    def add(done: Column, turn: Column) -> Column:
        start = done["length"] + F.char_length(_head(speaker, turn["role"], system_role))
        end = start + F.char_length(turn["text"]) + len(END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("length"),
            F.when(turn["role"] == F.col("participant"), F.concat(done["spans"], own))
            .otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("length"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return dialogues.select(
        F.col("conv").alias(conv_col), "segment", "participant", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(
            _head(speaker, t["role"], system_role), t["text"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", nothing, add)["spans"].alias("learned"))
