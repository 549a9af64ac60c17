"""Format pairs of conversations for preference training.

A chosen and a rejected conversation usually begin with the same turns.  Those
become the prompt, rendered once; what follows in each becomes a completion with
a mask of the stretches to train on, the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn, and whose words are trained on.
TURN_START, TURN_END, TRAINED_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation that is in both frames and differs between them.

    Both need conv_id, turn, role and text; other columns are ignored.  Columns:
    conv_id, shared_turns, prompt, chosen, rejected, chosen_mask, rejected_mask,
    tie.  A mask lists the [start, end) characters of its completion to train
    on; the mark that ends an assistant turn is trained on too.  Turns are in
    order of turn; turns without a number come first, equal numbers in order of
    role and text, and repeated rows count once.  A null role is "user", a null
    text empty.  If the two are equal, the last assistant turn and what follows
    is left out of the prompt and ``tie`` is true, so that no row is lost.
    """
    pairs = _turns(chosen, "chosen_turns").join(_turns(rejected, "rejected_turns"), "conv_id")
    shorter = F.least(F.size("chosen_turns"), F.size("rejected_turns"))
    apart = F.filter(
        F.sequence(F.lit(0), shorter),
        lambda k: ~F.get("chosen_turns", k).eqNullSafe(F.get("rejected_turns", k)) | (k == shorter),
    )
    pairs = pairs.withColumn("shared", apart[0]).withColumn("tie", F.col("chosen_turns") == F.col("rejected_turns"))
    last_answer = F.array_max(F.transform("chosen_turns", lambda turn, k: F.when(turn["role"] == TRAINED_ROLE, k)))
    pairs = pairs.withColumn("shared", F.when(F.col("tie"), F.coalesce(last_answer, F.lit(0))).otherwise(F.col("shared")))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("shared") + 1, F.size(turns))

    return pairs.select(
        "conv_id",
        F.col("shared").alias("shared_turns"),
        _rendered(F.slice("chosen_turns", F.lit(1), F.col("shared"))).alias("prompt"),
        _rendered(rest("chosen_turns")).alias("chosen"),
        _rendered(rest("rejected_turns")).alias("rejected"),
        _trained(rest("chosen_turns")).alias("chosen_mask"),
        _trained(rest("rejected_turns")).alias("rejected_mask"),
        "tie",
    )


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """Each conversation's turns in order, as one array of role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_set("turn")).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda one: F.struct(one["role"].alias("role"), one["text"].alias("text"))).alias(name))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_opening(turn), turn["text"], F.lit(TURN_END))), "")


def _trained(turns: Column) -> Column:
    """Character ranges of the trained turns within the rendered ``turns``."""

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_opening(turn))
        end = start + F.char_length(turn["text"]) + len(TURN_END)
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        return F.struct(end.cast("int").alias("at"), F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    return F.aggregate(turns, empty, add, lambda state: state["spans"])
