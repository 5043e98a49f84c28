"""Preference pairs of conversations, rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written; only the text and what follows it are learnt.
OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turn: Column) -> Column:
    return F.concat(_opening(turn), turn["text"], F.lit(CLOSING))


def _completion(turns: Column, answers: str) -> Column:
    """Text of these turns, and the character ranges [begin, end) of the answers in it."""
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<begin:int,end:int>>").alias("learn"))

    def add(done: Column, turn: Column) -> Column:
        begin = F.length(done["text"]) + F.length(_opening(turn))
        span = F.struct(begin.cast("int").alias("begin"), (begin + F.length(turn["text"]) + len(CLOSING)).cast("int").alias("end"))
        return F.struct(F.concat(done["text"], _rendered(turn)).alias("text"), F.when(turn["role"] == answers, F.concat(done["learn"], F.array(span))).otherwise(done["learn"]).alias("learn"))

    return F.aggregate(turns, start, add)


def format_preferences(turns: DataFrame, answers: str = "assistant") -> DataFrame:
    """One row for each pair of conversations of which the first is preferred.

    ``turns`` has a row for each turn: pair_id, preferred (boolean), turn, role and
    text; other columns are ignored. The longest run of leading turns that both have
    is rendered once, as prompt; what follows becomes chosen and rejected. learn gives
    the character ranges of a completion that count in training: the ``answers`` role's
    texts with their end marks. Null roles and texts count as empty; turns that share a
    number follow their role and text. Pairs with one side only, and rows with a null pair_id
    or preferred, are left out. Equal conversations give empty completions.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sides = turns.where("pair_id is not null and preferred is not null").groupBy("pair_id").agg(*(F.sort_array(F.collect_list(F.when(F.col("preferred") == side, turn))).alias(name) for name, side in (("a", True), ("b", False))))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    split = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)).cast("int")
    cut = sides.where("size(a) > 0 and size(b) > 0").withColumn("split", split)
    rest = {side: _completion(F.slice(side, F.col("split"), F.greatest(F.size(side) - F.col("split") + 1, F.lit(0))), answers).alias(side) for side in ("a", "b")}
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("split") - 1), _rendered), "")
    done = cut.select("pair_id", prompt.alias("prompt"), (F.col("split") - 1).alias("prompt_turns"), *rest.values())
    return done.select("pair_id", "prompt", "prompt_turns", F.col("a.text").alias("chosen"), F.col("a.learn").alias("chosen_learn"), F.col("b.text").alias("rejected"), F.col("b.learn").alias("rejected_learn"))
