"""Preference pairs as training text: the shared turns once as prompt, then both completions with loss masks.

Formatting stays at the level of turns, so a conversation of any length is spread over tasks like any other rows. Only
`training_pairs`, whose rows are whole texts, brings each pair together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
#: Number of the turn that has none: the last one.
LAST_TURN = (1 << 63) - 1


def format_preferences(turns: DataFrame) -> DataFrame:
    """Segments of training text for pairs of conversations.

    `turns` has pair_id, preferred (true: the chosen conversation, false: the rejected one), turn, role and text. The
    prompt is the longest run of first turns that both conversations share; later turns are completions, equal or not.
    Returned are pair_id, part (`prompt`, `chosen` or `rejected`), turn, role, content, and [train_from, train_to), the
    characters of content that count for the loss: those that the assistant wrote in a completion. Joined in the order
    of turn, role and content, a pair's prompt and chosen segments are one training text, prompt and rejected the other.

    Repeated rows count once. Different rows with the same turn number are one turn with several messages. A null turn
    comes after all others as turn `LAST_TURN`, a null role is `unknown`, a null text is empty. Rows without pair_id or preferred
    are left out. If a conversation has no counterpart, all its turns are completion. Other columns are ignored.
    """
    known = turns.where("pair_id is not null and preferred is not null").select(
        "pair_id", "preferred", F.coalesce("turn", F.lit(LAST_TURN)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    # Two sides of a turn agree if as many messages have the same sum of hashes: no list of messages is needed.
    message = F.xxhash64("role", "text").cast("decimal(38,0)")
    side = lambda preferred: F.struct(F.count_if(F.col("preferred") == preferred), F.sum(F.when(F.col("preferred") == preferred, message)))
    sides = known.groupBy("pair_id", "turn").agg(side(True).alias("chosen"), side(False).alias("rejected"))
    differ = sides.where(~F.col("chosen").eqNullSafe(F.col("rejected")))
    split = differ.groupBy("pair_id").agg(F.min("turn").alias("first_difference"))
    shared = F.col("first_difference").isNull() | (F.col("turn") < F.col("first_difference"))
    part = F.when(shared, "prompt").when(F.col("preferred"), "chosen").otherwise("rejected")
    head = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"))
    trained = (F.col("role") == TRAINED_ROLE) & ~shared
    return known.join(split, "pair_id", "left").where(F.col("preferred") | ~shared).select(
        "pair_id", part.alias("part"), "turn", "role", F.concat(head, "text", F.lit("\n")).alias("content"),
        F.when(trained, F.length(head)).otherwise(0).alias("train_from"),
        F.when(trained, F.length(head) + F.length("text") + 1).otherwise(0).alias("train_to"),
    )


def training_pairs(segments: DataFrame) -> DataFrame:
    """One row per pair from the segments of `format_preferences`: prompt, chosen and rejected text, and their masks.

    chosen_mask and rejected_mask list the [begin, end) characters of the completion that count for the loss. A part
    without segments is an empty text with an empty mask. Both conversations of a pair must fit in a row.
    """
    earlier = Window.partitionBy("pair_id", "part").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.withColumn("_at", F.coalesce(F.sum(F.length("content")).over(earlier), F.lit(0)))
    every = lambda condition, *fields: F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))
    text = lambda part: F.array_join(every(F.col("part") == part, "_at", "content")["content"], "").alias(part)
    mask = lambda part: every(
        (F.col("part") == part) & (F.col("train_to") > F.col("train_from")),
        (F.col("_at") + F.col("train_from")).alias("begin"), (F.col("_at") + F.col("train_to")).alias("end")).alias(f"{part}_mask")
    return placed.groupBy("pair_id").agg(text("prompt"), text("chosen"), mask("chosen"), text("rejected"), mask("rejected"))
