"""Chat formatting: long conversations become training windows of a bounded token budget.

Running sums of turn tokens cut a conversation at turn borders. Every window starts
with the conversation's system turn and the last few turns of the window before it,
and the loss mask leaves those repeated turns out, so each assistant text is learnt
from exactly once.

Template of a turn: `<|turn|>role<|text|>text<|end|>`. A `<|` inside a role or a text
gets a backslash between its two characters (`<\\|` gets one more), so markers cannot be
forged and `unescaped` restores the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# Tokens that a turn's markers and role take.
TURN_OVERHEAD = 4
# Turn numbers per block: running sums add up within blocks, then over blocks, so a
# conversation that holds much of the table is spread over many tasks.
BLOCK_TURNS = 64


def escaped(text: Column) -> Column:
    """The text with control strings broken up; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Inverse of `escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at four bytes each, the usual rate of byte-pair vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256,
                 target_role: str = "assistant", system_role: str = "system",
                 tokens=estimated_tokens) -> DataFrame:
    """Formatted windows of each conversation.

    `turns` has conv_id, turn, role and text; other columns are ignored. Rows are taken
    by turn number, nulls first; rows with equal numbers follow by role, tokens and text,
    and repeated rows stay. Null roles and texts count as empty; turns without conv_id are one
    conversation. A conversation's system turn is its first turn, if that has `system_role`.

    Returns conv_id, part (from 1), text, loss_spans (array of start and end in code
    points, end exclusive), repeated_turns (leading turns repeated from earlier windows)
    and n_tokens. A window stays within `budget`, but for a single turn that is longer:
    it gets a window of its own, uncut. Repeated are the last turns that fit into `history`
    tokens, or else the last turn alone, as far as the next window has room for them.
    """
    rows = turns.select(
        # Within a struct, nulls are equal in joins too.
        F.struct("conv_id").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), escaped(F.col("text")).alias("body"),
    )
    rows = (rows.withColumn("n", (tokens(F.col("body")) + TURN_OVERHEAD).cast("long"))
            .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-2**40))))
    conversation = Window.partitionBy("conv_id").orderBy("block")
    blocks = (rows.groupBy("conv_id", "block")
              .agg(F.sum("n").alias("block_n"), F.min(F.struct("turn", "role", "n")).alias("head"))
              .withColumn("before", F.sum("block_n").over(conversation) - F.col("block_n"))
              .withColumn("head", F.first("head").over(conversation))
              .withColumn("system_n", F.when(F.col("head.role") == system_role, F.col("head.n")).otherwise(0))
              .select("conv_id", "block", "before", "system_n"))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "n", "body")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("end", F.sum("n").over(running))
              .join(blocks, ["conv_id", "block"])
              .withColumn("end", F.col("end") + F.col("before"))
              .withColumn("start", F.col("end") - F.col("n")))
    # Turns that end within one half of the free budget share a window: the first may
    # begin before it, and together they still fit. A turn longer than a half goes alone.
    half = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system_n")) / 2))
    chunk = F.floor((F.col("end") - 1) / half)
    placed = placed.withColumn("window", chunk * 2 + F.when(F.col("n") > half, 0).otherwise(1))
    by_window = Window.partitionBy("conv_id").orderBy("window")
    windows = (placed.groupBy("conv_id", "window").agg(F.max("end").alias("window_end"), F.sum("n").alias("window_n"))
               .withColumn("part", F.row_number().over(by_window).cast("long"))
               .withColumn("next_n", F.lead("window_n").over(by_window)))
    is_system = (F.col("start") == 0) & (F.col("role") == system_role)
    fits = F.col("window_end") - F.col("start") <= history
    has_room = F.col("window_end") - F.col("start") + F.col("next_n") + F.col("system_n") <= budget
    again = F.col("next_n").isNotNull() & ~is_system & has_room & (fits | (F.col("end") == F.col("window_end")))
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("repeated"))
    copied = F.struct((F.col("part") + 1).alias("part"), F.lit(True).alias("repeated"))
    piece = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    emitted = (placed.join(windows, ["conv_id", "window"])
               .withColumn("place", F.explode(F.when(again, F.array(own, copied)).otherwise(F.array(own))))
               .select("conv_id", "place.part", "place.repeated", "start", "n", "role", "body",
                       piece.alias("head"))
               .withColumn("piece", F.concat("head", "body", F.lit(END))))
    up_to = (Window.partitionBy("conv_id", "part").orderBy("start")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at = F.sum(F.length("piece").cast("long")).over(up_to) - F.length("piece") + F.length("head")
    span = F.struct(at.alias("start"), (at + F.length("body")).alias("end"))
    learnt = (F.col("role") == target_role) & ~F.col("repeated")
    joined = (emitted.withColumn("span", F.when(learnt, span))
              .groupBy("conv_id", "part")
              .agg(F.sort_array(F.collect_list(F.struct("start", "piece", "span"))).alias("turns"),
                   F.sum(F.col("repeated").cast("int")).alias("repeated_turns"),
                   F.sum("n").alias("n_tokens")))
    system = (placed.where(is_system)
              .select("conv_id", F.col("n").alias("system_n"),
                      F.concat(piece, F.col("body"), F.lit(END)).alias("system")))
    lead = F.when(F.col("part") > 1, F.col("system"))
    shift = F.coalesce(F.length(lead), F.lit(0))
    spans = F.filter(F.transform("turns", lambda x: x["span"]), lambda x: x.isNotNull())
    return joined.join(system, "conv_id", "left").select(
        "conv_id.conv_id", "part",
        F.concat(F.coalesce(lead, F.lit("")),
                 F.array_join(F.transform("turns", lambda x: x["piece"]), "")).alias("text"),
        F.transform(spans, lambda x: F.struct((x["start"] + shift).alias("start"),
                                              (x["end"] + shift).alias("end"))).alias("loss_spans"),
        (F.col("repeated_turns") + F.when(lead.isNotNull(), 1).otherwise(0)).alias("repeated_turns"),
        (F.col("n_tokens") + F.when(lead.isNotNull(), F.col("system_n")).otherwise(0)).alias("n_tokens"),
    )


def window_turns(windows: DataFrame) -> DataFrame:
    """Adds what a window's text says: `turns` (role and text of each turn that is new in
    it) and `learnt` (the texts under its loss mask), both unescaped."""
    pieces = F.filter(F.split("text", r"<\|end\|>"), lambda x: x != "")
    new = F.slice(pieces, F.col("repeated_turns") + 1, F.greatest(F.size(pieces), F.lit(1)))
    role = lambda x: F.substring_index(F.substring(x, len(TURN) + 1, 2**31 - 1), BODY, 1)
    said = lambda x: F.substring_index(x, BODY, -1)
    return windows.withColumns({
        "turns": F.transform(new, lambda x: F.struct(unescaped(role(x)).alias("role"),
                                                     unescaped(said(x)).alias("text"))),
        "learnt": F.transform("loss_spans", lambda s: unescaped(
            F.col("text").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))),
    })


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What a whole conversation's windows say, read back from their text: n_turns and a
    digest of its turns, the length and digest of what is learnt, and the formatted length.

    Two outputs of one conversation can be compared by this row alone."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = (window_turns(windows)
             .select("conv_id", F.length("text").alias("chars"), F.size("turns").alias("n"),
                     F.struct("part", F.array_join(lines, "").alias("said"),
                              F.array_join("learnt", "").alias("learnt")).alias("part"))
             .groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("part")).alias("parts"),
                  F.sum("n").cast("long").alias("n_turns"), F.sum("chars").alias("formatted_chars")))
    said = F.array_join(F.transform("parts", lambda p: p["said"]), "")
    learnt = F.array_join(F.transform("parts", lambda p: p["learnt"]), "")
    return parts.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars")
