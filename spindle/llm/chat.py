"""Formatting conversations for instruction tuning, in windows of a token budget.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line feed. Inside roles and texts
a backslash is doubled and ``<`` and ``>`` become ``\\l`` and ``\\g``, so that nothing a
speaker says can open or close a turn, and the original comes back exactly.

Prefix sums of the turns' tokens cut a conversation between turns, at every multiple of
``new_tokens``. A turn across such a place joins the turns after it if they fit into one
window together, and stands alone otherwise, so no window has more than ``new_tokens`` new
ones unless a single turn does; a turn is never cut. Each window repeats the opening system
turn and up to ``history_tokens`` of the turns before it. Only assistant turns that are new
in a window carry loss, so each is a target exactly once.

Defined results: null texts and roles count as empty; rows are ordered by turn, nulls
first, then role and text; repeated rows are turns of their own; a conversation without
an id is one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLOSE = "</turn>\n"
#: Tokens are counted as words, numbers and single other signs, and one for a turn's marks.
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    for plain, code in (("\\", "\\\\"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    parts = F.transform(
        F.split(text, r"\\\\"),
        lambda part: F.replace(F.replace(part, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">")),
    )
    return F.array_join(parts, "\\")


def format_conversations(turns: DataFrame, *, new_tokens: int = 1024, history_tokens: int = 512) -> DataFrame:
    """One row per window of each conversation in (conv_id, turn, role, text).

    ``window_no`` counts from 0; ``text`` is the formatted window; the first
    ``repeated_turns`` of its ``turns`` were in earlier windows; ``loss`` lists start and
    length, in code points of ``text``, of what the model learns to write.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "text")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    tokens = F.regexp_count("text", F.lit(TOKEN)) + 1
    rows = rows.select(
        "conv_id", "role",
        F.row_number().over(ordered).alias("at"),
        F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")).alias("head"),
        escape(F.col("text")).alias("body"),
        tokens.alias("tokens"),
        F.sum(tokens).over(running).alias("through"),
    )
    rows = rows.withColumn("begin", F.col("through") - F.col("tokens")).withColumn("span", F.floor((F.col("through") - 1) / new_tokens))
    across = F.floor(F.col("begin") / new_tokens) < F.col("span")
    fits = F.sum("tokens").over(Window.partitionBy("conv_id", "span")) <= new_tokens
    spans = rows.withColumn("place", 2 * F.col("span") - F.when(across & ~fits, 1).otherwise(0))
    # Spans that a long turn skips have no turn of their own; counting the others numbers the windows.
    opens = F.when(F.lag("place").over(conversation.orderBy("at")).eqNullSafe(F.col("place")), 0).otherwise(1)
    spans = spans.withColumn("window_no", F.sum(opens).over(conversation.orderBy("at")) - 1)

    # A turn is history for the windows that open within so many tokens after its start.
    near = F.max("window_no").over(conversation.orderBy("begin").rangeBetween(0, history_tokens))
    system = (F.col("at") == 1) & (F.col("role") == "system")
    until = F.when(system, F.max("window_no").over(conversation)).otherwise(near)
    spans = spans.withColumn("until", until)
    placed = spans.withColumn("own", F.col("window_no")).withColumn("window_no", F.explode(F.sequence("window_no", "until")))
    placed = placed.withColumn("new", F.col("own") == F.col("window_no"))

    piece = F.concat("head", "body", F.lit(CLOSE))
    before = Window.partitionBy("conv_id", "window_no").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(piece)).over(before), F.lit(0)) + F.length("head")
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(F.col("start"), F.length("body").alias("length")))
    return (
        placed.withColumns({"start": start, "piece": piece})
        .groupBy("conv_id", "window_no")
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
            F.count("*").alias("turns"),
            F.count_if(~F.col("new")).alias("repeated_turns"),
            F.array_sort(F.collect_list(target)).alias("loss"),
        )
        .select("conv_id", "window_no", F.array_join("pieces.piece", "").alias("text"), "turns", "repeated_turns", "loss")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: the new ``turns`` as (role, text) and the ``targets``, the texts under the loss mask."""
    written = F.slice(F.split("text", CLOSE), F.col("repeated_turns").cast("int") + 1, (F.col("turns") - F.col("repeated_turns")).cast("int"))
    turns = F.transform(
        written,
        lambda turn: F.struct(
            unescape(F.regexp_extract(turn, r"(?s)^<turn ([^>]*)>", 1)).alias("role"),
            unescape(F.regexp_extract(turn, r"(?s)^<turn [^>]*>(.*)$", 1)).alias("text"),
        ),
    )
    targets = F.transform("loss", lambda span: unescape(F.substring(F.col("text"), span["start"] + 1, span["length"])))
    return windows.withColumns({"new_turns": turns, "targets": targets})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation with what its windows hold, read back from their text.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn in order;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask; ``formatted_chars``
    all windows. A digest needs its conversation's text in one row.
    """
    lines = F.transform("new_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read_windows(windows).select(
        "conv_id", "window_no", F.size("new_turns").alias("n"), F.length("text").alias("chars"),
        F.array_join(lines, "").alias("all_turns"), F.array_join("targets", "").alias("all_targets"),
    )
    grouped = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window_no", "all_turns", "all_targets"))).alias("parts"),
    )
    said, learned = F.array_join("parts.all_turns", ""), F.array_join("parts.all_targets", "")
    return grouped.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
