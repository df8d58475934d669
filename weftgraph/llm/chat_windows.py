r"""Chat formatting into windows of a token budget, with a loss mask.

A turn is written as ``### role``, a line break, its text and ``</turn>``.
Control strings inside texts are broken by a backslash, and backslashes are
doubled, so taking one backslash off each pair or sign undoes it exactly.

Prefix sums of the turns' token counts divide a conversation into stripes; the
turns of a stripe make a window, and a turn that crosses from one stripe to the
next has a window of its own.  No turn is cut.  Each window starts with the
system turn and repeats some of the turns before it; the loss mask covers each
assistant text once, where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
HEAD = "### "
#: Tokens that the format itself adds to a turn.
TURN_TOKENS = 4


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "#(?=##)", r"#\\")  # in longer runs of # too


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_count(text: Column) -> Column:
    """An estimate: words and single punctuation marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``conv_id, window, text, new_from, loss`` from ``conv_id, turn, role, text``.

    ``window`` rises within a conversation, with gaps.  ``new_from`` is the
    length of the repeated part (system turn and history); ``loss`` lists the
    spans ``start, length`` of new assistant texts, in code points from 0.
    A window holds at most ``budget`` tokens unless one turn or the system turn
    alone needs more; it repeats at most ``history`` tokens of earlier turns.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows stay.  Null roles and texts are written as empty ones, and rows with a
    null ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    head = F.concat(F.lit(HEAD), F.url_encode(role), F.lit("\n"))
    lines = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), head.alias("head"), escaped(text).alias("body"))
    lines = lines.withColumn("tokens", token_count(F.col("text")) + TURN_TOKENS)

    whole = Window.partitionBy("conv_id")
    upto = whole.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.select(
        "*",
        F.row_number().over(whole.orderBy("turn", "role", "text")).alias("seq"),
        (F.sum("tokens").over(upto) - F.col("tokens")).alias("before"),
        ((F.col("role") == "system") & (F.sum(F.when(F.col("role") == "system", 1).otherwise(0)).over(upto) == 1)).alias("is_system"),
    )
    piece = F.concat("head", "body", F.lit(END))
    lines = lines.select(
        "*",
        F.coalesce(F.max(F.when(F.col("is_system"), piece)).over(whole), F.lit("")).alias("system"),
        F.coalesce(F.max(F.when(F.col("is_system"), F.col("tokens"))).over(whole), F.lit(0)).alias("reserved"),
    )
    stripe = F.greatest(F.lit(budget - history) - F.col("reserved"), F.lit(1))
    first, last = F.floor(F.col("before") / stripe), F.floor((F.col("before") + F.col("tokens") - 1) / stripe)
    lines = lines.withColumn("window", 2 * first + (first != last).cast("bigint"))
    start = F.min("before").over(Window.partitionBy("conv_id", "window"))
    # A turn is history for the windows that start soon after its end.
    near = whole.orderBy("before").rangeBetween(0, history)
    lines = lines.withColumn("starts", start).withColumn("later", F.collect_set(F.struct("window", "starts")).over(near))
    repeats = F.transform(
        F.filter("later", lambda w: ~F.col("is_system") & (w["starts"] >= F.col("before") + F.col("tokens"))),
        lambda w: F.struct(w["window"].alias("window"), F.lit(False).alias("new")),
    )
    placed = lines.select(
        "conv_id", "seq", "role", "head", "body", "system", "is_system",
        F.explode(F.concat(F.array(F.struct("window", F.lit(True).alias("new"))), repeats)).alias("at"),
    ).select("*", "at.window", "at.new").drop("at")

    inside = Window.partitionBy("conv_id", "window")
    earlier = inside.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("piece", F.concat("head", "body", F.lit(END))).withColumn(
        "lead", F.when(F.max("is_system").over(inside), F.lit("")).otherwise(F.col("system"))
    )
    offset = F.length("lead") + F.sum(F.length("piece")).over(earlier) - F.length("piece")
    placed = placed.withColumn("offset", offset)
    target = F.when(
        F.col("new") & (F.col("role") == "assistant"),
        F.struct((F.col("offset") + F.length("head")).alias("start"), F.length("body").cast("bigint").alias("length")),
    )
    made = placed.groupBy("conv_id", "window").agg(
        F.max("lead").alias("lead"),
        F.array_sort(F.collect_list(F.struct("seq", "piece"))).alias("pieces"),
        F.min(F.when(F.col("new"), F.col("offset"))).alias("new_from"),
        F.array_sort(F.collect_list(target)).alias("loss"),
    )
    return made.select("conv_id", "window", F.concat("lead", F.array_join("pieces.piece", "")).alias("text"), "new_from", "loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """Per window, what is new in it: ``turns`` (role, text) and ``targets``, the texts under the mask."""
    new = F.substr("text", F.col("new_from") + 1)
    pieces = F.filter(F.split(new, END), lambda p: p != "")
    turns = F.transform(
        pieces,
        lambda p: F.struct(
            F.url_decode(F.substr(F.substring_index(p, "\n", 1), F.lit(len(HEAD) + 1))).alias("role"),
            unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
        ),
    )
    targets = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    return windows.select("conv_id", "window", F.length("text").alias("chars"), turns.alias("turns"), targets.alias("targets"))


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Format conversations, read them back, and return one row of digests for each.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` covers the texts under the loss mask.  A digest needs
    its conversation's whole text in one row.
    """
    read = read_windows(chat_windows(turns, **options)).select(
        "conv_id", "window", "chars", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join("targets", "").alias("loss"),
    )
    ordered = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum(F.length("loss")).alias("loss_chars"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("windows"),
    )
    return ordered.select(
        "conv_id", "n_turns", F.sha2(F.array_join("windows.turns", ""), 256).alias("turns_sha256"),
        "loss_chars", F.sha2(F.array_join("windows.loss", ""), 256).alias("loss_sha256"), "formatted_chars",
    )
