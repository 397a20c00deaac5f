"""Conversations as training windows of bounded length.

A conversation that does not fit one window is continued in the next.  The
spans are whole turns, chosen from the running total of turn tokens.  Every
window starts with the system turn and repeats a little of what came before;
the loss mask covers only what no earlier window has shown, so each target is
learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256
#: A cautious count of tokens: a long word has one for every four letters, and so has a mark for each of its signs.
TOKEN = r"\w{1,4}|[^\w\s]"

#: A turn reads ``### role ###``, a new line, the text, ``</turn>`` and a new line.
OPEN, OPENED, CLOSE = "### ", " ###\n", "</turn>\n"
TURN = r"(?s)^### (.*?) ###\n(.*)$"


#: A backslash and a letter stand for each character that can start a mark, so marks never occur inside a text.
ESCAPES = [("\\", "\\b"), ("<", "\\l"), ("#", "\\h")]


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _with_masks(parts: Column, repeated: Column) -> Column:
    """Places of assistant texts in the joined ``parts``, without the first ``repeated`` turns."""

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["head"]
        end = done["at"] + F.length(part["shown"]) - len(CLOSE)
        target = (done["n"] >= repeated) & (part["role"] == "assistant")
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(target, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((done["n"] + 1).alias("n"), (end + len(CLOSE)).alias("at"), spans.alias("spans"))

    empty = F.array().cast("array<struct<start:int,end:int>>").alias("spans")
    return F.aggregate(parts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"), empty), add, lambda done: done["spans"])


def format_windows(conversations: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated`` (how
    many of its first turns an earlier window holds too), ``n_tokens`` and
    ``loss_spans`` (code points, end exclusive).  A window holds at most
    ``budget`` tokens, of which up to ``history`` are repeated turns; a single
    turn that is longer stands alone after the system turn and history.

    The running total of tokens is cut into cells, and a turn belongs to the
    cell in which it begins.  Cells are shorter than the room of a window by the
    longest turn that may begin in them, so the last one always fits.
    A turn that needs more than half of the room gets a window to itself.

    Rows are read by ``turn``, nulls first; rows that repeat a turn are all
    kept, ordered by role and text.  A null role or text counts as empty, and
    rows without ``conv_id`` form one conversation.
    """
    rows = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(OPENED))
    rows = (
        rows.withColumn("number", F.row_number().over(ordered))
        .withColumn("system", (F.col("number") == 1) & (F.col("role") == "system"))
        .withColumn("head", head)
        .withColumn("shown", F.concat("head", escaped(F.col("text")), F.lit(CLOSE)))
        .withColumn("tokens", F.regexp_count("shown", F.lit(TOKEN)))
        .withColumn("part", F.struct("number", "role", F.length("head").alias("head"), "shown", "tokens"))
    )
    own = F.when(F.col("system"), 0).otherwise(F.col("tokens")).cast("long")
    rows = rows.withColumn("until", F.sum(own).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("before", F.col("until") - own)
    rows = rows.withColumn("first", F.first(F.when(F.col("system"), F.col("part"))).over(ordered))
    room = F.greatest(F.lit(budget - history) - F.coalesce("first.tokens", F.lit(0)), F.lit(1))
    recent = F.collect_list("part").over(whole.orderBy("before").rangeBetween(-history, 0))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("room", room).withColumn("large", own > F.col("room") / 2)
    short = F.when(F.col("large"), 0).otherwise(own)
    rows = (
        rows.withColumn("large_before", F.count_if("large").over(so_far))
        .withColumn("short_before", F.sum(short).over(so_far) - short)
        .withColumn("cell", F.floor(F.col("short_before") / (F.col("room") - F.max(short).over(whole) + 1)))
        .withColumn("recent", recent)
    )
    windows = rows.groupBy("conv_id", "large_before", "large", "cell").agg(
        F.array_sort(F.collect_list("part")).alias("fresh"),
        F.min_by("recent", "number").alias("recent"),
        F.min_by("first", "number").alias("first"),
        F.min("number").alias("number"),
    )
    earlier = F.filter("recent", lambda p: (p["number"] < F.col("number")) & (p["number"] > F.coalesce("first.number", F.lit(0))))
    opening = F.when(F.col("first").isNotNull() & (F.col("number") > 1), F.array("first"))
    repeated = F.concat(F.coalesce(opening, F.slice("fresh", 1, 0)), F.array_sort(earlier))
    windows = windows.withColumn("repeated", repeated).withColumn("parts", F.concat("repeated", "fresh"))
    return windows.select(
        "conv_id",
        (F.row_number().over(whole.orderBy("number")) - 1).alias("window"),
        F.array_join(F.transform("parts", lambda p: p["shown"]), "").alias("text"),
        F.size("repeated").alias("n_repeated"),
        F.aggregate("parts", F.lit(0), lambda n, p: n + p["tokens"]).alias("n_tokens"),
        _with_masks(F.col("parts"), F.size("repeated")).alias("loss_spans"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted ``windows`` hold, one row per conversation.

    ``n_turns`` and ``turns`` (role, new line, text, new line for each turn)
    leave out repeated turns; ``loss`` joins all text under the loss masks;
    ``formatted_chars`` is the length of all windows.
    """
    turns = F.slice(F.split("text", CLOSE, -1), F.col("n_repeated") + 1, F.size(F.split("text", CLOSE, -1)))
    turns = F.filter(turns, lambda turn: turn != "")
    part = lambda turn, group: unescaped(F.regexp_extract(turn, TURN, group))
    plain = F.transform("fresh", lambda turn: F.concat(part(turn, 1), F.lit("\n"), part(turn, 2), F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.withColumn("fresh", turns).select(
        "conv_id",
        F.struct("window", F.array_join(plain, "").alias("turns"), F.array_join(masked, "").alias("loss")).alias("read"),
        F.size("fresh").alias("n_turns"),
        F.length("text").alias("n_chars"),
    )
    joined = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.array_sort(F.collect_list("read")).alias("read"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    text = lambda field: F.array_join(F.transform("read", lambda r: r[field]), "")
    return joined.select("conv_id", "n_turns", text("turns").alias("turns"), text("loss").alias("loss"), "formatted_chars")
