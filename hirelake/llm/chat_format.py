"""Formats conversations into windows of a token budget, with a mask of the text to learn from.

Only DataFrame functions.  A window starts where the next turn no longer fits; only the turns' sizes are gathered to find
these places, never their texts.  A window opens with the conversation's system turn, the turn that its first answer
replies to, and the last turns before it, up to a limit; these are repeated and never learned from again.  Every assistant
turn is a target in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirelake.llm.words import n_words

OPEN, BREAK, CLOSE = "<|turn|>", "\n", "<|end|>"
#: Strings that this or other templates read as control: a backslash after the first character makes them plain text.
CONTROL = r"([<\[])(?=\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
#: Tokens of a window, and of the last turns before its new ones that it repeats.
BUDGET, HISTORY = 512, 128


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def n_tokens(text: Column) -> Column:
    """A token estimate that needs no vocabulary: the words, or a quarter of the characters if that is more."""
    return F.greatest(n_words(text), F.ceil(F.length(text) / 4)) + 3


def _window_starts(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """conv_id, window, place of its first new turn, and repeated: the places of the turns that it repeats."""
    so_far = W.partitionBy("conv_id").orderBy("place")
    sizes = turns.select("conv_id", "place", "role", "tokens", "opens").withColumns({
        "before": F.sum("tokens").over(so_far) - F.col("tokens"), "system": F.max(F.when(F.col("opens"), F.col("tokens"))).over(so_far)})
    asked = F.when((F.col("role") != "assistant") & ~F.col("opens"), F.struct("place", "tokens", "before"))
    sizes = sizes.withColumn("asked", F.when(F.col("role") == "assistant", F.last(asked, ignorenulls=True).over(so_far)))
    # What a window that starts with this turn has left for others, once its system turn and the turn it answers are in.
    system = F.coalesce("system", F.lit(0))
    room = F.greatest(budget - system - F.col("tokens"), F.lit(0))
    far = F.coalesce(F.col("before") - F.col("asked.before") > F.least(F.lit(history), room), F.lit(False))
    apart = F.when(far, F.col("asked.tokens")).otherwise(0)
    sizes = sizes.withColumn("recent", F.least(F.lit(history), F.greatest(room - apart, F.lit(0)))).withColumns({
        "far": far, "full": system + apart + F.col("recent") + F.col("tokens")})
    start = F.struct(F.lit(0).cast("long").alias("used"), F.array().cast("array<int>").alias("starts"))

    def step(state: Column, turn: Column) -> Column:
        fits = (F.size(state["starts"]) > 0) & (state["used"] + turn["tokens"] <= budget)
        used = F.when(fits, state["used"] + turn["tokens"]).when(F.size(state["starts"]) > 0, turn["full"]).otherwise(turn["tokens"])
        return F.struct(used.cast("long").alias("used"), F.when(fits, state["starts"]).otherwise(F.concat(state["starts"], F.array(turn["place"]))).alias("starts"))

    lists = sizes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "tokens", "full"))).alias("sizes"))
    starts = lists.select("conv_id", F.posexplode(F.aggregate("sizes", start, step, lambda s: s["starts"])).alias("window", "place"))
    # Every turn has tokens, so a range of so many tokens holds few turns.
    near = W.partitionBy("conv_id").orderBy("before").rangeBetween(-history, -1)
    last = F.collect_list(F.when(~F.col("opens"), F.struct("place", "before"))).over(near) if history else F.array().cast("array<struct<place:int,before:bigint>>")
    sizes = sizes.withColumn("last", last)
    last = F.transform(F.filter("last", lambda t: F.col("before") - t["before"] <= F.col("recent")), lambda t: t["place"])
    repeated = F.concat(F.when(F.col("system").isNotNull(), F.array(F.lit(1))).otherwise(F.array().cast("array<int>")),
                        F.when(F.col("far"), F.array("asked.place")).otherwise(F.array().cast("array<int>")), last)
    return starts.join(sizes.select("conv_id", "place", repeated.alias("repeated")), ["conv_id", "place"])


def formatted_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of (conv_id, turn, role, text) rows: conv_id, window, text, n_repeated and targets.

    n_repeated counts the turns at the start that an earlier window has, too.  targets lists start and length (in code
    points) of the assistant texts to learn from.  A window with all that it repeats keeps to the budget, unless the system
    turn, an answer and the turn it replies to exceed it by themselves; no turn is cut.  Null texts and roles are empty.
    Turns without a number come first; equal numbers are ordered by role and text.  Repeated rows are turns of their own.
    """
    if not 0 <= history <= budget:
        raise ValueError("history must be between 0 and budget")
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumns({"place": F.row_number().over(order), "tokens": n_tokens(F.col("text"))})
    turns = turns.withColumn("opens", (F.col("place") == 1) & (F.col("role") == "system"))
    starts = _window_starts(turns, budget, history)
    first = turns.join(starts.select("conv_id", "place", "window"), ["conv_id", "place"], "left")
    new = first.withColumn("window", F.max("window").over(W.partitionBy("conv_id").orderBy("place")))
    again = starts.where("window > 0").select("conv_id", "window", F.explode("repeated").alias("place")).join(turns, ["conv_id", "place"])
    columns = ["conv_id", "window", "place", "role", "text"]
    pieces = new.select(*columns, F.lit(True).alias("new")).unionByName(again.select(*columns, F.lit(False).alias("new")))
    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(BREAK))
    pieces = pieces.select("conv_id", "window", F.struct("place", "new", (F.col("role") == "assistant").alias("answer"), head.alias("head"), escaped(F.col("text")).alias("body")).alias("piece"))
    rows = pieces.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))

    def step(state: Column, piece: Column) -> Column:
        at, size = state["at"] + F.length(piece["head"]), F.length(piece["body"])
        target = F.array(F.struct(at.alias("start"), size.alias("length")))
        return F.struct((at + size + len(CLOSE)).alias("at"), F.when(piece["new"] & piece["answer"], F.concat(state["targets"], target)).otherwise(state["targets"]).alias("targets"))

    return rows.select(
        "conv_id", "window", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("text"),
        F.size(F.filter("pieces", lambda p: ~p["new"])).alias("n_repeated"), F.aggregate("pieces", start, step, lambda s: s["targets"]).alias("targets"))


def turns_read(windows: DataFrame) -> DataFrame:
    """Reads windows back: conv_id, window, turns (role and text of those that are new in it) and targets (texts)."""
    marked = F.slice(F.split("text", r"<\|turn\|>"), F.col("n_repeated") + 2, F.length("text"))
    parts = F.transform(marked, lambda t: F.substring(t, F.lit(1), F.length(t) - len(CLOSE)))
    turns = F.transform(parts, lambda t: F.struct(unescaped(F.substring_index(t, BREAK, 1)).alias("role"), unescaped(F.substring(t, F.instr(t, BREAK) + 1, F.length(t))).alias("text")))
    targets = F.transform("targets", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", F.length("text").alias("n_chars"), turns.alias("turns"), targets.alias("targets"))


def conversation_digests(turns: DataFrame, **limits) -> DataFrame:
    """What the windows of each conversation hold when they are read back: digests of its turns and of its targets."""
    read = turns_read(formatted_windows(turns, **limits))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read.select("conv_id", "n_chars", F.size("turns").alias("n"), F.struct("window", said.alias("said"), F.array_join("targets", "").alias("learned")).alias("part"))
    rows = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("n_chars").cast("long").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return rows.select("conv_id", "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"), F.length(joined("learned")).cast("long").alias("loss_chars"),
                       F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
