"""Chat formatting in budgeted, turn-aligned windows.

Running sums of turn tokens choose the windows: the token axis of a conversation is divided into equal
strides, turns inside one stride share a window, and a turn that crosses into the next has a window
of its own. No turn is split, and a window exceeds its budget only if a single turn does.

Each later window repeats the conversation's system turn and a limited history, as far as they fit. Repeated turns are
masked, so that every assistant text is a training target exactly once.

A tokenizer never makes more tokens than a text has bytes. That bound keeps every window within its budget, whatever the tokenizer;
callers that have counted the tokens of their turns get fuller windows.

The template is ``<|turn|>role``, a line break, the text and ``<|end|>``. Control strings of this and other common
templates inside a text get a backslash after their first character, which reading takes out again.
Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, END = "<|turn|>", "<|end|>"
#: What may follow "<" or "[" in a control string, such as <|end|>, </s>, [INST] and <<SYS>>.
CONTROL_REST = r"(?=\||/?s>|/?INST\]|/?SYS>)"
#: Tokens that the template may add to a counted text: its marks byte by byte, in case the tokenizer doesn't know them.
TURN_TOKENS = len(TURN) + len(END) + 1


def escape(text: Column) -> Column:
    """Break up control strings, reversibly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL_REST, r"$1$2")


def _role_name(role: Column) -> Column:
    """A role on one line without control characters of the template."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _role(name: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        name = F.replace(name, F.lit(code), F.lit(plain))
    return name


def format_conversations(
    turns: DataFrame, budget: int = 4096, history: int = 1024, history_turns: int = 2, target_role: str = "assistant",
    tokens: str | None = None,
) -> DataFrame:
    """Format conversations, given as rows ``conv_id, turn, role, text``.

    Returns one row per window: ``conv_id``, ``window`` (ascending along the conversation), ``repeated`` (number of
    leading segments that repeat earlier turns) and ``segments``, an array of ``text`` and ``loss`` (whether the
    text is a training target). The window's text is its segments joined.

    ``tokens`` names a column with the number of tokens of each text, escaped by ``escape``. Without it, or where it is null, bytes
    count as tokens. The system turn is left out of a window that only it would take over the budget. Null roles and texts count as empty. Rows of one
    conversation with equal turn numbers are separate turns, ordered by role and text; null turn numbers
    come first. Rows without ``conv_id`` form one conversation. Other columns are not read.
    """
    along = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    counted = F.col(tokens) if tokens else F.lit(None).cast("long")

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def rendered(loss: Column) -> Column:
        head = F.concat(F.lit(TURN), _role_name(F.col("role")), F.lit("\n"))
        return F.array(segment(head, F.lit(False)), segment(F.col("escaped"), loss), segment(F.lit(END), F.lit(False)))

    rows = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), counted.alias("counted"))
        .withColumn("escaped", escape(F.col("text")))
        .withColumn("tokens", F.coalesce("counted", F.octet_length("escaped")) + F.octet_length(_role_name(F.col("role"))) + TURN_TOKENS)
        .withColumn("new", rendered(F.col("role") == target_role))
        .withColumn("old", rendered(F.lit(False)))
        .withColumn("number", F.row_number().over(along))
        .withColumn("end", F.sum("tokens").over(along))
    )
    system = F.when((F.col("number") == 1) & (F.col("role") == "system"), F.struct("tokens", "old"))
    rows = rows.withColumn("system", F.first(system).over(along))
    system_tokens = F.coalesce(F.col("system.tokens"), F.lit(0))
    stride = F.greatest(F.lit(budget - history) - system_tokens, F.lit(1))
    start_stride = F.floor((F.col("end") - F.col("tokens")) / stride)
    rows = rows.withColumn("stride", start_stride).withColumn(
        "crosses", F.floor((F.col("end") - 1) / stride) > start_stride
    )
    # The turns just before this one, as far as they fit; used by the first turn of each window. The turns of a stride leave
    # room for the whole history, one that crosses may not.
    left = F.lit(budget) - system_tokens - F.col("tokens")
    before, room, fits = [], F.when(F.col("crosses"), F.least(F.lit(history), left)).otherwise(history), F.lit(True)
    for back in range(1, history_turns + 1):
        room = room - F.lag("tokens", back).over(along)
        is_system = F.col("system").isNotNull() & (F.col("number") == back + 1)
        fits = fits & F.coalesce((room >= 0) & ~is_system, F.lit(False))
        before.insert(0, F.when(fits, F.lag("old", back).over(along)).otherwise(F.array().cast("array<struct<text:string,loss:boolean>>")))
    fits_system = ~F.col("crosses") | (left >= 0) | (F.col("tokens") > budget)
    kept_system = F.when((F.col("number") > 1) & F.col("system").isNotNull() & fits_system, F.col("system.old")).otherwise(
        F.array().cast("array<struct<text:string,loss:boolean>>")
    )
    rows = rows.withColumn("context", F.concat(kept_system, *before))
    return (
        rows.groupBy("conv_id", "stride", "crosses")
        .agg(
            F.min("number").alias("window"),
            F.min_by("context", "number").alias("context"),
            F.sort_array(F.collect_list(F.struct("number", "new"))).alias("turns"),
        )
        .select(
            "conv_id",
            "window",
            F.size("context").alias("repeated"),
            F.concat("context", F.flatten(F.col("turns.new"))).alias("segments"),
        )
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows' texts.

    Returns one row per conversation: ``conv_id``, ``turns`` (array of ``role`` and ``text``, each turn once, in order),
    ``targets`` (the texts under the loss mask, in order) and ``formatted_chars`` (length of all windows).
    """
    segments = F.col("segments")
    new = F.slice(segments, F.col("repeated") + 1, F.size(segments))
    new_text = F.array_join(F.transform(new, lambda s: s["text"]), "")
    # The text after the last end mark is empty.
    parts = F.split(new_text, r"<\|end\|>")
    parts = F.slice(parts, 1, F.size(parts) - 1)
    head = F.length(F.lit(TURN)) + 1

    def turn(part: Column) -> Column:
        line = F.locate("\n", part) if isinstance(part, str) else F.instr(part, "\n")
        return F.struct(
            _role(F.substring(part, head, line - head)).alias("role"),
            unescape(F.substring(part, line + 1, F.length(part))).alias("text"),
        )

    read = windows.select(
        "conv_id",
        F.struct(
            "window",
            F.transform(parts, turn).alias("turns"),
            F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("targets"),
        ).alias("part"),
        F.aggregate(segments, F.lit(0).cast("long"), lambda n, s: n + F.length(s["text"])).alias("chars"),
    )
    return (
        read.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            F.flatten(F.col("parts.turns")).alias("turns"),
            F.flatten(F.col("parts.targets")).alias("targets"),
            "formatted_chars",
        )
    )
