"""Chat records of many layouts as training text with a loss mask. DataFrame
functions only."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import running_totals, stored, unused_name

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that steer chat models, here or in other common templates: <|...|>,
# <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>. Each gets a backslash after its
# first character.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text without control strings; `unescape` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _string(record: Column, path: Column | str) -> Column:
    return F.try_variant_get(record, path, "string")


def _text(record: Column, path: Column | str) -> Column:
    """The text at `path`: a string, or the texts of a list of parts, one after
    the other. Parts without text, such as images, are left out."""
    def part(p: Column) -> Column:
        plain = F.when(F.try_variant_get(p, "$", "map<string,variant>").isNull(), _string(p, "$"))
        return F.coalesce(_string(p, "$.text"), plain)

    parts = F.try_variant_get(record, path, "array<variant>")
    return F.when(parts.isNull(), _string(record, path)).otherwise(F.array_join(F.transform(parts, part), ""))


@dataclass(frozen=True)
class Layout:
    """Nested field paths that a record must have, and where its turns are: in a
    list of messages with a role and a text each, or in a question, which `input`
    continues after a blank line, and an answer."""

    fields: tuple[str, ...]
    messages: str | None = None
    role: str | None = None
    text: str | None = None
    question: str | None = None
    answer: str | None = None


def listed(messages: str, role: str, text: str) -> Layout:
    return Layout((f"{messages}[].{role}", f"{messages}[].{text}"), f"$.{messages}", f"$.{role}", f"$.{text}")


def answered(question: str, answer: str) -> Layout:
    return Layout((question, answer), question=f"$.{question}", answer=f"$.{answer}")


# A record that fits several has the first one.
LAYOUTS = [
    listed("messages", "role", "content"), listed("conversations", "role", "content"),
    listed("conversations", "from", "value"), listed("messages", "from", "value"),
    answered("instruction", "output"), answered("prompt", "completion"), answered("prompt", "response"), answered("question", "answer"),
    # Lists without messages.
    Layout(("messages",), "$.messages", "$.role", "$.content"), Layout(("conversations",), "$.conversations", "$.role", "$.content"),
]
# Other names of roles.
ROLES = {"human": "user", "gpt": LEARNED_ROLE}
NAMED_OTHERWISE = "$.from"
# Fields are looked at down to this depth: a list's messages, and their parts.
DEPTH = 3


def field_paths(record: Column, depth: int = DEPTH) -> Column:
    """The nested field paths of a record (variant), sorted, each once:
    `messages`, `messages[].role`, `messages[].content[].type`. A path ends with
    `?` where its value is null. Null for what isn't an object."""
    def field(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        own = F.array(F.concat(key, F.when(F.is_variant_null(value), "?").otherwise("")))
        if depth == 1:
            return own
        # A list's own elements, or the value itself.
        values = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
        inner = F.filter(F.transform(values, lambda v: field_paths(v, depth - 1)), lambda found: found.isNotNull())
        mark = F.when(F.try_variant_get(value, "$[0]", "variant").isNull(), ".").otherwise("[].")
        return F.concat(own, F.transform(F.array_distinct(F.flatten(inner)), lambda path: F.concat(key, mark, path)))

    fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
    return F.array_sort(F.flatten(F.transform(fields, field)))


def fingerprint(paths: Column) -> Column:
    """Hash of a record's field paths: records of the same shape share it."""
    return F.xxhash64(paths)


def layout_of(paths: Column, layouts: list[Layout] | None = None) -> Column:
    """The layout (struct) whose fields are among `paths`; null if there is none.
    Further fields don't matter. Layouts whose own fields have values go before
    those with nulls in them; what a message holds may always be null."""
    def fits(layout: Layout, valued: bool) -> Column:
        def has(f: str) -> Column:
            there = F.array_contains(paths, f)
            return there if valued and "[" not in f else there | F.array_contains(paths, f + "?")

        return reduce(lambda a, b: a & b, map(has, layout.fields))

    def places(x: Layout) -> Column:
        return F.struct(*[F.lit(getattr(x, n)).cast("string").alias(n) for n in ("messages", "role", "text", "question", "answer")])

    return F.coalesce(*[F.when(fits(x, valued), places(x)) for valued in (True, False) for x in layouts or LAYOUTS])


def canonical_turns(record: Column, layout: Column) -> Column:
    """The turns (role, text) of a record with that layout; null without one. A
    `system` field comes first, unless it is empty or the messages have it too."""
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def message(m: Column) -> Column:
        role = _string(m, layout["role"])
        other = reduce(lambda rest, r: F.when(role == r[0], r[1]).otherwise(rest), ROLES.items(), role)
        return turn(F.when(layout["role"] == NAMED_OTHERWISE, other).otherwise(role), _text(m, layout["text"]))

    more = F.when(F.length(_text(record, "$.input")) > 0, _text(record, "$.input"))
    question = F.concat_ws("\n\n", _text(record, layout["question"]), more)
    turns = (F.when(layout["messages"].isNotNull(), F.transform(F.try_variant_get(record, layout["messages"], "array<variant>"), message))
             .when(layout["question"].isNotNull(), F.array(turn(F.lit("user"), question), turn(F.lit(LEARNED_ROLE), _text(record, layout["answer"])))))
    system = F.array(turn(F.lit("system"), _text(record, "$.system")))
    return F.concat(F.filter(system, lambda t: (t["text"] != "") & ~F.array_contains(turns, t)), turns)


def format_records(records: DataFrame, record: str = "record", layouts: list[Layout] | None = None) -> DataFrame:
    """`records` with formatted (string) and loss_spans (start, end in code points)
    in place of the variant column `record`.

    Each shape of record gets its layout once, by its fingerprint, in a first pass
    over the column `record`; the table of shapes is written, so that Spark knows
    its size when it joins the records with it.

    The spans are the assistant's texts, which a model learns to write. Null
    roles and texts are empty. A record of unknown layout, or null, has a null
    text and no spans; one without turns has an empty text. Repeated rows stay;
    columns named like the new ones are replaced.
    """
    shape, layout, turns, sizes = [unused_name(records, n) for n in ("shape", "layout", "turns", "sizes")]
    paths = records.select(field_paths(F.col(record)).alias("paths")).distinct()
    shapes = paths.select(fingerprint(F.col("paths")).alias(shape), layout_of(F.col("paths"), layouts).alias(layout))
    shapes = stored(shapes.dropDuplicates([shape]), "record_shapes")

    df = records.withColumn(shape, fingerprint(field_paths(F.col(record)))).join(shapes, shape, "left")
    df = df.withColumn(turns, canonical_turns(F.col(record), F.col(layout)))
    df = df.withColumn(turns, F.transform(turns, lambda t: F.struct(
        (t["role"] == LEARNED_ROLE).alias("learned"), F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"))))
    df = df.withColumn(sizes, F.transform(turns, lambda t: F.length(t["head"]) + F.length(t["text"]) + len(END)))
    ends = F.when(F.size(turns) > 0, F.zip_with(turns, running_totals(F.col(sizes)), lambda t, end: F.struct(
        t["learned"].alias("learned"), (end - len(END) - F.length(t["text"])).alias("start"), (end - len(END)).alias("end"))))
    spans = F.transform(F.filter(ends, lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    df = df.withColumns({"formatted": text, "loss_spans": F.coalesce(spans, F.array().cast("array<struct<start:int,end:int>>"))})
    kept = [c for c in records.columns if c not in (record, "formatted", "loss_spans")]
    return df.select(*[f"`{c}`" for c in kept], "formatted", "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    turns = F.filter(F.split(formatted, END.replace("|", r"\|")), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), TEXT.replace("|", r"\|")))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def records_of_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One record (variant, with a list of messages) per conversation, from a table
    with a row per turn (turn, role, text). Turns with the same number are
    ordered by role and text."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return (rows.groupBy(conversation).agg(messages.alias("messages"))
            .select(conversation, F.to_variant_object(F.struct("messages")).alias("record")))


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Conversations formatted and read back: counts and digests of the turns and
    of what the loss covers."""
    records = stored(records_of_turns(rows), "chat_records")
    df = format_records(records).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    df = df.withColumn("loss", F.array_join(learned, ""))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return df.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                     F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                     F.length("formatted").cast("long").alias("formatted_chars"))
