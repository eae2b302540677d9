"""Chat records of many layouts, converted to turns and formatted for training.

A record is a JSON object. Its layout is recognised by a fingerprint: a hash of its
nested field paths. Each known fingerprint selects a declarative mapping from fields to
turns. Turns are then written with control strings around them; control strings inside a
text (these, and those of other common templates) are escaped by a backslash after their
first character, one more for each that is there already, so that every text can be read
back exactly. All steps are native column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TEXT_START, TURN_END = "<|turn|>", "<|text|>", "<|end|>\n"
_CONTROL = r"(\||/?(?:s>|INST\]))"
#: Records up to this size are always read if they are valid.
READABLE_BYTES = 20_000_000


@dataclass(frozen=True)
class Layout:
    """How one kind of record holds its turns.

    ``items`` names a list of objects with a role and a text field; ``roles`` renames its
    roles. Without it, ``fields`` lists (role, field) pairs, one turn each.
    """

    name: str
    items: str | None = None
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> str:
        """Field paths in the order and form that ``field_paths`` gives them."""
        if self.items:
            inner = ", ".join(sorted((self.role, self.text)))
            return f"OBJECT<{self.items}: ARRAY<OBJECT<{inner}>>>"
        return f"OBJECT<{', '.join(sorted(field for _, field in self.fields))}>"

    def turns(self, record: Column) -> Column:
        """Turns of a parsed record as an array of (role, text)."""
        if not self.items:
            return F.array(
                *[
                    F.struct(
                        F.lit(role).alias("role"),
                        F.coalesce(F.try_variant_get(record, f"$.{field}", "string"), F.lit("")).alias("text"),
                    )
                    for role, field in self.fields
                ]
            )
        kind = f"array<struct<{self.role}: string, {self.text}: string>>"

        def turn(item: Column) -> Column:
            role = item[self.role]
            named = role
            for old, new in self.roles:
                named = F.when(role == old, new).otherwise(named)
            return F.struct(F.coalesce(named, F.lit("")).alias("role"), F.coalesce(item[self.text], F.lit("")).alias("text"))

        return F.transform(F.try_variant_get(record, f"$.{self.items}", kind), turn)


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout(
        "conversations", items="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))
    ),
    Layout("completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("guided completion", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", fields=(("user", "instruction"), ("assistant", "output"))),
)


def field_paths(record: Column) -> Column:
    """Nested field names of a parsed record, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9,]+\))?", "")


def escaped(text: Column) -> Column:
    """Text without control strings; ``unescaped`` restores it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with fingerprint, layout and turns of the JSON column record.

    Records that are null, malformed or of an unknown layout keep their row, with null
    layout and null turns. Null roles and texts become empty. Columns of these names are replaced.

    Spark reads JSON of up to 128 MB with texts of up to 20 million characters. A record of
    more than READABLE_BYTES that it can't read raises an error, as it may well be valid.
    """
    too_large = F.raise_error(F.lit(f"A chat record of more than {READABLE_BYTES} bytes is malformed or too large to read"))
    record = F.coalesce(
        F.try_parse_json("record"), F.when(F.octet_length("record") > READABLE_BYTES, too_large.cast("variant"))
    )
    parsed = records.withColumn("_record", record).withColumn(
        "fingerprint", F.xxhash64(field_paths(F.col("_record")))
    )
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for known in LAYOUTS:
        chosen = F.col("fingerprint") == F.xxhash64(F.lit(known.paths()))
        layout = F.when(chosen, known.name).otherwise(layout)
        turns = F.when(chosen, known.turns(F.col("_record"))).otherwise(turns)
    return parsed.withColumns({"layout": layout, "turns": turns}).drop("_record")


def format_turns(chats: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``chats`` with segments: the formatted conversation in pieces, each marked whether
    training takes its loss there (the texts of ``learn_from``), and formatted, all pieces joined."""

    def pieces(turn: Column) -> Column:
        before = F.concat(F.lit(TURN_START), escaped(turn["role"]), F.lit(TEXT_START))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        )

    segments = F.flatten(F.transform("turns", pieces))
    return chats.withColumn("segments", segments).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    whole = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        halves = F.split(F.substr(part, F.lit(len(TURN_START) + 1)), r"<\|text\|>")
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(whole, turn)


def formatted_digests(records: DataFrame) -> DataFrame:
    """Format chat records (conv_id, record) and describe what can be read back from the result."""
    chats = format_turns(canonical_turns(records))
    read = chats.select(
        "conv_id",
        "layout",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""
        ).alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
