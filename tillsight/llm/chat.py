"""Chat formatting: records of different layouts become one training format.

A record is a JSON text. Its layout is recognised by a hash of its nested
field paths, which picks the declarative mapping that turns it into canonical
(role, text) turns. Turns are then written with a template whose control
strings cannot occur inside a text: every ``<``, ``|``, ``[`` and backslash of a
text is followed by a backslash, and reading takes these out again. Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _turns(**fields: str) -> str:
    """SQL for one turn per role, with the text that the given SQL makes."""
    return f"array({', '.join(f"named_struct('role', '{role}', 'text', {text})" for role, text in fields.items())})"


#: Layout (field paths as Spark describes them, without types) to the SQL that
#: makes its array of (role, text) from ``record``.
LAYOUTS = {
    "OBJECT<role, text>": "array(named_struct('role', record.role, 'text', record.text))",
    "OBJECT<content, role>": "array(named_struct('role', record.role, 'text', record.content))",
    "OBJECT<prompt, response>": _turns(user="record.prompt", assistant="record.response"),
    "OBJECT<completion, prompt>": _turns(user="record.prompt", assistant="record.completion"),
    "OBJECT<instruction, output>": _turns(user="record.instruction", assistant="record.output"),
    "OBJECT<input, instruction, output>": _turns(
        user="concat_ws('\n', record.instruction, nullif(record.input, ''))", assistant="record.output"
    ),
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": (
        "transform(record.messages, m -> named_struct('role', m.role, 'text', m.content))"
    ),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": (
        "transform(record.conversations, m -> named_struct('role',"
        " case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end, 'text', m.value))"
    ),
}
#: The fields that the mappings read.
FIELDS = """role string, text string, content string, prompt string, response string, completion string,
    instruction string, input string, output string, messages array<struct<role:string,content:string>>,
    conversations array<struct<`from`:string,value:string>>"""
#: Fields that may hold lists of objects.
NESTED = ("conversations", "messages")
#: Spark's JSON reader gives up on strings over 20 million characters unless told otherwise.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def fingerprint(paths: Column) -> Column:
    """A 64-bit hash of a record's nested field paths."""
    return F.xxhash64(paths)


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of its values."""
    leaf = r": (?!ARRAY|OBJECT)[A-Z_]+(\(\d+,\s?\d+\))?"
    return F.regexp_replace(F.schema_of_variant(record), leaf, "")


def long_record_paths(record: Column) -> Column:
    """The same description for records that are too long for a variant; null for what is no JSON object."""
    lists = F.from_json(record, ", ".join(f"{n} array<map<string,string>>" for n in NESTED), ANY_LENGTH)
    described = lambda name: F.concat(name, F.lit(": ARRAY<OBJECT<"), F.array_join(_keys(F.when(name == NESTED[0], lists[NESTED[0]]).otherwise(lists[NESTED[1]])), ", "), F.lit(">>"))
    is_list = lambda name: F.coalesce(*[F.when((name == n) & lists[n].isNotNull(), F.lit(True)) for n in NESTED], F.lit(False))
    fields = F.transform(F.array_sort(F.json_object_keys(record)), lambda name: F.when(is_list(name), described(name)).otherwise(name))
    return F.concat(F.lit("OBJECT<"), F.array_join(fields, ", "), F.lit(">"))


def _keys(objects: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.transform(objects, F.map_keys))))


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``layout`` (the fingerprint) and ``turns``, an array of (role, text).

    Null roles and texts become empty. ``turns`` is null where the record is
    null, is no JSON or has an unknown layout, so that such rows can be listed.
    """
    paths = F.coalesce(field_paths(F.try_parse_json(record_col)), long_record_paths(F.col(record_col)))
    known = records.withColumn("layout", F.when(paths.isNotNull(), fingerprint(paths)))
    known = known.withColumn("_record", F.from_json(record_col, FIELDS, ANY_LENGTH))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for paths, mapping in LAYOUTS.items():
        fits = F.col("layout") == fingerprint(F.lit(paths))
        turns = F.when(fits, F.expr(mapping.replace("record.", "_record."))).otherwise(turns)
    filled = F.transform(
        turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    )
    return known.withColumn("turns", filled).drop("_record")


def unreadable_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """The records that add no turns: no JSON, or of an unknown layout. Nulls are not listed."""
    return canonical_turns(records, record_col).where(F.col("turns").isNull() & F.col(record_col).isNotNull()).select(records.columns)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"[<|\[\\]", r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<|\[\\])\\", "$1")


def segments(turns: Column, learnt_role: str = "assistant") -> Column:
    """The formatted conversation as (text, learn) segments in order.

    Joined, the texts are the training text; ``learn`` is its loss mask, true
    for the texts of ``learnt_role`` alone, without their markers.
    """
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    mark = lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(CLOSE))
    turn = lambda t: F.array(
        part(mark(t), F.lit(False)), part(escaped(t["text"]), t["role"] == learnt_role), part(F.lit(END), F.lit(False))
    )
    return F.flatten(F.transform(turns, turn))


def parsed(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    blocks = F.filter(F.split(text, r"<\|end\|>"), lambda b: b != "")
    cut = lambda b: F.instr(b, CLOSE)
    return F.transform(
        blocks,
        lambda b: F.struct(
            unescaped(F.substring(b, F.lit(len(OPEN) + 1), cut(b) - len(OPEN) - 1)).alias("role"),
            unescaped(F.substring(b, cut(b) + len(CLOSE), F.length(b))).alias("text"),
        ),
    )


def format_conversations(records: DataFrame, id_col: str, order_col: str, record_col: str = "record") -> DataFrame:
    """One row per conversation: its id and its ``segments``.

    Records of one conversation are put in order by ``order_col`` (nulls
    first, ties by role, then text); equal rows are separate turns. Records
    of unknown layout add no turns; ``unreadable_records`` lists them. An empty table gives an empty table.
    """
    turn = F.expr("transform(turns, (t, i) -> struct(_order as place, i as part, t.role as role, t.text as text))")
    turns = canonical_turns(records.select(F.col(id_col), F.col(order_col).alias("_order"), F.col(record_col).alias("record")))
    return (
        turns.withColumn("_turns", turn)
        .groupBy(id_col)
        .agg(F.sort_array(F.flatten(F.collect_list("_turns"))).alias("turns"))
        .select(id_col, segments(F.col("turns")).alias("segments"))
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """Describe formatted conversations by what their segments say alone."""
    texts = lambda some: F.array_join(F.transform(some, lambda s: s["text"]), "")
    learnt = unescaped(texts(F.filter("segments", lambda s: s["learn"])))
    turns = F.transform(parsed(F.col("_formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        conversations.withColumns({"_formatted": texts(F.col("segments")), "_learnt": learnt})
        .withColumn("_turns", turns)
        .select(
            *[c for c in conversations.columns if c != "segments"],
            F.size("_turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
            F.length("_learnt").cast("long").alias("loss_chars"),
            F.sha2("_learnt", 256).alias("loss_sha256"),
            F.length("_formatted").cast("long").alias("formatted_chars"),
        )
    )
