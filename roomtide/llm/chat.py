"""Format conversations for training, with round-trip validation.

Each turn is rendered and then parsed with the chat template. If the round trip fails, it is retried
at the next escape level, so ordinary text is left unchanged. The assembled text is parsed again and
validated against the source turns. Everything runs as Spark expressions.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.llm.corpus import read_table, text_or_empty

TURNS_PER_PART = 256

VERBATIM, CONTROL_STRINGS, CONTROL_CHARACTERS = ESCAPE_LEVELS = range(3)

_PART_KEYS = ["conv_id", "part"]


def _to_char_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements.items(), text
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar ``(open_role role close_role text close_turn)*``.

    Roles and text must not contain control strings: the three delimiters stripped of whitespace,
    or any ``reserved`` special token. Any character may be escaped as ``&#n;``.
    """

    open_role: str = "<|"
    close_role: str = "|>\n"
    close_turn: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    @property
    def _controls(self) -> list[str]:
        delimiters = (self.open_role, self.close_role, self.close_turn)
        return [control.strip() for control in (*delimiters, *self.reserved)]

    @property
    def _entities(self) -> dict[str, str]:
        """Character-to-entity mapping. ``&`` is escaped first, so it must be unescaped last."""
        return {
            c: _to_char_entity(c)
            for c in ("&", *(control[0] for control in self._controls))
        }

    def escape(self, text: Column, level: int) -> Column:
        """Escape the text at the given level.

        ``VERBATIM`` escapes nothing, ``CONTROL_STRINGS`` escapes the first character of each
        control string, and ``CONTROL_CHARACTERS`` escapes those characters and ``&`` everywhere.
        """
        controls = {
            control: _to_char_entity(control[0]) + control[1:]
            for control in self._controls
        }
        return _replace_all(text, ({}, controls, self._entities)[level])

    def unescape(self, text: Column) -> Column:
        return _replace_all(
            text, {entity: c for c, entity in reversed(self._entities.items())}
        )

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.open_role), role, F.lit(self.close_role))

    def _parse_turn(self, chunk: Column) -> Column:
        rest = F.substr(chunk, F.lit(len(self.open_role) + 1))
        fields = F.split(rest, re.escape(self.close_role), 2)
        has_control = F.exists(
            fields, lambda f: f.rlike("|".join(map(re.escape, self._controls)))
        )
        is_valid = (
            chunk.startswith(self.open_role)
            & rest.contains(self.close_role)
            & ~has_control
        )
        role, text = (self.unescape(F.get(fields, index)) for index in range(2))
        return F.when(is_valid, F.struct(role.alias("role"), text.alias("text")))

    def parse(self, rendered: Column) -> Column:
        """Parse into an array of ``(role, text)`` structs, with null for each malformed turn."""
        chunks = F.split(rendered, re.escape(self.close_turn))
        turns = F.transform(
            F.slice(chunks, 1, F.size(chunks) - 1), lambda c: self._parse_turn(c)
        )
        is_complete = rendered.endswith(self.close_turn)
        return F.when(is_complete, turns).otherwise(F.array_append(turns, None))


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``header``, ``body`` and ``level``, using the lowest escape level that round-trips."""

    def try_render(level: int) -> Column:
        header = template.header(template.escape(F.col("role"), level))
        body = template.escape(F.col("text"), level)
        parsed = template.parse(F.concat(header, body, F.lit(template.close_turn)))
        fields = header.alias("header"), body.alias("body"), F.lit(level).alias("level")
        return F.when(parsed == F.array(F.struct("role", "text")), F.struct(*fields))

    error = F.raise_error("the template cannot escape one of the turns")
    rendered = turns.withColumn(
        "rendering", F.coalesce(*map(try_render, ESCAPE_LEVELS), error)
    )
    return rendered.select(*turns.columns, "rendering.*")


def _turn_hash(turn: Column) -> Column:
    return F.xxhash64(turn["role"], turn["text"])


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows into one row per ``conv_id`` and ``part``.

    ``formatted`` is the rendered text. ``loss_spans`` holds the zero-based ``start`` and the
    ``length``, in code points, of each ``loss_role`` message. ``escape_level`` is the highest level
    used. Each part covers ``turns_per_part`` turn numbers, so a conversation does not have to fit
    in a single row or task. Concatenating the parts in order gives the full conversation.

    A null role or text is treated as empty. Rows with the same ``turn`` are all kept, ordered by
    role and text, and null turns sort last. Rows with a null ``conv_id`` form one conversation.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    source = turns.select(
        "conv_id",
        F.call_function("div", turn, F.lit(turns_per_part)).alias("part"),
        turn.alias("turn"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    rendered = _render_turns(source, template)
    # To reduce shuffle size, keep the text only for escaped turns. Otherwise it equals the body.
    pruned = rendered.withColumns(
        {
            "source_hash": _turn_hash(F.struct("role", "text")),
            "text": F.when(F.col("level") != VERBATIM, F.col("text")),
        }
    )
    window = Window.partitionBy(*_PART_KEYS).orderBy(
        "turn", "role", F.coalesce("text", "body")
    )
    tail_length = F.length("body") + len(template.close_turn)
    end = F.sum(F.length("header") + tail_length)
    with_offsets = pruned.withColumn(
        "start",
        end.over(window.rowsBetween(Window.unboundedPreceding, 0)) - tail_length,
    )

    turn_text = F.concat("header", "body", F.lit(template.close_turn)).alias("piece")
    span = F.when(
        F.col("role") == loss_role, F.struct("start", F.length("body").alias("length"))
    )
    parts = with_offsets.groupBy(*_PART_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("start", turn_text, "source_hash"))).alias(
            "turns"
        ),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
        F.max("level").alias("escape_level"),
    )
    parts = parts.withColumn("formatted", F.array_join("turns.piece", ""))
    parsed_hashes = F.transform(template.parse(F.col("formatted")), _turn_hash)
    validated = F.when(
        parsed_hashes == F.col("turns.source_hash"), F.col("formatted")
    ).otherwise(
        F.raise_error("a formatted conversation does not parse back to its turns")
    )
    return parts.select(
        *_PART_KEYS, validated.alias("formatted"), "loss_spans", "escape_level"
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add each part's parsed ``turns`` and the unescaped ``loss_text`` from its loss spans."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.col("formatted").substr(span["start"] + 1, span["length"])
        )

    return formatted.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span), ""),
        }
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per formatted conversation, for auditing an export.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. Digests cannot
    be computed part by part, so multi-part conversations are concatenated before hashing.
    """
    line_feed = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], line_feed, t["text"], line_feed)
    )
    is_split = F.count("*").over(Window.partitionBy("conv_id")) > 1
    split_parts = formatted.select(*_PART_KEYS, is_split.alias("is_split")).filter(
        "is_split"
    )
    is_single_part = F.col("is_split").isNull() & F.col("conv_id").isNotNull()

    def compute_digest(text: Column) -> Column:
        parts = F.collect_list(
            F.when(~is_single_part, F.struct("part", text.alias("text")))
        )
        full_text = F.array_join(F.sort_array(parts)["text"], "")
        return F.coalesce(
            F.max(F.when(is_single_part, F.sha2(text, 256))), F.sha2(full_text, 256)
        )

    return (
        parse_conversations(formatted.join(split_parts, _PART_KEYS, "left"), template)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            compute_digest(F.array_join(lines, "")).alias("turns_sha256"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            compute_digest(F.col("loss_text")).alias("loss_sha256"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, with a loss mask that selects assistant messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
