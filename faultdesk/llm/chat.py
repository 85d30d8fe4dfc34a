"""Format conversations for training using only native Spark expressions.

Each conversation is rendered as one text with a loss mask. With the default template, two user
turns followed by an assistant reply render as::

    <s><|role|>user<|text|>Hi<|next|>Anyone?<|end|><|role|>assistant<|text|>Hello<|end|></s>
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.llm.arrays import bind_once, prefix_sum, generate_array
from faultdesk.operators.keyed import join_salted
from faultdesk.operators.ordered import with_global_row_number
from faultdesk.sources.scratch import materialize

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format markers, plus reserved control tokens that are escaped to prevent injection.

    In roles and texts, the first character of a control token is escaped as ``&#code;``, as is the
    ampersand of any existing escape sequence of this kind. All other characters are unchanged.
    """

    conversation_start: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    next_turn: str = "<|next|>"
    message_end: str = "<|end|>"
    conversation_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        markers = self._markers()
        first_chars = {marker[:1] for marker in markers}
        has_prefix_overlap = sum(
            a.startswith(b) for a in markers for b in markers
        ) > len(markers)
        if has_prefix_overlap or any(
            first_chars & set(marker[1:]) for marker in markers
        ):
            raise ValueError("Markers must not be able to overlap")
        if any(token[:1] in "&#;0123456789" for token in (*markers, *self.reserved)):
            raise ValueError(
                "A control string must not begin with a character that escapes use"
            )

    def escape(self, text: Column) -> Column:
        """Escape every control token in the text."""
        escapes = self._escapes()
        tokens = [*self._markers(), *self.reserved, *escapes.values()]
        for first_char, escape in escapes.items():
            suffixes = "|".join(
                re.escape(token[1:]) for token in tokens if token[0] == first_char
            )
            text = F.regexp_replace(
                text, f"{re.escape(first_char)}(?={suffixes})", escape
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing ``escape``."""
        for first_char, escape in reversed(self._escapes().items()):
            text = F.replace(text, F.lit(escape), F.lit(first_char))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into the ``role`` and ``text`` of each turn."""

        def parse_turns(parts: Column) -> Column:
            texts = F.split(
                F.substring_index(parts[1], self.message_end, 1),
                re.escape(self.next_turn),
            )
            role = self.unescape(parts[0]).alias("role")
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        messages = F.filter(
            F.split(formatted, re.escape(self.role)), lambda _, i: i > 0
        )
        role_body_pairs = F.transform(
            messages, lambda msg: F.split(msg, re.escape(self.text))
        )
        return F.flatten(F.transform(role_body_pairs, parse_turns))

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text covered by each loss span."""

        # UTF-32 is fixed-width, so a span can be sliced without scanning the text before it. The
        # slice includes the preceding character, since the decoder would strip a leading BOM.
        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = F.substring(
                utf32, 4 * span.start - 3, 4 * (span.end - span.start + 1)
            )
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        utf32 = F.encode(formatted, "UTF-32")
        return bind_once(
            utf32, lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s))
        )

    def _markers(self) -> list[str]:
        return [value for value in vars(self).values() if isinstance(value, str)]

    def _escapes(self) -> dict[str, str]:
        first_chars = ["&", *(token[0] for token in (*self._markers(), *self.reserved))]
        return {char: f"&#{ord(char)};" for char in first_chars}


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` rows as a training text per conversation.

    The output columns are ``conv_id``, ``part``, ``n_parts``, ``formatted``, ``n_messages`` and
    ``loss_spans``. Consecutive turns with the same role are merged into one message. The spans
    (``start`` and exclusive ``end``, in code points) cover exactly the texts of ``trained_roles``.

    A conversation with at most ``turns_per_part`` turns produces a single part 0, regardless of
    turn numbering. A longer one is split into parts of that size, even if its rows are all
    duplicates, and the parts are formatted by different tasks. This keeps a single task from
    collecting an oversized conversation, without dropping any turns.

    Null roles and texts are treated as empty strings, and long texts are not truncated. Null turn
    numbers sort last, and ties are broken by role and text. Duplicate rows are kept as separate
    turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """
    text_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    df = turns_df.select("conv_id", F.isnull("turn"), "turn", *text_cols).toDF(
        "conv_id", *_TURN_ORDER
    )
    keys = ["conv_id", "part", "n_parts"]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    grouped_df = (
        _assign_parts(df, turns_per_part)
        .groupBy(*keys)
        .agg(sorted_turns.alias("turns"))
    )
    messages = _merge_turns(F.col("turns"), template, trained_roles)
    rendered = bind_once(messages, lambda merged: _render_messages(merged, template))
    rendered_once = F.explode(F.array(rendered)).alias("rendered")
    return grouped_df.select(*keys, rendered_once).select(*keys, "rendered.*")


def _assign_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's ``n_parts``.

    Counting turns reads only the conversation IDs. Only oversized conversations go through a
    global sort, so that they can be split by row number.
    """
    key = ["conv_id"]
    oversized_df = materialize(
        df.groupBy(key).count().filter(F.col("count") > part_size).select(key)
    )
    single_part_df = df.selectExpr("*", "0L AS part", "1L AS n_parts")
    if oversized_df.isEmpty():
        return single_part_df
    oversized_turns_df = join_salted(df, oversized_df, key, "left_semi")
    numbered_df = with_global_row_number(
        oversized_turns_df, [*key, *_TURN_ORDER], "serial"
    )
    offsets_df = numbered_df.groupBy(key).agg(
        F.min("serial").alias("opening"),
        F.ceil(F.count("*") / part_size).alias("n_parts"),
    )
    multi_part_df = join_salted(numbered_df, materialize(offsets_df), key).selectExpr(
        *df.columns, f"(serial - opening) DIV {part_size} AS part", "n_parts"
    )
    return join_salted(single_part_df, oversized_df, key, "left_anti").unionByName(
        multi_part_df
    )


def _merge_turns(
    turns: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Merge sorted turns into messages with a ``role``, a ``trained`` flag and ``texts``.

    Aggregates over the positions where the role changes, collecting the turns since the previous
    boundary into one message.
    """
    positions = F.sequence(F.lit(1), F.size(turns))
    boundaries = F.filter(
        positions, lambda i: ~F.get(turns, i).role.eqNullSafe(turns[i - 1].role)
    )

    def add_message(messages: Column, end: Column) -> Column:
        start = F.coalesce(F.try_element_at(messages, F.lit(-1)).end, F.lit(0))
        message = F.struct(
            template.escape(turns[start].role).alias("role"),
            turns[start].role.isin(*trained_roles).alias("trained"),
            generate_array(start, end, lambda i: template.escape(turns[i].text)).alias(
                "texts"
            ),
            end.alias("end"),
        )
        return F.array_append(messages, message)

    empty = F.array().cast(
        "array<struct<role:string,trained:boolean,texts:array<string>,end:int>>"
    )
    return F.aggregate(boundaries, empty, add_message)


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as concatenated segments, deriving loss spans from cumulative lengths."""

    def make_segment(text: Column | str, trained: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(trained).alias("trained"))

    def build_message_segments(message: Column) -> Column:
        header = F.concat(F.lit(template.role), message.role, F.lit(template.text))

        def build_turn_segments(text: Column, i: Column) -> Column:
            prefix = F.when(i == 0, header).otherwise(template.next_turn)
            return F.array(make_segment(prefix), make_segment(text, message.trained))

        body = F.flatten(F.transform(message.texts, build_turn_segments))
        return F.array_append(body, make_segment(template.message_end))

    def concat_segments(segments: Column) -> Column:
        def compute_loss_spans(offsets: Column) -> Column:
            def get_span(segment: Column, i: Column) -> Column:
                bounds = F.struct(
                    offsets[i].alias("start"), offsets[i + 1].alias("end")
                )
                return F.when(segment.trained, bounds)

            return F.array_compact(F.transform(segments, get_span))

        lengths = F.transform(segments, lambda segment: F.length(segment.text))
        return F.struct(
            F.concat_ws("", segments.text).alias("formatted"),
            F.size(messages).cast("long").alias("n_messages"),
            bind_once(prefix_sum(lengths), compute_loss_spans).alias("loss_spans"),
        )

    bos = make_segment(template.conversation_start)
    eos = make_segment(template.conversation_end)
    message_segments = F.flatten(F.transform(messages, build_message_segments))
    return bind_once(
        F.concat(F.array(bos), message_segments, F.array(eos)), concat_segments
    )
