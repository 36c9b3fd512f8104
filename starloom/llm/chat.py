"""Format conversations for training and compute their loss masks, treating the chat template as a black box.

A template is any function from a list of turns to a string. It is called on successively longer prefixes of the
conversation, and the text each call appends is that turn's span. The turn's content is located by substituting two
different probe strings and diffing the output. If an output doesn't extend the previous one, the template rewrites
history; this is flagged, and the content spans are located in the final output instead.
"""

import functools
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from starloom.llm.blocks import with_kernel_columns
from starloom.operators.ordered import scan_groups, sum_before
from starloom.operators.skew import find_hot_keys

MAX_TURNS = 128
CONTEXT_TURNS = 16

# Block size is estimated from the turn count here: about 4,000 turns, or 100 short conversations.
_BLOCK_BYTES = 2**15
_PROBE_TEXTS = ("A", "B")
_FORMATTED_SCHEMA = """
    text string, rewrites_history boolean, breaks_at_cut boolean,
    turns array<struct<role: string, start: int, stop: int, text_start: int, text_stop: int, in_loss: boolean>>
"""


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class MarkerTemplate:
    """A parseable template that renders each turn as `opening`, role, `separator`, text, `closing` and a newline.

    Roles and texts are escaped so that content can't be mistaken for a marker: backslashes are doubled, and a
    backslash is inserted after the first character of any marker.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self._markers}
        suffixes = [marker[1:] for marker in self._markers]
        if (
            not all(suffixes)
            or "\\" in first_chars
            or {"\\", "\n", *first_chars} & set("".join(suffixes))
        ):
            raise ValueError(
                "markers need two characters, no backslash or line feed, and none's first further on"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            f"{self.opening}{self.escape(role)}{self.separator}{self.escape(text)}{self.closing}\n"
            for role, text in turns
        )

    def escape(self, content: str) -> str:
        content = content.replace("\\", "\\\\")
        for marker in self._markers:
            content = content.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return content

    def unescape(self, content: str) -> str:
        return re.sub(r"\\(.)", r"\1", content)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text back into turns, using only the markers."""
        pattern = "(.*?)".join(map(re.escape, self._markers))
        return [
            Turn(*map(self.unescape, groups))
            for groups in re.findall(pattern, formatted, re.DOTALL)
        ]


DEFAULT_TEMPLATE = MarkerTemplate()


def format_conversations(
    messages: DataFrame,
    template: Template = DEFAULT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one output row per `conv_id` and `part`.

    Conversations are split into parts of `max_turns` turns, numbered from 0. No turn is dropped, and no single task
    has to hold a very large conversation. Each part is rendered with the last `CONTEXT_TURNS` turns of the previous
    part as context, so that the template's header isn't repeated. The output columns are:

    - `text`: the text that the part appends to the template's output;
    - `rewrites_history`: whether the template rewrites history in the part or its context;
    - `breaks_at_cut`: whether the output fails to continue from the previous part. Either history is rewritten, in
      which case the part is rendered without context, or its text depends on the context length, e.g. when turns
      are numbered. Such conversations need a larger `max_turns`. A dependency only on turns before the context
      can't be detected;
    - `turns`: each turn's `role`, its span `start`, `stop` (null if history is rewritten), its content span
      `text_start`, `text_stop` (null if the template omits the content), and whether the content is `in_loss`.
      Spans are half-open, zero-based code point offsets.

    Null roles and texts are treated as empty. Turns are ordered by `turn` (nulls first), then by role and text, and
    duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored.
    """
    content_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in Turn._fields
    ]
    turns_df = messages.select("conv_id", "turn", *content_cols)
    hot_keys = find_hot_keys(turns_df, "conv_id")
    numbered_df = scan_groups(
        turns_df,
        "conv_id",
        ["turn", "role", "text"],
        hot_keys,
        position=sum_before(lit(1)),
    )
    part = expr(f"position div {max_turns}")
    is_next_part_context = col("position") % max_turns >= max_turns - CONTEXT_TURNS
    exploded_df = numbered_df.withColumn(
        "part", explode(sequence(part, part + is_next_part_context.cast("long")))
    )
    turn_struct = struct(
        "position", "role", "text", (col("part") > part).alias("is_context")
    )
    parts = exploded_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    parts = parts.where("not element_at(turns, -1).is_context")
    kernel = functools.partial(_format_parts, template, frozenset(loss_roles))
    return with_kernel_columns(
        parts, kernel, _FORMATTED_SCHEMA, "turns", block_bytes=_BLOCK_BYTES
    )


def _format_parts(
    template: Template, loss_roles: frozenset[str], parts: pa.Array
) -> list[list]:
    results = []
    for part in parts.to_pylist():
        turns = [Turn(turn["role"], turn["text"]) for turn in part]
        results.append(
            _format_turns(
                template, loss_roles, turns, sum(turn["is_context"] for turn in part)
            )
        )
    return [*map(list, zip(*results))]


def _format_turns(
    template: Template, loss_roles: frozenset[str], turns: list[Turn], n_context: int
) -> tuple[str, bool, bool, list[tuple]]:
    """Format `turns[n_context:]` as a continuation of the first `n_context` turns."""
    part_turns, spans = turns[n_context:], []
    formatted = template(turns[:n_context]) if n_context else ""
    context_length = len(formatted)
    for index in range(n_context, len(turns)):
        extended = template(turns[: index + 1])
        if not extended.startswith(formatted):
            break
        span = (
            len(formatted),
            len(extended),
            *_find_text_span(template, turns[: index + 1], index, extended),
        )
        spans.append(
            [
                None if offset is None else max(offset - context_length, 0)
                for offset in span
            ]
        )
        formatted = extended
    formatted = formatted[context_length:]

    rewrites_history = len(spans) < len(part_turns)
    if rewrites_history:
        formatted = template(part_turns)
        spans = [
            (None, None, *_find_text_span(template, part_turns, index, formatted))
            for index in range(len(part_turns))
        ]
    # Shorten the context two turns at a time, since a template may require alternating roles.
    is_continuation = not rewrites_history and all(
        template(turns[start:]) == template(turns[start:n_context]) + formatted
        for start in range(2, n_context, 2)
    )
    turn_metadata = [
        (turn.role, *span, turn.role in loss_roles and span[-1] is not None)
        for turn, span in zip(part_turns, spans)
    ]
    return (
        formatted,
        rewrites_history,
        n_context > 0 and not is_continuation,
        turn_metadata,
    )


def _find_text_span(
    template: Template, turns: list[Turn], index: int, formatted: str
) -> tuple[int | None, int | None]:
    """Locate a turn's text in `formatted`, between the prefix and suffix that don't depend on that text."""
    probe_outputs = [
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in _PROBE_TEXTS
    ]
    if all(output == formatted for output in probe_outputs):
        return None, None
    start = min(_common_prefix_length(formatted, output) for output in probe_outputs)
    suffix_length = min(
        _common_prefix_length(formatted[start:][::-1], output[start:][::-1])
        for output in probe_outputs
    )
    return start, len(formatted) - suffix_length


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first[low:middle] == second[low:middle]
            else (low, middle - 1)
        )
    return low
