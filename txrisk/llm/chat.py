"""Format conversations as training texts that parse back into exactly the original turns.

Every rendered text is validated with a round-trip parse. Turns that fail because they contain a control marker or
something resembling an escape sequence are escaped until the round trip succeeds. This prevents turn injection.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from txrisk.llm.tasks import (
    rows_to_batches,
    map_batches,
    batches_to_rows,
    sanitize_text,
)

TURNS_PER_BLOCK = 256
PART_CHARS = 2**20

_PART_KEY_FIELDS = [
    ("conv_id", pa.int64()),
    ("block", pa.int64()),
    ("part", pa.int64()),
]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_FORMATTED_SCHEMA = pa.schema(
    [
        *_PART_KEY_FIELDS,
        ("text", pa.string()),
        ("loss_spans", _SPANS_TYPE),
        ("n_escaped", pa.int64()),
    ]
)
_TURNS_SCHEMA = pa.schema(
    [
        *_PART_KEY_FIELDS,
        ("place", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ChatParseError(ValueError):
    """Raised when a text does not match the chat template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar ``begin turn*``, where each turn's text is wrapped in its role's markers.

    For roles not in ``roles``, the three ``other`` markers delimit the role name and text. Loss is computed on the text
    of ``trained_roles``. A marker inside a text is escaped with a backslash after its first character, which also stops
    a tokenizer from matching it. Sequences that already look escaped get an additional backslash.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Sequence[Turn]) -> tuple[str, int]:
        """Return the text that parses back into ``turns`` and the number of turns that needed escaping."""
        output_turns, escaped_indices = list(turns), set()
        while not self._recovers(text := self._joined(output_turns), turns):
            conflicts = {
                i
                for i, turn in enumerate(turns)
                if not self._recovers(self._joined([output_turns[i]]), [turn])
            }
            if conflicts <= escaped_indices:
                raise ChatParseError(
                    "The markers of this template run into each other."
                )
            escaped_indices |= conflicts
            for i in conflicts:
                output_turns[i] = Turn(*map(self.escape, turns[i]))
        return text, len(escaped_indices)

    def parse(self, text: str) -> list[tuple[Turn, tuple[int, int]]]:
        """Parse ``text`` into turns and the character spans of their content, in one pass without backtracking."""
        markers, turns = self._marker.finditer(text), []

        def read_until(marker: str, start: int) -> tuple[str, re.Match]:
            match = next(markers, None)
            if match is None or match[0] != marker:
                raise ChatParseError(f"Expected {marker} after character {start}.")
            return self.unescape(text[start : match.start()]), match

        unexpected_text, last_marker = read_until(self.begin, 0)
        for opening in markers:
            unexpected_text = (
                unexpected_text or text[last_marker.end() : opening.start()]
            )
            role = self._opened.get(opening[0])
            if opening[0] == self.other[0]:
                role, opening = read_until(self.other[1], opening.end())
                content, last_marker = read_until(self.other[2], opening.end())
            elif role is not None:
                content, last_marker = read_until(self.roles[role][1], opening.end())
            else:
                raise ChatParseError(
                    f"{opening[0]} at character {opening.start()} opens no turn."
                )
            turns.append((Turn(role, content), (opening.end(), last_marker.start())))
        if unexpected_text or last_marker.end() < len(text):
            raise ChatParseError("There is text outside the turns.")
        return turns

    def escape(self, content: str) -> str:
        """Escape all template markers in ``content``."""
        return self._escapable.sub(lambda match: f"{match[0]}\\", content)

    def unescape(self, content: str) -> str:
        """Reverse :meth:`escape`."""
        return (
            self._escaped.sub(lambda match: match[0][0], content)
            if "\\" in content
            else content
        )

    def _joined(self, turns: Sequence[Turn]) -> str:
        def format_turn(role: str, text: str) -> str:
            opening, closing = self.roles.get(role) or (
                f"{self.other[0]}{role}{self.other[1]}",
                self.other[2],
            )
            return f"{opening}{text}{closing}"

        return self.begin + "".join(format_turn(*turn) for turn in turns)

    def _recovers(self, text: str, turns: Sequence[Turn]) -> bool:
        try:
            return [turn for turn, _ in self.parse(text)] == list(turns)
        except ChatParseError:
            return False

    @cached_property
    def _markers(self) -> list[str]:
        return sorted(
            {self.begin, *self.other, *sum(self.roles.values(), ())}, reverse=True
        )

    @cached_property
    def _opened(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.roles.items()}

    @cached_property
    def _marker(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._markers)))

    @cached_property
    def _escapable(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})"
            for marker in self._markers
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(rf"(?:{self._escapable.pattern})\\")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = TURNS_PER_BLOCK,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``text`` with character-level ``loss_spans``.

    A typical conversation produces one row. To avoid skew from very long conversations, each ``block`` of ``block_turns``
    turn numbers is rendered independently, and a new ``part`` starts once the current one reaches ``part_chars``
    characters. Each part parses on its own, and turns are never split. ``n_escaped`` counts the escaped turns.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored.
    """
    turn = col("turn").cast("bigint")
    normalized_df = turns.select(
        col("conv_id").cast("bigint"),
        call_function("div", turn, lit(block_turns)).alias("block"),
        turn,
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_df = normalized_df.repartition("conv_id", "block").sortWithinPartitions(
        *normalized_df.columns
    )
    return map_batches(
        sorted_df,
        partial(_format_batches, template, part_chars),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def parse_turns(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted text into one row per turn, with the turn's position in ``place``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (
            row | {"place": position, **turn._asdict()}
            for row in batches_to_rows(batches, "text")
            for position, (turn, _) in enumerate(template.parse(row["text"]))
        )
        return rows_to_batches(turns, _TURNS_SCHEMA, "text")

    return map_batches(
        formatted_df.select("conv_id", "block", "part", "text"),
        parse_batches,
        from_arrow_schema(_TURNS_SCHEMA),
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests for reconciling the formatted texts with the source.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text under the loss mask. Hashing is sequential, so a conversation's parts are streamed in order.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "part"
    )
    return map_batches(
        sorted_df,
        partial(_digest_batches, template),
        from_arrow_schema(_DIGESTS_SCHEMA),
    )


def _format_batches(
    template: ChatTemplate, part_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_formatted_rows() -> Iterator[dict]:
        for (conv_id, block), rows in groupby(
            batches_to_rows(batches, "text"), itemgetter("conv_id", "block")
        ):
            for part, turns in enumerate(_split_into_parts(rows, part_chars)):
                text, n_escaped = template.render(turns)
                loss_spans = [
                    span
                    for turn, span in template.parse(text)
                    if turn.role in template.trained_roles
                ]
                yield dict(
                    zip(
                        _FORMATTED_SCHEMA.names,
                        (conv_id, block, part, text, loss_spans, n_escaped),
                        strict=True,
                    )
                )

    return rows_to_batches(iter_formatted_rows(), _FORMATTED_SCHEMA, "text")


def _split_into_parts(rows: Iterator[dict], part_chars: int) -> Iterator[list[Turn]]:
    turns, n_chars = [], 0
    for row in rows:
        if n_chars >= part_chars:
            yield turns
            turns, n_chars = [], 0
        turns.append(Turn(row["role"], row["text"]))
        n_chars += len(row["role"]) + len(row["text"]) + 1
    yield turns


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_digest_rows() -> Iterator[dict]:
        for conv_id, parts in groupby(
            batches_to_rows(batches, "text"), itemgetter("conv_id")
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for text, loss_spans in map(itemgetter("text", "loss_spans"), parts):
                serialized_turns = [
                    f"{turn.role}\n{turn.text}\n" for turn, _ in template.parse(text)
                ]
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["stop"]])
                    for span in loss_spans
                )
                turns_hash.update("".join(serialized_turns).encode())
                loss_hash.update(loss_text.encode())
                n_turns += len(serialized_turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield dict(zip(_DIGESTS_SCHEMA.names, values, strict=True))

    return rows_to_batches(iter_digest_rows(), _DIGESTS_SCHEMA, "turns_sha256")
