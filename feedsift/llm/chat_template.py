"""Render canonical conversation turns as training text with a loss mask, and parse that text back."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from feedsift.llm.chat_layouts import TURNS_TYPE
from feedsift.llm.rows import make_batch_udf, with_struct_fields

# Opening and closing markers for each role. Other roles are written by name using the three fallback markers.
BEGIN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
FALLBACK_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Template:
    """Chat template that delimits turns with control strings and prevents message text from injecting them.

    In message text, backslashes are doubled and control strings get a backslash after their first character,
    as in ``<\\/s>``. Every control string in the output therefore comes from the template.
    """

    def __init__(
        self,
        begin_marker: str = BEGIN,
        role_marks: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        fallback_markers: tuple[str, str, str] = FALLBACK_MARKERS,
        trained_roles: Iterable[str] = ("assistant",),
    ):
        self._begin = begin_marker
        self._role_marks = dict(role_marks)
        self._other_marks = fallback_markers
        self._trained_roles = frozenset(trained_roles)
        self._roles = {opening: role for role, (opening, _) in role_marks.items()}
        controls = sorted({begin_marker, *fallback_markers}.union(*role_marks.values()))
        if len({*self._roles, fallback_markers[0]}) <= len(role_marks):
            raise ValueError("Every role needs an opening mark of its own")
        _check_unambiguous(controls)
        self._control = re.compile(f"({'|'.join(map(re.escape, controls))})")

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        return self._control.sub(
            lambda match: match[0][0] + _ESCAPE + match[0][1:],
            text.replace(_ESCAPE, 2 * _ESCAPE),
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return _ESCAPED.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]], is_continuation: bool = False
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the training text and the half-open code point spans of the trained roles' messages.

        The begin marker is omitted if ``is_continuation`` is true.
        """
        prefix = "" if is_continuation else self._begin
        parts, spans, length = [prefix], [], len(prefix)
        for role, text in turns:
            if role in self._role_marks:
                opening, closing = self._role_marks[role]
            else:
                opening = self.escape(role).join(self._other_marks[:2])
                closing = self._other_marks[2]
            parts.append(opening + self.escape(text) + closing)
            if role in self._trained_roles:
                spans.append(
                    (length + len(opening), length + len(parts[-1]) - len(closing))
                )
            length += len(parts[-1])
        return "".join(parts), spans

    def parse(
        self, formatted: str, is_continuation: bool = False
    ) -> list[tuple[str, str]] | None:
        """Parse ``formatted`` into turns, or return None if this template could not have rendered it."""
        parts = self._control.split(
            self._begin + formatted if is_continuation else formatted
        )
        segments = zip(parts[3::2], map(self.unescape, parts[4::2]))
        turns = []
        for marker, text in segments:
            turns.append(
                (self._roles[marker], text)
                if marker in self._roles
                else (text, next(segments, ("", ""))[1])
            )
            next(segments, None)
        return turns if self.render(turns, is_continuation)[0] == formatted else None


def format_conversations(
    conversations: DataFrame, template: Template | None = None
) -> DataFrame:
    """Render ``turns`` and add the training text as ``formatted`` and its loss mask as ``loss_spans``.

    Null roles and texts are treated as empty, and null elements are skipped. Empty ``turns`` render as the begin
    marker alone; null ``turns`` produce nulls. Rows are rendered independently, and empty input gives empty output.

    A row with an integer ``part`` column above 0 continues the previous part. Concatenating the parts of a very
    long conversation therefore gives exactly the same text and mask as rendering it in one row.
    """
    template = template or Template()

    def render_row(turns: list[dict | None] | None, is_continuation: bool) -> tuple:
        if turns is None:
            return None, None
        return template.render(
            [(turn["role"] or "", turn["text"] or "") for turn in turns if turn],
            is_continuation,
        )

    def render_batch(batch: pa.Array, is_continuation: pa.Array) -> dict:
        return dict(
            zip(
                ("formatted", "loss_spans"),
                zip(*map(render_row, batch.to_pylist(), is_continuation.to_pylist())),
            )
        )

    schema = "formatted string, loss_spans array<struct<start: long, end: long>>"
    return with_struct_fields(
        conversations,
        make_batch_udf(render_batch, schema)("turns", _is_continuation(conversations)),
    )


def parse_formatted(
    formatted_df: DataFrame, template: Template | None = None
) -> DataFrame:
    """Parse ``formatted`` and ``loss_spans`` to add ``turns`` and ``loss_text``, the text covered by the loss mask.

    Both columns are unescaped. They are null if the text is null or the template could not have rendered it.
    """
    template = template or Template()

    def parse_row(
        text: str | None, spans: list[dict] | None, is_continuation: bool
    ) -> tuple:
        turns = None if text is None else template.parse(text, is_continuation)
        if turns is None:
            return None, None
        return turns, "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans or ()
        )

    def parse_batch(*columns: pa.Array) -> dict:
        return dict(
            zip(
                ("turns", "loss_text"),
                zip(*map(parse_row, *[column.to_pylist() for column in columns])),
            )
        )

    schema = f"turns {TURNS_TYPE}, loss_text string"
    return with_struct_fields(
        formatted_df,
        make_batch_udf(parse_batch, schema)(
            "formatted", "loss_spans", _is_continuation(formatted_df)
        ),
    )


def _is_continuation(df: DataFrame) -> Column:
    has_part_number = dict(df.dtypes).get("part") in ("int", "bigint")
    return coalesce(col("part") > 0, lit(False)) if has_part_number else lit(False)


def _check_unambiguous(controls: Sequence[str]) -> None:
    """Reject unescapable or overlapping control strings. Overlap would let text and an adjacent marker form one."""
    for control in controls:
        if len(control) < 2 or _ESCAPE in control:
            raise ValueError(
                f"The control string {control!r} needs two characters or more, and no backslash"
            )
        for other in controls:
            suffix_overlaps = any(
                other.startswith(control[start:]) for start in range(1, len(control))
            )
            if suffix_overlaps or (other != control and other in control):
                raise ValueError(
                    f"The control strings {control!r} and {other!r} overlap"
                )
