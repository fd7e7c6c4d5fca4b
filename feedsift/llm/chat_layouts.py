"""Normalise conversations from different layouts into canonical turns.

A record's schema is the set of its nested field paths, such as ``messages[].role``, and its
fingerprint is a hash of that set. Each fingerprint is resolved once to a layout: a declarative mapping
from fields to roles and texts. Supporting another dataset only requires declaring a new ``Layout``.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from feedsift.llm.rows import KEY_BYTES, make_batch_udf, with_struct_fields
from feedsift.plans.checkpoints import materialize_with_metrics
from feedsift.plans.joins import broadcast_if_small
from feedsift.plans.ranking import number_rows

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURNS_PER_ROW = 1_000

_ARRAY_WILDCARD = "[]"
_PATH_SEGMENT = re.compile(r"\[\]|[^.\[]+")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class Field(NamedTuple):
    """A reference to the record field that holds a turn's role."""

    path: str


class Turn(NamedTuple):
    """A turn whose text is the values at ``texts`` joined by blank lines. Optional turns are skipped if empty."""

    role: str | Field
    texts: tuple[str, ...]
    optional: bool = False


class ForEach(NamedTuple):
    """The ``turns`` to extract from each element of a list. Their paths are relative to the element."""

    path: str
    turns: tuple[Turn, ...]


class Layout(NamedTuple):
    """Extraction rules for records that contain the path ``requires``. ``aliases`` maps roles to canonical names."""

    name: str
    requires: str
    parts: tuple[Turn | ForEach, ...]
    aliases: Mapping[str, str] = {}


_SYSTEM_TURN = Turn("system", ("system", "system_prompt"), optional=True)

# Layouts of widely used public chat and instruction datasets.
LAYOUTS = (
    Layout("turns", "turns", (ForEach("turns", (Turn(Field("role"), ("text",)),)),)),
    Layout(
        "messages",
        "messages",
        (
            _SYSTEM_TURN,
            ForEach("messages", (Turn(Field("role"), ("content", "content[].text")),)),
        ),
    ),
    Layout(
        "speakers",
        "conversations",
        (_SYSTEM_TURN, ForEach("conversations", (Turn(Field("from"), ("value",)),))),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "parts",
        "contents",
        (_SYSTEM_TURN, ForEach("contents", (Turn(Field("role"), ("parts[].text",)),))),
        {"model": "assistant"},
    ),
    Layout(
        "instruction",
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input", "context")),
            Turn("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "prompt",
        "prompt",
        (
            _SYSTEM_TURN,
            ForEach(
                "history", (Turn("user", ("prompt",)), Turn("assistant", ("response",)))
            ),
            Turn("user", ("prompt",)),
            Turn("assistant", ("completion", "response", "chosen")),
        ),
    ),
    Layout(
        "question",
        "question",
        (
            _SYSTEM_TURN,
            Turn("user", ("context", "question")),
            Turn("assistant", ("answer", "response")),
        ),
    ),
)


def normalize_conversations(
    records: DataFrame,
    json_column: Column | str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Parse ``json_column`` and add ``fingerprint``, ``field_paths``, ``layout`` and ``turns``.

    For typed columns, pass ``to_json(struct(...))``. ``pinned`` overrides the layout for a fingerprint.
    Otherwise, among the layouts whose required path is present, the first matching the most paths is used.

    Null fields are treated as absent, and a missing role or text becomes an empty string. Records with no
    matching layout have null ``layout`` and ``turns``; those that are null or not a JSON object also have
    a null fingerprint. Each row is converted independently.
    """
    convert = partial(_convert_batch, layouts=layouts, pinned=dict(pinned or {}))
    schema = f"fingerprint string, field_paths array<string>, layout string, turns {TURNS_TYPE}"
    return with_struct_fields(records, make_batch_udf(convert, schema)(json_column))


def count_records_by_schema(normalized: DataFrame) -> DataFrame:
    """Count records per schema in the output of :func:`normalize_conversations`, to find schemas that need a layout."""
    return normalized.groupBy("fingerprint", "field_paths", "layout").agg(
        count("*").alias("n_records")
    )


def group_turn_rows(
    turn_rows: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Aggregate per-turn rows (``conv_id, turn, role, text``) into ``conv_id, part, turns``.

    Each conversation becomes one row with a null ``part``. To support any length, conversations with
    more than ``turns_per_row`` turns are instead ordered by a distributed sort and split into parts
    of that size, numbered from 0.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept, and
    rows with a null ``conv_id`` form one conversation. Empty input produces no rows.
    """
    if turns_per_row < 1:
        raise ValueError("A row needs room for at least one turn")
    sortable_turn = struct(isnull("turn"), "turn", struct("role", "text").alias("said"))
    all_turns = turn_rows.select(
        "conv_id", lit(None).cast("long").alias("part"), sortable_turn.alias("turn")
    )

    def aggregate_turns(turns: DataFrame) -> DataFrame:
        return turns.groupBy("conv_id", "part").agg(
            sort_array(collect_list("turn"))["said"].alias("turns")
        )

    long_id = col("conv_id").alias("long_id")
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    oversized_ids = (
        turn_rows.groupBy(long_id)
        .count()
        .filter(col("count") > turns_per_row)
        .select("long_id")
    )
    id_bytes = coalesce(octet_length(col("long_id").cast("string")), lit(0)) + KEY_BYTES
    oversized_ids, (size_bytes,) = materialize_with_metrics(
        oversized_ids, F.sum(id_bytes)
    )
    if not size_bytes:
        return aggregate_turns(all_turns)

    oversized_ids = broadcast_if_small(oversized_ids, size_bytes)
    numbered = number_rows(
        all_turns.join(oversized_ids, join_condition, "left_semi"),
        ["conv_id", "turn"],
        "number",
    ).rows
    start_offsets = broadcast_if_small(
        numbered.groupBy(long_id).agg(F.min("number").alias("first")), size_bytes
    )
    parts = numbered.join(start_offsets, join_condition).withColumn(
        "part", expr(f"(number - first) div {turns_per_row}")
    )
    return aggregate_turns(
        all_turns.join(oversized_ids, join_condition, "left_anti")
    ).union(aggregate_turns(parts))


def field_paths(record: dict) -> list[str]:
    """Return the sorted paths of all non-null values in ``record``."""
    paths, stack = set(), list(record.items())
    while stack:
        path, value = stack.pop()
        if value is not None:
            paths.add(path)
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(path + _ARRAY_WILDCARD, child) for child in value]
    return sorted(map(_replace_lone_surrogates, paths))


def fingerprint(paths: Sequence[str]) -> str:
    """Return a short, stable hash of a schema's field paths."""
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


def _convert_batch(
    texts: pa.Array, layouts: Sequence[Layout], pinned: dict[str, Layout]
) -> dict:
    layout_cache: dict[str, Layout | None] = dict(pinned)
    rows = []
    for record in map(_parse_json, texts.to_pylist()):
        if not isinstance(record, dict):
            rows.append((None, None, None, None))
            continue
        paths = field_paths(record)
        schema_fingerprint = fingerprint(paths)
        if schema_fingerprint not in layout_cache:
            candidates = [layout for layout in layouts if layout.requires in paths]
            layout_cache[schema_fingerprint] = max(
                candidates,
                key=lambda layout: len(_referenced_paths(layout.parts) & {*paths}),
                default=None,
            )
        layout = layout_cache[schema_fingerprint]
        turns = layout and list(_extract_turns(record, layout.parts, layout.aliases))
        rows.append((schema_fingerprint, paths, layout and layout.name, turns))
    return dict(zip(("fingerprint", "field_paths", "layout", "turns"), zip(*rows)))


def _parse_json(text: str | None) -> Any:
    try:
        return json.loads(text or "", parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None


def _referenced_paths(parts: Sequence[Turn | ForEach]) -> set[str]:
    paths = set()
    for part in parts:
        if isinstance(part, ForEach):
            paths |= {
                f"{part.path}{_ARRAY_WILDCARD}.{path}"
                for path in _referenced_paths(part.turns)
            }
        else:
            paths |= {*part.texts, *(part.role if isinstance(part.role, Field) else ())}
    return paths


def _extract_turns(
    record: Any, parts: Sequence[Turn | ForEach], aliases: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    for part in parts:
        if isinstance(part, ForEach):
            for element in _values_at(record, part.path + _ARRAY_WILDCARD):
                yield from _extract_turns(element, part.turns, aliases)
        elif (text := _text_at(record, part.texts)) or not part.optional:
            role = (
                _text_at(record, part.role)
                if isinstance(part.role, Field)
                else part.role
            )
            yield aliases.get(role, role), text


def _text_at(record: Any, paths: Sequence[str]) -> str:
    values = [value for path in paths for value in _values_at(record, path)]
    return _replace_lone_surrogates(
        "\n\n".join(value for value in values if value and isinstance(value, str))
    )


def _values_at(record: Any, path: str) -> list:
    values = [record]
    for segment in _PATH_SEGMENT.findall(path):
        if segment == _ARRAY_WILDCARD:
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return [value for value in values if value is not None]


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON escapes can represent them, but UTF-8 cannot."""
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    )
