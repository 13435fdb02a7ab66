"""Normalise JSON records of many layouts into canonical turns, using only built-in Spark functions.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It selects
the ``Layout`` that declares which paths hold the roles and texts. Paths that no layout references
are excluded from the fingerprint, so extra metadata does not change it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.llm.frames import let


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a single turn or, with ``each``, an array with one turn per element.

    The text is the non-empty values at the ``text`` paths, joined by blank lines. The role is the
    constant ``role``, or else the value at ``role_path``, mapped through ``role_names``. In an
    array, paths are relative to the element. An ``optional`` turn is dropped if it has no text.
    """

    text: Sequence[str]
    role: str | None = None
    role_path: str = "role"
    role_names: Mapping[str, str] = field(default_factory=dict)
    each: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        """Return the paths this spec reads, relative to the record root."""
        relative_paths = [*self.text, *([] if self.role else [self.role_path])]
        return {
            f"{self.each}[].{path}" if self.each else path for path in relative_paths
        }


@dataclass(frozen=True)
class Layout:
    """Turn specs for records that have all ``required`` paths; the other paths are optional."""

    name: str
    required: Sequence[str]
    turns: Sequence[TurnSpec]

    def path_sets(self) -> Iterator[tuple[str, ...]]:
        """Yield every sorted set of known paths that a record of this layout may have."""
        optional = sorted(
            set().union(*(spec.paths() for spec in self.turns)) - {*self.required}
        )
        for subset in chain.from_iterable(
            combinations(optional, n) for n in range(len(optional) + 1)
        ):
            yield tuple(sorted([*self.required, *subset]))


_SYSTEM_TURN = TurnSpec(["system"], "system", optional=True)


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    turns = [
        _SYSTEM_TURN,
        TurnSpec(prompt_paths, "user"),
        TurnSpec([response_path], "assistant"),
    ]
    return Layout(name, [prompt_paths[0], response_path], turns)


LAYOUTS = (
    Layout("turn", ["role"], [TurnSpec(["text", "content"])]),
    Layout(
        "messages",
        ["messages[].role"],
        [_SYSTEM_TURN, TurnSpec(["content", "content[].text"], each="messages")],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_TURN,
            TurnSpec(
                ["value"],
                role_path="from",
                role_names={"human": "user", "gpt": "assistant", "bot": "assistant"},
                each="conversations",
            ),
        ],
    ),
    _prompt_response_layout("instruction", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _prompt_response_layout("prompt_response", ["prompt"], "response"),
    _prompt_response_layout("question_answer", ["question", "context"], "answer"),
)


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect the layout of each JSON ``record`` in a table with ``conv_id`` and ``position``.

    Returns those two columns, the record's ``paths``, their ``fingerprint``, the first matching
    ``layout``, and the ``turns``. A record that is null, is not a JSON object or matches no layout
    gets a null layout and null turns; its ``paths`` show what is missing.
    """
    layout_by_paths = {
        paths: layout for layout in reversed(layouts) for paths in layout.path_sets()
    }
    known_paths = sorted(set().union(*layout_by_paths))
    layout_by_fingerprint = F.create_map(
        *chain.from_iterable(
            (F.xxhash64(F.lit("\n".join(paths))), F.lit(layout.name))
            for paths, layout in layout_by_paths.items()
        )
    )
    depth = 1 + max(path.count(".") for path in known_paths)
    parsed = let(
        F.try_parse_json("record"),
        lambda value: F.struct(
            value.alias("value"),
            F.sort_array(_field_paths(value, depth)).alias("paths"),
        ),
    )
    fingerprint = F.xxhash64(
        F.array_join(F.array_intersect("paths", F.lit(known_paths)), "\n")
    )
    turn_exprs = [
        F.when(
            F.col("layout") == layout.name, F.concat(*map(_extract_turns, layout.turns))
        )
        for layout in layouts
    ]
    return (
        records.select("conv_id", "position", frames.expand_struct_once(parsed))
        .select(
            "*", frames.expand_struct_once(F.struct(fingerprint.alias("fingerprint")))
        )
        .withColumn("layout", F.try_element_at(layout_by_fingerprint, "fingerprint"))
        .withColumn("turns", F.coalesce(*turn_exprs))
        .drop("value")
    )


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode the records that ``detect_layouts`` recognises into one row per turn.

    Returns ``conv_id``, ``role``, ``text``, and ``turn``, which sorts by the record's position
    (nulls last) and then by the turn's index in the record. A null role or text becomes empty.
    """
    sort_key = F.struct(F.isnull("position").alias("unplaced"), "position", "place")
    turns = F.posexplode_outer("turns").alias("place", "said")
    return (
        detect_layouts(records, layouts)
        .select("conv_id", "position", turns)
        .dropna(subset="place")
        .select("conv_id", sort_key.alias("turn"), "said.role", "said.text")
    )


def _field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths, recursing into objects and arrays of objects."""

    def get_entry_paths(entry: Column) -> Column:
        name, child = entry["key"], entry["value"]
        if depth == 1:
            return F.array(name)

        def get_nested_paths(elements: Column) -> Column:
            prefix = F.concat(name, F.when(elements.isNull(), ".").otherwise("[]."))
            members = F.coalesce(elements, F.array(child))
            nested = F.flatten(
                F.transform(members, lambda member: _field_paths(member, depth - 1))
            )
            return F.transform(
                F.array_distinct(nested), lambda path: F.concat(prefix, path)
            )

        return F.array_prepend(
            let(child.try_cast("array<variant>"), get_nested_paths), name
        )

    entries = F.map_entries(value.try_cast("map<string, variant>"))
    return F.coalesce(
        F.flatten(F.transform(entries, get_entry_paths)),
        F.array().cast("array<string>"),
    )


def _extract_values(value: Column, path: str) -> Column:
    """Extract non-array values as strings; ``a[].b`` reads ``b`` from each element of ``a``."""
    head, _, rest = path.partition("[].")
    if rest:
        return F.flatten(
            F.transform(
                _extract_elements(value, head),
                lambda element: _extract_values(element, rest),
            )
        )

    def cast_to_string(variant: Column) -> Column:
        is_non_array = variant.try_cast("array<variant>").isNull()
        return F.when(is_non_array, variant.try_cast("string"))

    return F.transform(
        F.array(F.try_variant_get(value, f"$.{head}", "variant")), cast_to_string
    )


def _extract_elements(value: Column, path: str) -> Column:
    elements = F.try_variant_get(value, f"$.{path}", "array<variant>")
    return F.coalesce(elements, F.array().cast("array<variant>"))


def _extract_turns(turns: TurnSpec) -> Column:
    def parse_turn(value: Column) -> Column:
        parts = F.concat(*(_extract_values(value, path) for path in turns.text))
        text = F.array_join(F.filter(parts, lambda part: part != ""), "\n\n")
        role = F.lit(
            turns.role or F.array_join(_extract_values(value, turns.role_path), "")
        )
        if turns.role_names:
            role_map = F.create_map(
                *map(F.lit, chain.from_iterable(turns.role_names.items()))
            )
            role = let(
                role, lambda name: F.coalesce(F.try_element_at(role_map, name), name)
            )
        return F.struct(role.alias("role"), text.alias("text"))

    record = F.col("value")
    parsed = F.transform(
        _extract_elements(record, turns.each) if turns.each else F.array(record),
        parse_turn,
    )
    return (
        F.filter(parsed, lambda turn: turn["text"] != "") if turns.optional else parsed
    )
