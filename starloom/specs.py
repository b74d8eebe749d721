"""Declarative specs of dimensions and facts.

A dimension spec says where members come from, which columns form the natural
key and which attributes ride along; a fact spec lists its output columns, each
copied, cut from a packed stamp, resolved to a calendar or clock id, or looked
up in a dimension. One generic loader serves every spec.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DimensionSpec:
    """An extracted dimension: one member per distinct natural key.

    ``columns`` is the output order (without the id); ``key`` the natural key;
    the other columns are attributes copied from the key's smallest attribute
    tuple. ``paths`` maps an output column to its source path when they differ
    (``{"exit_diagnosis": "s.exit_diagnosis"}``); ``explode`` lists
    ``(array_path, alias)`` steps applied before projection.
    """

    name: str
    source: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    id_column: str
    paths: dict[str, str] = field(default_factory=dict)
    explode: tuple[tuple[str, str], ...] = ()
    description: str = ""

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.key)

    @property
    def output_columns(self) -> tuple[str, ...]:
        return (*self.columns, self.id_column)

    def source_path(self, column: str) -> str:
        return self.paths.get(column, column)

    def source_paths(self) -> list[str]:
        """Dotted source paths the dimension reads (exploded fields under the array's name)."""
        arrays = {alias: array for array, alias in self.explode}
        out = []
        for c in self.columns:
            head, _, rest = self.source_path(c).partition(".")
            out.append(f"{arrays[head]}.{rest}" if rest and head in arrays else self.source_path(c))
        return out

    def to_json(self) -> str:
        return json.dumps({
            "name": self.name, "source": self.source, "columns": list(self.columns), "key": list(self.key),
            "id_column": self.id_column, "paths": self.paths, "explode": [list(x) for x in self.explode],
            "description": self.description,
        })

    @staticmethod
    def from_json(text: str) -> DimensionSpec:
        d = json.loads(text)
        return DimensionSpec(
            name=d["name"], source=d["source"], columns=tuple(d["columns"]),
            key=tuple(d["key"]), id_column=d["id_column"], paths=dict(d.get("paths", {})),
            explode=tuple(tuple(x) for x in d.get("explode", [])),
            description=d.get("description", ""),
        )


# Kinds of fact columns.
COPY = "copy"            # source value unchanged
DATE_TEXT = "date_text"  # characters 1-8 of a packed stamp
TIME_TEXT = "time_text"  # characters 9-14 of a packed stamp
DATE_ID = "date_id"      # calendar id of characters 1-8
TIME_ID = "time_id"      # clock id of characters 9-14
MINUTE_TIME_ID = "minute_time_id"  # clock id of the minute-stamp rule
LOOKUP = "lookup"        # id of the dimension member whose column equals the value


@dataclass(frozen=True)
class FactColumn:
    name: str
    kind: str
    source: str
    dimension: str | None = None
    dim_column: str | None = None
    unique: bool = True


@dataclass(frozen=True)
class FactSpec:
    """A fact: one row per source row (or per exploded element), in column order."""

    name: str
    source: str
    columns: tuple[FactColumn, ...]
    id_column: str
    explode: tuple[str, str] | None = None
    description: str = ""

    @property
    def output_columns(self) -> tuple[str, ...]:
        return (*[c.name for c in self.columns], self.id_column)

    @property
    def lookups(self) -> tuple[FactColumn, ...]:
        return tuple(c for c in self.columns if c.kind == LOOKUP)

    def to_json(self) -> str:
        return json.dumps({
            "name": self.name, "source": self.source, "id_column": self.id_column,
            "explode": list(self.explode) if self.explode else None, "description": self.description,
            "columns": [
                {"name": c.name, "kind": c.kind, "source": c.source, "dimension": c.dimension,
                 "dim_column": c.dim_column, "unique": c.unique}
                for c in self.columns
            ],
        })

    @staticmethod
    def from_json(text: str) -> FactSpec:
        d = json.loads(text)
        return FactSpec(
            name=d["name"], source=d["source"], id_column=d["id_column"],
            explode=tuple(d["explode"]) if d.get("explode") else None, description=d.get("description", ""),
            columns=tuple(
                FactColumn(c["name"], c["kind"], c["source"], c.get("dimension"), c.get("dim_column"),
                           c.get("unique", True))
                for c in d["columns"]
            ),
        )

    def source_paths(self) -> list[str]:
        """Dotted source paths the fact reads (exploded fields under the array's name)."""
        paths: list[str] = []
        for c in self.columns:
            path = c.source
            if self.explode is not None:
                array, alias = self.explode
                head, _, rest = path.partition(".")
                if head == alias:
                    path = f"{array}.{rest}"
            if path not in paths:
                paths.append(path)
        return paths


def copy(name: str, source: str | None = None) -> FactColumn:
    return FactColumn(name, COPY, source or name)


def date_text(name: str, stamp: str) -> FactColumn:
    return FactColumn(name, DATE_TEXT, stamp)


def time_text(name: str, stamp: str) -> FactColumn:
    return FactColumn(name, TIME_TEXT, stamp)


def date_key_id(name: str, stamp: str) -> FactColumn:
    return FactColumn(name, DATE_ID, stamp)


def time_key_id(name: str, stamp: str) -> FactColumn:
    return FactColumn(name, TIME_ID, stamp)


def minute_time_id(name: str, stamp: str) -> FactColumn:
    return FactColumn(name, MINUTE_TIME_ID, stamp)


def lookup(name: str, source: str, dimension: str, dim_column: str, unique: bool = True) -> FactColumn:
    return FactColumn(name, LOOKUP, source, dimension, dim_column, unique)
