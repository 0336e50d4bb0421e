"""Decode many Avro bodies of one schema together, field by field.

The bodies lie in one byte buffer, and a cursor for each moves on with every
field.  Only requested fields are built, as Arrow arrays.  Bodies that look
damaged are marked ``odd`` for the row decoder in ``avro.py``, which has the last
word on them.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeline.functions.avro import type_name

DEEPEST = 40
SIZES = {"float": 4, "double": 8}


class NeedsRows(Exception):
    """The schema or the requested type is left to the row decoder."""


def gather(parts: list[pa.Array], source: np.ndarray, shape: pa.DataType) -> pa.Array:
    """Rows of the joined ``parts`` by number; null where the number is negative."""
    if not parts:
        return pa.nulls(len(source), shape)
    joined = parts[0] if len(parts) == 1 else pa.concat_arrays(parts)
    if len(joined) == len(source) and (source == np.arange(len(source))).all():
        return joined
    return joined.take(pa.array(source, mask=source < 0))


def quoted(text: pa.Array) -> pa.Array:
    """Each text as a JSON string; null stays null."""
    found = pc.binary_join_element_wise('"', text, '"', "")
    special = pc.fill_null(pc.match_substring_regex(text, r'["\\\x00-\x1f]'), False)
    if special.true_count:
        escaped = [json.dumps(value, ensure_ascii=False) for value in text.filter(special).to_pylist()]
        found = pc.replace_with_mask(found, special, pa.array(escaped, pa.string()))
    return found


class Bodies:
    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, start.copy(), end
        self.odd = np.zeros(len(start), bool)

    def decode(self, node, shape: pa.DataType) -> pa.Array:
        """All bodies as an array; rows that are ``odd`` afterwards don't count."""
        found = self._read(node, shape, np.arange(len(self.at)), 0)
        # Cursors never move back, so one that ends in place was never outside.
        self.odd |= self.at != self.end
        return found

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        at = self.at[rows]
        value = np.zeros(len(rows), np.uint64)
        going = np.arange(len(rows))
        for shift in range(0, 70, 7):
            byte = self.data[np.minimum(at[going], len(self.data) - 1)].astype(np.uint64)
            value[going] |= (byte & np.uint64(0x7F)) << np.uint64(shift)
            at[going] += 1
            if shift == 63:
                self.odd[rows[going[byte > 1]]] = True
            going = going[byte >= 0x80]
            if not len(going):
                break
        self.at[rows] = at
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def _check(self, rows: np.ndarray, value: np.ndarray, low: int, high) -> np.ndarray:
        """``value`` with 0 where it is not in ``low`` up to ``high``; those bodies are odd."""
        bad = (value < low) | (value > high)
        self.odd[rows[bad]] = True
        return np.where(bad, 0, value)

    def _text(self, rows: np.ndarray, wanted: bool, utf8: bool) -> pa.Array | None:
        size = self._longs(rows)
        start = self.at[rows]
        size = self._check(rows, size, 0, np.maximum(0, self.end[rows] - start))
        self.at[rows] = start + size
        offsets = np.concatenate(([0], np.cumsum(size)))
        own = self.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
        if utf8 and len(own) and own.max() >= 0x80:
            for i in np.unique(np.searchsorted(offsets, np.flatnonzero(own >= 0x80), side="right") - 1):
                try:
                    own[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8")
                except UnicodeDecodeError:
                    self.odd[rows[i]] = True
                    own[offsets[i] : offsets[i + 1]] = 0x20
        if wanted:
            return pa.StringArray.from_buffers(len(rows), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(own))
        return None

    def _read(self, node, shape: pa.DataType | None, rows: np.ndarray, depth: int) -> pa.Array | None:
        """The next value of each of these bodies; None if no ``shape`` is wanted."""
        if not len(rows):
            return None if shape is None else pa.nulls(0, shape)
        if depth > DEEPEST:
            raise NeedsRows
        kind = type_name(node)
        if kind == "record":
            if shape == pa.string():
                return self._json(node, shape, rows, depth)
            if shape is not None and pa.types.is_map(shape):
                return self._map(node, shape, rows, depth)
            return self._record(node, shape, rows, depth)
        if kind == "union":
            return self._union(node, shape, rows, depth, self._read)
        if kind == "null":
            return None if shape is None else pa.nulls(len(rows), shape)
        if kind in ("string", "bytes") and (shape is None or (kind == "string" and shape == pa.string())):
            return self._text(rows, shape is not None, kind == "string")
        if kind in ("int", "long"):
            value = self._longs(rows)
            if kind == "int":
                value = self._check(rows, value, -(2**31), 2**31 - 1)
            if shape is None:
                return None
            if shape in (pa.int64(), pa.string()):
                return pa.array(value).cast(shape)
        elif shape is None and (kind in SIZES or kind == "fixed"):
            self.at[rows] += SIZES.get(kind) or node["size"]
            return None
        raise NeedsRows

    def _record(self, node, shape, rows, depth):
        if shape is not None and not pa.types.is_struct(shape):
            raise NeedsRows
        wanted = {} if shape is None else {field.name: field.type for field in shape}
        found = {name: self._read(sub, wanted.get(name), rows, depth + 1) for name, sub in node["fields"]}
        if shape is None:
            return None
        if not shape.num_fields:
            return pa.array([{}] * len(rows), shape)
        columns = [found[f.name] if f.name in found else pa.nulls(len(rows), f.type) for f in shape]
        return pa.StructArray.from_arrays(columns, fields=list(shape))

    def _map(self, node, shape, rows, depth):
        """Records as maps from field name to text."""
        if shape.key_type != pa.string() or shape.item_type != pa.string():
            raise NeedsRows
        n, fields = len(rows), node["fields"]
        values = [self._read(sub, pa.string(), rows, depth + 1) for _, sub in fields]
        # From field after field to row after row.
        order = np.arange(n * len(fields)).reshape(len(fields), n).T.ravel()
        items = pa.concat_arrays([pa.nulls(0, pa.string()), *values]).take(pa.array(order))
        names = pa.array([name for name, _ in fields], pa.string()).take(pa.array(order // n))
        offsets = pa.array(np.arange(n + 1) * len(fields), pa.int32())
        return pa.MapArray.from_arrays(offsets, names, items).cast(shape)

    def _json(self, node, shape, rows, depth):
        """The next value of each of these bodies as JSON text, null where it is null."""
        kind = type_name(node)
        if not len(rows) or kind not in ("record", "union"):
            text = self._read(node, shape, rows, depth)
            return quoted(text) if kind == "string" else text
        if depth > DEEPEST:
            raise NeedsRows
        if kind == "union":
            return self._union(node, shape, rows, depth, self._json)
        parts, mark = [], "{"
        for name, sub in node["fields"]:
            parts += [f"{mark}{json.dumps(name)}:", pc.fill_null(self._json(sub, shape, rows, depth + 1), "null")]
            mark = ","
        if not parts:
            return pa.array(["{}"] * len(rows), shape)
        return pc.binary_join_element_wise(*parts, "}", "")

    def _union(self, node, shape, rows, depth, read):
        branch = self._check(rows, self._longs(rows), 0, len(node["branches"]) - 1)
        parts, source, total = [], np.full(len(rows), -1), 0
        for number, sub in enumerate(node["branches"]):
            own = np.flatnonzero(branch == number)
            if len(own) and type_name(sub) != "null":
                part = read(sub, shape, rows[own], depth + 1)
                parts.append(part)
                source[own] = np.arange(total, total + len(own))
                total += len(own)
        return None if shape is None else gather(parts, source, shape)
