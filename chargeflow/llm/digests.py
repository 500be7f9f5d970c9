"""One digest for each group of lines, however many a group has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def line_digests(lines: DataFrame, keys: list[str], order: list[str], text: str, between: str, name: str) -> DataFrame:
    """``keys`` and ``name``: the SHA-256 in hex of each group's texts in ``order``, joined by ``between``.

    Lines stream through sorted, so that no group is ever held in memory. No key may be null.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def ended(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * (len(keys) + 1)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*keys, name])

        for batch in batches:
            out, kinds = [], [*(batch.schema.field(k).type for k in keys), pa.string()]
            for *key, line in zip(*(batch.column(c).to_pylist() for c in [*keys, "line"]), strict=True):
                if key == current:
                    state.update(joint)
                else:
                    if state:
                        out.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(line.encode())
            yield ended(out)
        if state:
            yield ended([(*current, state.hexdigest())])

    joint = between.encode()
    sorted_ = lines.withColumn("line", lines[text].cast("string")).repartition(*keys).sortWithinPartitions(*keys, *order)
    kinds = ", ".join(f"{k} {lines.schema[k].dataType.simpleString()}" for k in keys)
    return sorted_.select(*keys, "line").mapInArrow(digest, f"{kinds}, {name} string")
