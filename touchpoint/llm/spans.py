"""Cutting spans out of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spans(text: Column, spans: Column, filler: str) -> Column:
    """`text` with `filler` in place of each span.

    spans: array of structs (start, end), end exclusive, sorted and without overlap; they count
    code points if `text` is a string and bytes if it is binary. The result is a string.
    """
    count = F.size(spans)

    def between(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["end"]).cast("int")
        end = F.when(i == count, F.length(text)).otherwise(F.get(spans, i)["start"]).cast("int")
        return F.substring(text, start + 1, end - start).cast("string")

    return F.when(count == 0, text.cast("string")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), count), between), filler)
    )
