"""Delimited files that arrive as whole texts, one delivery of files per table row.

A text is cut into lines and fields with column expressions, so a table of
deliveries is read like any other: in parallel, and without files of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fields(line: Column, sep: str, quoted: bool) -> Column:
    """Fields of one line; with ``quoted``, double quotes may enclose a field that holds separators."""
    if not quoted:
        return F.split(line, f"[{sep}]", -1)
    # Every field is found together with the separator before it, so that no match is empty.
    found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f'{sep}("(?:[^"]|"")*"(?={sep}|$)|[^{sep}]*)'), 1)
    enclosed = lambda f: (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(enclosed(f), inner(f)).otherwise(f))


def line_order(line_no: str) -> Column:
    """A number that orders lines by delivery, then by line; good for 500 million deliveries of 4 billion lines each."""
    return F.shiftleft("delivery_id", 32) + F.col(line_no)


def file_lines(
    deliveries: DataFrame, text: str, columns: Sequence[str], sep: str = ",", quoted: bool = False, skip_blank: bool = False
) -> DataFrame:
    """One row per line below the header of each delivery's file in column ``text``.

    ``line_no`` counts from 1 in every file.  Lines end in LF or CRLF.  With ``skip_blank``, blank ones are skipped and not counted.  ``columns``
    are found by their header names, in any order; an empty or missing field is NULL.  ``surplus_fields`` is how many more
    fields than the header a line has, negative if it has fewer.  A NULL or empty text has no lines.
    """
    lines = F.split(F.regexp_replace(text, "\r?\n\\z", ""), "\r?\n")
    if skip_blank:
        lines = F.filter(lines, lambda line: F.trim(line) != F.lit(""))
    first = F.regexp_extract(text, r"[^\r\n]*\S[^\r\n]*" if skip_blank else r"[^\r\n]*", 0)
    files = deliveries.select("delivery_id", _fields(first, sep, quoted).alias("_header"), lines.alias("_lines"))
    # Lines carry where each column stands, not the header's text.  Worked out here, once a file: below the explode it would be once a line.
    places = F.array(*[F.array_position("_header", F.lit(c)).cast("int") for c in columns])
    files = files.select("delivery_id", places.alias("_places"), F.size("_header").alias("_width"), "_lines")
    cut = files.select("delivery_id", "_places", "_width", F.posexplode("_lines").alias("_pos", "_line"))
    # A delivery may be far larger than the others; its lines leave the task that cut them.
    cut = cut.where("_pos > 0").repartition("delivery_id", F.pmod("_pos", F.lit(1024)))
    cut = cut.withColumn("_fields", _fields(F.col("_line"), sep, quoted))
    return cut.select(
        "delivery_id", F.col("_pos").cast("bigint").alias("line_no"), (F.size("_fields") - F.col("_width")).alias("surplus_fields"),
        *[F.nullif(F.get("_fields", F.get("_places", F.lit(i)) - 1), F.lit("")).alias(c) for i, c in enumerate(columns)],
    )
