"""Typed rows from raw capture files stored as text lines (``capture, line_no, fileset, text``).

A row of the input is one line of one file, so a file of any size is read in parallel. What a line means
depends on its file's header alone; headers form a small table of their own, joined by file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.functions.columns import clean_text, strict_number
from flowlab.session import cut_lineage

FLOW_MEASURES = ["flow_duration", "total_fwd_packets", "total_backward_packets", "total_length_of_fwd_packets",
                 "fwd_packet_length_max", "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean",
                 "fwd_header_length"]

# Fields of a labelled connection log, in file order, with their types.
CONN_FIELDS = {"ts": "double", "uid": "string", "orig_h": "string", "orig_p": "int", "resp_h": "string",
               "resp_p": "int", "proto": "string", "service": "string", "duration": "string", "orig_bytes": "string",
               "resp_bytes": "string", "conn_state": "string", "local_orig": "string", "local_resp": "string",
               "missed_bytes": "bigint", "history": "string", "orig_pkts": "bigint", "orig_ip_bytes": "bigint",
               "resp_pkts": "bigint", "resp_ip_bytes": "bigint", "label": "string"}

# One field with the comma before it: quoted up to its closing quote (or the end of a cut line), or plain.
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+(?:"(?=,|$)|$)|[^,]*+)'


def csv_cells(text: Column) -> Column:
    """The fields of one CSV line. Fields may be quoted, with quotes doubled inside."""
    def cell(found: Column) -> Column:
        field = F.substr(found, F.lit(2))
        quotes = F.length(field) - F.length(F.replace(field, F.lit('"'), F.lit("")))
        inner = F.substr(field, F.lit(2), F.length(field) - F.when(quotes % 2 == 0, 2).otherwise(1))
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(0)), cell)


def header_name(column: str) -> str:
    """How a flow file's header spells a column: ``flow_bytes_per_s`` is ``flow bytes/s``."""
    return column.replace("_per_s", "/s").replace("_", " ")


def flow_headers(lines: DataFrame, measures: Sequence[str] = FLOW_MEASURES) -> DataFrame:
    """Per file: its header line, number of fields, place of each wanted column and the required ones it lacks."""
    first = lines.where(F.col("line_no") == 1)
    named = first.select("capture", F.col("text").alias("__header"), csv_cells(F.col("text")).alias("__cells"))
    names = F.transform("__cells", clean_text)
    place = {c: F.array_position(names, F.lit(header_name(c))).cast("int") for c in [*measures, "similar_http", "label"]}
    missing = F.array_compact(F.array(*[F.when(place[c] == 0, F.lit(c)) for c in [*measures, "label"]]))
    return named.select("capture", "__header", F.size("__cells").alias("__width"), missing.alias("__missing"),
                        F.struct(*[p.alias(c) for c, p in place.items()]).alias("__place"))


def parse_flow_lines(lines: DataFrame, measures: Sequence[str] = FLOW_MEASURES) -> tuple[DataFrame, DataFrame]:
    """Typed flow rows of CSV files, and what was rejected with a reason.

    Columns are found by name in each file's first line. A file without a header, or lacking a required column,
    is rejected whole: one rejected row without a line number. Lines with another number of fields than their header
    are rejected one by one. Empty lines and repeated header lines are neither rows nor rejected. Measures that are
    no decimal number or infinity are null; text is kept as it is, and an empty cell is null.
    """
    # Stored, the table of headers has a known size, by which Spark decides whether to broadcast it.
    headers = cut_lineage(flow_headers(lines, measures))
    files = lines.select("capture").distinct().join(headers, "capture", "left")
    lost = F.when(F.col("__header").isNull(), F.lit("no header")).when(
        F.size("__missing") > 0, F.concat(F.lit("missing column "), F.array_join("__missing", ", ")))
    bad_files = files.select("capture", F.lit(None).cast("long").alias("line_no"), lost.alias("reason"))

    usable = headers.where(F.size("__missing") == 0)
    body = lines.join(usable, "capture").where(
        (F.col("line_no") > 1) & (F.col("text") != "") & (F.col("text") != F.col("__header")))
    body = body.withColumn("__cells", csv_cells(F.col("text")))
    fits = F.size("__cells") == F.col("__width")
    found = F.size("__cells")
    bad_lines = body.where(~fits).select("capture", "line_no", F.concat(
        found.cast("string"), F.lit(" fields instead of "), F.col("__width").cast("string")).alias("reason"))

    def cell(c: str) -> Column:
        place = F.col(f"__place.{c}")
        return F.when(place > 0, F.get("__cells", place - 1))

    def text(c: str) -> Column:
        return F.when(cell(c) != "", cell(c)).alias(c)

    rows = body.where(fits).select("capture", "line_no", "fileset", *[strict_number(cell(c)).alias(c) for c in measures],
                                   text("similar_http"), text("label"))
    return rows, bad_files.where("reason IS NOT NULL").unionByName(bad_lines)


def parse_conn_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of tab-separated connection logs, and the rejected lines with a reason.

    Lines that start with ``#`` are comments. Quotes are ordinary characters. A line with another number of fields,
    such as one cut off, is rejected. Text that is no number is null in number columns; other text is kept as it is.
    """
    body = lines.where(~F.col("text").startswith("#")).withColumn("__cells", F.split("text", "\t", -1))
    fits = F.size("__cells") == len(CONN_FIELDS)

    def typed(i: int, kind: str) -> Column:
        cell = F.get("__cells", F.lit(i))
        if kind == "string":
            return cell
        return strict_number(cell) if kind == "double" else F.when(cell.rlike(r"^[+-]?\d+$"), cell.try_cast(kind))

    rows = body.where(fits).select("capture", "line_no",
                                   *[typed(i, kind).alias(c) for i, (c, kind) in enumerate(CONN_FIELDS.items())])
    bad = body.where(~fits).select("capture", "line_no", F.concat(
        F.size("__cells").cast("string"), F.lit(f" fields instead of {len(CONN_FIELDS)}")).alias("reason"))
    return rows, bad
