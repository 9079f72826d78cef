"""Fill-in-the-middle training texts, assembled from pieces of bounded length by a secondary sort.

Every document is cut into pieces of a limited number of characters, keyed by
the document and the place of the piece in the output. Spark deals the pieces
by document and sorts each partition, so a task reads one output text after the
other as a stream and never holds a whole partition or a list of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PIECE = 1 << 15
# Characters of text that a task sorts at a time.
TASK_CHARS = 1 << 25
# Place of each part in the original text; what follows them all is the row's description.
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
LAST = 3


def choose_cut(doc_id, text: str, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> tuple[str, int, int]:
    """The form of a document, and where its prefix and its middle end, drawn from its id.

    Empty texts and texts that hold a marker stay plain.
    """
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    a, b, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    start, end = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or any(m in text for m in MARKERS) or form % 100 >= 100 - plain_percent:
        return "plain", 0, 0
    return ("spm" if order % 100 < spm_percent else "psm"), start, end


def _pieces(text: str) -> Iterator[str]:
    return (text[i:i + PIECE] for i in range(0, len(text), PIECE))


def cut_document(text: str, form: str, start: int, end: int) -> Iterator[str]:
    """The output text of a document in pieces."""
    parts = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
    order = {"plain": (), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}[form]
    for marker in order:
        yield marker
        yield from _pieces(parts[marker])
    if form == "plain":
        yield from _pieces(text)


def read_parts(pieces: Iterable[str], form: str) -> Iterator[tuple[int, str]]:
    """Take an output text apart again: pieces with their part's place in the original text.

    The text may be cut anywhere, also within a marker.
    """
    if form == "plain":
        yield from ((0, piece) for piece in pieces)
        return
    awaited = [PREFIX, SUFFIX, MIDDLE] if form == "psm" else [SUFFIX, PREFIX, MIDDLE]
    part, rest = None, ""
    for piece in pieces:
        rest += piece
        while awaited and awaited[0] in rest:
            before, rest = rest.split(awaited[0], 1)
            if before:
                yield part, before
            part = ORIGINAL[awaited.pop(0)]
        # The end of this piece may be the beginning of a marker.
        sure = len(rest) - (len(PREFIX) - 1 if awaited else 0)
        if sure > 0:
            yield part, rest[:sure]
            rest = rest[sure:]
    if rest:
        yield part, rest


def infill_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> RDD:
    """Documents in fill-in-the-middle form, as pieces sorted by document and place.

    An element is ((row, place), value). The value at place 0 describes the
    document: id, number of characters, form, and characters of the prefix and of
    the middle (none if plain). The others are the pieces of its output text.
    ``docs`` is a stored table, so that a row has the same number whenever a lost
    task reads it again. Rows are cut one by one: repeated rows come out repeatedly,
    a null text is empty, and a null id is cut like the id "None".
    """
    ship_package(docs.sparkSession)

    def cut(row) -> Iterator[tuple]:
        text = row[2] or ""
        form, start, end = choose_cut(row[1], text, seed)
        sizes = (None, None) if form == "plain" else (start, end - start)
        yield (row[0], 0), (row[1], len(text), form, *sizes)
        yield from (((row[0], at), piece) for at, piece in enumerate(cut_document(text, form, start, end), 1))

    chars = docs.agg(F.sum(F.length(F.col(text_col).cast("string")))).first()[0] or 0
    rows = docs.select(F.monotonically_increasing_id(), id_col, F.col(text_col).cast("string")).rdd
    return sort_pieces(rows.flatMap(cut), max(1, rows.getNumPartitions(), chars // TASK_CHARS))


def sort_pieces(pieces: RDD, partitions: int) -> RDD:
    """Deal pieces by document and sort them by place; pieces that are dealt already only get sorted."""
    return pieces.repartitionAndSortWithinPartitions(partitions, document_of)


def document_of(key: tuple) -> int:
    """What a piece is dealt by: the number of its row, with the high bits (the input partition) mixed in."""
    return key[0] ^ (key[0] >> 33) * 7919


def restore_pieces(pieces: RDD) -> RDD:
    """Sort the pieces of output texts back into the order of the original texts.

    Elements are ((row, part, place), piece). Part 3 holds the description of the
    document with the SHA-256 of the output text that was read. Only the form and
    the output text are used, so this is what a reader of the output could do.
    """
    def reorder(found: Iterable[tuple]) -> Iterator[tuple]:
        for row, of_row in groupby(found, lambda piece: piece[0][0]):
            about, digest = next(of_row)[1], hashlib.sha256()

            def read() -> Iterator[str]:
                for _, piece in of_row:
                    digest.update(piece.encode())
                    yield piece

            for place, (part, piece) in enumerate(read_parts(read(), about[2])):
                yield (row, part, place), piece
            yield (row, LAST, 0), (*about, digest.hexdigest())

    return sort_pieces(pieces.mapPartitions(reorder, preservesPartitioning=True), pieces.getNumPartitions())


def infill_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Form and digests of every document: its output text, and the text rebuilt from that output.

    Returns one row per row of ``docs``: the id, ``n``, ``form``, ``prefix_chars``,
    ``middle_chars``, ``output_sha256`` and ``restored_sha256``.
    """
    def digest(found: Iterable[tuple]) -> Iterator[tuple]:
        for _, of_row in groupby(found, lambda piece: piece[0][0]):
            restored = hashlib.sha256()
            for (_, part, _), value in of_row:
                if part == LAST:
                    yield (*value, restored.hexdigest())
                else:
                    restored.update(value.encode())

    rows = restore_pieces(infill_pieces(docs, id_col, text_col, seed)).mapPartitions(digest)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.sparkSession.createDataFrame(
        rows, f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
              "restored_sha256 string", verifySchema=False)


def infill_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """The output texts themselves: the id, ``form`` and ``text`` of every row of ``docs``."""
    def join(found: Iterable[tuple]) -> Iterator[tuple]:
        for _, of_row in groupby(found, lambda piece: piece[0][0]):
            about = next(of_row)[1]
            yield about[0], about[2], "".join(piece for _, piece in of_row)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.sparkSession.createDataFrame(infill_pieces(docs, id_col, text_col, seed).mapPartitions(join),
                                             f"`{id_col}` {kind}, form string, text string", verifySchema=False)
