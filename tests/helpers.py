"""Small tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from lexica.sources.tables import CORPUS_FILES, CORPUS_LINES, SEARCH_REQUESTS, STORED_LINES

READ_AT = dt.datetime(2026, 1, 5, 12, 0, 0)


def corpus_tables(spark, files: dict[str, str | None], repeat: tuple[str, ...] = ()):
    """``(corpus_lines, corpus_files)`` for ``{path: text}``.

    A text of None lists the file without lines; ``repeat`` names paths whose
    lines are delivered twice.
    """
    line_rows, file_rows = [], []
    for path, text in files.items():
        file_rows.append((path, len((text or "").encode()), READ_AT, None))
        if not text:
            continue
        offset = 0
        for line in text.split("\n"):
            line_rows.append((path, offset, line, READ_AT))
            if path in repeat:
                line_rows.append((path, offset, line, READ_AT))
            offset += len(line.encode()) + 1
    lines = spark.createDataFrame(line_rows, CORPUS_LINES)
    listing = spark.createDataFrame(file_rows, CORPUS_FILES)
    return lines, listing


def stored_lines(spark, folder: str, lines: list[str]):
    """``index_lines``-shaped rows for one folder (one part file)."""
    rows = [(f"{folder}/part-r-00000", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, STORED_LINES)


def requests_table(spark, rows: list[tuple[int, list[str] | None, str | None]]):
    """``search_requests`` rows ``(query_id, terms, index_path)``."""
    data = [(qid, READ_AT, READ_AT, path, terms) for qid, terms, path in rows]
    return spark.createDataFrame(data, SEARCH_REQUESTS)
