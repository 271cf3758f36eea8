"""Lines and byte offsets of real files against a byte-by-byte reader."""

import os

import pytest
from pyspark.sql import functions as F

from lexica.cli import run
from lexica.sources.corpus import list_text_files, read_text_corpus

TEXTS = {
    "unix.txt": "one\ntwo\n\nfour\n", "windows.txt": "a\r\nb\r\n\r\nc", "mac.txt": "x\ry\r\rz\r", "mixed.txt": "é\r\r\n\n\r日本\rend\r\n",
    "marked.txt": "﻿first\nsecond", "marked closed.txt": "﻿first\r\nsecond\r\n", "only mark.txt": "﻿", "mark and end.txt": "﻿\n",
    "empty.txt": "", "end.txt": "\n", "cr.txt": "\r", "odd.txt": "a\x0bb\x0cc\u0085d e\n", "sub/100%+1.txt": "deep\nfile", "sub/_hidden.txt": "no\n",
}


def plain_lines(data):
    """Every line of a file's bytes with its offset."""
    lines, start, i = [], 3 if data.startswith(b"\xef\xbb\xbf") else 0, 0
    i = start
    while start < len(data):
        while i < len(data) and data[i] not in b"\r\n":
            i += 1
        lines.append((start if lines else 0, data[start:i].decode()))
        i += 2 if data[i : i + 2] == b"\r\n" else 1
        start = i
    return lines


@pytest.mark.parametrize("piece", [7, 1 << 27])
def test_lines_match_a_byte_by_byte_reader(spark, out_dir, piece):
    texts = dict(TEXTS, **{"long.txt": "".join(f"line {i} é\r\n" for i in range(300))}) if piece > 7 else TEXTS
    expected = set()
    for name, text in texts.items():
        path = os.path.join(out_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(text.encode())
        if "_" not in name:
            expected |= {(path, *line) for line in plain_lines(text.encode())}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        rows = read_text_corpus(spark, out_dir, subfolders=True).select("path", "offset", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(set(rows)) and {tuple(row) for row in rows} == expected
    listed = {row["path"] for row in list_text_files(spark, out_dir, subfolders=True).collect()}
    assert listed == {os.path.join(out_dir, name) for name in texts if "_" not in name}


def test_word_count_of_two_folders(spark, out_dir):
    os.makedirs(f"{out_dir}/in/sub")
    for name, text in {"a.txt": "red fox\rred hen", "sub/b.txt": "﻿blue fox\r\n"}.items():
        with open(f"{out_dir}/in/{name}", "w", newline="") as file:
            file.write(text)
    run(spark, ["wordcount", f"{out_dir}/in", f"{out_dir}/in/sub", "--out", f"{out_dir}/counts"])
    lines = spark.read.text(f"{out_dir}/counts").select(F.col("value")).collect()
    assert {row[0] for row in lines} == {"red#####a.txt\t2", "fox#####a.txt\t1", "hen#####a.txt\t1", "blue#####b.txt\t1", "fox#####b.txt\t1"}
