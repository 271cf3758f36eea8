"""Line removal, mixing, token files and packing on small documents."""

import os
import zlib

import numpy as np
import pytest

from lexica.llm import lines, mixing, packing, queries, token_files
from lexica.llm.tokens import encode, read_vocabulary

CAPITALS = {code: code + 32 for code in range(65, 91)}
ODD_TEXTS = [None, "", "\n", " \t ", "a\n\nb", "ÉTÉ à la plage\nété À la plage", "word " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def line_key(line):
    return line.strip(" \t\n\x0b\f\r").translate(CAPITALS)


def without_repeated_lines(rows):
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            key = line_key(line)
            first[key] = min(first.get(key, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if len(line_key(line)) < 10 or first[line_key(line)] == doc_id]
        result.append((doc_id, text if len(kept) == len(every) else "\n".join(kept), len(every) - len(kept)))
    return result


@pytest.mark.parametrize("frequent", [lines.FREQUENT, 1e-9])
def test_only_the_first_document_keeps_a_line(documents, monkeypatch, frequent):
    monkeypatch.setattr(lines, "SAMPLE", 1.0)
    monkeypatch.setattr(lines, "FREQUENT", frequent)
    shared = "This line is in many documents"
    rows = [(100 - i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(i, f"own line number {i}\n  {shared.upper()}\t\nshort\n{shared}") for i in range(20, 50)]
    rows += [(20, f"{shared}\nanother row of document 20"), (60, shared), (60, shared)]
    docs = documents(rows)
    found = lines.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_dropped"]
    got = [(row["doc_id"], row["text"], row["lines_dropped"]) for row in found.collect()]
    assert sorted(got, key=str) == sorted(without_repeated_lines(rows), key=str)
    assert lines.drop_repeated_lines(documents([])).count() == 0


def test_a_null_id_comes_last(documents):
    rows = [(None, "a line of some length"), (4, "a line of some length")]
    found = {row["doc_id"]: row["text"] for row in lines.drop_repeated_lines(documents(rows)).collect()}
    assert found == {None: "", 4: "a line of some length"}


def test_lines_are_counted_before_any_is_dropped(spark, documents, out_dir):
    line = "Some repeated line"
    rows = [(1, line), (2, f"{line}\n"), (3, line), (4, f"\n{line}\nmore"), (5, ""), (6, None)]
    documents(rows).write.parquet(f"{out_dir}/documents.parquet")
    found = queries.documents_without_repeated_lines(spark, out_dir).collect()
    counts = {row["doc_id"]: (row["n_lines"], row["n_dropped"]) for row in found}
    assert counts == {1: (1, 0), 2: (2, 1), 3: (1, 1), 4: (3, 1), 5: (1, 0), 6: (1, 0)}


def test_targets_by_hand(spark):
    # 150 % of 1000 words by weights 5, 2, 1: the first source stops at twice its size.
    sizes = spark.createDataFrame([("a", 100), ("b", 500), (None, 400)], "source string, source_size bigint")
    found = {row["source"]: row["target"] for row in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 200, "b": 1300 * 2 / 3, None: 1300 / 3})


def test_mix_comes_close_to_its_targets(documents):
    rows = [(i, "word " * (1 + i * i % 97), None, "abcd"[i % 4] if i % 9 else None) for i in range(400)]
    rows += [(1000, None, None, "a"), (1001, "", None, "empty"), (7, "w " * 5, None, "a"), (7, "w " * 5, None, "a")]
    docs = documents(rows)
    found = mixing.document_copies(docs).collect()
    assert len(found) == len(rows)
    taken, target = {}, {}
    for row in found:
        assert 0 <= row["copies"] <= 2
        taken[row["source"]] = taken.get(row["source"], 0) + row["copies"] * row["size"]
        target[row["source"]] = row["target"]
    assert taken == pytest.approx(target, abs=3)
    assert sorted(map(str, mixing.document_copies(docs).collect())) == sorted(map(str, found))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(row["copies"] for row in found)
    assert mixing.mix_documents(documents([])).count() == 0


def test_a_very_long_document_leaves_no_gap(documents):
    # Half of each source's 2000 words; its long document comes at another place of the order each time.
    rows = [(1000 * i + j, "w " * (600 if j == 0 else 10), None, f"s{i}") for i in range(8) for j in range(141)]
    taken = dict.fromkeys((row[3] for row in rows), 0)
    for row in mixing.document_copies(documents(rows), weights=(1.0,), budget=0.5).collect():
        taken[row["source"]] += row["copies"] * row["size"]
    assert taken == dict.fromkeys(taken, 1000)


def test_rates_stay_closest_to_one_copy_each(spark):
    # Less than half, and more than all, of the words of the same documents; one is very long.
    sizes = {10: 40, 100: 20, 700: 3, 50_000: 1}
    total = sum(size * n for size, n in sizes.items())
    wanted = {"less": 0.03 * total, "more": 1.4 * total, "all": 2.0 * total}
    counts = spark.createDataFrame([(g, size, n) for g in wanted for size, n in sizes.items()], "group string, size bigint, documents bigint")
    targets = spark.createDataFrame([(g, total, target) for g, target in wanted.items()], "group string, source_size bigint, target double")
    for group, multiplier in mixing.multipliers(counts, targets).collect():
        rates = {size: np.exp(min(np.log(2), multiplier * size)) for size in sizes}
        assert sum(size * n * rates[size] for size, n in sizes.items()) == pytest.approx(wanted[group], rel=1e-3)
        assert sorted(rates.values(), reverse=group == "less") == list(rates.values())


def test_mixed_sources_of_whole_tables(spark, data_root):
    rows = queries.mixed_documents(spark, f"{data_root}/sf0.01").collect()
    taken = {}
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        key = row["source_size"], row["target"]
        taken[key] = taken.get(key, 0) + row["taken"]
    assert all(abs(words - target) <= 0.005 * target for (_, target), words in taken.items())


def test_ids_equal_the_tokenizers_library(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for text in [*ODD_TEXTS, "a" + " " * 1_000_000 + "b", "it's  we'll   12 ½ Ⅷ   x 中文 🙂 <|endoftext|> \x00"]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encode(text, vocabulary).tolist() == [*ids, 0]


def test_token_files_round_trip(spark, documents, out_dir, vocabulary):
    rows = [(50 - i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "twice"), (3, "twice"), (None, "no id")]
    path = f"{out_dir}/ids"
    token_files.write_token_files(documents(rows), path, vocabulary)
    found = token_files.token_positions(token_files.read_token_files(spark, path))
    found = found.withColumn("crc", token_files.ids_crc32("ids")).collect()
    start = 0
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    for row, (doc_id, text) in zip(sorted(found, key=lambda row: row["start"]), ordered, strict=True):
        ids = encode(text, vocabulary)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert row["ids"] == ids.tolist() and row["crc"] == zlib.crc32(ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("open_sequences", [1, 3, 64])
def test_packing_holds_every_id_once(open_sequences):
    rng = np.random.default_rng(1)
    docs = [(i, rng.integers(0, 99, size).astype("<u4")) for i, size in enumerate(rng.integers(1, 70, 200))]
    sequences = list(packing.pack(iter(docs), 32, open_sequences))
    sizes = [sum(len(piece[3]) for piece in sequence) for sequence in sequences]
    assert max(sizes) <= 32 and all(size & (size - 1) == 0 for size in sizes)  # no padding
    pieces = sorted((piece for sequence in sequences for piece in sequence), key=lambda piece: piece[:2])
    for doc_id, ids in docs:
        own = [piece for piece in pieces if piece[0] == doc_id]
        assert [piece[1] for piece in own] == np.cumsum([0, *[len(piece[3]) for piece in own]])[:-1].tolist()
        assert np.concatenate([piece[3] for piece in own]).tolist() == ids.tolist()


def test_rests_of_all_partitions_are_merged(documents, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_PARTS", 3)  # takes three levels for 12 partitions
    rows = [(i, "some words " * (1 + i % 7)) for i in range(90)]
    found = packing.pack_documents(documents(rows).repartition(12), vocabulary, length=64).collect()
    sizes, ids = {}, {}
    for row in sorted(found, key=lambda row: (row["doc_id"], row["start"])):
        sizes[row["sequence_id"]] = sizes.get(row["sequence_id"], 0) + row["length"]
        assert row["start"] == len(ids.setdefault(row["doc_id"], []))
        ids[row["doc_id"]] += row["ids"]
    assert ids == {doc_id: encode(text, vocabulary).tolist() for doc_id, text in rows}
    short = [size for size in sizes.values() if size != 64]
    assert len(set(short)) == len(short) and sum(short) < 64  # one rest, in different powers of two
    assert all(size & (size - 1) == 0 for size in short)


def test_packed_documents(documents, vocabulary):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no id")]
    found = packing.pack_documents(documents(rows), vocabulary, length=64).collect()
    places = {}
    for row in found:
        assert len(row["ids"]) == row["length"]
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for spans in places.values():
        assert [a for a, _ in sorted(spans)] == np.cumsum([0, *[n for _, n in sorted(spans)]])[:-1].tolist()
    for doc_id, text in rows:
        own = sorted((row["start"], row["ids"]) for row in found if row["doc_id"] == doc_id)
        assert [x for _, ids in own for x in ids] == encode(text, vocabulary).tolist()
    assert packing.pack_documents(documents([]), vocabulary).count() == 0
