"""Sources and sinks: exact round trips through tab-separated text, JSON Lines and
TFRecord shards."""

import os

import pytest
from pyspark.sql import functions as F

from tagset.plans import exports
from tagset.sources import documents, tfrecord
from tagset.sources.tables import read_table
from tests.support import rows_of_spark


def test_tsv_writer_trims_nothing(spark, tmp_path):
    df = spark.createDataFrame([(" a ", 2), ("", 1), ("b", 3)], "tag string, count long")
    out = str(tmp_path / "counts")
    exports.write_tag_counts(df, out)
    back = exports.read_tag_counts(spark, out).orderBy("line").collect()
    assert [(r["line"], r["tag"], r["count"]) for r in back] == [(1, "b", 3), (2, " a ", 2), (3, None, 1)]
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1


def test_json_round_trip_keeps_maps_nan_and_micros(spark, sf001, tmp_path):
    ev = read_table(spark, sf001, "evaluations")
    out = str(tmp_path / "docs")
    documents.write_evaluations_json(ev, out)
    back = documents.read_evaluations(spark, out, "json")
    assert dict(back.dtypes)["scores"] == "map<string,double>"
    key = lambda r: r[0]
    assert sorted(rows_of_spark(back), key=key) == sorted(rows_of_spark(ev), key=key)


def test_tfrecord_framing_and_checksums():
    payload = tfrecord.encode_example("42", ["a", "b", "b"], b"\x00\xffbytes")
    (framed,) = tfrecord.frames([payload])
    assert list(tfrecord.unframe(framed)) == [payload]
    decoded = tfrecord.decode_example(payload)
    assert decoded == {"item_id": [b"42"], "tags": [b"a", b"b", b"b"], "content": [b"\x00\xffbytes"]}
    # CRC-32C check value of the standard test string.
    assert tfrecord.checksums([b"123456789"]) == [0xE3069283]
    broken = framed[:-1] + bytes([framed[-1] ^ 1])
    with pytest.raises(ValueError):
        list(tfrecord.unframe(broken))


def test_tfrecord_shards_round_trip(spark, tmp_path):
    rows = [(str(i), [f"t{i}", "x"], bytes([i % 256]) * (i + 1)) for i in range(50)] + [("e", [], b"")]
    df = spark.createDataFrame(rows, "item_id string, tags array<string>, content binary").repartition(4)
    out = str(tmp_path / "shards")
    exports.export_tfrecords(df, out)
    files = sorted(os.listdir(out))
    assert all(f.startswith("part-") and f.endswith(".tfrecord") for f in files)
    assert len(files) == 4
    back = exports.read_tfrecords(spark, out)
    assert sorted(rows_of_spark(back)) == sorted((a, tuple(b), c) for a, b, c in rows)
    with pytest.raises(Exception):
        exports.export_tfrecords(df, out)


def test_training_records_pick_latest_nonempty_file(spark, tmp_path):
    import datetime as dt

    manifest = spark.createDataFrame([("1", "a,b"), ("2", "c"), ("3", "d")], "item_id string, tags string")
    t0, t1 = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)
    files = spark.createDataFrame(
        [
            ("file:/img/1.jpg", t0, 1, b"old"),
            ("file:/img/retry/1.JPG", t1, 3, b"new"),
            ("file:/img/2.jpg", t1, 0, b""),
            ("file:/img/9.jpg", t1, 1, b"x"),
            ("file:/img/3.jpg.part", t1, 1, b"x"),
        ],
        "path string, modification_time timestamp, length long, content binary",
    )
    got = sorted(rows_of_spark(exports.training_records(manifest, files)))
    assert got == [("1", ("a", "b"), b"new")]


def test_label_map_lines_follow_index(spark, sf001):
    rows = exports.label_map_export(spark, sf001).collect()
    assert all(r["line"] == r["index"] + 1 for r in rows)


def test_image_folder_feeds_training_records(spark, tmp_path):
    from tagset.sources.files import read_image_files

    root = tmp_path / "images"
    (root / "retry").mkdir(parents=True)
    (root / "1.jpg").write_bytes(b"first")
    (root / "2.JPG").write_bytes(b"")
    (root / "retry" / "3.jpg").write_bytes(b"third")
    (root / "4.jpg.part").write_bytes(b"partial")
    files = read_image_files(spark, str(root))
    # The empty file is not listed by the reader.
    assert files.count() == 3
    manifest = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c,d")], "item_id string, tags string")
    got = sorted(rows_of_spark(exports.training_records(manifest, files)))
    assert got == [("1", ("a",), b"first"), ("3", ("c", "d"), b"third")]


def test_checksums_side_by_side_equal_bytewise_ones():
    sizes = [0, 1, 3, 4, 5, 812, 1023, 1024, 1025, 65536, 300_001, 2]
    payloads = [bytes((i * 131 + size) % 256 for i in range(size)) for size in sizes]
    bytewise = [tfrecord._crc_bytes(0xFFFFFFFF, data) ^ 0xFFFFFFFF for data in payloads]
    assert tfrecord.checksums(payloads) == bytewise


def test_file_listed_twice_gives_one_record(spark):
    files = spark.createDataFrame(
        [("file:/img/1.jpg", None, 1, b"x")] * 2 + [("file:/img/2.jpg", None, 1, b"y")],
        "path string, modification_time timestamp, length long, content binary",
    )
    manifest = spark.createDataFrame([("1", "a"), ("2", "b")], "item_id string, tags string")
    got = sorted(rows_of_spark(exports.training_records(manifest, files)))
    assert got == [("1", ("a",), b"x"), ("2", ("b",), b"y")]


@pytest.mark.parametrize("name", ["label_map_export", "tag_counts_export", "vocabulary_from_saved_counts",
                                  "training_records_export"])
def test_export_query_matches_sql(spark, odd, name):
    from tagset.plans import exports_sql
    from tests.support import assert_same_rows

    assert_same_rows(getattr(exports, name)(spark, odd), getattr(exports_sql, f"{name.upper()}_SQL"), odd)


def test_tfrecord_shard_count_is_chosen(spark, tmp_path):
    rows = [(str(i), ["t"], bytes([i])) for i in range(40)]
    df = spark.createDataFrame(rows, "item_id string, tags array<string>, content binary").coalesce(1)
    out = str(tmp_path / "shards")
    exports.export_tfrecords(df, out, shards=5)
    assert len([f for f in os.listdir(out) if f.endswith(".tfrecord")]) == 5
    assert exports.read_tfrecords(spark, out).count() == 40


def test_long_manifests_filter_files_before_their_bytes_move(spark, monkeypatch):
    from tagset.operators import indexing
    from tests.support import plan_text

    names = [f"file:/img/{n}.jpg" for n in range(3000)]
    files = spark.createDataFrame(
        [(name, None, 1, b"x") for name in names],
        "path string, modification_time timestamp, length long, content binary",
    )
    manifest = spark.createDataFrame([(str(n), "a") for n in range(0, 3000, 10)], "item_id string, tags string")
    wanted = files.where(F.xxhash64("path") % 2 == 0).select("path")
    kept = indexing.likely_members(files, ["path"], wanted)
    assert wanted.exceptAll(kept.select("path")).isEmpty()
    assert kept.count() - wanted.count() < 0.12 * (3000 - wanted.count())
    assert "Exchange hashpartitioning(path" not in plan_text(kept)

    monkeypatch.setattr(indexing, "BROADCAST_MAX_BYTES", 0)
    found = exports.training_records(manifest, files)
    assert sorted(int(r.item_id) for r in found.collect()) == [*range(0, 3000, 10)]
