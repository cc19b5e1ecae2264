"""The two commands, from input files to written results."""

from tagset.__main__ import main
from tagset.plans import exports
from tagset.sources.documents import write_evaluations_json
from tagset.sources.tables import EVALUATIONS
from tests.support import rows_of_spark


def test_tab_separated_catalogue_becomes_training_records(spark, tmp_path):
    data, images, out = tmp_path / "data", tmp_path / "images", tmp_path / "out"
    data.mkdir()
    images.mkdir()
    (data / "image_meta.tsv").write_text("1\t7,8\t\n2\t7,9\t\n3\t8\t\n4\t7\t\n")
    (data / "keyword_top_images.tsv").write_text("7\t1,2\n8\t3\n9\t4\n")
    for name in "1234":
        (images / f"{name}.jpg").write_bytes(name.encode())
    main(["training-set", "--data", str(data), "--format", "tsv", "--out", str(out),
          "--threshold", "1", "--images", str(images), "--shards", "2"])
    # Keyword 9 occurs once and is dropped, and with it image 4, which only 9 lists.
    assert sorted(rows_of_spark(exports.latest_tfrecords(spark, str(out / "records")))) == [
        ("1", ("7", "8"), b"1"), ("2", ("7",), b"2"), ("3", ("8",), b"3"),
    ]


def test_evaluate_reads_json_and_writes_every_checkpoint(spark, tmp_path):
    rows = [(str(i), "r", i, None, "1", {"5": 0.9}, [5], None) for i in range(3)]
    write_evaluations_json(spark.createDataFrame(rows, EVALUATIONS), str(tmp_path / "evaluations.json"))
    main(["evaluate", "--data", str(tmp_path), "--format", "json", "--all", "--out", str(tmp_path / "out")])
    found = spark.read.parquet(str(tmp_path / "out")).select("step", "recall")
    assert sorted(map(tuple, found.collect())) == [(0, 1.0), (1, 1.0), (2, 1.0)]
