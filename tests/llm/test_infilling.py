"""Fill-in-the-middle examples against a plain walk through the units."""

import hashlib
import random
import re

import pytest

from tagset.llm.infilling import infilling_examples, restored_text

DRAW = random.Random(6)
TEXTS = ["".join(DRAW.choices("abZ é\n<>PSM\U0001f642.", k=DRAW.randint(0, 40))) for _ in range(400)]
TEXTS += ["one", "<", "has <P> inside", "a <M", "S> b", "word " * 40_000, "x" * 200_000]


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    lengths = len(prefix), len(middle)
    if h[3] % 100 < 20:
        return len(units), "spm", *lengths, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", *lengths, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [*enumerate(TEXTS), (7, TEXTS[7]), (-5, None), (-6, "")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    made = infilling_examples(documents)
    return rows, made.withColumn("restored", restored_text(made.output, made.form)).collect()


def test_examples_equal_a_plain_walk(examples):
    rows, made = examples
    found = sorted((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made)
    assert found == sorted((i, *_expected(i, t)) for i, t in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_every_text_can_be_rebuilt(examples):
    rows, made = examples
    assert sorted((r.doc_id, r.restored) for r in made) == sorted((i, t or "") for i, t in rows)


def test_null_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "a b c")] * 2, "doc_id long, text string")
    assert len(set(infilling_examples(documents).collect())) == 1
    assert infilling_examples(documents.limit(0)).collect() == []
