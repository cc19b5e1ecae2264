"""Misspelled terms against edit distances, context, and accuracy on held-out texts.

All sentences and insults in this file are made up for the test.
"""

import random

import pytest

from tagset.llm.toxicity import TermMatcher, ToxicityModel, document_toxicity, fit_toxicity, toxicity

DRAW = random.Random(13)


def _one_edit(word, term):
    """Whether one edit after the first letter turns the term into the word."""
    if len(term) < 5 or word[:1] != term[:1]:
        return False
    places = range(1, len(term) + 1)
    made = {term[:i] + c + term[i:] for i in places for c in word}
    made |= {term[:i] + c + term[i + 1 :] for i in places for c in word}
    made |= {term[:i] + term[i + 1 :] for i in places}
    made |= {term[:i] + term[i + 1 : i + 2] + term[i : i + 1] + term[i + 2 :] for i in places}
    return word in made


def test_matches_equal_edit_distances():
    terms = ["idiot", "idiotic", "abcde", "abab", "aabbaab", "bcdea", "aaaaa"]
    matcher = TermMatcher(terms)
    words = ["".join(DRAW.choices("abcde", k=DRAW.randint(1, 8))) for _ in range(20_000)]
    words += ["idiot", "idoit", "id1ot", "Idiöt", "idiots", "idot", "iddiot", "diiot", "xidiot", "日本idiot"]
    count, found = matcher.find(" ".join(words))
    assert count == len(words)
    starts = {start: term for start, _, term in found}
    at = 0
    for word in words:
        plain = word.lower().replace("1", "i").replace("ö", "o")
        if plain in terms:
            assert terms[starts[at] - 1] == plain
        elif any(_one_edit(plain, term) for term in terms):
            assert _one_edit(plain, terms[-starts[at] - 1]), word
        else:
            assert at not in starts, word
        at += len(word) + 1


def test_long_texts_are_searched_in_pieces(monkeypatch):
    matcher = TermMatcher(["idiot"])
    text = "an idiot, " * 300 + "x" * 1000
    whole = matcher.find(text)
    monkeypatch.setattr("tagset.llm.toxicity._STEP", 7)
    assert matcher.find(text) == whole
    assert len(whole[1]) == 300


def test_quoting_abuse_scores_below_abuse():
    model = ToxicityModel()
    score = lambda text: model.score(text)[0]
    plain, aimed = score("what an idiot this one is"), score("you are an idiot")
    for quoted in ('they wrote "idiot" below it', "the word idiot has Greek roots"):
        assert score("") < score(quoted) < 0.3 < plain < aimed
    assert score("what an idoit this one is") > 0.3


def test_terms_are_learned_from_labels(spark):
    filler = [f"w{n}" for n in range(60)]
    sentence = lambda extra: " ".join([*DRAW.choices(filler, k=15), *extra, *DRAW.choices(filler, k=15)])
    # "zorgle" is the insult of this language; the copies share one harmless name.
    toxic = [sentence(["zorgle"]) for _ in range(60)]
    clean = [sentence([]) for _ in range(300)]
    copied = [sentence(["marigold"])] * 40
    texts = [*enumerate(toxic + copied), *enumerate(clean, 1000), (5000, None)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, toxic int")
    labels = [(i, int(i < 1000)) for i, _ in texts] + [(None, 1), (9, None), (8000, 1)]
    model = fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert model.score(sentence(["zorgle"]))[0] > 0.5 > 0.3 > model.score(sentence([]))[0]
    assert model.score(sentence(["zorgel"]))[1:3] == (1, 1)
    assert model.score(sentence(["marigold"]))[1] == 0


def test_few_labels_still_rank_abuse_first():
    texts = [" ".join(DRAW.choices("river stone cloud meadow lamp chair".split(), k=40)) for _ in range(44)]
    toxic = [f"{text} you stupid idiot" for text in texts[:4]]
    clean = [f"{text} idiot idiot idiot idiot idiot" for text in texts[4:8]] + texts[8:]
    model = ToxicityModel(toxic, clean)
    assert model.score("what a stupid idiot")[0] > model.score("what a quiet river")[0] > 0


def test_odd_rows_and_empty_tables(spark):
    texts = [(1, None), (1, None), (2, ""), (None, "idiot " * 50_000), (3, "x" * 100_000)]
    rows = spark.createDataFrame([(i, t, 0.5) for i, t in texts], "doc_id long, text string, score double")
    model = fit_toxicity(rows.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    found = [r.judged for r in rows.select(toxicity(spark, model, rows.text).alias("judged")).collect()]
    assert found[0] == found[1] == found[2]
    assert 0 < found[0].score < 0.1 and found[3].n_terms == 50_000 and found[4].n_terms == 0
    assert rows.limit(0).select(toxicity(spark, model, rows.text)).collect() == []


@pytest.mark.parametrize("scale, recall", [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_held_out_accuracy(spark, data_root, scale, recall):
    path = f"{data_root}/{scale}"
    labels = spark.read.parquet(f"{path}/labels.parquet")
    rows = document_toxicity(spark, path).where("held_out").join(labels, "doc_id").collect()
    caught = [row.predicted for row in rows if row.toxic]
    alarms = [row.predicted for row in rows if not row.toxic]
    assert sum(caught) >= recall * len(caught)
    assert sum(alarms) <= 0.02 * len(alarms) + 1
