"""Score how likely each text is abusive, also where abuse is misspelled.

Terms come from a short starting list and from labelled texts. They form a trie, and a
Levenshtein automaton walks it: the two together give one table that tells, letter by
letter, which terms a word can still be with at most one edit. All words of a text go
through that table at the same time.

Every term found counts by its weight, less if misspelled. The words around it decide
the rest: abuse that is quoted or talked about counts little, abuse aimed at the reader
more. A logistic calibration turns the sums into a probability.

Terms and calibration are learned from a bounded sample of labelled texts; every whole
text is scored. Defined results: a null text counts as an empty one and gets the score of
a text without terms; without labels the starting list alone decides. Rows are
independent, so repeated rows get equal scores. An empty table gives no scores.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagset.llm.compression_quality import hash_order

#: Common insults in English, German, French and Spanish, known without any labels.
STARTING_TERMS = """
    asshole bastard bitch clown cretin dickhead disgusting dumbass fucker idiot imbecile
    jerk loser moron motherfucker pathetic retard scum scumbag shithead slut stupid trash
    vermin whore worthless
    abschaum arschloch drecksau hurensohn idiotin missgeburt schlampe schwachkopf vollidiot
    abruti connard connasse crétin débile enculé ordure pétasse salaud salope
    basura cabrón estúpido gilipollas idiota imbécil malnacido pendejo puta subnormal
""".split()

#: Labelled texts of each class to learn from, half for terms and half for the
#: calibration, and how many characters of each are read.
SAMPLED_TEXTS = 3000
LONGEST_SAMPLED = 1 << 15
#: A word becomes a term if it follows so many different words in toxic texts (copies of
#: one text count once that way) and in so many of them, and is so many times as common
#: there as in clean ones.
FEWEST_CONTEXTS = 4
FEWEST_TEXTS = 3
LEAST_RATIO = 10
MOST_LEARNED_TERMS = 400
#: Shorter terms must be spelled correctly.
SHORTEST_EDITED = 5
MISSPELLED, REPORTED, AIMED = 0.7, 0.2, 1.5
#: Characters looked at on either side of a term.
CONTEXT = 60
#: A score from which a text is predicted to be toxic.
TOXIC_FROM = 0.3

#: Characters looked up at a time, so that a very long text needs little memory.
_STEP = 1 << 20
#: Letters from here on are all alike: no alphabetic script lies beyond.
_LAST_LETTER = 0x3000
_WORD = re.compile(r"[^\W_]+")
_BREAK = re.compile(r"[\W_]")
_OPENED = re.compile(r"""(?<!\w)["'“«„‘](?=\S)[^"“”«»„]*$""")
_CLOSED = re.compile(r"""^[^"“”«»„]*?(?<=\S)["'”»“’](?!\w)""")
#: Words that introduce reported speech or talk about words.
_TALK = re.compile(
    r"\b(says?|said|called|calling|wrote|quoted?|words?|terms?|insults?|slurs?"
    r"|sagte|nannte|beleidigung|a dit|traité|insulte|dijo|llamó|insulto)\b"
)
#: Words that address the reader.
_YOU = re.compile(r"\b(you|your|yourself|dich|deine?|vous|votre|eres|tú)\b")


def _characters(terms: Iterable[str]) -> tuple[np.ndarray, dict[str, int]]:
    """A class for each code point: 0 none, 1 a letter of no term, then one per letter.

    Digits that resemble a letter count as it, and accents that no term has are ignored.
    """
    classes = {letter: n for n, letter in enumerate(sorted(set("".join(terms))), 2)}
    alike = dict(zip("013457", "oieast"))
    table = np.zeros(_LAST_LETTER + 1, np.uint8)
    table[_LAST_LETTER] = 1
    for code in range(_LAST_LETTER):
        letter = chr(code).lower()[:1]
        if letter.isalnum():
            plain = unicodedata.normalize("NFD", letter)[0]
            table[code] = classes.get(letter) or classes.get(alike.get(letter, plain), 1)
    return table, classes


class TermMatcher:
    """Finds words that equal a term or differ from it by one edit after the first letter.

    An edit replaces, adds or leaves out a letter, or swaps two neighbours.
    """

    def __init__(self, terms: Sequence[str]):
        terms = [term.lower() for term in terms]
        self._class_of, classes = _characters(terms)
        self._children: list[dict[int, int]] = [{}]
        self._term_at: dict[int, int] = {}
        self._editable = {0}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                node = self._children[node].setdefault(classes[letter], len(self._children))
                if node == len(self._children):
                    self._children.append({})
                if len(term) >= SHORTEST_EDITED:
                    self._editable.add(node)
            self._term_at.setdefault(node, number)
        self._long = {self._term_at[n] for n in self._term_at if len(terms[self._term_at[n]]) >= SHORTEST_EDITED}
        self._build(len(classes) + 2)

    def _follow(self, state: tuple, letter: int) -> tuple:
        """The next state: the node reached without edits, nodes reached with one, and
        nodes that a swap reaches once the letter skipped has come."""
        exact, edited, swaps = state
        after = {self._children[node][letter] for node in edited if letter in self._children[node]}
        after |= {node for node, skipped in swaps if skipped == letter}
        waiting = set()
        if exact > 0:
            after.add(exact)  # an added letter
            for other, child in self._children[exact].items():
                if other != letter:
                    after.add(child)  # a replaced letter
                beyond = self._children[child].get(letter)
                if beyond is not None:
                    after.add(beyond)  # a letter left out
                    waiting.add((beyond, other))
        exact = self._children[exact].get(letter, -1) if exact >= 0 else -1
        editable = self._editable
        return (
            exact,
            frozenset(node for node in after if node in editable and node != exact),
            frozenset(pair for pair in waiting if pair[0] in editable),
        )

    def _accepted(self, state: tuple) -> int:
        """0 for no term, else its number from 1 on, negative if an edit is needed."""
        exact, edited, _ = state
        if exact in self._term_at:
            return self._term_at[exact] + 1
        ends = set(edited) | set(self._children[exact].values() if exact > 0 else ())
        terms = {self._term_at[node] for node in ends if node in self._term_at} & self._long
        return -min(terms) - 1 if terms else 0

    def _build(self, letters: int) -> None:
        dead = (-1, frozenset(), frozenset())
        numbers, states = {dead: 0, (0, frozenset(), frozenset()): 1}, [dead, (0, frozenset(), frozenset())]
        rows = [np.zeros(letters, np.int32)]
        while len(rows) < len(states):
            row = np.zeros(letters, np.int32)
            for letter in range(1, letters):
                following = self._follow(states[len(rows)], letter)
                row[letter] = number = numbers.setdefault(following, len(states))
                if number == len(states):
                    states.append(following)
            rows.append(row)
        self._next = np.array(rows)
        self._found = np.array([self._accepted(state) for state in states], np.int32)
        del self._children, self._term_at, self._editable, self._long

    def _in_piece(self, piece: str) -> tuple[int, np.ndarray]:
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        kinds = np.zeros(len(codes) + 2, np.uint8)
        kinds[1:-1] = self._class_of[np.minimum(codes, _LAST_LETTER)]
        edges = np.flatnonzero(np.diff(kinds > 0))
        starts, ends = edges[::2], edges[1::2]
        word, at = np.arange(len(starts)), starts + 1
        state = np.ones(len(starts), np.int32)
        result = np.zeros(len(starts), np.int32)
        while len(word):
            state = self._next[state, kinds[at]]
            at = at + 1
            ended = kinds[at] == 0
            result[word[ended]] = self._found[state[ended]]
            alive = ~ended & (state > 0)
            word, at, state = word[alive], at[alive], state[alive]
        hits = np.flatnonzero(result)
        return len(starts), np.stack((starts[hits], ends[hits], result[hits]), axis=1)

    def find(self, text: str) -> tuple[int, list[list[int]]]:
        """Number of words, and start, end and term of each match.

        Terms are numbered from 1 on, and negative where the word is misspelled.
        """
        words, matches, start = 0, [], 0
        while start < len(text):
            gap = _BREAK.search(text, start + _STEP)
            end = gap.end() if gap else len(text)
            count, found = self._in_piece(text[start:end])
            words += count
            matches += (found + [start, start, 0]).tolist()
            start = end
        return words, matches


def learned_terms(toxic: Sequence[str], clean: Sequence[str]) -> dict[str, float]:
    """Words that mark toxic texts, with the logarithm of how much more common they are."""
    before, texts, usual = defaultdict(set), Counter(), Counter()
    for text in toxic:
        words = _WORD.findall(text.lower())
        texts.update(set(words))
        for previous, word in zip(["", *words], words):
            before[word].add(previous)
    for text in clean:
        usual.update(set(_WORD.findall(text.lower())))
    share = (len(clean) + 1) / (len(toxic) + 1)
    ratios = {
        word: (len(contexts) + 0.5) / (usual[word] + 0.5) * share
        for word, contexts in before.items()
        if len(contexts) >= FEWEST_CONTEXTS and texts[word] >= FEWEST_TEXTS and len(word) > 3
    }
    strong = sorted((-len(before[w]), w) for w, ratio in ratios.items() if ratio >= LEAST_RATIO)
    return {word: float(np.log(ratios[word])) for _, word in strong[:MOST_LEARNED_TERMS]}


class ToxicityModel:
    """Terms with weights, words that only look like one, and the calibration."""

    def __init__(self, toxic: Sequence[str] = (), clean: Sequence[str] = ()):
        learned = learned_terms(toxic[::2], clean[::2])
        typical = float(np.median([*learned.values()] or [np.log(LEAST_RATIO) * 2]))
        terms = dict.fromkeys(STARTING_TERMS, typical) | learned
        self._weights = [0.0, *terms.values()]
        self._matcher = TermMatcher([*terms])
        self._usual = frozenset()
        self._usual = frozenset(
            text[start:end].lower()
            for text in clean[::2]
            for start, end, term in self._matcher.find(text)[1]
            if term < 0
        )
        #: Without labels one plain term of typical weight reaches a score of one half.
        self._line = np.array([-4.0, 4.0 / np.log1p(typical), 0.0])
        if len(toxic) > 1 and len(clean) > 1:
            self._calibrate(toxic[1::2], clean[1::2])

    def _sums(self, text: str) -> tuple[np.ndarray, list[int]]:
        """Inputs of the calibration, and how many terms are found, misspelled, reported."""
        words, matches = self._matcher.find(text)
        total, counts = 0.0, [0, 0, 0]
        for start, end, term in matches:
            if term < 0 and text[start:end].lower() in self._usual:
                continue
            before = text[max(0, start - CONTEXT) : start].lower()
            after = text[end : end + CONTEXT].lower()
            reported = bool(_OPENED.search(before) and _CLOSED.search(after) or _TALK.search(before))
            aimed = _YOU.search(before) or _YOU.search(after)
            total += (
                self._weights[abs(term)]
                * (MISSPELLED if term < 0 else 1)
                * (REPORTED if reported else 1)
                * (AIMED if aimed else 1)
            )
            counts = [counts[0] + 1, counts[1] + (term < 0), counts[2] + reported]
        return np.array([1.0, np.log1p(total), np.log1p(100 * total / max(words, 100))]), counts

    def _calibrate(self, toxic: Sequence[str], clean: Sequence[str]) -> None:
        """Logistic regression by Newton steps, held near the line used without labels."""
        inputs = np.array([self._sums(text)[0] for text in (*toxic, *clean)])
        labels = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
        start, pull = self._line.copy(), np.diag([0.01, 1.0, 1.0])

        def loss(line: np.ndarray) -> float:
            sums, away = inputs @ line, line - start
            return float((np.logaddexp(0, sums) - labels * sums).sum() + away @ pull @ away / 2)

        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(inputs @ self._line, -30, 30)))
            slope = inputs.T @ (labels - p) - pull @ (self._line - start)
            curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + pull
            step = np.linalg.solve(curve, slope)
            # With few texts a full step can lead far away, from where none leads back.
            while np.abs(step).max() > 1e-9 and loss(self._line + step) > loss(self._line):
                step = step / 2
            self._line = self._line + step

    def shifted(self, odds: float) -> ToxicityModel:
        """Adjust for classes that are more unequal in the corpus than in the sample."""
        self._line[0] += np.log(odds)
        return self

    def score(self, text: str) -> tuple[float, int, int, int]:
        """The probability that a text is toxic, and how many terms are found in it,
        misspelled and reported."""
        inputs, counts = self._sums(text)
        return float(1 / (1 + np.exp(-np.clip(inputs @ self._line, -30, 30)))), *counts


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from up to ``SAMPLED_TEXTS`` texts of each class, taken by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic``: 1 for toxic, 0 for clean; others are ignored.
    """
    known = labels.select(labels["doc_id"].alias("label_id"), labels["toxic"].alias("toxic"))
    known = known.where("toxic in (0, 1) and label_id is not null").distinct()
    texts = documents.select(documents["doc_id"].alias("id"), documents["text"].alias("text"))
    texts = texts.where("text is not null")
    # Only ids meet here; the texts of those drawn are fetched afterwards.
    present = known.join(texts.select("id"), known.label_id == F.col("id"), "left_semi")
    sizes = {row.toxic: row["count"] for row in present.groupBy("toxic").count().collect()}
    order = F.xxhash64("label_id"), F.col("label_id")
    draws = [present.where(present.toxic == c).orderBy(*order).limit(SAMPLED_TEXTS) for c in (1, 0)]
    rows = (
        texts.join(F.broadcast(draws[0].union(draws[1])), F.col("id") == F.col("label_id"))
        .select("toxic", F.substring("text", 1, LONGEST_SAMPLED).alias("text"))
        .collect()
    )
    rows.sort(key=lambda row: hash_order(row.text))
    toxic, clean = ([row.text for row in rows if row.toxic == c] for c in (1, 0))
    model = ToxicityModel(toxic, clean)
    if len(toxic) > 1 and len(clean) > 1:
        model.shifted(sizes[1] / sizes[0] * len(clean) / len(toxic))
    return model


_RESULT = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("n_terms", T.LongType()),
        T.StructField("n_misspelled", T.LongType()),
        T.StructField("n_reported", T.LongType()),
    ]
)


def toxicity(spark: SparkSession, model: ToxicityModel, texts: Column) -> Column:
    """A struct for each text: its score and the numbers of terms behind it."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            rows = [model.score(text.as_py() or "") for text in texts]
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.float64(), *[pa.int64()] * 3]
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], _RESULT.names
            )

    return judge.asNondeterministic()(texts)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out quarter of ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string")) % 4 == 2
    model = fit_toxicity(documents, labels.where(~held_out(labels.doc_id)))
    judged = documents.select(
        "doc_id",
        held_out(documents.doc_id).alias("held_out"),
        toxicity(spark, model, documents.text).alias("judged"),
    )
    scored = judged.select("doc_id", "held_out", "judged.*")
    predicted = (scored.score >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "score", predicted, "n_terms", "n_misspelled", "n_reported"
    )
