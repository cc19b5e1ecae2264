"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has a useful property: the encoding of a prefix of a word ends in one
particular token, and that token extends the encoding of the prefix before it. So the
encoder runs over a word once, looks at the vocabulary entries that end at each
position, and keeps the only one that may follow the last token of the shorter prefix.
Following these last tokens back from the end of the word gives its ids, the same as
those from applying the merges in order.

Defined results: a null text counts as an empty one and has no tokens; rows are
independent, so repeated rows get equal results; null ids decode to an empty text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words, and pairs of ids, that each Python worker remembers before starting afresh, and
#: the longest such word. Together they bound what a worker remembers to some 80 MB.
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 40
#: Characters cut into words at a time.
_STEP = 1 << 20
_WORD_END = "</w>"
#: Stands for the word end in the matcher; no byte is written with it.
_END = "\n"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the others are numbered from 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, extra = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in plain else extra))
        extra += byte not in plain
    return letters


class _Neighbours(dict):
    """Maps two token ids to whether the merges leave them side by side."""

    def __init__(self, merges: dict[tuple[int, int], int], whole: list[int]):
        super().__init__()
        self._rank = merges
        #: For each merged token the rank of its merge, its left and its right part.
        self._made = {token: (rank, *pair) for token, (pair, rank) in zip(whole, merges.items())}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = fits = self._stay_apart(*pair)
        return fits

    def _stay_apart(self, left: int, right: int) -> bool:
        """They do unless two pieces that touch would merge while both exist.

        A piece exists from its own merge until the merge that swallows it, so the
        pairs of touching pieces are found by undoing the later merge each time.
        """
        atom = (-1,)
        left_gone = right_gone = len(self._rank)
        while True:
            joined = self._rank.get((left, right))
            # Equal merges run from left to right: one that swallows the left piece
            # comes before joining the two, one that swallows the right piece after.
            if joined is not None and joined < left_gone and joined <= right_gone:
                return False
            left_made, right_made = self._made.get(left, atom), self._made.get(right, atom)
            if left_made == right_made == atom:
                return True
            if left_made[0] > right_made[0]:
                left_gone, _, left = left_made
            else:
                right_gone, right, _ = right_made


class WordEncoder(dict):
    """Maps a lower-case word to its ids, packed as 32-bit integers."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        super().__init__()
        self._letters = _byte_letters()
        spelled = {}
        for letter in self._letters:
            spelled[vocabulary[letter]] = letter
            spelled[vocabulary[letter + _WORD_END]] = letter + _END
        pairs = [(vocabulary[left], vocabulary[right]) for left, right in merges]
        whole = [vocabulary[left + right] for left, right in merges]
        for token, (left, right) in zip(whole, pairs):
            spelled[token] = spelled[left] + spelled[right]
        self._side_by_side = _Neighbours({pair: rank for rank, pair in enumerate(pairs)}, whole)
        self._matcher = ahocorasick.Automaton()
        for token, letters in spelled.items():
            self._matcher.add_word(letters, (token, len(letters)))
        self._matcher.make_automaton()

    def __missing__(self, word: str) -> bytes:
        letters = "".join(map(self._letters.__getitem__, word.encode())) + _END
        side_by_side = self._side_by_side
        # The last token of each prefix; -1 where none is known, -2 for the empty one.
        last = [-2] + [-1] * len(letters)
        begins = [0] * len(last)
        for at, (token, length) in self._matcher.iter(letters):
            at += 1
            if last[at] == -1:
                before = last[at - length]
                if before == -2 or before != -1 and side_by_side[before, token]:
                    last[at], begins[at] = token, at - length
        ids, place = [], len(letters)
        while place:
            ids.append(last[place])
            place = begins[place]
        ids.reverse()
        packed = array("i", ids).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed


class Tokenizer:
    """A lower-casing word tokenizer read from the text of its JSON file."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _WORD_END:
            raise ValueError("the tokenizer must be a BPE model with word ends")
        pieces = settings["pre_tokenizer"]["pretokenizers"]
        self._special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._split = regex.compile(
            "(" + "|".join(map(regex.escape, self._special)) + ")" if self._special else "(?!)"
        ).split
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self._words = WordEncoder(model["vocab"], merges)
        self._find_words = regex.compile(pieces[0]["pattern"]["Regex"]).findall

    def _ordinary(self, text: str) -> bytes:
        # Letters are lowered one by one: a capital sigma never takes its final form.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        parts, start = [], 0
        while start < len(plain):
            space = plain.find(" ", start + _STEP)
            end = len(plain) if space < 0 else space
            parts += map(self._words.__getitem__, self._find_words(plain, start, end))
            start = end
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """The ids, packed as 32-bit integers."""
        if "<|" not in text:
            return self._ordinary(text)
        return b"".join(
            np.int32(self._special[part]).tobytes()
            if part in self._special
            else self._ordinary(part)
            for part in self._split(text)
        )


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for each definition and Python worker."""
    return Tokenizer(definition)


@lru_cache(maxsize=2)
def _strings(definition: str) -> dict[int, str]:
    """The string of each id, which is all that decoding needs."""
    settings = json.loads(definition)
    known = settings["model"]["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}
    return {token: string for string, token in known.items()}


def _decoded(strings: dict[int, str], ids: list[int]) -> str:
    """The tokens' strings, joined by spaces."""
    return " ".join(map(strings.__getitem__, ids))


_DIGESTS = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


class Bpe:
    """Columns of token ids, decoded texts and their digests for one tokenizer file.

    Spark's driver reads the file, a few megabytes, and sends it to the executors.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = spark.sparkContext.broadcast(file.read())

    def encode(self, texts: Column) -> Column:
        """An array of token ids for each text."""
        definition = self._definition

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def ids(texts: pa.Array) -> pa.Array:
            encode = _tokenizer(definition.value).encode
            packed = [encode(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
            values = np.frombuffer(b"".join(packed), np.int32)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

        # Else Spark encodes each text again for every use of its ids in a later function.
        return ids.asNondeterministic()(texts)

    def decode(self, ids: Column) -> Column:
        """The text of each array of token ids."""
        definition = self._definition

        @F.arrow_udf(T.StringType())
        def texts(ids: pa.Array) -> pa.Array:
            strings = _strings(definition.value)
            # Through NumPy, as Arrow would wrap every single id on its way to Python.
            rows = (i.values.to_numpy(False).tolist() if i.is_valid else () for i in ids)
            return pa.array([_decoded(strings, row) for row in rows], pa.string())

        return texts(ids)

    def digests(self, texts: Column) -> Column:
        """A struct for each text: its number of tokens and the SHA-256 of its ids and of
        the text decoded from them.

        Ids are hashed as decimal numbers with a space between. Encoding and decoding
        share one Python worker, and neither ids nor decoded texts leave it.
        """
        definition = self._definition

        @F.arrow_udf(_DIGESTS)
        def digests(texts: pa.Array) -> pa.Array:
            encode, strings = _tokenizer(definition.value).encode, _strings(definition.value)
            rows = []
            for text in texts:
                ids = np.frombuffer(encode(text.as_py() or ""), np.int32).tolist()
                forms = " ".join(map(str, ids)), _decoded(strings, ids)
                rows.append((len(ids), *(sha256(form.encode()).hexdigest() for form in forms)))
            columns = zip(*rows) if rows else [()] * 3
            types = pa.int64(), pa.string(), pa.string()
            return pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], _DIGESTS.names
            )

        return digests.asNondeterministic()(texts)


def token_digests(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text, by document."""
    digests = Bpe(spark, path).digests(documents["text"]).alias("digests")
    return documents.select(documents["doc_id"].alias("doc_id"), digests).select("doc_id", "digests.*")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the tokenizer that TOKENIZER_DIR holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
