"""Licence templates against a brute-force comparison, and pseudonyms turned back."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagset.llm import license_scan, pseudonyms

KEY = b"a key made up for this test"

# All personal data in this file is made up for the test.
PERSONAL = {
    "card 4111 1111 1111 1111.": ["card"],
    "card 4111111111111111, again 4111-1111-1111-1111": ["card", "card"],
    "call +1 (310) 555-4510 4111111111111112": ["phone"],
    "12 34 56 78 90 12 34 56 78": [],
    "from 10.0.0.255, release 1.2.3.4.5": ["address"],
    "DE89 3704 0044 0532 0130 00": ["account"],
    "DE89 3704 0044 0532 0130 01": [],
    "29/02/2000 or 02/28/2001 or 2001-02-29": ["date", "date"],
    "é jo.doe86@mail8.example \U0001f642 123-45-6789": ["email", "social"],
    "000-45-6789": [],
    "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": ["account"],
    "AT61 1904 3002 3457 3201 BIC BKAUATWW": ["account"],
    "invoice 2024 4111 1111 1111 1111": ["card"],
    "+1 310 555 4510 2024 11111": ["phone"],
    "": [],
}


def _most_similar(words, template):
    """The best Dice coefficient of any passage, by counting each one."""
    pairs, wanted = list(zip(words, words[1:])), Counter(zip(template, template[1:]))
    size = min(len(pairs), len(template) - 1)
    overlaps = [(Counter(pairs[i : i + size]) & wanted).total() for i in range(len(pairs) - size + 1)]
    return 2 * max(overlaps) / (size + len(template) - 1) if size else 0


def test_best_match_equals_comparing_every_passage():
    draw = random.Random(4)
    hits = 0
    for _ in range(1500):
        template = draw.choices("abc", k=draw.randint(2, 9))
        words = draw.choices("abcx", k=draw.randint(0, 25))
        found = license_scan.TemplateMatcher([("t", " ".join(template))], 0.7).find(", ".join(words))
        best = _most_similar(words, template)
        assert max((match[1] for match in found), default=0) == (best if best >= 0.7 else 0)
        hits += bool(found)
    assert 200 < hits < 1400


def test_licenses_in_odd_texts(spark):
    notice = "Licensed under the\n * APACHE License, version 2.0"
    texts = [None, "", "word", "x " * 100_000 + notice, notice, notice, "a licence to print money"]
    texts.append("GNU General Public License, version 2. This work is licensed under the GNU General Public License, version 3.")
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, license int")
    found = rows.select("license", license_scan.licenses_in(F.col("text")).alias("found"))
    names = {r.license: [m.license for m in r.found] for r in found.collect()}
    apache = ["Apache-2.0"]
    assert names == {0: [], 1: [], 2: [], 3: apache, 4: apache, 5: apache, 6: [], 7: ["GPL-3.0"]}
    match = found.where("license = 3").first().found[0]
    assert (match.dice, match.start, match.end) == (1.0, 200_000, 200_000 + len(notice))
    assert rows.limit(0).select(license_scan.licenses_in(F.col("text"))).count() == 0


def test_common_licenses_are_told_apart():
    gnu = (
        "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} "
        "Public License as published by the Free Software Foundation; either version {2} of the License, or "
        "(at your option) any later version."
    )
    notices = {
        gnu.format("program", "General", "2"): "GPL-2.0-or-later",
        gnu.format("program", "General", "3"): "GPL-3.0-or-later",
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        gnu.format("library", "Lesser General", "3"): "LGPL-3.0-or-later",
        gnu.format("program", "Affero General", "3"): "AGPL-3.0-or-later",
        gnu.format("program", "Affero General", "3").split(";")[0] + gnu.split(";")[1].format("", "Affero General"): "AGPL",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Released under the Eclipse Public License 2.0": "EPL-2.0",
        "Licensed under CC BY 3.0": "CC-BY-3.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    }
    matcher = license_scan.TemplateMatcher(license_scan.TEMPLATES)
    found = {text: [match[0] for match in matcher.find(f"Notice: {text} End")] for text in notices}
    assert found == {text: [name] for text, name in notices.items()}
    for name, text in license_scan.TEMPLATES:
        assert name in [match[0] for match in matcher.find(text)], text


def test_templates_need_word_pairs():
    with pytest.raises(ValueError):
        license_scan.TemplateMatcher([("short", "MIT")])


def test_pseudonyms_keep_format_and_turn_back(spark):
    texts = [*PERSONAL, None]
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, kinds string")
    hidden = rows.select(F.col("kinds").alias("before"), pseudonyms.pseudonymised(F.col("text"), KEY).alias("done"))
    back = pseudonyms.restored(F.col("done.text"), F.col("done.places"), KEY)
    for row in hidden.select("before", "done", back.alias("back")).collect():
        assert row.done.kinds == PERSONAL.get(row.before, [])
        assert row.back == row.before
        assert (row.done.text == row.before) == (not row.done.kinds)


def test_equal_values_stay_linked():
    text = "4111111111111111 4111-1111-1111-1111"
    hidden, _ = pseudonyms._replaced(text, KEY)
    plain, spaced = hidden.split(" ")
    assert plain == spaced.replace("-", "") != "4111111111111111"
    assert pseudonyms._replaced(text, b"another")[0] != hidden


def test_values_beside_other_groups_turn_back():
    draw = random.Random(6)
    card = next(k for k in pseudonyms.NUMBERS if k.name == "card")
    for _ in range(300):
        number = card.repaired(" ".join(f"{draw.randrange(10**4):04d}" for _ in range(4)))
        text = f"{draw.randrange(10**4):04d} {number} {draw.randrange(10**4):04d} DE89 3704 0044 0532 0130 00 BIC 10.0.0.1"
        hidden, places = pseudonyms._replaced(text, KEY)
        names = [pseudonyms.KINDS[kind].name for *_, kind in places]
        assert pseudonyms._restored(hidden, places, KEY) == text
        assert "card" in names and "account" in names and "0532 0130 00" not in hidden


def test_every_date_of_a_century_gets_another_name():
    kind = next(k for k in pseudonyms.NUMBERS if k.name == "date")
    days = [kind.written(i, "2000-01-01") for i in range(36_525)]
    assert len({pseudonyms.pseudonym(kind, day, KEY) for day in days}) == len(days)


def _written_digits(text):
    return "".join(c for c in text if c.isdigit())


def test_a_value_has_one_pseudonym_beside_any_neighbours():
    draw = random.Random(12)
    # Made-up values, each in several spellings.
    spellings = [
        ["+1 310 555 4510", "+13105554510", "+1-310-555-4510"],
        ["+49 30 1234567", "+49301234567"],
        ["4111 1111 1111 1111", "4111111111111111"],
        ["2024-01-31", "2024/01/31", "2024.01.31"],
        ["anna.b@example.com"],
        ["10.20.30.40"],
    ]
    beside = ["call", "from 12", "2024", "id 77", "no.", "(ext", "at 10:30", "7 apples", "x1", "- 5"]
    for forms in spellings:
        seen = set()
        for _ in range(150):
            before, after = draw.choice(beside), draw.choice(beside)
            text = f"{before}, {draw.choice(forms)}; {after}"
            hidden, places = pseudonyms._replaced(text, KEY)
            assert len(places) == 1 and pseudonyms._restored(hidden, places, KEY) == text
            value = hidden[places[0][0] : places[0][1]]
            seen.add(value if "@" in value or value.count(".") == 3 else _written_digits(value))
        assert len(seen) == 1, seen


def test_month_first_dates_are_linked_with_other_spellings():
    number = lambda text: pseudonyms._replaced(text, KEY)[0]
    year, month, day = number("2024-01-31").split("-")
    assert number("01/31/2024") == f"{month}/{day}/{year}"
    assert number("31.01.2024") == f"{day}.{month}.{year}"


def test_very_long_addresses():
    text = "to " + "ab9." * 25_000 + "z@b.com now"
    hidden, places = pseudonyms._replaced(text, KEY)
    assert hidden != text and len(hidden) == len(text) and hidden.endswith(".com now")
    assert pseudonyms._restored(hidden, places, KEY) == text
    assert pseudonyms._replaced("x" * 3100 + "@b.com", KEY)[1] == [(0, 3106, 0)]


def test_pseudonyms_of_an_empty_table(spark):
    none = spark.createDataFrame([], "text string")
    assert none.select(pseudonyms.pseudonymised(F.col("text"), KEY)).collect() == []
