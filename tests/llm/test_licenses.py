import re

from blueline.llm.licenses import PHRASES, scan_licenses, signature_rules


def places(text):
    """Where the phrases' words stand, by comparing word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
             if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


TEXTS = {  # notices made up for the test, with the labels that they should get
    None: "", "": "", " \n": "", "plain words": "", "Released under the MIT License.": "mit", "UNDER\nthe--mit license" * 3: "mit",
    "under the MIT license under the mit license": "mit", "Limit licensed commit": "",
    "Licensed under the Apache License, Version 2.0.": "apache-2", "apache license version 25": "apache",
    "under the GNU General Public License, version 3.": "gpl-3", "GNU Lesser General Public License v2.1 or later": "lgpl-2.1",
    "CC BY-NC 4.0": "cc-by-nc,cc-by-nc-4", "cc by nc": "cc-by-nc", "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa-3", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
    "© ünder the Mit License é cc by nc ü": "cc-by-nc,mit", "the \u212aelvin sign under the mit licens\u0130": "",
    "Neither the name of the National Institute of Advanced Industrial Science and Technology nor the names of its "
    "contributors may be used to endorse or promote products derived from this software": "bsd-3",
    "word " * 20000 + "under the mit license " * 300: "mit",
}


def test_base_places_and_labels(documents):
    rows = {row.doc_id: row for row in scan_licenses(documents(list(TEXTS))).collect()}
    assert len(rows) == len(TEXTS)
    for k, (text, labels) in enumerate(TEXTS.items()):
        row = rows[k]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == places(text), text
        assert row.labels == labels and 0 <= row.score <= 1 and (row.score > 0) == bool(labels)
    assert scan_licenses(documents([])).collect() == []


def test_many_notices_in_one_text(documents):
    """As many notices as a long text can hold count like a few of them."""
    notices = "see the gnu lesser general public license v2.1 or later, or under the mit license; "
    few, many = scan_licenses(documents([notices * 300, notices * 40000])).orderBy("doc_id").collect()
    assert few.labels == many.labels == "lgpl-2.1,mit" and few.score == many.score == 13 / 16
    assert (many.n_words, many.n_base) == (16 * 40000, 40000)


def test_rules_are_distinct_and_valid():
    rules = signature_rules()
    assert len({expression for _, _, expression in rules}) == len(rules) > 150
    for _, keyword, expression in rules:
        re.compile(expression)
