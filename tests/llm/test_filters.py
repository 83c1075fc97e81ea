"""Searches for known passages, both classifiers and page extraction."""

from __future__ import annotations

import numpy as np
import pytest
from odd_rows import documents, odd_documents, prose

from larder.llm.language import UNDETERMINED, has_letter, train_language_model, with_language
from larder.llm.leaks import find_leaks, without_leaks
from larder.llm.licenses import NOTICES, find_licenses
from larder.llm.main_text import main_text, with_main_text
from larder.llm.quality import fit_additive_model, train_quality_model, with_quality


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, id int, words int")


def test_leaks_survive_substituted_words(spark):
    item = prose(1, 40).split()
    swapped = [w if i % 5 else "other" for i, w in enumerate(item)]
    rows = [(1, f"{prose(2, 30)} {' '.join(item)}!!! {prose(3, 9)}"), (2, f"{prose(4, 9)} {' '.join(swapped).upper()}"),
            (3, prose(5, 80)), (4, f"{prose(6, 20)} {' '.join(item[:6])} {prose(7, 20)}"), (5, " ".join(item[10:25])), (6, None)]
    items = benchmark(spark, [(7, " ".join(item), 1, 1), (7, " ".join(item), 1, 1), (8, None, 1, 1), (9, "too short", 1, 1)])
    got = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in find_leaks(documents(spark, rows), items).collect()}
    assert got.keys() == {(1, 7), (2, 7), (5, 7)} and got[1, 7] == 13 and got[2, 7] >= 10
    assert {r["doc_id"] for r in without_leaks(documents(spark, rows), items).collect()} == {3, 4, 6}


def test_licence_notices(spark):
    rows = [(i, f"{prose(i, i * 3)}\n{notice}\n{prose(i + 100, 20)}") for i, (_, notice) in enumerate(NOTICES)]
    rows += [(200, prose(200, 50)), (201, None), (202, "under the terms of the licence")]
    got = {}
    for r in find_licenses(documents(spark, rows)).collect():
        got.setdefault(r["doc_id"], {})[r["license"]] = r["containment"]
    assert got.keys() == set(range(len(NOTICES)))
    assert all(got[i][license] == 1.0 for i, (license, _) in enumerate(NOTICES))
    assert got[[n for _, n in NOTICES].index("This work is licensed under the GNU General Public License, version 3.")].keys() == {"GPL-3.0"}


def licences_of(found) -> dict:
    got = {}
    for r in found.collect():
        got.setdefault(r["doc_id"], set()).add(r["license"])
    return got


def test_related_licence_notices_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    notices = [*NOTICES, ("GPL-2.0-or-later", gnu.format("General", 2)), ("GPL-3.0-or-later", gnu.format("General", 3)),
               ("LGPL-2.1-or-later", gnu.format("Lesser General", 2.1)), ("LGPL-3.0-or-later", gnu.format("Lesser General", 3)),
               ("AGPL-3.0-or-later", gnu.format("Affero General", 3))]
    got = licences_of(find_licenses(documents(spark, [(i, f"{prose(i, 9)}\n{text}\n{prose(i, 9)}") for i, (_, text) in enumerate(notices)])))
    assert {i: (got.get(i), name) for i, (name, _) in enumerate(notices) if got.get(i) != {name}} == {}


def test_short_licence_notices_and_tags(spark):
    rows = [(1, "# SPDX-License-Identifier: MIT"), (2, "a b\n/* SPDX-License-Identifier: (gpl-2.0-only WITH Classpath-exception-2.0 OR EPL-2.0) */"),
            (3, "SPDX-License-Identifier: NONE"), (4, "SPDX-License-Identifier: LGPL-2.1+.\nSPDX-License-Identifier: LicenseRef-Own and more"),
            (5, "the SPDX license identifier of a file"), (6, "one two House Rules"), (7, "house and rules"), (8, None)]
    found = find_licenses(documents(spark, rows), notices=(*NOTICES, ("LicenseRef-House", "House rules.")))
    assert licences_of(found) == {1: {"MIT"}, 2: {"GPL-2.0", "EPL-2.0"}, 4: {"LGPL-2.1-or-later", "LicenseRef-Own"}, 6: {"LicenseRef-House"}}
    assert {r["first_word"] for r in found.collect() if r["doc_id"] in (2, 6)} == {2}


def test_searches_of_odd_rows(spark):
    items = benchmark(spark, [(1, prose(7, 30), 1, 1)])
    assert {r["doc_id"] for r in find_leaks(odd_documents(spark), items).collect()} == {7, 8}
    assert find_leaks(odd_documents(spark), items.limit(0)).collect() == []
    assert find_leaks(odd_documents(spark).limit(0), items).collect() == []
    assert find_licenses(odd_documents(spark)).collect() == []


def test_additive_model_learns_single_effects_and_interactions():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert np.ptp(fit_additive_model(x, np.ones(4000)).scores(x)) == 0


# Made-up texts of good and bad quality.
def sentence(i: int) -> str:
    return f"The house number {i} stands near a quiet river, and people like it. They often walk there in spring."


def noise(i: int) -> str:
    return f"BUY!!! $$$ {i} ### CLICK %%% NOW &&& " * 3


def test_quality_of_unseen_documents(spark):
    rows = [(i, sentence(i) if i % 2 else noise(i)) for i in range(300)] + [(1000, None), (1001, "")]
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(200)] + [(1000, None, 1)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows)
    scored = {r["doc_id"]: r["score"] for r in with_quality(docs, train_quality_model(docs, labels)).collect()}
    assert all((scored[i] > 0.5) == bool(i % 2) for i in range(200, 300)) and 0 <= scored[1000] == scored[1001] <= 1
    untrained = with_quality(docs, train_quality_model(docs, labels.limit(0))).collect()
    assert {r["score"] for r in untrained} == {0.5}


# Made-up sentences from common words of each language.
WORDS = {
    "en": "the house and with which they have there people would through",
    "de": "das haus und mit welche sie haben dort leute würden durch nicht",
    "es": "la casa y con cual ellos tienen allí gente podría mediante niño",
    "fr": "la maison et avec laquelle ils ont là gens pourrait à travers être",
}


@pytest.fixture()
def spoken(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS[lang].split(), 12)), lang) for i in range(400) for lang in [list(WORDS)[i % 4]]]
    return spark.createDataFrame([*rows, (1000, None, "en"), (1001, "12 34 !", "de"), (1002, "the people", None)],
                                 "doc_id long, text string, lang string")


def test_figures_are_no_letters():
    assert not any(map(has_letter, ("", "12 ² ½ Ⅷ _ 🙂", " \n"))) and all(map(has_letter, ("1a", "² é", "文")))


def test_languages_of_documents(spoken):
    got = with_language(spoken, train_language_model(spoken)).collect()
    known = [r for r in got if r["doc_id"] < 1000]
    assert np.mean([r["lang_pred"] == r["lang"] for r in known]) > 0.98
    odd = {r["doc_id"]: r for r in got if r["doc_id"] >= 1000}
    assert odd[1000]["lang_pred"] == odd[1001]["lang_pred"] == UNDETERMINED and odd[1002]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in got)
    untrained = with_language(spoken, train_language_model(spoken.limit(0))).collect()
    assert {r["lang_pred"] for r in untrained} == {UNDETERMINED}


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""),
    ("<nav><a>Home</a></nav><article><h1>Title &amp; more</h1><p>One\n  two<br>three<p>Les.</article><footer>(c)</footer>",
     "Title & more\n\nOne two three\n\nLes."),
    ("<script>var a='</p><p>no'</script><main><p>Yes &lt;b&gt;</p><aside>no</aside><div class='ad top'>no</div>"
     "<p>a < b</p><section id=comments><p>no</p></section></main>", "Yes <b>\n\na < b"),
    ("<article><nav>never closed<p>Text.</p></article>", "never closed\n\nText."),
    ("<!-- <p>no</p> --><style>p{}</style><div>" + "Long text. " * 10 + "</div><div>End.</div>",
     ("Long text. " * 10).strip() + "\n\nEnd."),
    ("<div><a href=x>Home</a> <a href=y>News</a></div><div>x</div><div>y</div><div>z</div><p>" + "Word " * 30 + "</p>",
     "y\n\nz\n\n" + ("Word " * 30).strip()),
    # Linked headings and references inside the text belong to it.
    ("<p>" + "Word " * 30 + "</p><h2><a href=x>Linked heading</a></h2><ul><li><a href=y>First source</a><li><a href=z>Second source</a>"
     "<li><a href=z>Third source</a></ul><p>" + "More " * 30 + "</p>",
     "\n\n".join((("Word " * 30).strip(), "Linked heading", "First source", "Second source", "Third source", ("More " * 30).strip()))),
    # Marked teasers beside a longer text are not the article.
    ("<p>" + "Word " * 60 + "</p><div>a</div><div>b</div><div>c</div><article>Teaser one</article><article>Teaser two</article>",
     ("Word " * 60).strip() + "\n\na\n\nb"),
    ("<div><a href=x>Short</a></div><p>page</p>", "Short\n\npage"),
    # A form around the whole page holds the text; its controls and small forms go.
    ("<form action=x><p>" + "Word " * 60 + "</p><button>Send</button><select><option>1</option></select></form><form><label>Mail</label></form>",
     ("Word " * 60).strip()),
    # Sections that are only named like widgets stay.
    ("<article><p>Text.</p><div id='related-work'>Earlier work</div><p class='share-price'>12 euros</p><div class='share-buttons'>no</div>"
     "<div class=related>no</div></article>", "Text.\n\nEarlier work\n\n12 euros"),
])
def test_main_text_of_pages(page, text):
    assert main_text(page) == text


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "<p>Hello</p>", "b")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in with_main_text(pages).collect()} == {1: "", 2: "Hello"}
    assert with_main_text(pages.limit(0)).collect() == []
