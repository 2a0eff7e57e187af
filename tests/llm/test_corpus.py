"""Small made-up texts through each text operation, compared with plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pipecast.llm import chat, decontamination, fingerprints, licenses, near_duplicates, packing, quality, repeats, toxicity, wrappers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def sentence(seed: int, n: int) -> str:
    """Random made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, repeated rows, nulls, empty and very long texts; ``key`` clashes with inner names."""
    base, shared = sentence(1, 120), sentence(2, 30)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(1, base), (2, base), (3, near), (4, sentence(3, 50) + " " + shared), (5, shared + " é " + sentence(4, 50)),
            (6, None), (7, ""), (8, "two words"), (8, "two words"), (None, sentence(5, 40)), (9, sentence(6, 30_000)), (10, "... !")]
    return [(i, t, None if i == 4 else "en", "s", None if t is None else len(t), "x") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_link_copies_and_edits(docs, none):
    found = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0), (5, 5, 0), (6, 6, 1), (7, 6, 1), (8, 8, 1), (None, None, 0), (9, 9, 0), (10, 10, 0)} == found
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9, 10]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_group_of_near_copies_is_compared_in_blocks(spark, monkeypatch):
    words = sentence(7, 200).split()
    rows = [(i, " ".join([*words[: i * 3], f"word{i}", *words[i * 3 :]])) for i in range(40)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


def test_runs_reach_the_recall_in_parted_buckets():
    for least, recall in ((0.8, 0.999), (0.5, 0.99), (0.9, 0.9999)):
        assert (1 - least * least) ** near_duplicates.runs_for(least, recall) <= 1 - recall


def test_repeats_match_brute_force(docs, texts, none):
    got = sorted(((r.doc_id or 0, r.n_removed, hashlib.md5(r.kept).hexdigest()) for r in repeats.remove_repeats(docs).collect()))
    want, order = [], lambda i: 1 << 62 if i is None else i
    strings: dict[bytes, int] = {}
    for i, text, *_ in sorted(texts, key=lambda r: -order(r[0])):
        data = (text or "").encode()
        strings.update({data[k : k + 50]: order(i) for k in range(len(data) - 49)})
    for i, text, *_ in texts:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 49):
            if strings[data[k : k + 50]] < order(i):
                gone.update(range(k, k + 50))
        want.append((i or 0, len(gone), hashlib.md5(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest()))
    assert got == sorted(want)
    assert repeats.remove_repeats(none).count() == 0


def test_blind_trie_sorts():
    strings = [bytes(random.Random(k).choices(b"ab", k=12)) for k in range(300)]
    distinct = list(dict.fromkeys(strings))
    trie = repeats.BlindTrie(distinct[0])
    for text in distinct[1:]:
        trie.insert(text)
    assert list(trie) == sorted(distinct)


def test_benchmark_words(spark, docs, none):
    passage = sentence(2, 30)
    items = spark.createDataFrame([("b", passage), ("b", passage), ("a", "two words"), (None, None), ("c", "")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in decontamination.mark_benchmark_words(docs, items).collect()}
    assert found[4] == (80, 30, ["b"]) and found[5] == (81, 30, ["b"]) and found[8] == (2, 2, ["a"])
    assert found[6] == (0, 0, []) and found[1] == (120, 0, [])
    assert decontamination.mark_benchmark_words(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.mark_benchmark_words(none, items).count() == 0


def test_licences(spark, none):
    rows = [(1, "Released under the MIT License."), (2, "See CC  BY-NC 4.0, cc-by! All rights\nreserved"), (3, None), (4, "general public"),
            (5, "Licensed under the GNU General Public License, version 3")]
    found = {r.doc_id: r for r in licenses.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [n.label for n in found[1].notices] == ["mit"] and found[1].n_words == 5
    assert [(p.label, p.start) for p in found[2].phrases] == [("cc-by", 1), ("cc-by", 6), ("reserved", 8)]
    assert found[3].n_words == 0 and found[3].notices == [] == found[4].phrases
    assert [(n.label, n.start) for n in found[5].notices] == [("gpl", 0)]
    assert licenses.scan_licences(none).count() == 0


def test_every_licence_rule_finds_its_notice(spark):
    ids = {"0BSD": "0bsd", "AFL-3.0": "afl", "AGPL-3.0-only": "agpl", "Apache-2.0": "apache", "APSL-2.0": "apsl", "Artistic-2.0": "artistic", "Beerware": "beerware",
           "BlueOak-1.0.0": "blueoak", "BSD-3-Clause": "bsd", "BSL-1.0": "bsl", "BUSL-1.1": "busl", "BSL 1.1": "busl", "CC-BY-4.0": "cc-by", "CC-BY-NC-4.0": "cc-by-nc",
           "CC-BY-NC-ND-4.0": "cc-by-nc-nd", "CC-BY-NC-SA-4.0": "cc-by-nc-sa", "CC-BY-ND-4.0": "cc-by-nd", "CC-BY-SA-4.0": "cc-by-sa", "CC0-1.0": "cc0",
           "CDDL-1.0": "cddl", "CECILL-2.1": "cecill", "CPAL-1.0": "cpal", "CPL-1.0": "cpl", "ECL-2.0": "ecl", "EPL-2.0": "epl", "EUPL-1.2": "eupl",
           "GFDL-1.3-or-later": "gfdl", "GPL-2.0-or-later": "gpl", "ISC": "isc", "LGPL-2.1-only": "lgpl", "LPPL-1.3c": "lppl", "MIT": "mit", "MPL-2.0": "mpl",
           "MS-PL": "ms-pl", "MS-RL": "ms-rl", "NCSA": "ncsa", "ODbL-1.0": "odbl", "ODC-By-1.0": "odc-by", "OFL-1.1": "ofl", "OpenSSL": "openssl", "OSL-3.0": "osl",
           "PDDL-1.0": "pddl", "PHP-3.01": "php", "PostgreSQL": "postgresql", "PSF-2.0": "psf", "Python-2.0": "psf", "QPL-1.0": "qpl", "SSPL-1.0": "sspl",
           "Unlicense": "unlicense", "UPL-1.0": "upl", "W3C": "w3c", "WTFPL": "wtfpl", "X11": "x11", "Zlib": "zlib", "ZPL-2.1": "zpl"}
    assert set(ids.values()) == {label for label, _, _ in licenses.IDENTIFIERS}
    notices = [(label, form.format(x)) for x, label in ids.items() for form in ("// SPDX-License-Identifier: {}", "Licensed under {}.", "available under the {} license", "a {} license")]
    notices += [(x, form.format(x.upper())) for x in licenses.VERSIONED for form in ("uses {}v3 code", "uses {} 2.0 code", "see {}v2.1")]
    # The wording of a rule without choices is itself a notice that it must find.
    optional = re.compile(r"\(\?:((?:[^()]|\([^()]*\))*)\)(\??)")
    for label, _, _, _, pattern in licenses.TEXTS + licenses.NOTICES:
        text = pattern
        while optional.search(text):
            text = optional.sub(lambda m: "" if m[2] else m[1].split("|")[0], text)
        notices.append((label, "x " + text.split("|")[0].replace("[0-9]{4} ?+", "2020").replace("(2020)+", "2020") + " x"))
    for label, _, name in licenses.LICENCES:
        while optional.search(name):
            name = optional.sub(lambda m: "" if m[2] else m[1].split("|")[0], name)
        notices += [(label, form.format(name)) for form in ("licensed under the {} license", "published under the {} licence 2", "the {} license v 2")]
    found = licenses.scan_licences(spark.createDataFrame(notices, "label string, text string")).collect()
    assert not [(r.label, r.text, [n.label for n in r.notices]) for r in found if r.label not in [n.label for n in r.notices]]


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns with control strings inside.
    rows = [(1, 0, "user", r"a <|end|> \< b"), (1, 1, "assistant", "<|role:user|>"), (1, 2, "user", None), (1, 3, "assistant", "\\"),
            (1, 4, "user", "last"), (2, 0, None, ""), (None, None, "assistant", "x\n")]
    examples = chat.prefix_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert [tuple(t) for t in back[1].turns] == [(r, t or "") for c, _, r, t in rows if c == 1]
    assert back[1].replies == ["<|role:user|>", "\\", ""] and [tuple(t) for t in back[2].turns] == [("", "")] and back[None].replies == ["x\n"]


def test_packing_is_gapless_and_tight(docs, texts, none):
    rows = packing.pack(packing.token_pieces(docs)).collect()
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(bins) == -(-sum(r.length for r in rows) // 2048)
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert sum(r.length for r in rows) == sum(1 + len(whole.encode(t[1] or "", add_special_tokens=False).ids) for t in texts)
    assert packing.pack(packing.token_pieces(none)).count() == 0


def test_fullest_combination():
    assert sum(packing.fullest(100, {60: 2, 45: 1, 33: 3, 7: 1})) == 100
    assert sorted(packing.fullest(10, {4: 5})) == [4, 4]


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=/>m</a></nav><header>h</header><article><h1>A &amp; B</h1><p>one  <b>two</b>&nbsp;x"
            "<p>three<div class='comments'><p>c</p></div></article><script>var a='</p>'</script><footer>f</footer></body>")
    rows = [(1, "http://h/1", page), (2, "http://h/2", None), (3, None, "")]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {1: "A & B\none two x\nthree", 2: "", 3: ""}


def test_page_text_without_main_element_and_with_layout_classes(spark):
    pages = {"http://h/1": ("<body><article><p>one</article>", "one"), "http://h/2": ("<body><nav>m</nav><div><p>two</div>", "two"),
             "http://h/3": ("<body class='right-sidebar'><div class='has-sidebar'><article><p>three</article></div><div class=sidebar>s</div>", "three"),
             "http://h/4": ("<body class=login><div class=text><p>four four</div><div class=comments><article>c</article></div>", "four four"),
             "http://h/5": ("<body><div class='page with-sidebar'><nav>m</nav><p>five</div>", "five")}
    rows = [(u, h) for u, (h, _) in pages.items()] + [(None, pages["http://h/1"][0]), (None, pages["http://h/2"][0])]
    found = [(r.url, r.text) for r in wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(found, key=str) == sorted([(u, t) for u, (_, t) in pages.items()] + [(None, "one"), (None, "two")], key=str)


def test_page_text_leaves_out_what_all_pages_of_a_host_say(spark):
    # Made-up pages whose notices have no telling names.
    def page(i):
        return (f"<body><div class=x7>We use cookies &amp; more.</div><article><h1>Title {i}</h1><div>Printed   with care</div><section class='related-work'><p>Earlier {i}</section>"
                f"<p><a href=/>Linked {i}</a></article><div>All rights are ours.</div>")

    plain = "<body><nav><a href=/>m</a></nav><div><p><a href=/>Only a link</a><p>Said twice<p>Said twice</div><div><a href=/>menu</a></div>"
    rows = [(f"http://many/{i}", page(i), "a", "b", "c") for i in range(20)] + [("http://many/3", page(3), None, None, None)]
    rows += [(f"http://copies/{i}", page(0), "a", "b", "c") for i in range(6)] + [(f"http://few/{i}", page(i), "a", "b", "c") for i in range(2)]
    rows += [("http://one/", plain, "a", "b", "c"), ("http://long/", "<p>" + "word " * 300_000, "a", "b", "c"), ("http://many/empty", None, "a", "b", "c")]
    table = spark.createDataFrame(rows, "url string, html string, host string, page string, _slots string")
    result = wrappers.extract_main_text(table)
    assert result.columns == [*table.columns, "text"]
    found = {}
    for r in result.collect():
        found.setdefault(r.url, []).append(r.text)
        assert (r.host, r.page, r._slots) in (("a", "b", "c"), (None, None, None))
    for i in range(20):
        assert found[f"http://many/{i}"] == [f"Title {i}\nEarlier {i}\nLinked {i}"] * (2 if i == 3 else 1)
    whole = "Title 0\nPrinted with care\nEarlier 0\nLinked 0"
    assert {t for i in range(6) for t in found[f"http://copies/{i}"]} == {whole} == set(found["http://few/0"])
    assert found["http://one/"] == ["Only a link\nSaid twice\nSaid twice"] and found["http://many/empty"] == [""]
    assert found["http://long/"] == [("word " * 300_000).strip()]
    assert wrappers.extract_main_text(table.limit(0)).count() == 0


def test_fingerprints(docs):
    band = fingerprints.word_band(docs)
    prints = fingerprints.with_fingerprint(docs, "p", band).select("doc_id", "p")
    by_id = {r.doc_id: r.p for r in prints.collect()}
    assert by_id[1] == by_id[2] != by_id[3] and by_id[6] == by_id[7]
    pairs = prints.alias("a").join(prints.alias("b"), F.expr("a.doc_id = 1 and b.doc_id in (2, 3, 4)"))
    near = {r.doc_id: r.n for r in pairs.select("b.doc_id", fingerprints.likeness(F.col("a.p"), F.col("b.p")).alias("n")).collect()}
    assert near[2] == 1 and near[3] > 0.5 > near[4]


def test_disguised_words_are_restored(spark):
    # Made-up text in which two insults stand plainly among other words.
    rows = [(i, sentence(i, 20) + " you idiot and asshole ") for i in range(60)]
    reader = toxicity.Reader(toxicity.letter_model(spark.createDataFrame(rows, "doc_id long, text string")))
    for text in ("1d10t", "!diot", "(!diot)", "i d ! o t", "i  d  1  0  t", "1d!0t!!", "i*d*i*o*t"):
        assert "idiot" in reader.read(f"so {text}, then"), text
    assert "asshole" in reader.read("@$$h0l3") and "idiot" in reader.read("Idiot!")
    assert "idioti" not in reader.read("idiot!") and not reader.read("12 ! ! ! $5")


def test_quality_and_toxicity_on_held_out_rows(spark):
    rows, labels = [], []
    for i in range(300):
        text = sentence(i, 40)
        bad, rude = i % 3 == 0, i % 4 == 0
        text = " ".join(w + "%%" for w in text.split()) if bad else text
        text += (" grumblefink " if i % 8 else " grumb1ef1nk ") if rude else ""
        rows.append((i, text, "en", f"s{i % 5}", len(text)))
        labels.append((i, int(not bad), int(rude)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    truth = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    known = truth.where("doc_id < 200")
    scored = quality.score_quality(docs, known).join(truth, "doc_id").where("doc_id >= 200")
    assert scored.where(F.col("keep") == (F.col("quality") == 1)).count() >= 97
    rated = toxicity.fit_toxicity(docs, known).score(docs).join(truth, "doc_id").where("doc_id >= 200")
    assert rated.where("predicted = toxic").count() >= 97
    assert quality.score_quality(docs, known.limit(0)).where("keep").count() == 300


def test_quality_handles_odd_rows_and_clashing_columns(spark):
    # Made-up documents: nulls, empty, repeated and very long texts, and columns named like inner ones.
    rows = [(i, sentence(i, 30) + (" %% $$" * 20 if i % 2 else ""), "s", "en", 9, "a", "b") for i in range(80)]
    rows += [(None, None, None, None, None, None, None), (90, "", "s", "en", 0, "a", "b"), (1, rows[1][1], "s", "en", 9, "a", "b"), (91, sentence(91, 100_000), "s", "en", 9, "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, looks string, _text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (3, 7), (4, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels, quality.CoTraining(rounds=2))
    assert scored.columns == [*docs.columns, "text_score", "page_score", "score", "keep"]
    found = scored.collect()
    assert sorted((tuple(r[:7]) for r in found), key=str) == sorted(rows, key=str)
    assert all(0 <= r.score <= 1 for r in found) and len({r.score for r in found if r.doc_id == 1}) == 1
    assert sum(r.keep == (r.doc_id % 2 == 0) for r in found if r.doc_id is not None and 60 <= r.doc_id < 80) >= 18
    assert quality.score_quality(docs.limit(0), labels).count() == 0
