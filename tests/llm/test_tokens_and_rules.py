"""Token alignment, the dataset manifest and divergence rules, compared with plain Python versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pipecast.llm import alignment, divergence, manifest
from tests.llm.test_corpus import docs, none, sentence, texts


def _aligned(tokenizers: alignment.Tokenizers, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text's tokens, cut wherever both tokenizers end a token."""
    if not text:
        return []
    a, b = tokenizers.a.encode_ordinary(f" {text}"), tokenizers.b.encode(text)
    if not f" {text}".encode() == b"".join(tokenizers.a_bytes[i] for i in a) == b"".join(tokenizers.b_bytes[i] for i in b):
        return []
    groups, of_a, of_b, rest, a_end, b_end = [], [], [], iter(b), 0, 0
    for i in a:
        of_a, a_end = [*of_a, i], a_end + len(tokenizers.a_bytes[i])
        while b_end < a_end:
            of_b.append(next(rest))
            b_end += len(tokenizers.b_bytes[of_b[-1]])
        if a_end == b_end:
            groups.append((of_a, of_b))
            of_a, of_b = [], []
    return groups


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_groups_and_links_match_whole_texts(spark, docs, none, texts):
    odd = [(20, "  two  spaces\t\n and \r\n breaks ", "x"), (21, "bar ▁ here", "x"), (22, "日本語 naïve 🙂 don't", "x"), (23, "a" * 3000, "x"), (24, "<|endoftext|> <s>", "x")]
    rows = [(t[0], t[1], t[5]) for t in texts] + odd
    found = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, groups string")).collect()
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = alignment.Tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    groups = [_aligned(tokenizers, text) for _, text, _ in rows]
    links = [[(a, b) for of_a, of_b in text for a in of_a for b in of_b] for text in groups]
    n_texts = Counter(pair for text in links for pair in set(text))
    best = defaultdict(int)
    for (a, _), n in n_texts.items():
        best[a] = max(best[a], n)
    want = [
        (row[0], sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(pairs), sum(n_texts[p] == best[p[0]] for p in pairs),
         sum(n_texts[p] for p in pairs), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g))
        for row, g, pairs in zip(rows, groups, links, strict=True)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert {r.doc_id: r.n_a for r in found}[21] == 0  # the model's own mark for a space can't be told from one
    assert alignment.align_tokens(none).count() == 0


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _fold(nodes: list[str], at: int, digest: str) -> tuple[list[str], str]:
    """Siblings on the way up from a node, and the top with another digest there."""
    siblings = []
    while len(nodes) > 1:
        low = at - at % 16
        run = nodes[low : low + 16]
        siblings += run[: at - low] + run[at - low + 1 :]
        digest = _digest(*run[: at - low], digest, *run[at - low + 1 :])
        nodes, at = [_digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return siblings, digest


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_folds_changed_rows_to_another_root(spark, levels):
    rng = random.Random(levels)
    rows = [(i, group, _digest("row", str(i), str(group))) for group, n in ((None, 1), ("b", 290), ("é", 17), ("", 16)) for i in range(n)]
    rows += [(None, "b", _digest("no id")), (5, "b", _digest("repeated")), (5, "b", _digest("repeated"))]
    rows = [(*row, row[2] if rng.random() < 0.7 else _digest("changed", row[2]), "extra") for row in rows]
    table = spark.createDataFrame(rows, "row_id long, group string, recorded string, now string, tree string")
    found = manifest.verify_rows(table, levels).collect()

    names = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])) for g in names]
    subroots = [_fold([r[2] for r in tree], 0, tree[0][2])[1] for tree in trees]
    root, want = _fold(subroots, 0, subroots[0])[1], []
    for k, tree in enumerate(trees):
        for at, row in enumerate(tree):
            own, top = _fold([r[2] for r in tree], at, row[3])
            upper, top = _fold(subroots, k, top)
            want.append((row[0], row[2], subroots[k], root, _digest(*own, *upper), top, row[2] == row[3]))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert manifest.verify_rows(table.limit(0)).count() == 0


def test_row_digest_tells_nulls_from_text(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest([F.col(c) for c in row.columns])).first()[0] == _digest("1:7", "-", "2:é", "0:")


def _measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_plain_measures_match_patterns(spark, docs, none, texts):
    odd = ["a b c\na b c\n\na b c", "\n \n \n", " é ü x\x0by ", "# a\n# a\n#a", "one one one one", "x\n" * 70]
    rows = [(t[0], t[1], t[2], "x") for t in texts] + [(100 + i, text, None, "x") for i, text in enumerate(odd)]
    found = divergence.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((row[0], *_measures(row[1])) for row in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
    assert divergence.judge_texts(none).count() == 0


def test_texts_unlike_their_language_are_rejected(spark):
    """Made-up languages of 400 words each; their words are used by Zipf's law."""
    rng = random.Random(3)
    words = {lang: sentence(seed, 400).translate(str.maketrans("aeiou", vowels)).split() for lang, seed, vowels in (("aa", 1, "aaaei"), ("bb", 2, "uouio"))}
    write = lambda lang: " ".join(rng.choices(words[lang], [1 / (k + 1) for k in range(400)], k=rng.randint(80, 300))).capitalize() + "."
    good = [(i, write(lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    # A large group of copies, and texts under the wrong language or none, change nothing.
    good += [(1000 + i, good[0][1], "aa") for i in range(150)] + [(2000, write("aa"), "bb"), (2001, write("bb"), None)]
    bad = [(3000 + i, text, "aa") for i, text in enumerate([
        write("aa").upper(), " ".join(f"{w}###" for w in write("aa").split()), " ".join(str(rng.random()) for _ in range(100)), sentence(9, 300)])]
    rare = [(4000, sentence(10, 300).upper(), "cc")]
    found = {r.doc_id: r for r in divergence.judge_texts(spark.createDataFrame(good + bad + rare, "doc_id long, text string, lang string")).collect()}
    assert {i for i, r in found.items() if not r.kept} == {i for i, _, _ in bad}
    assert found[4000].char_distance == found[4000].word_distance == 0  # the only text of its language


def test_rare_languages_have_references_and_small_groups_of_copies_count_once(spark):
    """Made-up words: the language "cc" has under a hundredth of all texts, and most of those are two copied ones."""
    rng = random.Random(5)
    write = lambda seed: " ".join(rng.choices(sentence(seed, 300).split(), k=200))
    copied = [write(7).upper() for _ in range(2)]
    rare = [(i, write(6), "cc") for i in range(12)] + [(100 + i, text, "cc") for i, text in enumerate(copied * 12)]
    docs = spark.createDataFrame([*rare, *((1000 + i, write(8), "aa") for i in range(4000))], "doc_id long, text string, lang string")
    references = divergence.learn_references(docs)
    assert set(references) == {"aa", "cc"}
    upper = references["cc"].class_shares[8]
    assert 0.1 < upper < 0.15  # two of 14 different texts are in capitals, four fifths of whose characters are letters
    found = {r.doc_id: r for r in divergence.judge_texts(docs).where("doc_id < 1000").collect()}
    assert all(r.char_distance is not None for r in found.values())
    assert all(found[i].kept for i in range(12)) and not found[100].kept
