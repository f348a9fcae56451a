"""Training-data operators on small made-up rows, against brute force or a round trip."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from eventide.llm import archive, language, licenses, merging, near_duplicates, packing, passages
from eventide.llm import pieces, quality, token_counts, vector_search
from eventide.llm.vocabulary import default_model

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
DOCS = "doc_id long, text string, lang string, n_words string"  # the last name clashes


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


SHARED = prose(60)
BASE = prose(120).split()
TEXTS = [None, "", " \n\t ", "one", "One two", "one  TWO", prose(80), SHARED, f"{prose(30)}\n{SHARED}",
         f"{SHARED} {prose(90)}", " ".join(BASE), " ".join(BASE), " ".join(BASE[:115] + WORDS[:5]),
         " ".join(BASE[:60] + WORDS[:60]), "again and " * 300, prose(20_000), "▁ é漢😀\r\n;\r <s>"]
ROWS = [(i, t, "x", "kept") for i, t in enumerate(TEXTS)] + [(6, TEXTS[6], "x", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


def words_of(text):
    return (text or "").encode().split()


def test_repeated_passages_equal_brute_force(docs):
    size, seen = 35, Counter()
    for _, text, *_ in ROWS:
        words = words_of(text)
        seen.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = Counter()
    for i, text, *_ in ROWS:
        words = words_of(text)
        gone = {j for k in range(len(words) - size + 1) if seen[tuple(words[k:k + size])] > 1
                for j in range(k, k + size)}
        want[i, len(words), len(gone), tuple(w for j, w in enumerate(words) if j not in gone)] += 1
    got = Counter((r.doc_id, r.n_words, r.n_removed, tuple(words_of(r.text)))
                  for r in passages.without_repeats(docs, "doc_id", window=size).collect())
    assert got == want


@pytest.mark.parametrize("period", list(passages.COVERS))
def test_covers_give_every_difference(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, size):
    def shingles(text):
        words = [w.lower() for w in words_of(text)]
        return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in ROWS}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs, "doc_id", shingle_words=size).collect()
    assert len(got) == len(ROWS)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_token_counts_equal_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for r in token_counts.with_token_counts(docs).collect():
        assert r.n_tokens == len(model.encode(r.text or ""))


def test_pieces_decode_to_the_text_and_vary_with_the_seed(docs):
    made = [pieces.with_decoded(pieces.with_pieces(docs, "doc_id", seed=s), "pieces.ids").collect()
            for s in (1, 2)]
    assert all(r.decoded == (r.text or "") and r.pieces.lossless for rows in made for r in rows)
    ids = [{r.doc_id: r.pieces.ids for r in rows} for rows in made]
    assert ids[0][15] != ids[1][15]


def test_pieces_without_dropout_are_those_of_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for r in pieces.with_pieces(docs, "doc_id", dropout=0.0).where("not contains(text, '▁')").collect():
        assert r.pieces.ids == model.encode(r.text or "")


def walk_agenda(word, key, dropout, path):
    """One word's pieces, merge by merge: always the best pair that was not skipped."""
    vocabulary, table = pieces.load_vocabulary(path), merging.load_merges(path)
    parts, skips = [(c, i) for i, c in enumerate(word)], set()
    while True:
        able = [(vocabulary.ranks[a + b], at, i, a, b) for i, ((a, at), (b, _)) in
                enumerate(zip(parts, parts[1:])) if a + b in vocabulary.ranks and (at, a, b) not in skips]
        if not able:
            return [vocabulary.ids[p] for p, _ in parts]
        _, at, i, a, b = min(able)
        pair = merging._find(table, *(np.array([np.flatnonzero(table.piece == vocabulary.ids[x])[0]])
                                      for x in (a, b)))
        if pieces.skipped(key, (at << 32) + pair, dropout)[0]:
            skips.add((at, a, b))
        else:
            parts[i:i + 2] = [(a + b, at)]


def test_every_occurrence_of_a_word_draws_its_own_merges():
    path, keys = default_model(), np.arange(9, 10, dtype=np.uint64)
    ids, offsets = pieces.encode([b" ".join([b"international"] * 300)], keys, path, 0.2)
    text = b"".join(pieces.load_vocabulary(path).spelled[i] for i in ids)
    assert text.split() == [b"international"] * 300
    seen, spelled = Counter(), []
    for i in ids.tolist():
        if pieces.load_vocabulary(path).spelled[i].startswith(b" ") and spelled:
            seen[tuple(spelled)] += 1
            spelled = []
        spelled.append(i)
    assert len(seen) > 20 and seen.most_common(1)[0][1] < 200
    key = pieces.mix(pieces.mix(keys) + np.arange(300, dtype=np.uint64))
    want = [i for k in key for i in walk_agenda(" international", k[None], 0.2, path)]
    assert ids.tolist() == want


def test_quality_counts_and_verdicts(docs):
    got = {r.doc_id: r for r in quality.with_quality(docs).collect()}
    for i, text, *_ in ROWS:
        words = (text or "").encode().split()
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j in range(len(words) - 2) if seen[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(again))
        assert got[i].word_chars == sum(len(w.decode()) for w in words)
    assert got[6].kept and not got[14].kept and not got[0].kept and not got[14].in_band


def test_language_on_held_out_texts(spark):
    letters = {"a1": "abcdeilnorst", "b2": "aeiouäöüchgnrz", "c3": "кларисон"}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))
    rows = [(i, make(lang), lang) for i, lang in enumerate([*letters] * 60)]
    schema = "doc_id long, text string, lang string"
    model = language.fit_languages(spark.createDataFrame(rows[:120], schema), "doc_id")
    odd = [(900, None, None), (901, "12 34 !", "a1"), (902, "", "a1")]
    got = language.with_language(spark.createDataFrame(rows[120:] + odd, schema), model).collect()
    assert sum(r.lang_pred == r.lang for r in got if r.doc_id < 900) >= 57
    assert all((r.lang_pred, r.score, r.accepted) == ("und", 0.0, False) for r in got if r.doc_id >= 900)


def test_language_of_many_short_and_some_long_texts(spark):
    rows = [(i, "ab" if i % 2 else "éü", "a1" if i % 2 else "b2") for i in range(3000)]
    rows += [(5000 + i, ("ab " if i % 2 else "éü ") * 60_000, "a1" if i % 2 else "b2") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.with_language(docs, language.fit_languages(docs, "doc_id")).collect()
    assert len(got) == len(rows) and all(r.lang_pred == r.lang for r in got)


def test_license_notices_are_found_inside_texts(spark):
    known = [(name, w) for name, wordings in licenses.NOTICES.items() for w in wordings]
    rows = [(i, f"{prose(i % 23)} {w}. {prose(9)}") for i, (_, w) in enumerate(known)]
    rows += [(900, None), (901, ""), (902, "license"), (903, "the license of " + prose(50))]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    pairs = {(r.doc_id, r.license) for r in found}
    assert {(i, name) for i, (name, _) in enumerate(known)} <= pairs and max(i for i, _ in pairs) < 900


#: Made-up sentences that name a license in words of their own.
OTHER_WORDINGS = {
    "Licensed under the MIT License (see LICENSE).": "MIT", "All code is available under the MIT license": "MIT",
    "You may use it under the terms of the Apache License, Version 2.0.": "Apache-2.0",
    "This library is distributed under the BSD license, like its parts": "BSD",
    "The program is covered by and used under the GNU General Public License version 3 or later": "GPL-3.0",
    "The text is published under CC BY-SA 4.0 by its authors": "CC-BY-SA",
    "released under the ISC license by me": "ISC", "we ship it under the Mozilla Public License 2.0": "MPL-2.0",
}


def test_licenses_are_found_in_other_wordings(spark):
    rows = [(i, f"{prose(30)} {text} {prose(30)}") for i, text in enumerate(OTHER_WORDINGS)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    assert {(r.doc_id, r.license) for r in found.collect()} == set(enumerate(OTHER_WORDINGS.values()))


def test_license_containment_equals_a_search_of_all_places(spark):
    """Every wording whose word pairs lie close together is found, and no other."""
    def pairs(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return list(zip(words, words[1:]))

    notices = {"a": [" ".join(WORDS[:30])], "b": [" ".join(WORDS[40:44]), " ".join(WORDS[60:72])]}
    rows = [(i, " ".join([prose(rng.randint(0, 40)), *WORDS[a:a + n], prose(20)]))
            for i, (a, n) in enumerate([(0, 30), (0, 26), (0, 22), (40, 4), (40, 3), (60, 12), (61, 11), (64, 8)])]
    got = licenses.find_notices(spark.createDataFrame(rows, "i long, t string"), "i", "t", notices)
    want = set()
    for i, text in rows:
        held = pairs(text)
        for name, wordings in notices.items():
            for wanted in map(pairs, wordings):
                near = max(len({*wanted} & {*held[j:j + len(wanted)]}) for j in range(len(held)))
                if near >= 0.8 * len({*wanted}):
                    want.add((i, name))
    assert {(r.i, r.license) for r in got.collect()} == want and len(want) >= 4


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    values = np.random.default_rng(1).integers(-3, 4, (500, 6))  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (None, [1] * 6)]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    got = vector_search.top_inner_products(vectors.where("id % 10 = 0"), vectors, "id", "v", 7)
    want = set()
    for q in range(0, 500, 10):
        best = sorted((-int(values[q] @ v), i) for i, v in enumerate(values) if i != q)[:7]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_far_balls_are_never_opened():
    made = np.random.default_rng(3)
    centers = made.normal(size=(16, 8)) * 400
    vectors = np.rint(np.repeat(centers, 1024, axis=0) + made.normal(size=(16 * 1024, 8)) * 5)
    ids, visited = np.arange(len(vectors)), []
    query, row, score = vector_search.search_shard(
        vectors[:1], ids[:1], np.full(1, vector_search._NONE), vectors, ids, 5, visited)
    want = np.argsort(-(vectors @ vectors[0]) * len(ids) + ids, kind="stable")
    assert row.tolist() == [i for i in want if i != 0][:5]
    opened = [n for n in visited if n <= vector_search.LEAF_ROWS]
    assert sum(opened) < len(ids) / 4 and len(visited) < 31  # a whole tree has 63 balls


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "id long, v array<long>")
    assert vector_search.top_inner_products(none, none, "id", "v", 3).count() == 0


def test_archive_round_trip_with_revisits(spark, tmp_path):
    page = "<html>" + "made up " * 20 + "</html>"
    rows = [(5, "http://a/ b\r\n%", page), (3, None, page), (7, "u", "short"), (8, "u", "short"),
            (9, "u", None), (None, "u", page + "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archive.write_archive(pages, f"file://{tmp_path}/warc", "page_id", "url", "html")
    got = {r.record_id: r for r in archive.read_records(index).collect()}
    assert len(got) == len(rows)
    for i, url, html in rows:
        body, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.target_uri == url and r.refers_to == (3 if i == 5 else None)
        assert r.payload == (None if i == 5 else body)


def test_packing_places_every_token_once(spark):
    sizes = [rng.randint(1, 3000) for _ in range(300)] + [0, None, 20_000]
    items = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")
    got = packing.pack(items, "doc_id", group_pieces=100).collect()
    placed = Counter()
    for r in got:
        placed[r.doc_id] += r.length
    assert placed == Counter({i: n or 0 for i, n in enumerate(sizes)})
    used = {}
    for r in (r for r in got if r.length):
        used.setdefault((r.sequence_id, r.capacity), []).append((r.offset, r.length))
    for (_, capacity), parts in used.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert capacity == min(c for c in packing.CAPACITIES if c >= end)


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    model = language.fit_languages(none, "doc_id")
    for made in (language.with_language(none, model), quality.with_quality(none),
                 near_duplicates.near_duplicate_groups(none, "doc_id"),
                 passages.without_repeats(none, "doc_id"), token_counts.with_token_counts(none),
                 pieces.with_pieces(none, "doc_id"), licenses.find_notices(none, "doc_id")):
        assert made.count() == 0
    assert math.isclose(language.with_language(docs, model).agg(F.max("score")).first()[0], 0)
