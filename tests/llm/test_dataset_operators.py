"""Manifest, importance resampling and decontamination on small made-up rows, against brute force."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import contamination, importance, manifest, ordering

rng = random.Random(11)
VOCABULARY = ["".join(rng.choices("abcdeéж", k=rng.randint(1, 5))) for _ in range(150)]
WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def prose(n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --------------------------------------------------------------------- order

def test_ranks_within_groups_follow_the_order(spark):
    rows = [(g, v) for g, n in (("a", 900), ("b", 1), ("c", 40)) for v in rng.choices(range(300), k=n)]
    table = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = ordering.with_rank(table, [F.desc("v")], ["g"], "place").collect()
    for g in "abc":
        placed = sorted((r.place, r.v) for r in got if r.g == g)
        assert [p for p, _ in placed] == list(range(len(placed)))
        assert [v for _, v in placed] == sorted((v for h, v in rows if h == g), reverse=True)


# ------------------------------------------------------------------ manifest

def tree_of(level):
    """Root, and each leaf's siblings from the bottom up, of one list of digests."""
    ways, below = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [slice(i, i + manifest.FANOUT) for i in range(0, len(level), manifest.FANOUT)]
        for run in runs:
            for j, leaves in enumerate(below[run]):
                for i in leaves:
                    ways[i].append(("".join(level[run][:j]), "".join(level[run][j + 1:])))
        level, below = [sha("".join(level[r])) for r in runs], [sum(below[r], []) for r in runs]
    return level[0], ways


@pytest.fixture(scope="module")
def leaves(spark):
    sizes = {None: 3, "": 1, "hot": 4200, "é": 17, **{f"s{i:02}": 1 + i for i in range(20)}}
    rows = [(i, source, f"text {i}") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    # A repeated row, two texts under one id, and a row without id.
    return rows + [rows[5], (40, "hot", "other"), (None, "hot", None)]


def with_digests(spark, leaves):
    # ``rank`` and ``tree`` are also names that the manifest uses itself.
    rows = spark.createDataFrame(leaves, "id long, tree string, rank string").repartition(4)
    return rows.withColumn("digest", manifest.row_digest(*map(F.col, ("id", "tree", "rank"))))


def test_proofs_equal_a_tree_built_by_hand(spark, leaves):
    made = manifest.build_manifest(with_digests(spark, leaves), "id", "tree", "digest")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digests = {}
    for i, source, text in leaves:
        digest = sha("".join(map(field, (i, source, text))))
        digests.setdefault(source, []).append((i is not None, i or 0, digest))
    sources = sorted(digests, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_of([d for *_, d in sorted(digests[s])]) for s in sources]
    root, upper = tree_of([top for top, _ in trees])
    assert made.root == root
    want = Counter((d, top, tuple(way + above)) for s, (top, ways), above in zip(sources, trees, upper)
                   for (*_, d), way in zip(sorted(digests[s]), ways))
    got = manifest.proofs(made).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert Counter((r.leaf, r.subroot, tuple(map(tuple, r.path))) for r in got) == want
    assert {r.folded for r in got} == {root}

    some = made.leaves.where("row.id % 1000 = 7")
    few = manifest.proofs(made, some).withColumn("bad", manifest.folded(F.lit(sha("x")), F.col("path"))).collect()
    assert sorted(r.row.id for r in few) == [7, 1007, 2007, 3007, 4007]
    assert all((r.leaf, r.subroot, tuple(map(tuple, r.path))) in want and r.bad != root for r in few)


def test_manifest_of_one_row_and_of_none(spark, leaves):
    one = with_digests(spark, leaves[:1])
    proof = manifest.proofs(manifest.build_manifest(one, "id", "tree", "digest")).first()
    assert proof.leaf == proof.subroot == proof.root and proof.path == []
    none = manifest.build_manifest(one.where("false"), "id", "tree", "digest")
    assert none.root is None and manifest.proofs(none).count() == 0


# ---------------------------------------------------------------- resampling

TEXTS = [None, "", "- !", "One", prose(5000), *(prose(rng.randint(1, 60)) for _ in range(400))]


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 35), (1, 100), (1, 0)])
def test_resampling_equals_brute_force(spark, longest, percent):
    rows = list(enumerate(TEXTS)) + [(7, TEXTS[7]), (None, TEXTS[4])]
    target = [prose(30) for _ in range(9)] + [None]
    found = lambda text: [crc32(" ".join(w[i:i + n]).encode()) % 50 for w in [words_of(text)]
                          for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    s, t = (Counter(b for x in texts for b in found(x)) for texts in ([x for _, x in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
            for b in range(50)]
    want, able = [], []
    for i, text in rows:
        draw = int(sha(f"3:{'' if i is None else i}")[:8], 16)
        weight = sum(gain[b] for b in found(text))
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        row = (i, len(found(text)), weight, score)
        (able if len(words_of(text)) >= 20 else want).append(row)
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    k = len(able) * percent // 100
    want = [(*r, None) for r in want + able[k:]] + [(*r, n) for n, r in enumerate(able[:k], 1)]
    docs = spark.createDataFrame(rows, "score long, text string").repartition(3)
    got = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), "score",
                              percent=percent, longest=longest, buckets=50, seed=3)
    assert Counter(map(tuple, got.toDF("i", "n", "weight", "s", "rank").collect())) == Counter(want)


def test_every_place_is_found_by_quickselect(spark):
    scores = rng.choices(range(12), k=300)  # many ties
    rows = spark.createDataFrame([((-s, i // 3, i),) for i, s in enumerate(scores)],
                                 "key struct<score:long,id:long,tie:long>").cache()
    in_order = sorted((s, i // 3, i) for i, s in enumerate(scores))
    for k in (1, 2, 150, 299, 300):
        assert importance.split_at(rows, k) == (-in_order[k - 1][0], *in_order[k - 1][1:])
    assert importance.split_at(rows, 0) is None


def test_resampling_an_empty_table(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert importance.resample(none, none, "id").count() == 0


# ------------------------------------------------------------- decontamination

ITEMS = [prose(40), prose(12), prose(10), "Four Words, all told", "lonely", "...", "", None, prose(25)]
ITEMS += [ITEMS[0] + " " + prose(8), "ab " * 14]
DOCS = [None, "", "lonely", "so lonely!", prose(300), ITEMS[0].upper().replace("É", "é").replace("Ж", "ж"),
        f"{prose(20)} {ITEMS[1]}. {prose(9)} {ITEMS[1]}", " ".join(ITEMS[0].split()[5:16]),
        " ".join(ITEMS[0].split()[5:14]), "four words -- all TOLD four words", "ab " * 3000, prose(20_000),
        " ".join(ITEMS[8].split()[:20]), " ".join(ITEMS[8].split()[20:] + ITEMS[2].split())]


def repeats(text, items, window=10):
    """Words of a text that items repeat, and these items, window by window."""
    words, hit, found = words_of(text), set(), set()
    for i, item in items:
        wanted = words_of(item)
        n = min(window, len(wanted))
        held = {tuple(wanted[j:j + n]) for j in range(len(wanted) - n + 1)} if n else set()
        for j in range(len(words) - n + 1):
            if tuple(words[j:j + n]) in held:
                hit |= set(range(j, j + n))
                found.add(str(i))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 30])
def test_contamination_equals_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    items = list(enumerate(ITEMS)) + [(8, "a second text of item eight")]
    rows = list(enumerate(DOCS)) + [(5, DOCS[5]), (None, DOCS[7])]
    docs = spark.createDataFrame(rows, "spans long, text string").repartition(3)  # the name clashes
    got = contamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"),
                                   "spans", "item_id").toDF("i", "n_words", "n_hit", "spans", "item_ids")
    expected = Counter((i, *map(str, (n, hit, found))) for i, (n, hit, found) in
                       ((i, repeats(text, items)) for i, text in rows))
    made = Counter()
    for r in got.collect():
        hit = sorted({j for s in r.spans for j in range(s.start, s.stop)})
        assert r.n_hit == len(hit)
        made[r.i, str(r.n_words), str(hit), str(r.item_ids)] += 1
    assert made == expected


def test_changed_words_are_found_below_full_containment(spark):
    words = [f"w{i}" for i in range(12)]
    changed = words[:6] + ["x"] + words[7:]
    docs = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(reversed(words)))], "id long, text string")
    items = spark.createDataFrame([("q", " ".join(words))], "item string, text string")
    find = lambda share: {r.id: r.n_hit for r in contamination.find_items(
        docs, items, "id", "item", window=12, min_containment=share).collect()}
    assert find(1.0) == {1: 0, 2: 0} and find(0.7) == {1: 12, 2: 0}


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "id long, text string")
    items = docs.where("false")
    assert contamination.find_items(docs, items, "id", "id").first().n_hit == 0
    assert contamination.find_items(items, docs, "id", "id").count() == 0


def test_prefixes_hold_the_rarest_shingles():
    wanted = contamination.windows_of(["a"], [b"p q r s"], 4, 1)
    frequency = np.array([5, 1, 9, 2])
    key, window, offset = contamination.prefixes(wanted, frequency, np.array([1]))
    assert sorted(offset.tolist()) == [1, 3] and set(window.tolist()) == {0} and len(key) == 2
