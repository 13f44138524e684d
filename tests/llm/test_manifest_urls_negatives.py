"""Manifests, URL filters and hard negatives against brute force, on small rows made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives, merkle, url_filter


def joined(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def brute_manifest(rows):
    """(root, {leaf: witness}) of rows (source, doc_id, leaf); leaves are distinct."""
    sources, witness = defaultdict(list), {leaf: [] for _, _, leaf in rows}
    for source, _, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        sources[source].append((leaf, [leaf]))

    def climb(nodes):
        while len(nodes) > 1:
            runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
            for run in runs:
                for place, (_, below) in enumerate(run):
                    for leaf in below:
                        witness[leaf].append((place, [d for j, (d, _) in enumerate(run) if j != place]))
            nodes = [(joined(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
        return nodes[0]

    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    return climb([climb(sources[s]) for s in order])[0], witness


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_matches_brute_force(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    sizes = {None: 4, "": 1, "é": 28, "z": 2, "a": 27}
    rows = [(s, i if i % 9 else None, joined(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    random.Random(5).shuffle(rows)
    leaves = spark.createDataFrame([(*r, "t", 1, "w") for r in rows], "source string, doc_id bigint, leaf string, tree string, place int, witness string")
    got = merkle.verified(merkle.manifest(leaves)).collect()
    root, witness = brute_manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        steps = b"".join(bytes([place, len(s)]) + bytes.fromhex("".join(s)) for place, s in witness[r.leaf])
        assert bytes(r.witness) == steps
        assert r.root.hex() == r.folded_root.hex() == root
        assert r.proof.hex() == joined(*(d for _, s in witness[r.leaf] for d in s))
        assert (r.tree, r.place) == ("t", 1)


def test_manifest_of_no_rows_and_of_changed_rows(spark):
    schema = "source string, doc_id bigint, text string"
    digest = merkle.row_digest([F.col("doc_id"), F.col("text")]).alias("leaf")
    digests = lambda rows: spark.createDataFrame(rows, schema).select("source", "doc_id", digest)
    assert merkle.verified(merkle.manifest(digests([]))).collect() == []
    rows = [("s", i, f"text {i}") for i in range(5)] + [("s", 5, None), ("s", 6, ""), ("s", 6, "")]
    found = merkle.manifest(digests(rows))
    assert merkle.verified(found).where("folded_root = root").count() == len(rows)
    assert merkle.verified(found.withColumn("leaf", F.lit("0" * 64))).where("folded_root = root").count() == 0
    assert digests([("s", 5, None)]).first().leaf == joined("1:5-") != digests([("s", 5, "-")]).first().leaf


def brute_negatives(rows, is_anchor, positives=5, negatives=5):
    usable = [(i, l, [int(256 * x // 1) for x in v]) for i, l, v in rows if None not in (i, l, v) and all(x is not None and x - x == 0 for x in v)]
    found = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in usable if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and -80 * s <= -100 * x[0] <= -100 * s][:negatives]
            found += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1)]
    return found


@pytest.mark.parametrize("block_bytes", [1000, 1 << 20])
@pytest.mark.parametrize("kind", ["spread", "copies", "huge"])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block_bytes, kind):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "CELLS", 64)
    rng = random.Random(3)
    value = {"spread": lambda: rng.gauss(0.1, 0.3), "copies": lambda: rng.choice([0.0, 0.5]), "huge": lambda: float(rng.randrange(1 << 20))}[kind]
    rows = [(i, rng.randrange(3), [value() for _ in range(4)]) for i in range(120)]
    rows += [(None, 1, [1.0] * 4), (200, None, [1.0] * 4), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [float("nan")] * 4)]
    rows += [(210, 1, [float("inf")] * 4), (220, 2, []), (221, 2, [0.5]), (230, 0, [0.5] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, score string")
    got = hard_negatives.mined(vectors.repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert Counter(map(tuple, got)) == Counter(brute_negatives(rows, lambda i: i % 10 == 0))
    assert got
    assert hard_negatives.mined(vectors.union(vectors), F.col("vec_id") % 10 == 0).count() == len(got)


def test_no_anchors_give_no_negatives(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0])], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives.mined(vectors, F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives.mined(vectors.limit(0), F.col("vec_id") > 0).collect() == []


RULES = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("a.com", "/x", "block"), url_filter.Rule("b.a.com", "/x", "allow")]


def test_hosts_paths_and_rules(spark):
    cases = [
        ("http://B.a.COM/x/y?q#f", "b.a.com", "/x/y", "b.a.com/x", "allow"),
        ("http://c.a.com/xy", "c.a.com", "/xy", "a.com/x", "block"),
        ("http://ba.com/x", "ba.com", "/x", "com/", "allow"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("http://com/?a://b", "com", "/", "com/", "allow"),
        ("x?u=http://a.com#://z/", "a.com", "", None, "allow"),
        ("://a.com?/x", "a.com", "", None, "allow"),
        ("HTTPS://É.com/\n/é", "É.com", "/\n/é", "com/", "allow"),
        ("a.com/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://a.com/" + "x" * 200_000, "a.com", "/" + "x" * 200_000, "a.com/x", "block"),
    ]
    pages = spark.createDataFrame([(i, c[0], "h", 0.5) for i, c in enumerate(cases)], "page_id bigint, url string, host string, score double")
    got = url_filter.judged(pages, None, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [c[1:] for c in cases]


def test_hosts_like_reported_ones_are_blocked(spark):
    # Made-up hosts: junk ones join two words of a short list, others join syllables.
    rng = random.Random(2)
    junk = lambda: "-".join(rng.sample(["casino", "pills", "bets", "win", "cheap", "free"], 2))
    plain = lambda: "".join(rng.choice(["lo", "ra", "mi", "tes", "vu", "kan"]) for _ in range(4))
    urls = [(f"http://{junk() if i % 4 == 0 else plain()}.example.org/{rng.choice(['en', 'de'])}/{i}", int(i % 4 == 0)) for i in range(800)]
    model = url_filter.train(spark.createDataFrame([*urls[:400], (None, 1), ("http://x", None)], "url string, blocked int"))
    pages = spark.createDataFrame([(b, u) for u, b in [*urls[400:], (None, 0), ("http://" + "lo" * 50_000, 0)]], "page_id bigint, url string")
    wrong = url_filter.judged(pages, model).where("(verdict = 'block') != (page_id = 1)").count()
    assert wrong <= 4
    assert url_filter.train(spark.createDataFrame([], "url string, blocked int")) is None
    one_class = url_filter.train(spark.createDataFrame([("http://a", 1)], "url string, blocked int"))
    assert {r.verdict for r in url_filter.judged(pages, one_class).collect()} == {"block"}
