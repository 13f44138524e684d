"""Operators on corpora against brute force, on small rows made up for the tests, odd ones included."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import (
    decontaminate, id_sets, language_model, line_dedup, near_dedup, private_data, quality_model, quality_rules, shards, source_mix, token_files,
)
from pitwall.llm.words import WordHasher, grams
from pitwall.session import new_folder

SCHEMA = "doc_id bigint, text string, source string, n bigint, size string, `row` string, node string"


def table(spark, rows):
    """Documents with columns whose names operators use within."""
    return spark.createDataFrame([(*r, *[None] * (3 - len(r)), 1, "s", "r", "n") for r in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(["lo", "ra", "min", "tes", "vu"]) + rng.choice(["ka", "do", "ri", "pel"]) + str(rng.randrange(40)) for _ in range(n))


ODD = [(None, "no id here at all"), (None, None), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (904, "é ß x | \n\n y")]


def texts(seed=1, n=60):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = prose(rng, rng.choice([3, 60, 90])).split()
        rows.append((i, " ".join(words), f"s{i % 3}"))
        for j in range(rng.randrange(3)):
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = prose(rng, 1)
            rows.append((1000 + 10 * i + j, " ".join(words).upper() if j else " ".join(words), None))
    return rows + ODD


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_follow_words():
    import pyarrow as pa

    rows = [t for _, t, *_ in texts()]
    seen = {}
    for part in WordHasher(fold_case=True)(pa.array(rows)):
        for i, (start, count) in enumerate(zip(part.starts, part.counts)):
            own = [w.encode().lower() for w in words_of(rows[part.first + i])]
            assert count == len(own)
            for word, value in zip(own, part.hashes[start : start + count].tolist()):
                assert seen.setdefault(word, value) == value
        values, starts, counts = grams(part, 3)
        assert len(values) == counts.sum()
    assert len(set(seen.values())) == len(seen)


def test_near_duplicates_match_brute_force(spark):
    rows = texts()
    sets = []
    for _, text, *_ in rows:
        w = [x.encode().lower() for x in words_of(text)]
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = []
    for (doc_id, *_), s, g in zip(rows, sets, group):
        ids = [r[0] for r, other in zip(rows, group) if other == g and r[0] is not None]
        component = doc_id if not s else min(ids, default=None)
        want.append((doc_id, len(s), component, doc_id is not None and doc_id == component))
    got = [tuple(r) for r in near_dedup.near_duplicates(table(spark, rows), shingle_words=4).collect()]
    assert Counter(got) == Counter(want)
    docs = table(spark, rows)
    kept = near_dedup.one_of_each(docs, shingle_words=4)
    assert kept.schema.names == docs.schema.names
    full = {g for g, s in zip(group, sets) if s}
    assert kept.where("text rlike '[^\\\\s]'").count() == len(full)


def test_near_duplicates_compare_few_members_of_a_large_family(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    rows, sets = [(0, " ".join(base))], []
    for i in range(1, 301):
        changed = set(rng.sample(range(1, 50), 5)) if i > 8 else {7, 14, 21, 28, 35 + i // 3}  # the first ones have much in common
        rows.append((i, " ".join(w + "x" * (j // 3 in changed and j % 3 == 0) for j, w in enumerate(base))))
    for _, text in rows:
        w = text.split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)})
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    compared, confirmed = [], near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *a: compared.append(pairs.distinct().count()) or confirmed(pairs, *a))
    got = near_dedup.near_duplicates(table(spark, rows), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(rows)
    assert max(compared) < 50 * len(rows)  # of 150 * len(rows) pairs


def test_quality_measures_match_brute_force(spark):
    rows = [*texts(2, 10), (5000, "a b c a b c a b\nx y\nx y\n\n#$ !"), (5001, "the cat of it " * 40), (5002, " ".join(f"w{i} the" for i in range(40)))]
    got = quality_rules.measured(table(spark, rows)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, *_ in rows:
        if doc_id is None:
            continue
        w = words_of(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {j for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = by_id[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
    assert by_id[5002].kept and "repeated_words" in by_id[5001].failed


def test_benchmark_questions_with_other_values_are_found(spark):
    question = "Each morning farmer Paula picks 12 ripe apples and sells them for 3 dollars at the market in Lisbon"
    docs = [
        (1, f"some words before. {question} and some after"),
        (2, f"more words. {question.replace('Paula', 'Anton').replace('12', '75').replace('Lisbon', 'Turin')} and the end"),
        (3, question.upper()),
        (4, "Each morning the baker sells bread at the market and nobody picks apples there at all"),
        (5, "Each morning farmer Paula picks 12 ripe apples"),
        *ODD,
    ]
    benchmark = spark.createDataFrame([(7, question), (8, "too short"), (9, None), (None, question)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(table(spark, docs), benchmark).collect()}
    assert found == {(1, 7), (2, 7), (3, 7)}


def test_benchmark_questions_are_found_in_any_mix_of_versions_and_either_case(spark):
    # Questions and values made up for the test.
    many = "On Monday the teachers Paula Marlow and Anton Berg of Lisbon took 12 pupils from Turin to see 3 old ships near Genoa before they went home"
    other = lambda *new: many.replace("12", new[0]).replace("3 old", f"{new[1]} old").replace("Paula", new[2]).replace("Turin", new[3])
    versions = [other("17", "5", "Clara", "Oslo"), other("44", "9", "Greta", "Riga")]
    docs = [
        (1, f"{many} . then {versions[0]} . then {versions[1]}"), (2, many.lower()), (3, many.upper()), (4, f"So. {versions[1]}"),
        (5, "On Monday the teachers took the pupils home before they went to see ships"), (6, " ".join(reversed(many.split()))), *ODD,
    ]
    benchmark = spark.createDataFrame([(7, many)], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated(table(spark, docs), benchmark).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert all(found[i].coverage == found[i].consistency == 1 for i in (1, 2, 3, 4))


def test_matched_windows_match_brute_force(spark):
    rng = random.Random(11)
    questions = [(i, prose(rng, 30)) for i in range(8)]
    rows = []
    for n in range(60):
        own = dict(questions)[n % 8].split()
        begin = rng.randrange(20)
        rows.append((n, " ".join([prose(rng, 5), *own[begin : begin + rng.randrange(8, 30)], prose(rng, 5)])))
    windows = lambda text: {tuple(w[i : i + 8]) for w in [text.split()] for i in range(len(w) - 7)}
    want = {(d, q): len(windows(a) & windows(b)) / len(windows(b)) for d, a in rows for q, b in questions}
    benchmark = spark.createDataFrame(questions, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in decontaminate.contaminated(table(spark, rows), benchmark).collect()}
    assert got == pytest.approx({pair: share for pair, share in want.items() if share >= 0.5})


def shared_by_weight(sizes, most=3):
    """Targets by pouring in small steps: all sources fill up in proportion to weight until they are full."""
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    low, high = 0.0, float(most * sum(sizes.values()))
    for _ in range(200):
        unit = (low + high) / 2
        if sum(min(most * sizes[s], weights[s] * unit) for s in sizes) < sum(sizes.values()):
            low = unit
        else:
            high = unit
    return {s: min(most * sizes[s], weights[s] * high) for s in sizes}


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randrange(1, 60)), "abcd"[min(i % 9, 3)]) for i in range(300)] + [(None, None, None), (400, "x y", None)]
    got = source_mix.mixed(table(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    taken, total = Counter(), sum(r.size for r in got)
    for r in got:
        assert r.size == len(words_of(next(t for i, t, *_ in rows if i == r.doc_id))) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    assert targets == pytest.approx(shared_by_weight({r.source: r.source_size for r in got}))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 3 + 0.01 * target
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mixed(table(spark, rows[::-1])).collect()))
    assert source_mix.mixed_documents(table(spark, rows)).columns == table(spark, []).columns


def test_mix_meets_the_target_of_a_tiny_source(spark):
    size = 2_000_000
    rows = [(0, "x " * size, "large"), *[(i, "y z", "tiny") for i in range(1, 6)]]
    weights = {"large": size - 5, "tiny": 15}
    taken = Counter()
    for r in source_mix.mixed(table(spark, rows), weight=f"if(source = 'tiny', 15, {size - 5})").collect():
        taken[r.source] += r.taken
    assert taken == weights


def test_mix_is_even_throughout(spark):
    rows = [(i, "w " * 20, "abc"[i % 3]) for i in range(3000)]
    places = [(p, r.source) for r in source_mix.mixed(table(spark, rows)).collect() for p in r.places]
    assert len(places) == pytest.approx(3000, abs=3)
    for tenth in range(10):
        found = Counter(s for p, s in places if tenth <= 10 * p < tenth + 1)
        for source, weight in zip("abc", (1, 2, 3)):
            assert found[source] == pytest.approx(50 * weight, abs=12)


def test_schedule_serves_many_sources_of_any_size(spark):
    wanted = {f"s{i}": 1 + i**4 % 100_003 for i in range(300)} | {None: 10**12}
    slots = source_mix.schedule(spark.createDataFrame(list(wanted.items()), "source string, wanted bigint")).collect()
    blocks = {}
    for r in slots:
        blocks.setdefault(r.source, []).append((r.block, r.block_size))
    for source, words in wanted.items():
        own = sorted(blocks[source])
        assert [b for b, _ in own] == list(range(len(own))) and len(own) * own[0][1] >= words


def test_shards_are_contiguous_and_equal(spark):
    rows = [*texts(4), *[(6000 + i, "copied text") for i in range(300)]]
    got = shards.balanced_shards(table(spark, rows), 4).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.15 * sum(sizes.values()) / 4
    assert {r.text_crc32 for r in got if r.doc_id == 6000} == {zlib.crc32(b"copied text")}


def test_personal_data_spans(spark):
    text = "mail a.b@c.d.org, ip 10.0.0.255 not 10.0.0.256 card 4111 1111 1111 1111, call +1 (555) 010-9999."  # made-up values
    assert [(private_data.KINDS[k], text[s:e]) for k, s, e in private_data.base_spans(text)] == [
        ("email", "a.b@c.d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")
    ]
    assert private_data.base_spans("a@b@c.de " + "1" * 50_000 + "x" * 50_000) == [(0, 2, 8)]
    # A context that introduces phone numbers also introduces one that the fixed pattern misses.
    rows = [(i, f"please ring +1 555 01{i:02}99 today") for i in range(30)] + [(100, "please ring 0555-019999 today"), (101, "in 20240101 we met"), *ODD]
    got = {r.doc_id: r for r in private_data.private_spans(table(spark, rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[100].found] == [(3, 12, 23)] and got[100].base == []
    assert got[101].found == [] and got[900].base == [] and got[5].found == []


def test_identifiers_written_with_blanks_are_discovered(spark):
    # Phone numbers made up for the test; ten that the fixed pattern knows teach what "ring" introduces.
    rows = [(i, f"please ring +44 20 7946 0{i}{i}{i} today") for i in range(10)]
    rows += [(20, "please ring (555) 010-9999 today"), (21, "please ring 0555 019 999."), (22, "in 2019 2020 and 30 000 people")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in private_data.private_spans(table(spark, rows)).collect()}
    text = dict(rows)
    assert {i: [text[i][a:b] for _, a, b in found] for i, found in got.items() if found} == {20: ["(555) 010-9999"], 21: ["0555 019 999"]}
    assert got[20][0][0] == got[21][0][0] == private_data.KINDS.index("phone")


def test_long_unbroken_texts_are_read_once():
    for text in ("x" * 2_000_000 + " 1", "1" + "é" * 2_000_000, "1 " * 500_000, "a:" * 500_000 + "1234", "(" * 1_000_000 + "1234"):
        start = time.perf_counter()
        private_data.candidates(text, private_data.base_spans(text))
        assert time.perf_counter() - start < 20


def test_language_model_prefers_the_target(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["red", "green", "blue"] if i % 2 else ["one", "two", "six"]) for _ in range(30))) for i in range(80)]
    docs = table(spark, rows + ODD)
    scores = {r.doc_id: r for r in language_model.scored(docs, language_model.gather(docs, F.col("doc_id") % 2 == 1)).collect()}
    assert min(scores[i].score for i in range(1, 80, 2)) > max(scores[i].score for i in range(0, 80, 2))
    assert scores[900].score == 0 and scores[900].n_words == 0


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 40) if i % 4 else prose(rng, 40).replace(" ", "!! ").upper()) for i in range(400)]
    docs, labels = table(spark, rows + ODD), spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(900, None), (None, 1)], "doc_id bigint, quality int")
    model = quality_model.train(docs, labels)
    got = [r for r in quality_model.scored(docs, model).collect()]
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held)
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in held) >= 0.98 * len(held)
    assert {r.score for r in quality_model.scored(docs, quality_model.train(docs, labels.limit(0))).collect()} == {0.5}


def test_repeated_passages_leave_later_documents(spark):
    rng = random.Random(7)
    line = lambda: prose(rng, 8)
    passage = [line() for _ in range(4)]
    rows = [(i, "\n".join([line(), *passage, line()])) for i in range(5)] + [(50, rows_text := "\n".join(passage)), *ODD, (60, "\n".join(["short"] * 3))]
    got = {r.doc_id: r for r in line_dedup.without_repeats(table(spark, rows)).collect()}
    assert got[0].text == rows[0][1] and got[0].n_removed == 0
    for i in range(1, 5):
        first, *_, last = rows[i][1].split("\n")
        assert got[i].text == f"{first}\n{last}" and got[i].n_removed == 4
    assert got[50].text == "" and got[60].n_removed == 0 and got[900].text is None and got[903].text == "one"
    assert rows_text
    assert line_dedup.shared([1, 2, 3, 4, 5], [1] * 5, [9, 2, 3, 8, 4, 1], 1) == [0, 1, 2, 3]
    assert line_dedup.shared([1, 2, 3, 4, 5], [1] * 5, [9, 2, 3, 8, 4, 1], 2) == [1, 2]


def test_repeated_passages_leave_in_any_order_and_number(spark):
    p, q, *own = (f"{name} " * 60 for name in ("first", "second", "a", "b", "c", "d", "e", "f"))
    a, b, c, d, e, f = own
    rows = [(1, [a, p, b, q, c]), (2, [d, q, e, p, f]), (3, [d + "x", p, e + "x", p, f + "x"])]
    got = {r.doc_id: r for r in line_dedup.without_repeats(table(spark, [(i, "\n".join(x)) for i, x in rows])).collect()}
    assert got[1].n_removed == 0
    assert got[2].text == "\n".join([d, e, f]) and got[3].text == "\n".join([d + "x", e + "x", f + "x"])


def test_shared_runs_match_brute_force():
    rng = random.Random(9)
    for _ in range(300):
        size = [rng.randrange(1, 6) for _ in range(5)]
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(9))] for _ in range(2))
        left = list(range(len(a)))
        while True:
            runs = [left[i:j] for i in range(len(left)) for j in range(i + 1, len(left) + 1)]
            runs = [r for r in runs if sum(size[a[i]] for i in r) >= 7 and any([a[i] for i in r] == b[k : k + len(r)] for k in range(len(b)))]
            if not runs:
                break
            left = [i for i in left if not any(i in r for r in runs)]
        assert line_dedup.shared(a, [size[x] for x in a], b, 7) == [i for i in range(len(a)) if i not in left]


def test_patience_alignment():
    assert line_dedup.aligned([1, 2, 3, 4, 5], [9, 2, 3, 8, 4, 1]) == [(1, 3), (3, 4)]
    assert line_dedup.aligned([7, 7, 1, 7], [5, 7, 1, 7, 7]) == [(1, 4)]  # anchors carry repeated neighbours along
    assert line_dedup.aligned([7, 7], [7, 7]) == line_dedup.aligned([], [1]) == []
    rng = random.Random(10)
    for _ in range(200):
        a, b = (rng.sample(range(12), rng.randrange(12)) for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        blocks = line_dedup.aligned(a, b)
        assert sum(e - s for s, e in blocks) == longest[-1][-1]
        kept = [x for s, e in blocks for x in a[s:e]]
        assert kept == [x for x in b if x in kept]


def test_ids_are_marked_without_moving_rows(spark, monkeypatch):
    ids = [-65, -64, -1, 0, 63, 64, 2**63 - 1, -(2**63), 5000]
    docs = spark.createDataFrame([(i, "x") for i in [*ids, *ids, None, -2, 1, 62, 65, 2**63 - 2, 5001]], "doc_id bigint, text string")
    wanted = spark.createDataFrame([(i,) for i in [*ids, 0, None]], "doc_id bigint")
    for most in (1000, 0):
        monkeypatch.setattr(id_sets, "MOST_BLOCKS", most)
        found = id_sets.marked(docs, wanted, "doc_id", "found")
        assert Counter((r.doc_id, r.found) for r in found.collect()) == Counter((r.doc_id, r.doc_id in ids) for r in docs.collect())


def test_texts_without_repeats_stay_in_place(spark, monkeypatch):
    rows = [(i, f"{prose(random.Random(i), 40)}\n{'a line that two texts have ' * 5 if i in (3, 5) else i}") for i in range(50)]
    monkeypatch.setattr(line_dedup, "marked", lambda df, *a: moved.append(id_sets.marked(df, *a)) or moved[0])
    moved = []
    got = {r.doc_id: r for r in line_dedup.without_repeats(table(spark, rows)).collect()}
    assert [r.doc_id for r in moved[0].where("found").collect()] == [5]
    assert got[5].n_removed == 1 and all(got[i].text == text for i, text in rows if i != 5)


def test_new_words_are_encoded_together(monkeypatch):
    import os

    import tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        stored = f.read()
    plain = tokenizers.Tokenizer.from_str(stored)
    sent = []

    class Counted:
        from_str = classmethod(lambda cls, _: cls())

        def __getattr__(self, name):
            return getattr(plain, name)

        def encode_batch_fast(self, parts, **options):
            sent.extend(parts)
            return plain.encode_batch_fast(parts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counted)
    encode = token_files.text_encoder(stored, 2)
    rng = random.Random(6)
    pieces = ["a", "b's", "'", "1", " ", " ", " ", "\n", "\t", "\x85", "\xa0", "é", "中", ".", "\u0120", "\u0301", "<|endoftext|>"]
    odd = ["".join(rng.choice(pieces) for _ in range(rng.randrange(9))) for _ in range(3000)]
    usual = [prose(rng, 300) for _ in range(20)]
    for own in (odd, odd[::-1], usual):
        sent.clear()
        got = [np.frombuffer(ids, np.uint32).tolist() for ids in encode(own)]
        assert got == [x.ids + [2] for x in plain.encode_batch_fast(own, add_special_tokens=False)]
    assert len(sent) < 50  # the first word of each text, and a few runs of new words


def test_a_word_is_encoded_once_whatever_mark_follows_it(monkeypatch):
    import os

    import tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        stored = f.read()
    plain, sent = tokenizers.Tokenizer.from_str(stored), []

    class Recorded:
        from_str = classmethod(lambda cls, _: cls())

        def __getattr__(self, name):
            return getattr(plain, name)

        def encode_batch_fast(self, parts, **options):
            sent.extend(parts)
            return plain.encode_batch_fast(parts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorded)
    texts = ["so lantern, lantern. lantern; été! été? été\nlantern", None, "", " lantern"]
    encode = token_files.text_encoder(stored, 2)
    expected = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encode(texts)] == expected
    assert "".join(sent).count(" lantern") == 1 and "".join(sent).count(" été") == 1
    monkeypatch.setattr(token_files, "BATCH_BYTES", 10)
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encode(texts)] == expected


def test_words_of_letters_are_encoded_without_splitting():
    import os

    import tokenizers

    plain, unsplit = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []

    class Recorded:
        def __getattr__(self, name):
            return getattr(plain, name)

        def encode_batch_fast(self, parts, **options):
            unsplit.extend(() if plain.pre_tokenizer.use_regex else parts)
            return plain.encode_batch_fast(parts, **options)

    rng = random.Random(7)
    letters = ["lantern", "été", "слово", "中文", "שלום"]
    words = [*letters, "x1", "2nd", "don't", "\u0939\u093f\u0928", "e\u0301", "a_b", "(so"]
    texts = ["".join(rng.choice([" ", " ", "\n", "  ", "\n\n", "\n "]) + rng.choice(words) for _ in range(40)) for _ in range(200)]
    got = [np.frombuffer(ids, np.uint32).tolist() for ids in token_files.text_encoder(Recorded(), 2)(texts)]
    assert plain.pre_tokenizer.use_regex
    assert got == [x.ids + [2] for x in plain.encode_batch_fast(texts, add_special_tokens=False)]
    assert sorted("".join(unsplit).split()) == sorted([*letters, "don", "a"])  # cut before their marks


def test_good_texts_are_passed_on_in_small_batches():
    import pyarrow as pa

    model = quality_model.Model(np.zeros(1 << quality_model.BITS, np.float32), 0.0, 0.0, 0.0)
    sent = type("Sent", (), {"value": tuple(model)})
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1200)), "text": [f"text {i}" for i in range(1200)]})
    passed = list(quality_model._sieve(sent, 0.3)(iter([batch])))
    assert max(b.num_rows for b in passed) <= 500
    assert pa.Table.from_batches(passed).to_pydict() == batch.to_pydict()


def test_token_files_round_trip(spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*texts(8, 30), (7000, "a  b\n \n c   d   e "), (7001, " lead and trail ")]
    rows += [(7002, "one <|endoftext|> two"), (7003, "<|endoftext|>"), (7004, "a<|endoftext|>b  c")]  # made-up texts that spell out an end mark
    path = new_folder(spark)
    token_files.write_tokens(table(spark, rows), path)
    got = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert len(got) == len(rows)
    at, texts_of = 0, {}
    for doc_id, text, *_ in rows:
        texts_of.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and r.n_tokens == len(ids) and ids in texts_of[r.doc_id]
        at += len(ids)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    damaged = spark.read.parquet(path).withColumn("blocks", F.transform("blocks", lambda b: b.withField("crc32", b.crc32 + 1)))
    damaged.write.parquet(other := new_folder(spark))
    with pytest.raises(Exception, match="checksum"):
        token_files.read_tokens(spark, other).collect()


def test_empty_tables(spark):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    counts = language_model.gather(docs, F.lit(True))
    token_files.write_tokens(docs, path := new_folder(spark))
    for result in (
        near_dedup.near_duplicates(docs), near_dedup.one_of_each(docs), quality_rules.measured(docs), decontaminate.contaminated(docs, benchmark),
        source_mix.mixed(docs), source_mix.mixed_documents(docs), shards.balanced_shards(docs), private_data.private_spans(docs),
        language_model.scored(docs, counts), line_dedup.without_repeats(docs), token_files.read_tokens(spark, path),
    ):
        assert result.count() == 0


def test_span_digests(spark, odd):
    from pitwall.llm import queries

    rows = {r.doc_id: r for r in queries.personal_data(spark, odd).collect()}
    for doc in spark.read.parquet(f"{odd}/documents.parquet").collect():
        own = ",".join(f"{private_data.KINDS[k]}:{s}:{e}" for k, s, e in private_data.base_spans(doc.text or ""))
        assert rows[doc.doc_id].base_sha256 == hashlib.sha256(own.encode()).hexdigest()
