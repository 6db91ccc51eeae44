import random

import xxhash

from flowlens.llm.components import components
from flowlens.llm.near_duplicates import close_pairs, drop_near_duplicates, near_duplicate_groups, simhash
from flowlens.llm.repeated_lines import drop_repeated_passages, removed_ranges, repeated_passages
from tests.llm.conftest import ODD


def test_fingerprint_by_definition():
    text = "The QUICK Äpfel fox\tjumps over  the lazy dog"
    words = "the quick Äpfel fox jumps over the lazy dog".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text, 3) % (1 << 64) == want


def test_fingerprint_of_a_text_hashed_in_blocks():
    pick = random.Random(6)
    words = [f"w{pick.getrandbits(32)}" for _ in range(140_000)]
    ones = [0] * 64
    for word in words:
        for b, bit in enumerate(f"{xxhash.xxh64_intdigest(word, 42):064b}"[::-1]):
            ones[b] += bit == "1"
    assert simhash(" ".join(words), 1) % (1 << 64) == sum(1 << b for b in range(64) if 2 * ones[b] > len(words))


def test_close_pairs_against_brute_force(spark):
    pick = random.Random(3)
    prints = {0, -1}
    for _ in range(40):
        centre = pick.getrandbits(64)
        for _ in range(8):
            near = centre
            for bit in pick.sample(range(64), pick.randint(0, 4)):
                near ^= 1 << bit
            prints.add(near - (1 << 64) if near >> 63 else near)
    found = {tuple(r) for r in close_pairs(spark.createDataFrame([(p,) for p in prints], "print long")).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    roots = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {**{i: 10 for i in range(11, 41)}, **{k: 100 for k in range(101, 130)}, 200: 199}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_of_each_group_stays(documents):
    table = documents([*ODD, "a b c d e f", "A b  c d e f", "quite another text here"])
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(table).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
    kept = drop_near_duplicates(table)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7] and kept.columns == table.columns
    assert drop_near_duplicates(table.limit(0)).count() == 0
    assert sorted(r.doc_id for r in drop_near_duplicates(table.union(table)).collect()) == [0, 3, 4, 5, 7]


def test_rows_without_a_key_of_their_own_stay_by_their_texts(spark):
    rows = [(None, "one text alone"), (None, "a b c d e f"), (None, "A b  c d e f"), (3, "the same words"), (None, "the same words"),
            (5, "first of two"), (5, "other of them"), (6, "other of them")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower().split()[0]) for r in kept) == [(0, "a"), (0, "one"), (3, "the"), (5, "first"), (5, "other")]


def _covered(texts, least):
    """Lines inside a run of ``least`` words or more that an earlier place equals, by comparing all places.

    Blank lines are passed over and go with the line before them.
    """
    lines = [[x.strip() for x in t.split("\n")] if t is not None else [] for t in texts]
    held = [[i for i, x in enumerate(own) if x] for own in lines]
    places = [(d, i) for d, own in enumerate(held) for i in range(len(own))]
    lost = {}
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            run = 0
            while i + run < len(held[d]) and j + run < len(held[e]) and lines[d][held[d][i + run]] == lines[e][held[e][j + run]]:
                run += 1
            if sum(len(lines[d][k].split()) for k in held[d][i:i + run]) >= least:
                lost.setdefault(d, set()).update(range(held[d][i], [*held[d], len(lines[d])][i + run]))
    return lost


def test_repeated_passages_against_brute_force(documents):
    pick = random.Random(5)
    pool = ["a b", "c", "", "d e f", "g h i j k l", "m n", "one line of nine words is long enough here"]
    texts = ["\n".join(pick.choice(pool) for _ in range(pick.randint(1, 14))) for _ in range(40)] + [None, "", "c", "\n".join(["x y z"] * 9)]
    removed = {r.doc_id: [(a, b) for a, b in r.removed] for r in removed_ranges(repeated_passages(documents(texts), min_words=9)).collect()}
    assert {d: {k for a, b in ranges for k in range(a, b)} for d, ranges in removed.items()} == _covered(texts, 9)
    assert all(b < c for ranges in removed.values() for (_, b), (c, _) in zip(ranges, ranges[1:]))


def test_long_runs_of_blank_and_equal_lines(documents):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [passage + "\n" * 100_000 + "end", "start\n" + passage + "\n" * 100_000 + "other end", "\n".join(["same line"] * 30_000)]
    kept = {r.doc_id: r.text for r in drop_repeated_passages(documents(texts)).collect()}
    assert kept[0] == texts[0] and kept[1] == "start\nother end" and kept[2] == "same line"


def test_rows_that_repeat_a_key_lose_their_own_lines(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "keep this\n" + passage), (1, "and\nthis\n" + passage), (None, passage + "\nlast"), (None, "alone")]
    kept = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [tuple(r) for r in kept] == [rows[0], (1, "and\nthis"), (None, "last"), (None, "alone")]


def test_first_copy_stays_and_emptied_documents_go(documents):
    passage = " ".join(f"word{i}" for i in range(60))
    table = documents(["own line\n" + passage, passage, "other line\n" + passage + "\nend", None, "", "short", "short"])
    kept = drop_repeated_passages(table)
    assert kept.columns == table.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "own line\n" + passage, 2: "other line\nend", 3: None, 4: "", 5: "short", 6: "short"}
    assert drop_repeated_passages(table.limit(0)).count() == 0
