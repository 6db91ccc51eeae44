import base64
import json
import random
import re

from pyspark.sql import functions as F

from flowlens.llm import contamination, credentials, line_quality, private_data, sharding
from tests.llm.conftest import ODD


def test_contamination_ranges_and_blocks(spark, documents):
    item = " ".join(f"q{i}" for i in range(20))
    bench = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "!!")], "item_id long, text string")
    texts = [*ODD, "Before, " + item.upper().replace(" ", "\n- ") + " after", " ".join(item.split()[:12]), "A SHORT, item here", "short", "item"]
    for size in (1_000_000, 40):  # in one scan and in blocks
        found = {r.doc_id: r for r in contamination.benchmark_hits(documents(texts), bench, block_bytes=size).collect()}
        assert len(found) == len(texts)
        assert [(k, [tuple(x) for x in r.ranges], r["items"]) for k, r in sorted(found.items()) if r.ranges] == [(5, [(1, 21)], ["1"]), (7, [(1, 3)], ["2"])]
        assert found[4].n_words == 40_000 and found[0].n_words == 0
    assert {r.doc_id for r in contamination.drop_contaminated(documents(texts), bench).collect()} == set(range(10)) - {5, 7}


def test_rows_that_share_a_key_are_scanned_apart(spark):
    items = [" ".join(f"{x}{i}" for i in range(13)) for x in "pqr"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    clean = " ".join(f"w{i}" for i in range(400))
    texts = [(1, f"é {items[0]} {items[1]} end"), (1, clean), (None, f"So: {items[2]}!"), (None, "own words")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    for size in (1_000_000, 40):  # in one scan and in blocks
        found = contamination.benchmark_hits(table, bench, block_bytes=size).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.rest or "", sorted(r["items"])) for r in found) == [
            (0, 2, "", []), (0, 14, "So: !", ["2"]), (1, 28, "é  end", ["0", "1"]), (1, 400, "", [])]
        kept = contamination.drop_contaminated(table, bench, block_bytes=size).collect()
        assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "own words"), (1, clean)]


def _der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_structure():
    # Keys and tokens made up for the test; none was ever in use.
    number = _der(2, b"\x01" * 40)
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + number * 8)).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    text = f"é {key} then {token} and {key[:-8]}AAAA===="
    found = credentials.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [("der_key", key), ("signed_token", token)]
    # No padding, in a key file and on a line of its own before words.
    bare = base64.b64encode(_der(0x30, _der(2, b"\0") + _der(2, b"\x01" * 40) * 7 + _der(2, b"\x01" * 42))).decode()
    assert not bare.endswith("=") and len(bare) % 64
    wrapped = "\n".join(bare[i:i + 64] for i in range(0, len(bare), 64))
    for form in (bare, wrapped, wrapped.replace("\n", "\r\n")):
        for text in (f"-----BEGIN KEY-----\n{form}\n-----END KEY-----", f"{form}\nHello there", f"{form}\n\n{form}"):
            assert {text[a:b] for _, a, b in credentials.find_secrets(text)} == {form}
    # Indented, and as a text inside JSON, once or twice over.
    lines = f"-----BEGIN KEY-----\n{wrapped}\n-----END KEY-----\n"
    for indent in ("    ", "\t"):
        inner = wrapped.replace("\n", "\n" + indent)
        text = "é key: |\n" + indent + lines.replace("\n", "\n" + indent)
        assert [(k, text[a:b]) for k, a, b in credentials.find_secrets(text)] == [("der_key", inner)]
    for form in (lines, lines.replace("\n", "\r\n")):
        once = json.dumps({"private": form})
        for text in (once, json.dumps(once)):
            (kind, a, b), = credentials.find_secrets(text)
            assert kind == "der_key" and re.sub(r"\\+[rn]", "", text[a:b]) == bare
    assert credentials.find_secrets('Token = "abcdefgh" AKIAABCDEFGHIJKL ' + "0a" * 16) == [("assign", 0, 17), ("access", 19, 35), ("hex", 36, 68)]
    assert all(credentials.find_secrets(t) == [] for t in ODD)


def test_contexts_find_what_no_pattern_knows(documents):
    # Names and numbers made up for the test.
    texts = [f"Text {i}. You may reach me at user{i}@example.com today" for i in range(12)]
    texts += ["You may reach me at user77(at)example today", "The year was 1999 then", *ODD, "1.2.3.4 300.1.1.1 4111 1111 1111 1111 +1 (202) 555-0100"]
    found = {r.doc_id: r for r in private_data.private_spans(documents(texts)).collect()}
    assert [(s.kind, texts[12][s.start:s.end]) for s in found[12].learnt] == [("email", "user77(at)example")]
    assert not found[13].learnt and not any(found[k].seeds for k in range(14, 19))
    last = found[len(texts) - 1]
    assert [(s.kind, texts[-1][s.start:s.end]) for s in last.seeds] == [
        ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100")] or [s.kind for s in last.seeds] == ["ip", "phone"]


def _plain_seeds(text):
    """The four patterns by their definition: leftmost matches, each then checked."""
    luhn = lambda digits: sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m)]


def test_patterns_against_their_definition(documents):
    pick = random.Random(4)
    parts = ["a@b.c", "é", "1.2.3.4", "256.1.1.1.9", "4111 1111-1111 1111", "+1 (202) 555-0100", "a..b@c", "@", ".", " ", "+", "-", "12", "𝄞", "x-y@z.-.q", "\n"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 60))) for _ in range(300)]
    texts.append(" ".join(pick.choice(parts) for _ in range(3000)))
    for r in private_data.private_spans(documents(texts)).collect():
        assert [tuple(s) for s in r.seeds] == _plain_seeds(texts[r.doc_id])


def test_a_text_of_very_many_numbers(documents):
    texts = [f"{i}. You may reach me at user{i}@example.com today" for i in range(12)]
    texts.append("You may reach me at jane(at)example today " + "\n".join(f"n{i} 10.0.0.{i % 300}" for i in range(50_000)))
    (long,) = private_data.private_spans(documents(texts)).where("doc_id = 12").collect()
    assert [texts[12][s.start:s.end] for s in long.learnt] == ["jane(at)example"]
    assert [tuple(s) for s in long.seeds] == _plain_seeds(texts[12])


def test_a_context_reaches_over_the_match_before(documents):
    # Addresses made up for the test.
    texts = [f"Desk 7 mail user{i}@example.com today" for i in range(12)] + ["Desk 7 mail user77(at)example today", "room 7 for user78(at)example"]
    texts += [f"Write to line 5: user{i}@example.org" for i in range(12)] + ["Write to line 5: user79(at)example"]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.learnt] for r in private_data.private_spans(documents(texts)).collect()}
    assert {k: v for k, v in found.items() if v} == {12: ["user77(at)example"], 26: ["user79(at)example"]}


def test_shards_grow_without_moving_others(spark):
    rows = sharding.assign_shards(spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")), 7).collect()
    assert all(r.grown_shard in (r.shard, 7) and r["size"] == 10 for r in rows)
    sizes = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) and 600 < len(s) < 830 for s in sizes)
    odd = sharding.assign_shards(spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string"), 1).collect()
    assert sorted(r.slot for r in odd) == [0, 1, 2] and {r.shard for r in odd} == {0}
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0


def test_a_frequent_key_is_numbered_in_parts(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("same").alias("text"))
    slots = sharding.assign_shards(rows, 5).groupBy("shard").agg(F.count("*"), F.countDistinct("slot"), F.min("slot"), F.max("slot") + 1).collect()
    assert len(slots) == 5 and all(r[1] == r[2] == r[4] and r[3] == 0 for r in slots)


def test_repeated_words_against_brute_force(documents):
    run = "a b c d e f g h i j"
    texts = [*ODD, run, f"{run} x {run}", "a " * 30, f"{run} {run} {run} y"]
    rows = documents(texts).select("doc_id", line_quality.text_measures(F.col("text")).alias("m")).collect()
    for r in rows:
        words = re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        assert r.m.n_repeat_words == len({j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)})
        assert r.m.n_words == len(words)


def test_lines_that_a_host_repeats(documents):
    notice = "All rights reserved by the makers of this page in 2020"
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(60)]
    texts = [f"{t}\n{notice}" if i % 2 else t for i, t in enumerate(own)] + [f"{notice}\n" * 3 + "two words more than that is not much here", None]
    rows = {r.doc_id: r for r in line_quality.judge_documents(documents(texts)).collect()}
    assert rows[1].removed_words == 11 and rows[1].kept and rows[0].removed_words == 0
    assert not rows[61].kept and rows[61].base_failed
