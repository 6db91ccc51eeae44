import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from flowlens.llm.packing import SLOTS, Index, _slots, pack_documents
from flowlens.llm.words import Words, powers
from tests.llm.conftest import ODD


SPECIAL = {"<|endoftext|>": 50256}


def test_round_trip_and_neighbours(documents):
    folder = Path(os.environ["TOKENIZER_DIR"])
    topics = [f"topic{i % 5}abc " * 3 + " ".join(f"filler{i}n{k}" for k in range(30)) for i in range(60)]
    texts = [*ODD, *topics, "  double  spaces\n\n and   more", "one<|endoftext|>two <|endoftext|>"]
    rows = pack_documents(documents(texts).coalesce(1), (folder / "byte_bpe_50k.tiktoken").read_bytes(), SPECIAL, window=512).collect()
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.doc_tokens == len(ids) and 4 * r.length == len(r.ids) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sum(n < 512 for n in sequences.values()) <= 1 and max(sequences.values()) == 512
    assert pack_documents(documents([]), (folder / "byte_bpe_50k.tiktoken").read_bytes(), SPECIAL).count() == 0


def test_related_texts_of_the_whole_table_meet(documents):
    texts = [" ".join([f"topic{i % 20}abc"] * 5 + [f"filler{i}n{k}" for k in range(30)]) for i in range(200)]
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    rows = pack_documents(documents(texts).repartition(4), ranks, SPECIAL, window=512, shard_bytes=4_000).collect()
    assert {r.doc_id for r in rows} == set(range(200))
    order = [r.doc_id % 20 for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)) if not r.start]
    assert sum(a == b for a, b in zip(order, order[1:])) > 150


def test_a_long_seed_is_searched_by_all_its_words():
    rare, common = [f"rare{i}" for i in range(40)], [f"common{i}" for i in range(40)]
    texts = [" ".join(rare + common), " ".join(rare[:20]), " ".join(rare[20:]), *[" ".join(common)] * 3]
    rarity = np.ones(SLOTS, np.float32)
    rarity[_slots(Words([texts[1].encode(), texts[2].encode()], powers(10_000)).hashes)] = 1.5
    index = Index([t.encode() for t in texts], rarity, 40)
    free = np.array([False] + [True] * 5)
    assert set(index.nearest(0, free)) == {1, 2, 3, 4, 5} and next(index.nearest(0, free)) in (3, 4, 5)
