"""The whole way from documents to packed sequences, on documents made up for the test."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = ["river", "stone", "winter", "garden", "paper", "silver", "morning", "window", "letter", "music", "forest", "bridge"]


def test_each_stage_takes_effect_and_no_token_is_lost(spark, scratch_dir):
    pick = random.Random(2)
    prose = lambda n=80: " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly", "er"]) for _ in range(n))
    junk = lambda: " ".join(w + "***" for w in prose().split())
    passage, item = prose(60), " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 2))
    texts = [prose() for _ in range(150)] + [junk() for _ in range(150)]
    expected = dict(enumerate(texts[:150]))

    def add(text, kept):
        texts.append(text)
        if kept is not None:
            expected[len(texts) - 1] = kept

    first, second, copied = prose(), prose(), prose(400)
    add(f"{first}\n{passage}", f"{first}\n{passage}")
    add(f"{second}\n{passage}", second)             # the passage stays in the first document
    add(copied, copied)
    add(copied + "!", None)                         # a near copy
    add(f"{prose(20)} {item} {prose(20)}", None)    # holds a benchmark item
    tables = {"documents": (list(enumerate(texts)), "doc_id long, text string"), "benchmark": ([(1, item)], "item_id long, text string"),
              "labels": ([(i, int(i < 150), 0) for i in range(300)], "doc_id long, quality int, toxic int")}
    for name, (rows, shape) in tables.items():
        spark.createDataFrame(rows, shape).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    pieces = {}
    for r in corpus_pipeline.run(spark, scratch_dir).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert set(pieces) == set(expected)
    for key, text in expected.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        own = sorted(pieces[key], key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own]
