"""Packing loses no token, fills sequences well and resets positions."""

import os
import random

import numpy as np
import tiktoken

from repopulse.llm import byte_bpe, packing


def test_best_fit_matches_a_plain_search():
    draw = random.Random(1)
    sizes = [draw.randint(1, 64) for _ in range(400)]
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - size)
    packed = packing.pack(sizes, 64)
    assert sorted(k for sequence in packed for k in sequence) == list(range(400))
    assert sorted(64 - sum(sizes[k] for k in sequence) for sequence in packed) == sorted(rooms)


def test_round_trip(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {1: None, 2: "", 3: "a few words", 4: "many words " * 60, None: "no id", 5: "a few words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    parts = {}
    for row in packing.pack_documents(docs, ranks, 32).collect():
        ids, places = np.frombuffer(row.token_ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(ids) == len(places) == 32 and (ids[row.cu_seqlens[-1] :] == len(ranks)).all()
        spans = zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.part_starts, strict=False)
        for start, end, doc_id, at in spans:
            assert (places[start:end] == np.arange(end - start)).all()
            parts.setdefault(doc_id, {})[at] = ids[start:end].tolist()
    found = {k: own.decode([i for at in sorted(v) for i in v[at]]) for k, v in parts.items()}
    assert found == {k: t for k, t in texts.items() if t}
    assert packing.pack_documents(docs.limit(0), ranks).collect() == []
