"""Token ids equal those of the tokenizer itself, and files and sequences keep every id."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chargeflow.llm.packing import Index, pack
from chargeflow.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files
from chargeflow.llm.tokens import WordEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = ["", None, " ", "a", "Hello,  world!\n\nAgain ", "naïve ÉCOLE's\u00a0 x", "a\x1cb \tc", "<|endoftext|> x", "a <|endoftext|>b", "日本 語 1234"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(name: str, end: int):
    tokenizer = Tokenizer.from_file(path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", FILES)
def test_word_by_word_equals_whole_texts(name):
    pick = random.Random(1)
    parts = ["<|", "endoftext|>", "<|startoftext|>", *"ab A.1'\n\t,", "  ", "'s", "\u0301", "é", "ß", "\u00a0", "the", " of", "-", "\x1c"]
    texts = TEXTS + ["".join(pick.choices(parts, k=pick.randint(0, 15))) for _ in range(3000)]
    encode = plain(name, 7)
    encoder = WordEncoder(path(name), end_id=7, remember=200)
    assert [e.tolist() for e in encoder.encode(pa.array(texts))] == [encode(t) for t in texts]


def test_blocks():
    pick = np.random.default_rng(2)
    for ids in ([0], [5] * 4096, [2**32 - 1, 0], pick.integers(0, 50_000, 4096), [*range(3000), 2**31]):
        ids = np.array(ids, np.uint32)
        assert (unpack_block(b"xx" + pack_block(ids), 2) == ids).all()


def test_files_hold_all_texts_in_order_of_id(spark):
    texts = {i * 3 - 5: t for i, t in enumerate(TEXTS + ["word " * 30_000])}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, path string")
    encode, start, expected = plain(FILES[1], 1), 0, []
    for i, text in sorted(texts.items()):
        ids = np.array(encode(text), "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    index = write_token_files(docs.repartition(4), path(FILES[1]), end_id=1)
    assert sorted(map(tuple, read_token_files(index).collect())) == expected
    assert read_token_files(write_token_files(docs.limit(0), path(FILES[1]), end_id=1)).count() == 0


def test_sequences_hold_every_id_once(spark):
    pick = random.Random(4)
    texts = TEXTS + [" ".join(pick.choices(["tree", "stone", "river", "x1", "é"], k=pick.choice([3, 200, 900, 4000]))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    pieces = pack(docs, path(FILES[0]), shard_tokens=20_000).collect()
    encode = plain(FILES[0], 0)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [t for p in own for t in p.tokens] == encode(text)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.tokens, "<u4").tobytes()) and p.doc_tokens == len(encode(text)) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) == 1024
    assert sum(1024 - n for n in sequences.values()) < 0.1 * sum(sequences.values())


def test_scores_are_those_of_plain_bm25():
    pick = np.random.default_rng(3)
    docs = [np.minimum(pick.zipf(1.3, pick.integers(1, 300)), 5000).astype(np.uint32) for _ in range(150)]
    index, mean = Index(docs), np.mean([len(d) for d in docs])
    counts = [Counter(d.tolist()) for d in docs]
    held = Counter(term for c in counts for term in c)
    weight = lambda term, c, size: (np.log(1 + (len(docs) - held[term] + 0.5) / (held[term] + 0.5))
                                    * c[term] * 2.2 / (c[term] + 1.2 * (0.25 + 0.75 * size / mean)))
    for seed in (0, 77, 149, 3):
        plain = [sum(weight(term, c, len(d)) for term in counts[seed] if term in c) for c, d in zip(counts, docs)]
        assert np.allclose(index.scores(seed), plain, rtol=1e-4)


def test_neighbours_share_words(spark):
    topics = ["red green blue yellow", "dog cat horse cow"]
    docs = spark.createDataFrame([(i, (topics[i % 2] + " ") * 60) for i in range(40)], "doc_id long, text string").coalesce(1)
    groups = {}
    for p in pack(docs, path(FILES[0]), tokens=False).collect():
        groups.setdefault(p.sequence_id, []).append(p.doc_id % 2)
    assert sum(len(set(g)) > 1 for g in groups.values()) <= 1


def test_neighbours_are_found_across_the_input(spark):
    names = ["red", "dog", "tree", "stone", "river", "cloud", "bread", "chair", "glass", "horse"]
    docs = spark.createDataFrame([(i, f"{names[i % 10]} " * 250) for i in range(400)], "doc_id long, text string").coalesce(1)
    groups = {}
    for p in pack(docs, path(FILES[0]), tokens=False, shard_tokens=2_500).collect():
        groups.setdefault(p.sequence_id, set()).add(p.doc_id % 10)
    assert sum(len(g) > 2 for g in groups.values()) < 0.1 * len(groups)
    assert pack(docs.limit(0), path(FILES[0])).count() == 0
