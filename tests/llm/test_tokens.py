from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reachplan.llm import packing, token_counts, tokens
from rows import docs, prose

BYTE_BPE, PIECES = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")


def odd_texts(n=400):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", ".", ",", "..", "a", "Word", "it's", "don't.", "é", "ß", "<|endoftext|>", "</s>", "▁", "\0",
             "　", " ", "東京", "🙂", "12", "3.5", "x_y", "'", "-", "\r\n", "ﬁ", "\x1f", "The cat, sat."]
    return ["", " ", "\n", *("".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(n))]


def test_word_by_word_encoding_equals_whole_text_encoding():
    whole, model = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECES)
    ids, count = tokens.id_bytes(BYTE_BPE), tokens.piece_counter(PIECES)
    for text in odd_texts(3000):
        assert np.frombuffer(ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
        assert count(text) == len(model.encode(text)), repr(text)


def test_counts_with_and_without_a_cache(spark, scratch):
    texts = [None, *odd_texts(60), prose(1, 9000), prose(1, 9000)]
    model = SentencePieceProcessor(model_file=PIECES)
    want = {i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in enumerate(texts)}
    for part in (texts[:30], texts, texts):
        got = {r[0]: tuple(r)[1:] for r in token_counts.count_tokens(docs(spark, part), PIECES, f"{scratch}/cache").collect()}
        assert got == {i: want[i] for i in range(len(part))}
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in part})
    assert token_counts.count_tokens(docs(spark, []), PIECES).count() == 0


def test_packing_is_gapless_tight_and_restores_every_document(spark):
    texts = [None, *odd_texts(60), *(prose(i, 20 + 97 * i % 2500) for i in range(150))]
    rows = packing.pack(docs(spark, texts).repartition(2), BYTE_BPE, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.ids_crc32 == zlib.crc32(r.ids)
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    whole = Tokenizer.from_file(BYTE_BPE)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(r.ids for r in pieces) == ids
        assert [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces[:-1])]))
        assert len(pieces) == -(-len(ids) // 4096)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces[:-1])]))
        assert sum(r.length for r in pieces) <= 1024
    assert len(by_sequence) <= 1.06 * sum(r.length for r in rows) / 1024 + 2
    assert packing.pack(docs(spark, []), BYTE_BPE).count() == 0


def test_the_fullest_open_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (1, 7)]


def test_counts_of_missing_and_repeated_ids(spark, scratch):
    table = docs(spark, ["one", "one two three", "one two three", "a b"]).selectExpr("if(doc_id < 3, 7L, null) as doc_id", "text")
    count = SentencePieceProcessor(model_file=PIECES).encode
    want = sorted((i, len(count(t))) for i, t in ((7, "one"), (7, "one two three"), (7, "one two three"), (0, "a b")))
    for _ in range(2):
        assert sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.count_tokens(table, PIECES, f"{scratch}/cache").collect()) == want


def test_many_small_partitions_pack_as_tightly_as_few(spark):
    table = docs(spark, [prose(i, 5 + 31 * i % 700) for i in range(1500)])
    rows = packing.pack(table.repartition(128), BYTE_BPE).collect()
    assert len({r.sequence_id for r in rows}) <= 1.015 * sum(r.length for r in rows) / 1024 + 1


def test_ids_of_few_documents_are_held_at_a_time():
    batches = [pa.record_batch([pa.array(range(n))], ["doc_id"]) for n in (0, 3, 1201)]
    parts = list(packing.in_parts(iter(batches)))
    assert max(p.num_rows for p in parts) <= 500
    assert [x for p in parts for x in p.column(0).to_pylist()] == [*range(3), *range(1201)]


def test_a_worker_remembers_few_words(monkeypatch):
    made, memo = [], tokens.Memo
    monkeypatch.setattr(tokens, "Memo", lambda *a: made.append(memo(*a)) or made[-1])
    tokens.id_bytes.__wrapped__(BYTE_BPE)("some words")
    assert len(made[0]) == 2 and made[0].limit <= 200_000


def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    memos, memo = [], tokens.Memo
    monkeypatch.setattr(tokens, "Memo", lambda *given: memos.append(memo(*given)) or memos[0])
    tokens.id_bytes.__wrapped__(BYTE_BPE)(" ".join(f"w{k}" for k in range(200_000)))
    assert len(memos[0]) >= 200_000
