"""Token files and packing against encoding each whole text."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm.packing import pack_documents, plan_sequences
from cohortlens.llm.storage import fresh_path
from cohortlens.llm.tokenfiles import read_token_files, token_checksums, write_token_files
from cohortlens.llm.tokens import _AT_ONCE, TextEncoder
from tests.llm.corpus import documents, texts


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_give_the_ids_of_whole_texts(tokenizer_file, encode):
    rng = random.Random(1)
    signs = list(" \n\t,.'aéb1!<>\u00a0²Ж×\x00")
    rows = texts() + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 40))) for _ in range(4000)]
    # Made-up texts that hold the tokenizer's own end mark, whole and in parts.
    mark = "<|endoftext|>"
    rows += [f"a {mark} b", mark, mark * 2, f"x  {mark}\n\ny", f"word{mark}word", f"<|endoftext {mark[1:]}", f" {mark} ", f"é{mark}, {mark}\n"]
    rows += ["".join(rng.choice([*signs, mark, "<|", "|>"]) for _ in range(rng.randint(1, 20))) for _ in range(1000)]
    ids, bounds = TextEncoder(tokenizer_file).encode(pa.array(rows))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encode(t) for t in rows]


def test_files_return_every_document_in_order(spark, tokenizer_file, encode):
    rows, start, expected = texts(7), 0, []
    for i, text in enumerate(rows):
        ids = [*encode(text), 0]
        expected.append((i, start, len(ids), _crc(ids)))
        start += len(ids)
    path = fresh_path(spark, "token-test")
    write_token_files(documents(spark, rows), path, tokenizer_file)
    tokens = read_token_files(spark, path)
    assert sorted(map(tuple, token_checksums(tokens).collect())) == expected
    assert tokens.where("doc_id = 5").first()["token_ids"] == [*encode(rows[5]), 0]


def test_no_documents(spark, tokenizer_file):
    path = fresh_path(spark, "token-test")
    write_token_files(documents(spark, []), path, tokenizer_file)
    assert token_checksums(read_token_files(spark, path)).count() == 0
    assert pack_documents(documents(spark, []), tokenizer_file).count() == 0


def test_sequences_are_gapless_and_hold_every_piece(spark, tokenizer_file, encode):
    rows = [*texts(8), " ".join(f"n{i}" for i in range(3000))]
    capacity, sequences, pieces = 64, {}, {}
    for r in pack_documents(documents(spark, rows), tokenizer_file, capacity).collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for i, text in enumerate(rows):
        ids, at = [*encode(text), 2], 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (k, at, _crc(ids[at:at + length]))
            assert length == capacity or k == 0
            at += length
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity


@pytest.mark.parametrize("lengths", [[], [1], [1024] * 3, [512] * 5, [700, 324, 300, 24, 600, 200, 100, 124], [60] * 1000])
def test_plans_use_every_length_and_few_sequences(lengths):
    counts = np.bincount(lengths or [0], minlength=1025) * bool(lengths)
    plan = plan_sequences(counts)
    assert sorted(n for combination, times in plan for n in combination * times) == sorted(lengths)
    assert all(sum(combination) <= 1024 for combination, _ in plan)
    least = {1000: 59}.get(len(lengths), -(-sum(lengths) // 1024))
    assert sum(times for _, times in plan) == least


def test_many_new_words_are_encoded_a_few_at_a_time(tokenizer_file):
    encoder, calls = TextEncoder(tokenizer_file), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            calls.append(sum(map(len, texts)))
            return own.encode_batch_fast(texts, **options)
    own, encoder.tokenizer = encoder.tokenizer, Watched()
    text = " ".join(f"w{i}" for i in range(100_000))
    ids, _ = encoder.encode(pa.array([text]))
    assert len(calls) > 1 and max(calls) <= 2 * _AT_ONCE
    assert ids.tolist() == own.encode(text, add_special_tokens=False).ids
