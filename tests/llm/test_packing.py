"""Packed pieces put together again, against the tokenizer itself."""

import os

import numpy as np
import pytest

from molsieve.llm import packing
from tests.llm.test_text_operators import invented_texts, table


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("capacity", [2048, 16])
def test_every_id_lies_in_one_piece_and_sequences_have_no_padding(spark, word_file, capacity):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_file)
    tokenizer.encode_special_tokens = True
    odd = ["It's (they'LL)!x.y's ''s 's'", "é .́ Å", "  a b ", "٣٤½12,3 漢字かな😀 ΣΑΣ.", "<|endoftext|> a<|endoftext|>", "x" * 5000,
           "\t\n", "İstanbul ǅ ﬁ"]
    texts = invented_texts() + odd
    pieces = packing.pack_documents(table(spark, texts), word_file, capacity=capacity).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        own = documents.setdefault(p.doc_id, [])
        assert (p.start, p.length) == (len(own), len(ids))
        own += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts, 1):
        assert documents[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
        assert {p.doc_tokens for p in pieces if p.doc_id == i} == {len(documents[i])}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity and end & (end - 1) == 0


def test_sequences_join_their_pieces_in_order(spark, word_file):
    pieces = packing.pack_documents(table(spark, ["one two", "three", None] * 40), word_file, capacity=64)
    held = {}
    for p in sorted(pieces.collect(), key=lambda p: p.offset):
        held[p.sequence_id] = held.get(p.sequence_id, b"") + p.ids
    assert {r.sequence_id: (r.n_tokens, bytes(r.ids)) for r in packing.whole_sequences(pieces).collect()} == {
        s: (len(ids) // 4, ids) for s, ids in held.items()}


def test_lengths_must_be_powers_of_two_and_no_documents_give_no_pieces(spark, word_file):
    with pytest.raises(ValueError):
        packing.HarmonicBins(1000, 0)
    assert packing.pack_documents(table(spark, []), word_file).count() == 0
