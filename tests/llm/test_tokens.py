"""Token ids, their files and packing: exact round trips."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from refresco.llm.elias_fano import EliasFano, encode
from refresco.llm.packing import pack_documents, plan_sequences
from refresco.llm.token_files import read_token_files, write_token_files
from refresco.llm.tokens import encoder
from tests.llm.conftest import TEXTS


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(text=st.text(alphabet=st.sampled_from("aB.,'é1 \n\t ß!re"), max_size=40))
@settings(max_examples=300, deadline=None)
def test_ids_equal_the_tokenizers_own(name, tokenizer, text):
    plain = tokenizers.Tokenizer.from_str(_file(tokenizer(name)))
    want = plain.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(tokenizer(name)).ids(text), "<u4").tolist() == want


_loaded = {}


def _file(path):
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            _loaded[path] = file.read()
    return _loaded[path]


@given(st.lists(st.integers(0, 1 << 45), max_size=300))
@settings(deadline=None)
def test_elias_fano_round_trip(values):
    values.sort()
    coded = EliasFano(encode(np.array(values, np.int64)))
    assert coded.values().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_token_files_round_trip(odd_docs, no_docs, tokenizer, scratch_dir):
    path = tokenizer("byte_bpe_50k.json")
    files = write_token_files(odd_docs, scratch_dir, path)
    rows = read_token_files(files, scratch_dir).orderBy("start").collect()
    order = sorted(TEXTS, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or ""))
    at = 0
    for row, (doc_id, text, *_) in zip(rows, order, strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, at, len(ids))
        assert ids == np.frombuffer(encoder(path).ids(text), "<u4").tolist() + [0]
        at += len(ids)
    assert read_token_files(write_token_files(no_docs, scratch_dir, path), scratch_dir).count() == 0


def test_packing_places_every_piece_once(odd_docs, no_docs, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    rows = pack_documents(odd_docs, path, capacity=64).collect()
    assert sum(r["length"] for r in rows) == sum(len(encoder(path).ids(t[1])) // 4 + 1 for t in TEXTS)
    places = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(no_docs, path).count() == 0


def test_plan_fills_sequences():
    plan = plan_sequences({60: 3, 40: 2, 30: 1, 10: 1}, 100)
    assert sum(n for _, n in plan) == 3
    assert sorted(x for chosen, n in plan for x in chosen * n) == [10, 30, 40, 40, 60, 60, 60]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("text", ["SANAYİ. Yİ, x", "a <|endoftext|> b<|endoftext|>", "İ.", "<|startoftext|>"])
def test_ids_of_special_strings_and_marked_letters(name, text, tokenizer):
    plain = tokenizers.Tokenizer.from_file(tokenizer(name))
    assert np.frombuffer(encoder(tokenizer(name)).ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
