"""Token files give back every document, and equal encoding whole texts."""

import mmap
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewise.llm.token_files import Ascending, TokenFile, WordTokenizer, file_starts, read_token_files, write_token_files

END = 2


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=600) | st.lists(st.integers(0, 50), max_size=600), st.data())
def test_ascending_numbers_come_back(values, data):
    values = np.sort(np.array(values, np.uint64))
    held = Ascending(b"before" + Ascending.packed(values) + b"after", 6)
    first = data.draw(st.integers(0, len(values)))
    last = data.draw(st.integers(first, len(values)))
    assert (held.select(first, last) == values[first:last]).all()


def test_ends_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000)).astype(np.uint64)
    assert len(Ascending.packed(ends)) * 8 < 13 * len(ends)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text(st.sampled_from("ab'st .,\n\t\0 \x1cé1<|endoftext|>"), max_size=40), max_size=5))
def test_words_are_encoded_as_in_their_text(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        words = WordTokenizer(file.read())
    texts.append("a <|endoftext|> b<|endoftext|>\n c")
    plain = [np.array(e.ids, "<u2").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(words.blocks(texts)) == plain


def test_words_of_letters_skip_the_search_for_bounds(definition):
    with open(definition, "rb") as file:
        words = WordTokenizer(file.read())
    asked, ask = [], words._ids
    words._ids = lambda texts: asked.extend(texts) or ask(texts)
    texts = ["One été,\n\nÀ two.\nThree; naïve:\nfour! it's", "five 66.\nSeven 1234567890123,"]
    plain = [np.array(e.ids, "<u2").tobytes() for e in Tokenizer.from_file(definition).encode_batch(texts, add_special_tokens=False)]
    assert list(words.blocks(texts)) == plain
    assert "".join(asked) == " été,\n\nÀ it's"


@pytest.mark.parametrize("ids_per_file", [1 << 23, 1000])
def test_files_hold_all_documents_in_order(odd_docs, definition, scratch, spark, ids_per_file):
    folder = f"{scratch}/tokens-{ids_per_file}"
    write_token_files(odd_docs, definition, folder, END, ids_per_file)
    starts = {r.place: r.start for r in file_starts(spark, folder).collect()}
    read = sorted((starts[r.place] + r.first, r.doc_id, bytes(r.ids)) for r in read_token_files(spark, folder).collect())
    tokenizer = Tokenizer.from_file(definition)
    plain = [(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, END], "<u4").tobytes()) for r in odd_docs.collect()]
    assert sorted((i is not None, i or 0, ids) for _, i, ids in read) == sorted((i is not None, i or 0, ids) for i, ids in plain)
    assert [i or 0 for _, i, _ in read] == sorted(i or 0 for i, _ in plain)
    at = 0
    for start, _, ids in read:
        assert start == at
        at += len(ids) // 4


def test_a_file_can_be_mapped_and_searched(make_docs, definition, scratch):
    docs = make_docs([(-5, "one two"), (3, None), (9, "three")])
    write_token_files(docs.coalesce(1), definition, f"{scratch}/one")
    found = {}
    for name in os.listdir(f"{scratch}/one"):
        if name.startswith("part-") and os.path.getsize(f"{scratch}/one/{name}") > 1:
            with open(f"{scratch}/one/{name}", "rb") as raw:
                file = TokenFile(mmap.mmap(raw.fileno(), 0, access=mmap.ACCESS_READ))
            found |= {name: zlib.crc32(file.document(i).astype("<u4").tobytes()) for i, name in enumerate(file.names())}
    plain = Tokenizer.from_file(definition)
    texts = {-5: "one two", 3: "", 9: "three"}
    assert found == {i: zlib.crc32(np.array([*plain.encode(t).ids, END], "<u4").tobytes()) for i, t in texts.items()}


def test_no_documents(make_docs, definition, scratch, spark):
    write_token_files(make_docs([]), definition, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
