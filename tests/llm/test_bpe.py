import hashlib
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, table, with_clashing_columns, words
from tests.support import assert_same_rows, read_stored_rows, collect_tuples
from wayside.llm.bpe import load_codec, tokenize
from wayside.llm.queries import token_digests

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "d",
    " ",
    "\n",
    "\xa0",
    "\x85",
    "\x1c",
    "the",
    *"é1²!",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(texts=st.lists(TEXTS, min_size=1, max_size=20))
@settings(deadline=None, max_examples=200)
def test_encoding_matches_tokenizers_library(codec, library, texts):
    ids = codec.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode_ids(ids).to_pylist() == texts


def test_merge_ties_resolve_leftmost_at_any_length(codec, library):
    texts = [
        unit * count
        for unit in ("a", "=", "ab", "0")
        for count in (*range(1, 35), 127, 128, 255, 256, 257, 1000)
    ]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_sample_documents_are_encoded_once(spark, tiny_data, library):
    expected = []
    for row in read_stored_rows(tiny_data, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    result_df = token_digests(spark, tiny_data)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("on_batch(")
        == 1
    )
    assert_same_rows(result_df, expected)


def test_tokenizes_edge_case_rows(spark, codec, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, "".join(words(Random(0), 20_000))),
    ]
    result_df = tokenize(with_clashing_columns(documents(spark, rows)), codec)
    encoded = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "ids", "n_tokens", codec.decode("ids"), "size"),
        [(doc_id, ids, len(ids), text, "extra") for doc_id, ids, text in encoded],
    )


def test_decodes_edge_case_token_ids(spark, codec, library):
    rng = Random(1)
    id_lists = [
        rng.choices([*range(256), 50256, 60000], k=rng.randrange(8)) for _ in range(500)
    ]
    ids_df = table(
        spark,
        "number int, ids array<int>",
        enumerate([*id_lists, None, [None, -5, 64]]),
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert_same_rows(ids_df.select("number", codec.decode("ids")), enumerate(expected))


def test_empty_table(spark, codec):
    assert collect_tuples(tokenize(documents(spark, []), codec)) == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
