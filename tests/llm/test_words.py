import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wayside.llm.corpus import iter_text_chunks
from wayside.llm.kernels.minhash import shingle_sets
from wayside.llm.kernels.words import NON_WHITESPACE, split_words

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "aaaaaaaa", "é", "\0", " ", "\n"])).map(
        "".join
    ),
    min_size=1,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    actual = split_words(pa.array(["left out", *texts])[1:], NON_WHITESPACE)
    expected = [word for text in texts for word in text.encode().split()]
    hashes = actual.hashes().tolist()
    assert actual.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingles_do_not_cross_document_boundaries(texts, width):
    expected = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        for words in (text.encode().split() for text in texts)
    ]
    actual = [
        set(shingles) for shingles in shingle_sets(pa.array(texts), width).to_pylist()
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunking_does_not_split_or_drop_texts():
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks(
            pa.array(["abc", None, "x" * 50, "de", "", "fgh"]), 10
        )
    ]
    assert chunks == [["abc", "", "x" * 50], ["de", "", "fgh"]]
