import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.llm.arrays import slices_by_size
from feedsift.llm.words import Words
from tests.llm.corpora import extract_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\r\x0b\x1c\x00é\xa0🙂", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in extract_words(text)]
    assert words.counts.tolist() == [len(extract_words(text)) for text in texts]
    assert words.spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in expected
    )
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaaa", None, "bb", "c" * 20, "", "dd", "eeeee"])
    assert [(part.start, part.stop) for part in slices_by_size(texts, 6)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
