import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinreach.llm.batches import iter_text_blocks
from kinreach.llm.words import TokenizedTexts, window_hashes

TEXTS = st.lists(st.text("aaab\x00é🙂 \n", max_size=60).map(str.encode), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_word_and_window_hashes_match_iff_contents_match(texts, width):
    words = TokenizedTexts(texts)
    expected = [re.findall(rb"\S+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.encoded().to_pylist() == sum(expected, [])
    windows = [
        tuple(tokens[start : start + width])
        for tokens in expected
        for start in range(len(tokens) - width + 1)
    ]
    hashes = window_hashes(words.hashes(), width)[words.windows(width)[1]].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_blocks_preserve_text_boundaries_and_order():
    texts = [b"ab", b"", b"c" * 50, b"d", b"e"]
    assert [block for _, block in iter_text_blocks(pa.array(texts), 10)] == [
        texts[:3],
        texts[3:],
    ]
