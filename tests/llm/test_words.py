import re

import numpy as np
import pyarrow as pa

from martflow.llm.words import mix, split_words, window_hashes


def test_words_match_the_pattern(odd_texts):
    words = split_words(pa.array(odd_texts, pa.string()))
    hashes, seen = words.hashes(), {}
    for i, text in enumerate(odd_texts):
        expected = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        own = range(words.first[i], words.first[i + 1])
        assert [bytes(words.data[words.start[j]:words.end[j]]).decode() for j in own] == expected
        for word, j in zip(expected, own):
            assert seen.setdefault(word, hashes[j]) == hashes[j]
    assert len(set(seen.values())) == len(seen)


def test_window_hashes_are_equal_only_for_equal_windows():
    words = mix(np.arange(100, dtype=np.uint64))
    words[50:70] = words[10:30]
    for size in (1, 2, 3, 5, 8, 20):
        windows = window_hashes(words, size)
        assert windows[10] == windows[50]
        assert len(np.unique(windows)) == len(windows) - (21 - size)
    assert len(window_hashes(words[:3], 5)) == 0
