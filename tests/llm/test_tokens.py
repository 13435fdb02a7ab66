import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import generate_text
from trainfeed.llm import tokens
from trainfeed.llm.queries import get_tokenizer_path

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'aZé1Σ中🙂\x00\x1c\x85\xa0́ 　",
    "  ",
    "'s",
    "<|endoftext|>",
]


@cache
def pair(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=1
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    assert_same_ids(*pair(name), texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    for seed in range(3):
        assert_same_ids(
            *pair("byte_bpe_50k.json"), [generate_text(seed, 300), generate_text(0, 20)]
        )


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "hash", len, raising=False)
    for seed in (0, 0, 1):
        assert_same_ids(*pair("byte_bpe_50k.json"), [generate_text(seed, 300)])


def test_full_cache_retains_recurring_words(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    word_cache = tokens._WordCache()
    for batch in range(20):
        words = ["the", *(f"rare{batch}-{n}" for n in range(10)), "long" * 20]
        hashes = np.array(list(map(hash, words)))
        strings = pa.array(words, pa.large_string())
        hit_mask, ids = word_cache.find(strings, hashes)
        assert ids.to_pylist() == ([b"the"] if batch else [])
        misses = strings.filter(~hit_mask)
        word_cache.add(misses, hashes[~hit_mask], misses.cast(pa.large_binary()))
        assert len(word_cache) <= 50


def test_encodes_full_texts_when_tokenizer_merges_across_words():
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    tokenizer_json = json.dumps(config)
    assert_same_ids(
        tokens.Encoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["a, b. c", ""],
    )
