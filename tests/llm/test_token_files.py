import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bylines.llm import tokenizing
from bylines.llm.addressable_codes import find_optimal_widths, encode, take, take_range
from bylines.llm.tables import tokenizer_file
from bylines.llm.token_files import (
    Segment,
    read_manifest,
    read_tokens,
    read_tokens_at,
    write_tokens,
)
from bylines.sources.inline import inline_table
from tests.llm.corpus import documents, prose
from tests.support.comparison import to_sorted_tuples

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZ9 \t\n\x0b\x1c\x85 '^.é́Σİ語😀",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), max_size=40),
    st.integers(1, 30),
    st.sampled_from([None, [32], [1, 31], [8, 8, 8, 8], [3, 5, 11, 13]]),
    st.randoms(use_true_random=True),
)
def test_encoded_ids_support_random_access_and_range_reads(
    values, repeats, widths, rng
):
    ids = np.array(values * repeats, np.uint32)
    levels = encode(ids, widths)
    positions = np.array(rng.sample(range(len(ids)), len(ids)), np.int64)
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert take(levels, positions).tolist() == ids[positions].tolist()
    assert take_range(levels, start, stop).tolist() == ids[start:stop].tolist()


def test_uses_narrow_first_level_for_mostly_small_ids():
    ids = np.array([5] * 950 + [50_000] * 50, np.uint32)
    assert find_optimal_widths(ids) == [3, 13]
    assert sum(
        array.nbytes for level in encode(ids) for array in level[1:]
    ) < 0.7 * len(ids)
    with pytest.raises(ValueError, match="does not fit"):
        encode(ids, [4, 4])


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 900)
    rng = random.Random(0)
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    assert tokenizing.is_wordwise_tokenizer(json.loads(tokenizer_json)) == (
        name == BY_WORD
    )
    encoder = tokenizing.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(40):
        fragments = [" ", *rng.sample(FRAGMENTS, 6)]
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(50)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = tokenizer_file(BY_WORD)
    rows = [
        (-5, "été"),
        (0, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "long " * 300_000),
    ]
    rows += [*((i, " ".join(prose(rng, 30))) for i in range(10, 200)), (None, "no id")]
    docs = documents(spark, rng.sample(rows, len(rows)))
    write_tokens(docs, output_dir, tokenizer_path, end_id=2, tokens_per_segment=1)
    (tmp_path / "tokens" / "tokens-of-a-lost-attempt.dac").write_bytes(
        b"made up for the test"
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    stored = to_sorted_tuples(read_tokens(spark, output_dir), "start", "doc_id", "ids")
    assert stored == list(zip(starts, (doc_id for doc_id, _ in rows), expected))

    tokens = [(token, row[0]) for row, ids in zip(rows, expected) for token in ids]
    positions = sorted({*starts[:-1], *(start - 1 for start in starts[1:])})
    positions_df = inline_table(
        spark, [(p,) for p in [*positions, -1, len(tokens), None]], "position long"
    )
    assert to_sorted_tuples(read_tokens_at(positions_df, output_dir)) == [
        (p, *tokens[p]) for p in positions
    ]

    entry = read_manifest(spark, output_dir).first()
    with pytest.raises(ValueError, match="no whole segment"):
        Segment.open(output_dir, entry.file, entry.offset + 8, entry.length)
