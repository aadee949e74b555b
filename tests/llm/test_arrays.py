"""Test the array kernels against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from wardlake.llm.alignment import GAP, MATCH, MISMATCH, align_in_band, winnow
from wardlake.llm.arrays import KeyIndex, factorize_hashes, chunk_by_weight
from wardlake.llm.count_tables import CountTable, sum_by_key
from wardlake.llm.perfect_hash import PerfectHash
from wardlake.llm.shards import ShardFiles, shard_hash_range, assign_shards
from wardlake.llm.simhash import HammingIndex, fingerprints
from wardlake.llm.tiles import find_component_roots, count_overlaps
from wardlake.llm.words import split_words

deterministic_settings = settings(database=None, deadline=None, derandomize=True)


def hashes(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "é", "É", "\0", "abcdefg", " ", "\n", "\x0b"])
        ).map("".join)
    )
)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    encoded = [text.encode() for text in texts]
    tokens = split_words(encoded)
    for i, text in enumerate(encoded):
        assert [text[start:end] for start, end in tokens.spans_in(i)] == text.split()
    words = [word for text in encoded for word in text.lower().split()]
    assert (
        len(set(words))
        == len(set(tokens.hashes))
        == len(set(zip(words, tokens.hashes)))
    )


def test_split_words_splits_on_punctuation_when_enabled():
    tokens = split_words(
        ["«It’s» a—test, ok?".encode(), b"it s a test ok", b"cut off \xe2"],
        at_punctuation=True,
    )
    assert tokens.of_text(0).tolist() == tokens.of_text(1).tolist()


def test_chunk_by_weight_covers_input_and_isolates_oversized_elements():
    assert list(chunk_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@deterministic_settings
@given(*[st.lists(st.sampled_from([0, 1, 2, 2**40 + 1, 2**64 - 1]))] * 2)
def test_key_index_finds_all_matching_pairs(keys, probes):
    actual = KeyIndex(np.array(keys, np.uint64)).matches(np.array(probes, np.uint64))
    expected = [
        (p, k)
        for p, probe in enumerate(probes)
        for k, key in enumerate(keys)
        if key == probe
    ]
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize("count", [0, 1, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high, low = hashes(count) % 1000, hashes(count, 1)
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 8 * (perfect_hash.bits.nbytes + perfect_hash.ranks.nbytes) < 5 * count + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="differ"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))


@pytest.mark.parametrize("suffix_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("count", [0, 1, 17, 30_000])
def test_count_table_returns_stored_counts_and_zero_for_missing_keys(
    tmp_path, count, suffix_type
):
    keys = np.sort(hashes(count))
    columns = [np.arange(count) % 700 + 1, np.arange(count) % 2 * 2**40]
    table = CountTable(ShardFiles(tmp_path.as_uri(), 2), 2, suffix_type)
    for shard in (0, 1, 1):
        table.write(shard, keys[shard::2], [column[shard::2] for column in columns])
    lookup_keys = np.concatenate(
        [keys, hashes(1000, 1), np.array([0, 2**64 - 1], np.uint64)]
    )
    actual = table.look_up(np.arange(len(lookup_keys)) % 2, lookup_keys)
    assert (actual[:, :count] == columns).all() and not actual[:, count:].any()


@deterministic_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)), st.integers(1, 3))
def test_sum_by_key_and_factorize_distinguish_hashes_differing_only_in_low_bits(
    values, copies
):
    keys = np.array(values * copies, np.uint64)
    distinct = sorted(set(values))
    first_indices, sorted_keys, (sums,) = sum_by_key(
        keys, np.full(len(keys), 200, np.uint8)
    )
    assert sorted_keys.tolist() == keys[first_indices].tolist() == distinct
    assert sums.tolist() == [200 * copies * values.count(key) for key in distinct]
    assert [array.tolist() for array in factorize_hashes(keys)] == [
        distinct,
        [*map(distinct.index, values)] * copies,
    ]


@pytest.mark.parametrize("shards", [1, 2, 6, 761])
def test_shard_ranges_partition_hash_space(shards):
    bounds = np.array([shard_hash_range(shard, shards) for shard in range(shards)])
    assert (assign_shards(bounds, shards).T == np.arange(shards)).all()
    assert (bounds[0, 0], bounds[-1, 1]) == (0, 2**64 - 1) and (
        bounds[1:, 0] == bounds[:-1, 1] + 1
    ).all()


def test_shard_files_support_non_local_filesystem(tmp_path, monkeypatch):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(ShardFiles, "_location", lambda _files: (filesystem, "model"))
    monkeypatch.setattr(ShardFiles, "_MAX_LOADED_BYTES", 1000)
    files = ShardFiles("elsewhere://model", 3)
    for shard in range(3):
        files.write(shard, [hashes(100, shard)])
    assert all(
        (files.read(shard)[0] == hashes(100, shard)).all() for shard in (0, 1, 2, 0, 2)
    )


@pytest.mark.parametrize("window", [1, 6, 224, 700])
def test_simhash_fingerprints_match_bitwise_majority(window):
    word_hashes = np.concatenate([hashes(300), np.full(300, 2**64 - 1, np.uint64)])
    expected = [
        sum(
            (int((word_hashes[start : start + window] >> bit & 1).sum()) * 2 > window)
            << bit
            for bit in range(64)
        )
        for start in range(len(word_hashes) - window + 1)
    ]
    assert fingerprints(word_hashes, [window])[0].tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 3, 8])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(0)
    indexed_hashes = hashes(200)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 12, replace=False))
        for i in range(6000)
    ]
    probes = np.repeat(indexed_hashes, 30) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed_hashes) <= radius)
    assert set(zip(*HammingIndex(indexed_hashes, radius).near(probes))) == set(
        zip(*expected)
    )


def test_winnowing_selects_fingerprint_in_every_window():
    selected_indices = winnow(hashes(1000), 4)
    assert (
        np.diff([-1, *selected_indices, 1000]).max() <= 4
        and len(selected_indices) < 500
    )


@deterministic_settings
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_wide_band_alignment_matches_full_smith_waterman(pattern, text):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        diagonal_score = scores[i, j] + (MATCH if pattern[i] == text[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    score, matches = align_in_band(pattern, text, -15, 15)
    assert score == scores.max() <= MATCH * len(matches)
    assert all(pattern[i] == text[j] for i, j in matches)


def test_count_overlaps_handles_frequent_and_rare_elements():
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.2, 80).tolist()) for _ in range(150)]
    left, right = sets[:90], sets[60:]
    counts = count_overlaps(pa.array(map(list, left)), pa.array(map(list, right)))
    assert counts.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_find_component_roots_handles_long_paths():
    path = np.random.default_rng(0).permutation(np.arange(2, 500))
    assert find_component_roots(501, path[:-1], path[1:]).tolist() == [
        0,
        1,
        *[2] * 498,
        500,
    ]
