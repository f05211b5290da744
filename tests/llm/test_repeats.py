import random
import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foliomart.llm.queries import repeated_passages
from foliomart.llm.repeats import remove_duplicate_substrings
from foliomart.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm.texts import index_by_id, documents, generate_text

small_bytes = st.lists(st.sampled_from(b"\0a\xff"), max_size=60).map(bytes)


def brute_force_repeats(texts: dict, window: int = 100) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            deduped,
        )
    return results


@given(small_bytes, st.integers(1, 4))
def test_suffix_array_matches_naive_sort(text, num_copies):
    text *= num_copies
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(st.lists(small_bytes, min_size=1, max_size=6), st.integers(1, 20))
def test_index_finds_all_occurrences_after_the_first(phrases, window):
    seen, expected = set(), []
    for n, phrase in enumerate(phrases):
        for start in range(len(phrase) - window + 1):
            if phrase[start : start + window] in seen:
                expected.append((n, start))
            seen.add(phrase[start : start + window])
    assert list(zip(*RunLengthIndex(phrases, window).later_occurrences())) == expected


def test_duplicate_texts_add_at_most_two_runs():
    text = generate_text(1, 100).encode()
    baseline_runs, duplicated_runs = (
        len(RunLengthIndex([text] * num_copies, 100).run_starts)
        for num_copies in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 2


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_repeats(sample_texts).values()
    }
    assert index_by_id(repeated_passages(spark, sample_dir)) == expected


@pytest.mark.parametrize("window, crowd", [(100, 10_000), (100, 2), (20, 5)])
def test_edge_cases_match_brute_force_regardless_of_anchor_splitting(
    spark, window, crowd
):
    rng = random.Random(1)
    line = generate_text(1, 60).encode("ascii", "ignore").decode()
    texts = [None, "", "a" * 100, "a" * 101, "é" * 3000, "\0" * 250, "ab " * 40_000]
    texts += [
        generate_text(2, 30_000) + generate_text(2, 50),
        *[generate_text(3, 80)] * 30,
    ]
    texts += [
        f"{n}<{line[n % 7 : n % 7 + 90 + n % 15]}>{n}{generate_text(n, 20)}"
        for n in range(300)
    ]
    texts += ["".join(rng.choices(["x" * 30, "y", "😀" * 9], k=40)) for _ in range(40)]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -3))
    result = remove_duplicate_substrings(documents(spark, texts.items()), window, crowd)
    assert index_by_id(result) == brute_force_repeats(texts, window)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    text = generate_text(1, 50)
    rows = [(None, text), (1, text), (1, text), (2, "!"), (2, text)]
    docs = documents(spark, rows).selectExpr("*", "1 data", "2 spans", "3 origin")
    assert index_by_id(remove_duplicate_substrings(docs)) == brute_force_repeats(
        {1: text, 2: text}
    )
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
