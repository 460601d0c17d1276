from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fenceline.llm import decontamination, latent
from fenceline.llm.decontamination import (
    BROADCAST_BYTES,
    BenchmarkItem,
    drop_contaminated,
    find_overlaps,
)
from fenceline.llm.passage_index import fit_passage_indexes, estimate_index_bytes
from fenceline.llm.tasks import sum_over_tasks
from tests.llm.corpus import (
    TEXTS_DDL,
    replace_random_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support import rows

BENCHMARK_DDL = "item_id bigint, text string"


def longest_common_subsequence_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_token in left:
        previous = list(lengths)
        for i, right_token in enumerate(right):
            lengths[i + 1] = (
                previous[i] + 1
                if left_token == right_token
                else max(previous[i + 1], lengths[i])
            )
    return lengths[-1]


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    assert BenchmarkItem(1, item, []).common_subsequence(
        text
    ) == longest_common_subsequence_length(item, text)


def make_paraphrase(rng: Random, text: str) -> str:
    """Return a synthetic paraphrase with a quarter of the words replaced and a few inserted."""
    tokens = replace_random_words(rng, text, len(text.split()) // 4).split()
    for word in words(rng, len(tokens) // 8):
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


@pytest.mark.parametrize("part_bytes", [1 << 20, 40_000])
def test_finds_copies_and_paraphrases_without_false_positives(
    frame, typical_sources, part_bytes
):
    rng = Random(0)
    sample = [row["text"].split() for row in read_rows(typical_sources, "documents")]
    word_pool = [
        word
        for text in sample
        if len(set(text)) > len(text) / 2
        for word in text
        if word.isalpha()
    ]

    def random_text(count: int) -> str:
        return " ".join(rng.choices(word_pool, k=count))

    items = [random_text(rng.choice([14, 20, 35, 59, 150])) for _ in range(200)]
    leaks = [
        *items[:50],
        *(item.upper().replace(" ", ",\n ") for item in items[50:100]),
    ]
    leaks += [make_paraphrase(rng, item) for item in items[100:]]
    texts = [
        f"{random_text(rng.randrange(300))} {leak} {random_text(rng.randrange(300))}"
        for leak in leaks
    ]
    df = frame(enumerate([*texts, *(random_text(500) for _ in range(400))]), TEXTS_DDL)
    overlaps = find_overlaps(
        df, frame(enumerate(items), BENCHMARK_DDL), part_bytes=part_bytes
    ).collect()
    assert all(row.doc_id == row.item_id for row in overlaps)
    assert {row.doc_id for row in overlaps if row.lcs_share == 1} == set(range(100))
    assert len({row.doc_id for row in overlaps if row.lcs_share < 1}) >= 95


@pytest.mark.parametrize(
    ("broadcast_bytes", "parts_per_pass"), [(1, [1, 1, 1]), (BROADCAST_BYTES, [3])]
)
def test_benchmark_parts_are_batched_up_to_broadcast_limit(
    frame, monkeypatch, broadcast_bytes, parts_per_pass
):
    rng, index_batches = Random(3), []

    def fit_spy(corpus, sample, parts):
        index_batches.append(fit_passage_indexes(corpus, sample, parts))
        for index, texts in zip(index_batches[-1], parts, strict=True):
            assert (
                index.term_vectors.nbytes + index.item_vectors.nbytes
                <= estimate_index_bytes(texts)
            )
        return index_batches[-1]

    monkeypatch.setattr(decontamination, "fit_passage_indexes", fit_spy)
    items = [generate_text(rng, 30) for _ in range(30)]
    df = frame(enumerate([" ".join(items), generate_text(rng, 500)]), TEXTS_DDL)
    overlaps_df = find_overlaps(
        df,
        frame(enumerate(items), BENCHMARK_DDL),
        part_bytes=2_400,
        broadcast_bytes=broadcast_bytes,
    )
    assert rows(overlaps_df.select("doc_id", "item_id")) == [
        (0, item_id) for item_id in range(30)
    ]
    assert list(map(len, index_batches)) == parts_per_pass


def count_passage_terms(text: str, vocabulary: list[str]) -> np.ndarray:
    """Return a passage-by-term matrix counting how many of each passage's two halves contain the term."""
    tokens = text.split()
    halves = np.array(
        [
            np.isin(vocabulary, tokens[i : i + 32])
            for i in range(0, max(len(tokens), 64), 32)
        ],
        float,
    )
    return halves[:-1] + halves[1:]


def compute_exact_latent_vectors(
    texts: list[str], documents: list[str], items: list[str], rank: int
) -> np.ndarray:
    """Return latent vectors for the passages of ``texts``, using an exact SVD of all document and item passages."""
    vocabulary = sorted({word for item in items for word in item.split()})
    doc_counts, item_counts = (
        [count_passage_terms(text, vocabulary) for text in group]
        for group in (documents, items)
    )
    idf = 1 + np.log(
        (1 + len(documents)) / (1 + sum(counts.any(axis=0) for counts in doc_counts))
    )

    def tf_idf(counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * idf
            / np.maximum(np.linalg.norm(counts * idf, axis=1, keepdims=True), 1e-9)
        )

    weight = 0.25 * sum(map(len, item_counts)) / len(documents)
    matrix = np.vstack(
        [
            *map(tf_idf, item_counts),
            *(tf_idf(counts) * np.sqrt(weight / len(counts)) for counts in doc_counts),
        ]
    )
    components = np.linalg.svd(matrix, full_matrices=False).Vh[:rank].T
    return (
        np.vstack([count_passage_terms(text, vocabulary) for text in texts])
        * idf
        @ components
    )


def test_cosine_similarity_matches_exact_svd_of_full_corpus(frame, monkeypatch):
    monkeypatch.setattr(
        decontamination, "fit_passage_indexes", partial(fit_passage_indexes, rank=4)
    )
    rng = Random(5)
    items = [" ".join(words(rng, 20)) for _ in range(3)]
    word_pool = " ".join(items).split()
    leak = " ".join([items[0], *word_pool[20:30]])
    texts = [
        leak,
        *(" ".join(rng.sample(word_pool, 6)) for _ in range(1_500)),
        *[" ".join(word_pool[17:24])] * 700,
    ]
    overlaps_df = find_overlaps(
        frame(enumerate(texts), TEXTS_DDL), frame(enumerate(items), BENCHMARK_DDL)
    )
    leak_vector, item_vector = compute_exact_latent_vectors(
        [leak, items[0]], texts, items, 4
    )
    cosine = (
        leak_vector
        @ item_vector
        / np.linalg.norm(leak_vector)
        / np.linalg.norm(item_vector)
    )
    assert rows(overlaps_df.select("doc_id", "item_id", "cosine")) == [
        (0, 0, pytest.approx(cosine, abs=1e-5))
    ]


def test_batched_parts_each_match_their_own_exact_svd(frame):
    rng = Random(6)
    # The vocabularies are small enough for the randomised SVD to be exact.
    vocabularies = [words(rng, count) for count in (12, 19)]
    parts = [
        [" ".join(rng.choices(terms, k=count)) for count in (6, 9, 100)]
        for terms in vocabularies
    ]
    word_pool = [*vocabularies[0], *vocabularies[1], *words(rng, 100, "east")]
    texts = [
        " ".join(rng.choices(word_pool, k=count))
        for count in (*range(0, 200, 7), 140_000)
    ]
    corpus_df = frame([(text,) for text in texts], "text string")
    indexes = fit_passage_indexes(
        corpus_df, len(texts), list(map(pa.array, parts)), rank=3
    )
    for index, items in zip(indexes, parts, strict=True):
        expected = compute_exact_latent_vectors(items, texts, items, 3)
        assert index.item_vectors @ index.item_vectors.T == pytest.approx(
            expected @ expected.T, abs=1e-2
        )


def test_drops_contaminated_documents_using_model_fitted_on_full_corpus(
    frame, monkeypatch
):
    rng, rows_per_pass = Random(7), []

    def sum_over_tasks_spy(df, *args):
        rows_per_pass.append(df.count())
        return sum_over_tasks(df, *args)

    monkeypatch.setattr(latent, "sum_over_tasks", sum_over_tasks_spy)
    item = generate_text(rng, 20)
    clean = [(doc_id, generate_text(rng, 10, "south")) for doc_id in range(2_500)]
    decontaminated_df = drop_contaminated(
        frame([*clean, (-1, item)], TEXTS_DDL), frame([(1, item)], BENCHMARK_DDL)
    )
    assert sorted(map(tuple, decontaminated_df.collect())) == clean
    assert rows_per_pass == [2_501, 2_502, 2_502]


def test_partial_match_requires_answer_or_verbatim_ngram(frame):
    rng = Random(1)
    question = generate_text(rng, 40)
    partial_match = " ".join(
        word if i % 2 else "something" for i, word in enumerate(question.split())
    )
    texts = [
        f"{partial_match}? It is Forty-Two.",
        f"{partial_match}? Nobody knows.",
        " ".join(question.split()[:20]),
        "forty two",
    ]
    benchmark_df = frame(
        [(7, question, "forty two")], f"{BENCHMARK_DDL}, solution string"
    )
    overlaps_df = find_overlaps(
        frame(enumerate(texts), TEXTS_DDL), benchmark_df, answer="solution"
    )
    assert rows(overlaps_df.select("doc_id", "item_id", "lcs_share", "has_answer")) == [
        (0, 7, 0.5, True),
        (2, 7, 0.5, False),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 20_000])
def test_finds_every_13_gram_overlap_regardless_of_item_length(frame, part_bytes):
    rng, texts, expected = Random(4), [], []
    items = [words(rng, count) for count in (44, 59, 64, 150, 400) * 8]
    for doc_id in range(360):
        item_id = doc_id % len(items)
        length = 12 + doc_id % 9
        max_start = len(items[item_id]) - length
        start = rng.choice([0, rng.randrange(max_start), max_start])
        prefix, suffix = (
            words(rng, rng.choice([0, rng.randrange(300)]), "east") for _ in range(2)
        )
        texts.append(
            " ".join([*prefix, *items[item_id][start : start + length], *suffix])
        )
        if length >= 13:
            expected.append((doc_id, item_id))
    texts += [" ".join(items[0][:7]), " ".join(items[0][7:14])]
    benchmark_df = frame(enumerate(map(" ".join, items)), BENCHMARK_DDL)
    overlaps = find_overlaps(
        frame(enumerate(texts), TEXTS_DDL), benchmark_df, part_bytes=part_bytes
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in overlaps) == expected
    assert all(-1 <= row.cosine <= 1 for row in overlaps)


def test_finds_cjk_and_thai_items_unless_too_short(frame):
    # The questions and their surrounding text are synthetic.
    chinese = "一列火车每小时行驶八十公里，从甲地到乙地需要三个小时，两地相距多少公里？"
    japanese = "たろうくんはスーパーでリンゴを三つとバナナを五本買いました"
    mixed = "𠮷田用Python写了42行代码"
    thai = "รถไฟวิ่งด้วยความเร็วแปดสิบกิโลเมตรต่อชั่วโมงจะใช้เวลากี่ชั่วโมง"
    leaks = [
        (0, chinese),
        (0, f"请看下面这道题{chinese.replace('，', '')[:-1]}答案见下一页"),
        (0, chinese.replace("火车", "汽车").replace("需要", "得花")),
        (1, f"きのう{japanese}そして帰りました"),
        (1, f"{japanese[:11]}\n{japanese[11:]}"),
        (2, "听说𠮷田用 PYTHON 写了 42 行代码呢"),
        (3, f"คำถาม{thai}ครับ"),
    ]
    clean = [
        "",
        "你好，今天的火车晚点了三个小时。",
        "ありがとう",
        "バナナをありがとう",
        "internationalization",
    ]
    items = [
        chinese,
        japanese,
        mixed,
        thai,
        "你好",
        "ありがとう",
        "internationalization",
    ]
    df = frame(enumerate([*(text for _, text in leaks), *clean]), TEXTS_DDL)
    overlaps_df = find_overlaps(df, frame(enumerate(items), BENCHMARK_DDL))
    assert rows(overlaps_df.select("doc_id", "item_id")) == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(leaks)
    ]
    assert rows(overlaps_df.filter("lcs_share = 1").select("doc_id")) == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_handles_edge_case_documents_and_items(frame):
    rng = Random(2)
    item = generate_text(rng, 20)
    long_text = generate_text(rng, 150_000, "south")
    clean = [
        (None, "no key"),
        (1, None),
        (2, ""),
        (3, "the same key, but clean"),
        (5, "too short"),
        (5, "too short"),
    ]
    leaks = [(None, item), (3, item), (3, item), (4, f"{long_text} {item}")]
    df = with_conflicting_columns(
        frame([*clean, *leaks], TEXTS_DDL), "item_id", "text_key"
    )
    benchmark_df = frame(
        [(None, item), (None, item), (1, None), (2, ""), (3, "too short")],
        BENCHMARK_DDL,
    )
    benchmark_df = with_conflicting_columns(benchmark_df, "doc_id", "answer")
    assert rows(find_overlaps(df, benchmark_df).select("doc_id", "item_id")) == [
        (doc_id, None) for doc_id, _ in leaks
    ]
    decontaminated_df = drop_contaminated(df, benchmark_df)
    assert decontaminated_df.columns == df.columns
    assert rows(decontaminated_df.select("doc_id", "text")) == clean


def test_empty_corpus_or_benchmark_has_no_overlaps(frame):
    records = [(1, "one two three four five six")]
    assert (
        rows(find_overlaps(frame([], TEXTS_DDL), frame(records, BENCHMARK_DDL))) == []
    )
    assert (
        rows(drop_contaminated(frame(records, TEXTS_DDL), frame([], BENCHMARK_DDL)))
        == records
    )
