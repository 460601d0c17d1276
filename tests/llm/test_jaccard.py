from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from fenceline.llm import jaccard
from fenceline.llm.components import connected_components
from fenceline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from fenceline.sources.workspace import materialize
from tests.llm.corpus import (
    TEXTS_DDL,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, get_physical_plan, rows


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def all_links(shingles: dict[int, frozenset], threshold: Fraction) -> list[tuple]:
    pairs = (
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a] and shingles[b]
    )
    scored_pairs = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return edited, truncated and shifted copies near the similarity threshold, templated pages and edge cases."""
    rng = Random(0)
    corpus = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉTÉ",
        "été",
        "a b c d",
        "A\x0bb  c\rd",
        "a b c d e",
    ]
    for length in (12, 30, 80, 200):
        base = generate_text(rng, length)
        corpus += [
            base,
            base.upper(),
            *(
                replace_random_words(rng, base, rng.randint(1, 1 + length // 25))
                for _ in range(25)
            ),
        ]
        corpus += [
            " ".join(base.split()[: rng.randint(length // 2, length)]) for _ in range(8)
        ]
    tokens = words(rng, 300)
    template = generate_text(rng, 60)
    corpus += [" ".join(tokens[i : i + 60]) for i in range(0, 240, 8)]
    corpus += [
        f"{template} {generate_text(rng, rng.randint(5, 25))}" for _ in range(40)
    ]
    corpus += ["la " * 50, "la " * 70, generate_text(rng, 40_000)]
    corpus.append(replace_random_words(rng, corpus[-1], 500))
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, threshold=0.9)]
)
def test_components_match_brute_force(frame, texts, similarity, no_broadcasts):
    shingles = {
        doc_id: shingle_set(text, similarity.width)
        for doc_id, text in enumerate(texts, start=-20)
    }
    component_ids = find_connected_components(
        shingles, all_links(shingles, similarity.ratio)
    )
    df = frame(enumerate(texts, start=-20), TEXTS_DDL)
    components_df = find_near_duplicate_components(
        df, similarity=similarity, chunk_bytes=30_000
    )
    assert rows(components_df) == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=1, threshold=1 / 3)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(frame, texts, similarity):
    shingles = {
        doc_id: shingle_set(text, similarity.width) for doc_id, text in enumerate(texts)
    }
    canonical_ids = {
        doc_id: (
            min(other_id for other_id in shingles if shingles[other_id] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingles.items()
    }
    pairs_df, members_df = find_similar_pairs(
        frame(enumerate(texts), TEXTS_DDL), similarity=similarity
    )
    assert dict(rows(members_df)) == canonical_ids
    assert_rows_equal(
        pairs_df,
        all_links(
            {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()},
            similarity.ratio,
        ),
    )


def test_near_duplicate_cluster_avoids_quadratic_comparisons(frame, monkeypatch):
    rng = Random(1)
    verified_pairs = []
    original_verify = jaccard._PrefixJoin.verify
    base = generate_text(rng, 150)

    def verify_spy(join, pairs):
        verified_pairs.extend(rows(pairs))
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", verify_spy)
    copies = [base] * 300 + [replace_random_words(rng, base, 1) for _ in range(600)]
    components_df = find_near_duplicate_components(frame(enumerate(copies), TEXTS_DDL))
    assert rows(components_df.select("component_id").distinct()) == [(0,)]
    assert len(verified_pairs) == len(set(verified_pairs)) < 20 * 600


def test_handles_null_keys_duplicate_rows_and_threshold_boundary(frame):
    seven_words = "a b c d e f g"
    eight_words = "a b c d e f g h"
    records = [
        (5, seven_words),
        (5, seven_words),
        (9, eight_words),
        (9, "other"),
        (3, "OTHER"),
        (None, seven_words),
        (1, None),
        (1, None),
    ]
    df = with_conflicting_columns(
        frame([*records, (2, ""), (7, "a b c d e f")], TEXTS_DDL), "component_id"
    )
    component_ids = dict(
        rows(find_near_duplicate_components(df).select("doc_id", "component_id"))
    )
    assert component_ids == {None: None, 1: 1, 2: 2, 3: 3, 5: 3, 7: 7, 9: 3}
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, seven_words),
        (1, None),
        (2, ""),
        (3, "OTHER"),
        (7, "a b c d e f"),
    ]


def test_row_kept_for_duplicate_key_is_independent_of_row_order(frame, no_broadcasts):
    records = [(1, "the same text", f"source {number}") for number in range(50)]
    input_dfs = (
        frame(ordering, f"{TEXTS_DDL}, source string").coalesce(1)
        for ordering in (records, records[::-1])
    )
    [forward_row], [reversed_row] = (rows(drop_near_duplicates(df)) for df in input_dfs)
    assert forward_row == reversed_row


def test_unique_keys_are_filtered_without_shuffle(frame):
    deduplicated_df = drop_near_duplicates(
        materialize(frame([(1, "a b"), (2, "A B"), (3, "c")], TEXTS_DDL))
    )
    assert rows(deduplicated_df) == [(1, "a b"), (3, "c")]
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_empty_table_has_no_components(frame):
    assert rows(find_near_duplicate_components(frame([], TEXTS_DDL))) == []


def test_connected_components_of_path_and_star_graphs_across_partitions(frame):
    shuffled_nodes = Random(2).sample(range(1_000, 1_300), 300)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((900, leaf) for leaf in range(500, 700)),
        (-1, -2),
        (-2, -1),
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = materialize(frame(edges, "a bigint, b bigint").repartition(8))
    components_df = connected_components(edges_df, materialize, task_links=100)
    assert dict(rows(components_df)) == {
        node: root for node, root in component_ids.items() if node != root
    }
