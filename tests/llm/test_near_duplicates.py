import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chartlake.llm.near_duplicates import (
    ChosenPathConfig,
    _compare,
    drop_near_duplicates,
    near_duplicates,
)
from chartlake.llm.queries import near_duplicate_documents
from chartlake.llm.shingles import (
    minhash_signature,
    permutation_multipliers,
    intersection_sizes,
    shingle_set,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    has_clashing_columns,
    label_connected_components,
    generate_text,
    with_clashing_columns,
    generate_words,
)


def get_shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(texts):
    texts = sorted(texts, key=lambda pair: (pair[0] is None, pair[0] or 0))
    shingle_sets = [get_shingles(text) for _, text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    component_ids = [
        texts[root][0] for root in label_connected_components(len(texts), edges)
    ]
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            texts, shingle_sets, component_ids
        )
    )


def test_threshold_boundaries_transitive_chains_and_edge_cases_match_brute_force(spark):
    base_words = generate_words("base", 104)
    chain_words = generate_words("chain", 400)
    texts = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:79])),
        (3, " ".join(generate_words("other", 104))),
        (4, " ".join(generate_words("other", 104)[:78])),
        (5, "Two  WORDS"),
        (6, "two\nwords"),
        (7, "É"),
        (8, "é"),
        (None, " ".join(base_words).upper()),
        *(
            (100 - step, " ".join(chain_words[10 * step : 10 * step + 100]))
            for step in range(30)
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = near_duplicates(
        with_clashing_columns(make_documents_df(spark, texts))
    ).collect()
    assert Counter(map(tuple, rows)) == brute_force_near_duplicates(texts)
    components = {row.doc_id: row.component_id for row in rows}
    assert [components[doc_id] for doc_id in (2, 4, 6, 8, 100)] == [1, 4, 5, 8, 71]


def test_matches_brute_force_when_nodes_branch_and_large_clusters_split_into_blocks(
    spark, many_partitions
):
    base_text = generate_text("crowd", 150)
    passage = generate_text("passage", 60)
    texts = [(i, replace_random_words(base_text, i, 1 + i % 5)) for i in range(240)]
    texts += [
        (1000 + i, f"{passage} {replace_random_words(generate_text(i // 2, 60), i, 1)}")
        for i in range(200)
    ]
    result_df = near_duplicates(
        make_documents_df(spark, texts),
        ChosenPathConfig(leaf_size=8, block_documents=24, links_per_task=50),
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        texts
    )


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def compare_spy(candidates_df, texts_df, config):
        candidate_counts.append(candidates_df.count())
        return _compare(candidates_df, texts_df, config)

    boilerplate = generate_text("boilerplate", 104)
    candidate_counts = []
    texts = [(i, f"{boilerplate} {generate_text(i, 30)}") for i in range(900)]
    texts += [
        (1000 + i, f"{boilerplate} {generate_text(i, 15)} {generate_text(-1 - i, 15)}")
        for i in range(20)
    ]
    monkeypatch.setattr("chartlake.llm.near_duplicates._compare", compare_spy)
    rows = near_duplicates(
        make_documents_df(spark, texts),
        ChosenPathConfig(leaf_size=16, block_documents=32),
    ).collect()
    assert (
        Counter(map(tuple, rows)) == brute_force_near_duplicates(texts)
        and sum(not row.kept for row in rows) == 20
    )
    assert candidate_counts[-1] < 4 * len(texts), candidate_counts


def test_sample_documents_match_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    texts = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(
        map(tuple, near_duplicate_documents(spark, str(sample_dir)).collect())
    ) == brute_force_near_duplicates(texts)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text("kept", 200)
    texts = [
        (3, text),
        (2, replace_random_words(text, 1, 2)),
        (2, replace_random_words(text, 1, 2)),
        (None, text),
        *EDGE_CASE_TEXTS,
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, texts))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        {texts[1], *EDGE_CASE_TEXTS}
    )
    assert all(map(has_clashing_columns, deduplicated))


def test_intersection_sizes_match_numpy():
    rng = np.random.default_rng(1)
    sets = [
        np.unique(rng.integers(0, 9000, size).astype(np.uint64))
        for size in rng.integers(1, 6000, 30)
    ]
    counts = intersection_sizes(sets)
    assert all(
        counts[i, j] == len(np.intersect1d(sets[i], sets[j]))
        for i, j in combinations(range(30), 2)
    )


def test_minhash_estimates_jaccard_similarity():
    def get_signature(words):
        return minhash_signature(
            shingle_set(" ".join(words).encode(), 5), permutation_multipliers(128)
        )

    estimates = [
        np.mean(
            get_signature(generate_words(seed, 104))
            == get_signature(generate_words(seed, 104)[:79])
        )
        for seed in range(300)
    ]
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.01) and np.std(estimates) < 0.05
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees()
        < ChosenPathConfig().trees()
        < ChosenPathConfig(recall=0.99999).trees()
    )
