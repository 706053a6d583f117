"""Tests that best-fit bin packing matches an exhaustive search and that layouts satisfy the packing constraints."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from swipewatch.llm.packing import (
    PackingConstraints,
    pack_best_fit,
    pack_documents,
    plan_packing,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document,
    create_documents_df,
    edge_case_documents,
    generate_text,
    words,
)
from tests.support import collect_records


def assert_valid_packing(constraints, layout):
    bins = defaultdict(list)
    for chunk in sorted(layout, key=lambda chunk: chunk["bin_offset"]):
        assert chunk["bin_offset"] == sum(
            previous["n_words"] for previous in bins[chunk["bin_id"]]
        )
        bins[chunk["bin_id"]].append(chunk)
    for chunks in bins.values():
        assert sum(chunk["n_words"] for chunk in chunks) <= constraints.capacity
        assert len({chunk["cluster"] for chunk in chunks}) == len(chunks)
        assert (
            max(Counter(chunk["source"] for chunk in chunks).values())
            <= constraints.max_per_source
        )
    return bins


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 2), st.integers(0, 6)),
        min_size=1,
        max_size=40,
    )
)
def test_assigns_each_chunk_to_fullest_compatible_bin(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + size <= 10
            and sum(chunk[1] == source for chunk in bin_chunks) < 2
            and all(chunk[2] != cluster for chunk in bin_chunks)
        ]
        negated_load, bin_id = min(candidates)
        bins += [[]] if bin_id == len(bins) else []
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_load))
    assert (
        pack_best_fit(*zip(*chunks), PackingConstraints(capacity=10, max_per_source=2))
        == expected
    )


def test_packing_fills_bins_and_is_independent_of_partitioning(spark):
    rng = random.Random(6)
    constraints = PackingConstraints(capacity=256, cluster="class_id", lot_pieces=500)
    rows = [
        document(n, f"{n} " * rng.randrange(1, 300), source=rng.choice("aaabcdefg"))
        for n in range(1500)
    ]
    rows = [row | {"class_id": row["doc_id"] // 5} for row in rows]
    docs_df = create_documents_df(spark, rows, f"{DOCUMENT_SCHEMA}, class_id bigint")
    input_dfs = docs_df, docs_df.repartition(7)
    layout, repartitioned_layout = (
        collect_records(plan_packing(df, constraints).orderBy("doc_id", "piece"))
        for df in input_dfs
    )
    bins = assert_valid_packing(constraints, layout)
    assert layout == repartitioned_layout
    assert all(
        len({chunk["doc_id"] // 5 for chunk in chunks}) == len(chunks)
        for chunks in bins.values()
    )
    assert sum(
        chunk["n_words"] for chunk in layout
    ) >= 0.97 * constraints.capacity * len(bins)


def test_chunks_reconstruct_every_document_copy(spark):
    constraints = PackingConstraints(capacity=100)
    rows = [
        *edge_case_documents(),
        document(1, generate_text(200_000, "long")),
        document(2, " a" * 100),
    ]
    rows += [document(3, "a " * 100 + "a")] + [document(4, "much copied")] * 5000
    layout = collect_records(
        pack_documents(create_documents_df(spark, rows), constraints)
    )
    assert_valid_packing(constraints, layout)
    reconstructed = defaultdict(str)
    for chunk in sorted(layout, key=lambda chunk: chunk["piece"]):
        assert len(words(chunk["text"])) == chunk["n_words"]
        reconstructed[chunk["doc_id"], chunk["cluster"], chunk["copy"]] += chunk["text"]
    expected = Counter(
        (row["doc_id"], row["text"]) for row in rows if words(row["text"])
    )
    assert Counter((key[0], text) for key, text in reconstructed.items()) == expected
