import numpy as np
import pyarrow as pa

from fangrid.llm import arrays
from fangrid.llm.forests import spanning_forest
from tests.llm.corpora import EDGE_CASE_TEXTS, words


def test_word_hashes_map_one_to_one_to_words():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    hashes, offsets = arrays.hash_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert np.diff(offsets).tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_ngram_windows_yield_each_ngram_once_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 5)
    offsets = arrays.lengths_to_offsets(np.array([2, 14, 3, 2, 6]))
    starts_by_row = [[] for _ in offsets[1:]]
    for starts, bounds in arrays.iter_ngram_windows(offsets, 3):
        for row_starts, low, high in zip(starts_by_row, bounds, bounds[1:]):
            row_starts += starts[low:high].tolist()
    assert starts_by_row == [
        list(range(low, high - 2)) for low, high in zip(offsets, offsets[1:])
    ]


def test_arrow_serialization_round_trips_in_order_and_reduces_size():
    batch = pa.record_batch(
        {"word": ["é", "", None] * 1000, "ids": [[1, 2], [], None] * 1000}
    )
    serialized = [
        arrays.serialize_arrow(chunk) for chunk in (batch[:1], batch[:0], batch[1:])
    ]
    assert arrays.deserialize_arrow(serialized).to_pylist() == batch.to_pylist()
    assert sum(map(len, serialized)) < batch.nbytes


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    keys = [1, 1, 1, 1, 2, 2, 3, 4, 4, 4, 4, 4, 5]
    for batch_size in (1, 2, 3, 20):
        batches = [
            pa.record_batch({"key": keys[i : i + batch_size]})
            for i in range(0, len(keys), batch_size)
        ]
        groups = [
            batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
        ]
        assert sum(groups, []) == keys
        assert sum(len(set(group)) for group in groups) == 5


def test_spanning_forest_matches_kruskal():
    src, dst = np.random.default_rng(0).integers(-150, 150, (2, 320))
    components, expected = {node: {node} for node in [*src, *dst]}, []
    for edge_id, (u, v) in enumerate(zip(src, dst)):
        if v not in components[u]:
            expected.append(edge_id)
            components |= dict.fromkeys(
                components[u] | components[v], components[u] | components[v]
            )
    edges, nodes, roots = spanning_forest(src, dst)
    assert edges.tolist() == expected
    assert all(set(nodes[roots == root]) == components[root] for root in roots)
