"""What worker processes remember between batches and stages."""

from medgraph.llm.common import ChunkCache


def test_forgotten_chunks_are_computed_again_and_frequent_ones_kept():
    asked = []
    cache = ChunkCache(lambda chunks: asked.extend(chunks) or [len(c) for c in chunks], limit=8)
    for k in range(50):
        assert cache.lookup([["often", f"rare{k}"]]) == [[5, len(f"rare{k}")]]
        assert len(cache.known) + len(cache.older) <= 10
    assert asked.count("often") == 1


def test_a_stage_forgets_what_earlier_ones_remembered(monkeypatch):
    stage = [1]
    monkeypatch.setattr(ChunkCache, "_current", staticmethod(lambda: stage[0]))
    old, new = (ChunkCache(lambda chunks: [1 for _ in chunks]) for _ in range(2))
    old.lookup([["word"]])
    new.lookup([["word"]])
    assert old.known and new.known  # both are in use
    stage[0] = 2
    new.lookup([["word"]])
    assert new.known and not old.known
