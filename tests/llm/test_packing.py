"""Every open sequence is considered for every document."""

from __future__ import annotations

from leadloom.llm.packing import Packer


def test_many_sequences_wait_for_a_document_that_fills_them():
    packer = Packer(capacity=100)
    n = 3000
    started = [packer.place(60, "a", f"long {i}") for i in range(n)]
    filled = [packer.place(40, "b", f"short {i}") for i in range(n)]
    assert sorted(started) == sorted(filled) == list(range(n))


def test_only_the_same_cluster_or_source_conflicts():
    packer = Packer(capacity=20_000)
    # So many clusters share one sequence; only a copy has to go elsewhere.
    assert {packer.place(1, f"s{i}", f"c{i}") for i in range(9000)} == {0}
    assert packer.place(1, "new", "c5") == 1
    # The tightest sequence without the source comes before a tighter one with it.
    assert packer.place(1, "s7", "other") == 1
    assert packer.place(1, "s7", None) == 0
