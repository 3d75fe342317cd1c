"""Neighbours for oversampling, taken from a search among more rows."""

from __future__ import annotations

from quarry.plans import churn


def test_known_neighbours_are_reused_and_completed(spark, monkeypatch):
    rows = spark.createDataFrame([(f"c{i:02}", [float(i * i % 41), float(i % 7)]) for i in range(40)], "id string, x array<double>")
    known = churn.nearest_others(rows, "id", "x", 6).localCheckpoint()
    few, most = rows.where("id < 'c12'"), rows.where("id != 'c05'")
    expected = [sorted(churn.nearest_others(part, "id", "x", 3).collect()) for part in (few, most)]
    searched = []
    search = churn.nearest_neighbours
    monkeypatch.setattr(churn, "nearest_neighbours", lambda queries, *rest: searched.append(queries.count()) or search(queries, *rest))
    # One row less leaves enough neighbours to all others; with most rows gone some are searched again.
    assert sorted(churn.nearest_others(most, "id", "x", 3, known).collect()) == expected[1]
    assert searched == []
    assert sorted(churn.nearest_others(few, "id", "x", 3, known).collect()) == expected[0]
    assert len(searched) == 1 and 0 < searched[0] <= 12
