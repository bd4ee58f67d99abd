"""Pairs of companies with similar trends, when most companies share one trend."""

from tickerlens.operators.trends import company_slices, similar_trend_pairs_of


def test_pairs_of_a_popular_trend(spark):
    trends = {f"C{i:03}": [3, -1] for i in range(150)}
    trends |= {"A near": [3, 0], "Z near": [2, -1], "Z next": [1, -1], "far": [50, 50]}
    frame = spark.createDataFrame(list(trends.items()), "company string, trend array<bigint>")

    sizes = [len(r["companies"]) for r in company_slices(frame, 10).collect()]
    assert sum(sizes) == len(trends) and max(sizes) < 40

    expected = set()
    for a, x in trends.items():
        for b, y in trends.items():
            distance = sum(abs(p - q) for p, q in zip(x, y))
            if a < b and distance <= 1:
                expected.add((a, b, distance))
    for slice_size in (10, 500):
        found = [tuple(r) for r in similar_trend_pairs_of(frame, 2, slice_size=slice_size).collect()]
        assert len(found) == len(expected) and set(found) == expected
