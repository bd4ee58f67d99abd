"""Groups of companies with similar trends, compared with a look at every pair."""

from tickerlens.operators.trends import similar_trend_groups_of


def test_groups_with_a_popular_trend(spark):
    trends = {f"C{i:03}": [3, -1] for i in range(60)}
    trends |= {"A near": [3, 0], "Z near": [2, -1], "Z next": [1, -1], "far": [50, 50]}
    frame = spark.createDataFrame(list(trends.items()), "company string, trend array<bigint>")

    expected = {}
    for anchor, trend in trends.items():
        later = sorted(c for c, t in trends.items() if c > anchor and sum(abs(x - y) for x, y in zip(trend, t)) <= 1)
        if later:
            expected[anchor] = (trend, [anchor, *later])
    found = similar_trend_groups_of(frame, 2).collect()
    assert len(found) == len(expected)
    assert {r["anchor"]: (r["trend"], r["companies"]) for r in found} == expected
