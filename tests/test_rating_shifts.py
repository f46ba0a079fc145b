"""The best split of ratings against trying every day."""

import random
from datetime import date, timedelta

from sightline.plans.reports import rating_shifts


def best_split(rows):
    spread = lambda values: sum((v - sum(values) / len(values)) ** 2 for v in values)
    splits = []
    for day in sorted({d for d, _ in rows})[1:]:
        before, after = [r for d, r in rows if d < day], [r for d, r in rows if d >= day]
        splits.append((spread(before) + spread(after), day, len(before), len(after), sum(before) / len(before), sum(after) / len(after)))
    least = min(s[0] for s in splits)
    return next(s[1:] for s in splits if s[0] <= least + 1e-6)


def test_every_split_tried(spark):
    rng = random.Random(3)
    day = lambda k: date(2026, 1, 1) + timedelta(days=k)
    places = {f"p{k}": [(day(rng.randrange(12)), rng.choice([1.0, 2.5, 4.0, 5.0])) for _ in range(rng.randrange(2, 40))] for k in range(60)}
    places["level"] = [(day(k), 4.0) for k in range(5)]  # all splits are equally good
    places["one day"] = [(day(1), 1.0), (day(1), 5.0)]
    rows = [("kakaomap", place, d, r) for place, rated in places.items() for d, r in rated]
    table = spark.createDataFrame(rows, "source string, place_id string, day date, rating_value double")
    found = {r.place_id: tuple(r)[2:] for r in rating_shifts(table).collect()}
    expected = {place: best_split(rated) for place, rated in places.items() if len({d for d, _ in rated}) > 1}
    assert found.keys() == expected.keys() and "one day" not in found
    for place, split in expected.items():
        assert found[place][:3] == split[:3]
        assert all(abs(a - b) < 1e-9 for a, b in zip(found[place][3:], split[3:], strict=True))
