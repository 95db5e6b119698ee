"""Category suggestions, snapshot comparison, price outliers and refreshed totals against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from stockroom.operators import price_profile
from stockroom.operators.spelling import close_texts
from stockroom.plans.enrich import sales_metrics


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_all_comparisons(spark):
    rng = random.Random(3)
    known = ["", "a", "tea", "téa 😀", "garden tools", "bath & body", "x" * 300, *("".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(60))]
    typed = ["Garden Tools", "garden tols ", "x" * 302, "ab"]
    for word in known:
        for _ in range(4):
            letters = list(word)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(letters) + 1)
                letters[at : at + rng.randrange(2)] = rng.choice(["", "b", "ü"])
            typed.append("".join(letters))
    found = close_texts(spark.createDataFrame([(t,) for t in typed], "t string"), spark.createDataFrame([(k,) for k in known], "k string"))
    expected = {(t, k, edits(t, k)) for t in typed for k in known if abs(len(t) - len(k)) < 3}
    assert rows_of(found) == sorted((e for e in expected if e[2] <= 2), key=repr)


def test_quartiles_of_any_days_and_their_outliers(spark):
    rng = random.Random(4)
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d in range(40)]
    rows = [(rng.choice(["a", None]), rng.choice(days), rng.lognormvariate(0, 0.4)) for _ in range(30_000)]
    ratios = spark.createDataFrame(rows, "list_category string, day date, ratio double")
    profile = price_profile.price_profile(ratios)
    for first, last in ((None, None), ("2025-01-05", "2025-01-20")):
        limits = price_profile.quartiles(profile, first, last)
        mine = [r for r in rows if first is None or first <= r[1].isoformat() <= last]
        outliers = price_profile.outlying(ratios.where(price_profile.in_days(first, last)), limits).groupBy("list_category").count()
        counts = dict(rows_of(outliers))
        for category, n, low, high in rows_of(limits):
            values = [r[2] for r in mine if r[0] == category]
            assert n == len(values)
            assert abs(sum(v <= low for v in values) - n / 4) <= n / 100 and abs(sum(v <= high for v in values) - n * 3 / 4) <= n / 100
            spread = 1.5 * (high - low)
            assert counts[category] == sum(v < low - spread or v > high + spread for v in values)


def test_outlying_sales_pass_the_filter_before_the_catalog(spark):
    from stockroom.operators.price_profile import maybe_outlying

    rows = [(i, i % 50, None if i % 11 == 0 else float(i % 97)) for i in range(5000)]
    sales = spark.createDataFrame(rows, "sale_id long, product_id long, price double")
    found = sales.where("product_id = 7 and price > 90").select("product_id", "price")
    passed = maybe_outlying(sales, found)
    assert passed.columns == sales.columns
    expected = {r for r in rows if r[1] == 7 and (r[2] or 0) > 90}
    assert len(expected) > 1 and set(map(tuple, passed.collect())) == expected
    assert maybe_outlying(sales, found.limit(0)).count() == 0
