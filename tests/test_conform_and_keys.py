"""Catalog conforming, number parsing, key casting and lookup joins on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom.functions.numeric import fill_count, parse_count, parse_number
from stockroom.operators import conform as C
from stockroom.operators import keys as K
from stockroom.operators.joins import find_hot_keys, join_inventory, join_products, lookup_join
from stockroom.plans.enrich import enrich_sales


def test_numeric_text(spark):
    texts = ["12.5", " 7 ", "-3", ".5", "1e3", "abc", "NaN", "1d", "1.5f", "12,50", "", None, "Infinity", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [12.5, 7.0, -3.0, 0.5, 1000.0] + [None] * 9


def test_counts_truncate_toward_zero(spark):
    texts = ["2.7", "-2.7", "3.0", "abc", None, "NA", "9007199254740993", " 12 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fill_count(F.col("t"))).collect()]
    assert got == [2, -2, 3, 0, 0, 0, 9007199254740993, 12]


def test_plain_numbers_read_like_others(spark):
    texts = ["7", "+7", "-7", "-0", "007", "7\n", "\x017", "7.", "7.50", "7\x01", "0x7", "9223372036854775807", "9223372036854775808", "1234567890.125", "0.1234567890123456"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(parse_count(F.col("t")), parse_number(F.col("t"))).collect()]
    whole = [7, 7, -7, 0, 7, 7, None, 7, 7, None, None, 2**63 - 1, None, 1234567890, 0]
    assert [c for c, _ in got][:12] + [c for c, _ in got][13:] == whole[:12] + whole[13:]
    assert [x for _, x in got] == [7.0, 7.0, -7.0, 0.0, 7.0, 7.0, None, 7.0, 7.5, None, None, 2.0**63, 2.0**63, 1234567890.125, 0.1234567890123456]


def test_rename_and_conform(spark):
    cat = spark.createDataFrame([(1, "x")], "id long, extra string")
    out = C.conform_catalog(cat)
    assert out.columns == ["product_id", "extra", "title", "price", "category"]
    assert dict(out.dtypes)["price"] == "double" and dict(out.dtypes)["title"] == "string"
    both = spark.createDataFrame([(1, 2)], "id long, product_id long")
    with pytest.raises(ValueError):
        C.rename_key(both)


def test_strict_key_cast(spark):
    ok = spark.createDataFrame([("1",), ("2.9",)], "product_id string")
    assert [r[0] for r in K.strict_key_cast(ok, "sales").collect()] == [1, 2]
    for bad in (["1", None], ["1", "abc"]):
        df = spark.createDataFrame([(v,) for v in bad], "product_id string")
        with pytest.raises(K.BadKeyError) as e:
            K.strict_key_cast(df, "sales")
        assert e.value.n_bad == 1 and e.value.source == "sales"


def test_repeated_keys_fail_enrichment_even_if_unsold(spark):
    sales = spark.createDataFrame([(1, 1)], "sale_id long, product_id long")
    catalog = spark.createDataFrame([(1, "a"), (9, "b"), (9, "c")], "id long, title string")
    inventory = spark.createDataFrame([(1, 1.0, 0)], "product_id long, current_stock double, min_stock long")
    with pytest.raises(K.RepeatedKeyError):
        enrich_sales(sales, catalog, inventory)
    got = K.many_to_one_violations(catalog, inventory).collect()
    assert [(r["source"], r["product_id"], r["n_rows"]) for r in got] == [("catalog", 9, 2)]


def test_suffixes(spark):
    sales = spark.createDataFrame([(1, 1, 2.0, "s")], "sale_id long, product_id long, price double, title string")
    catalog = spark.createDataFrame([(1, "c", 3.0)], "product_id long, title string, price double")
    inventory = spark.createDataFrame([(1, 5.0, "inv")], "product_id long, current_stock double, title string")
    joined = join_inventory(join_products(sales, catalog), inventory)
    assert joined.columns == [
        "sale_id", "product_id", "price_x", "title_x", "title_y", "price_y", "current_stock", "title"
    ]
    inv2 = spark.createDataFrame([(1, "i")], "product_id long, title_x string")
    assert join_inventory(join_products(sales, catalog), inv2).columns[-1] == "title_x_inv"


def test_two_shuffled_lookups_move_the_sales_once(spark):
    sales = spark.range(4000).selectExpr("id AS sale_id", "IF(id % 3 = 0, 5, id % 50) AS product_id", "'2' AS quantity", "1.5D AS price")
    catalog = spark.range(45).selectExpr("id", "concat('t', id) AS title", "2.5D AS price", "'toys' AS category")
    stock = spark.range(3, 50).selectExpr("id AS product_id", "id AS current_stock", "9L AS min_stock")
    joined = enrich_sales(sales, catalog, stock, broadcast_limit=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined.select("*")._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, joined.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 3
    whole = enrich_sales(sales, catalog, stock)
    assert joined.columns == whole.columns
    assert rows == sorted(map(tuple, whole.collect()), key=str)


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most rows, a few cold keys and one key without a match.
    rows = [(i, 7 if i % 4 else i % 13) for i in range(4000)]
    fact = spark.createDataFrame(rows, "sale_id long, product_id long")
    dim = spark.createDataFrame([(k, f"p{k}") for k in range(0, 13) if k != 5] , "product_id long, title string")
    hot = find_hot_keys(fact, sample_fraction=0.5)
    assert 7 in hot and hot[7] >= 2
    salted = lookup_join(fact, dim, hot_keys=hot).collect()
    plain = lookup_join(fact, dim).collect()
    assert sorted(salted) == sorted(plain) and len(salted) == 4000


def test_shuffle_path_equals_broadcast_path(spark, sf0001):
    from stockroom.sources.tables import read_inputs

    i = read_inputs(spark, sf0001)
    broadcast = enrich_sales(i.sales, i.catalog, i.inventory)
    shuffled = enrich_sales(i.sales, i.catalog, i.inventory, broadcast_limit=0)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "_lookup_salt" in plan
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_salting_spreads_a_key_holding_a_third_of_rows(spark):
    # One key carries a third of the sale rows; the rest spread over 300 keys.
    n = 30000
    rows = [(i, 7 if i % 3 == 0 else 1000 + i % 300) for i in range(n)]
    fact = spark.createDataFrame(rows, "sale_id long, product_id long")
    dim = spark.createDataFrame([(k, f"p{k}") for k in [7] + list(range(1000, 1300))], "product_id long, title string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        def largest_task(df):
            sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
            return max(r["count"] for r in sizes)

        hot = find_hot_keys(fact, sample_fraction=0.2)
        plain = lookup_join(fact, dim)
        salted = lookup_join(fact, dim, hot_keys=hot)
        assert largest_task(plain) >= n // 3
        assert largest_task(salted) < n // 4
        assert salted.count() == n
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_keys_that_truncate_to_the_same_integer_repeat(spark):
    from stockroom.operators.keys import dimension_stats, repeated_keys

    stock = spark.createDataFrame([(1.2,), (1.7,), (3.0,)], "product_id double")
    assert [tuple(r) for r in repeated_keys(stock, "product_id").collect()] == [(1, 2)]
    assert dimension_stats(stock, "product_id").first()["repeated"] == 1


def test_seconds_that_round_to_sixty_are_no_valid_time(spark):
    from pyspark.sql import functions as F

    from stockroom.functions.dates import sale_day

    texts = ["2024-2-29 23:59:59.5", "2024-2-29 23:59:59.99999999999999999", "2023-02-29", "0000-01-01"]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select("t", sale_day(F.col("t")).cast("string").alias("day"))
    assert {r["t"]: r["day"] for r in days.collect()} == dict(zip(texts, ["2024-02-29", None, None, None], strict=True))
