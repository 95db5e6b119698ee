"""Find benchmark passages in training documents by winnowed word n-grams, in DataFrame operations.

Both sides hash every run of ``GRAM`` words and keep the smallest hash of each ``SPAN`` neighbouring
runs. A passage of ``WINDOW`` words in common therefore always shares a kept hash. Documents with a
shared one are compared again, window by window, and every word inside a matching window is a hit.
Benchmark items with fewer words than a window are looked for whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import cut_lineage

#: Words of a window that counts as contamination; words hashed together; hashes per kept one.
WINDOW, GRAM = 10, 5
SPAN = WINDOW - GRAM + 1
#: Rows of 8 to 24 bytes that may be broadcast.
BROADCAST_ROWS = 500_000

#: Everything in ASCII but digits and lower-case letters separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def exact_words(text: str = "text") -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def loose_words(text: str = "text") -> Column:
    """Like :func:`exact_words`, but with all letters lower-cased, which is faster.

    Texts that agree in their exact words agree in these too. A capital sigma is replaced first, as its
    lower case depends on what follows it.
    """
    return F.array_remove(F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("Σ"), F.lit("σ"))), BETWEEN_WORDS), "")


def grams(words: str, n: int) -> Column:
    """Hashes of all runs of n words, in order."""
    last = F.size(words) - n
    each = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(n)]))
    return F.when(last >= 0, each).otherwise(F.array().cast("array<long>"))


def kept_grams(hashes: str, span: int = SPAN) -> Column:
    """The distinct smallest hashes of all ``span`` neighbours."""
    last = F.size(hashes) - span
    each = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.least(*[F.get(F.col(hashes), i + k) for k in range(span)]))
    return F.when(last >= 0, F.array_distinct(each)).otherwise(F.array().cast("array<long>"))


def small(df: DataFrame) -> DataFrame:
    """Mark a table for broadcasting if it has few rows; otherwise joins shuffle."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Each item's windows as (item_id, size, hash); an item with fewer words is one window."""
    words = benchmark.select("item_id", exact_words().alias("w")).where(F.size("w") > 0)
    full = words.where(F.size("w") >= WINDOW).select("item_id", F.lit(WINDOW).alias("size"), F.explode(grams("w", WINDOW)).alias("hash"))
    for n in range(1, WINDOW):
        short = words.where(F.size("w") == n).select("item_id", F.lit(n).alias("size"), F.explode(grams("w", n)).alias("hash"))
        full = full.unionByName(short)
    return full.distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are ignored. Null texts have no words. Rows that repeat an id are judged by their own text. The
    digest of a clean document is that of an empty string.
    """
    windows = cut_lineage(item_windows(benchmark.select("item_id", "text")))
    sizes = [r["size"] for r in windows.select("size").distinct().orderBy("size").collect()]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    # One pass over all texts: their word counts, and whether they share a kept hash.
    kept = small(cut_lineage(benchmark.select(loose_words().alias("w")).select(grams("w", GRAM).alias("g")).select(F.explode(kept_grams("g")).alias("gram")).distinct()))
    hashed = rows.select("doc_id", "text_key", loose_words().alias("w"))
    hashed = hashed.select("doc_id", "text_key", F.size("w").alias("n_words"), grams("w", GRAM).alias("g"), *([F.col("w")] if sizes and sizes[0] < WINDOW else []))
    marks = hashed.select("doc_id", "text_key", "n_words", F.explode_outer(kept_grams("g")).alias("gram")).join(kept.withColumn("shared", F.lit(True)), "gram", "left")
    keys = ["doc_id", "text_key"]
    marks = marks.groupBy(*keys, "n_words").agg(F.coalesce(F.max("shared"), F.lit(False)).alias("shared"))
    counted = cut_lineage(marks)
    suspects = counted.where("shared").select(keys)
    for n in (x for x in sizes if x < WINDOW):
        loose = benchmark.select(loose_words().alias("w")).where(F.size("w") == n).select(F.explode(grams("w", n)).alias("gram")).distinct()
        suspects = suspects.unionByName(hashed.select(*keys, F.explode(grams("w", n)).alias("gram")).join(small(loose), "gram", "left_semi").select(keys))

    suspects = small(cut_lineage(suspects.distinct()))
    same = [rows[k].eqNullSafe(suspects[k]) for k in keys]
    words = rows.join(suspects, same, "left_semi").dropDuplicates(keys).select(*keys, exact_words().alias("w"))
    places = None
    for n in sizes:
        found = words.select(*keys, F.lit(n).alias("size"), F.posexplode(grams("w", n)).alias("place", "hash"))
        places = found if places is None else places.unionByName(found)
    if places is None:
        places = words.select(*keys, F.lit(0).alias("size"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("hash")).limit(0)
    hits = cut_lineage(places.join(small(windows.select("size", "hash").distinct()), ["size", "hash"], "left_semi"))

    # Words in the union of the windows: each adds what lies beyond the furthest end before it.
    earlier = Window.partitionBy(keys).orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("place") + F.col("size")
    covered = hits.select(*keys, (end - F.least(end, F.greatest("place", F.coalesce(F.max(end).over(earlier), F.lit(0))))).alias("n"))
    covered = covered.groupBy(keys).agg(F.sum("n").cast("long").alias("n_hit"))
    items = hits.select(*keys, "size", "hash").distinct().join(windows, ["size", "hash"]).groupBy(keys)
    items = items.agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = covered.join(items, keys).withColumnsRenamed({k: f"{k}_hit" for k in keys})
    # Grouping folded repeated rows; the join with all rows brings them back.
    each = rows.select(keys).join(counted.withColumnsRenamed({k: f"{k}_all" for k in keys}), [F.col(k).eqNullSafe(F.col(f"{k}_all")) for k in keys])
    joined = each.join(found, [F.col(k).eqNullSafe(F.col(f"{k}_hit")) for k in keys], "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    names = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
