"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.texts import stored

WORD = r"[^\x20\x09-\x0D]+"
LARGE = 0.02


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add `weight` to one row per `source`: the cycle, dealt out by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, cycle))[F.pmod(place, F.lit(len(cycle)))].cast("double"))


def target_sizes(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add `target` to rows (source, source_size, weight): shares of the sum of all sizes by weight.

    No target exceeds `most` times its source's size; what is cut off is shared out again by weight until
    none does. With sources in the order of size over weight, those that are cut come first, so running
    sums give every source's level if all before it are cut; the first level that holds is the highest that does.
    There is one row per source, so this is small next to the documents.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    full = F.col("source_size") * F.lit(most)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sources.withColumn("level", left / weights)
    holds = F.when(F.col("level") * F.col("weight") <= full, F.col("level"))
    level = level.withColumn("level", F.max(holds).over(everything))
    return level.withColumn("target", F.least(full.cast("double"), F.col("level") * F.col("weight"))).drop("level")


def plan_mix(docs: DataFrame, size: Column, source: Column, key: Column, weights=cyclic_weights, most: float = 3.0, seed: int = 7) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` to every row: how often the mix takes it.

    Each document of a source is expected target / source_size times. The expected copies are summed up
    in the order of size, one random offset per source is added, and a document is taken once for every
    whole number that the running sum crosses at it. Neighbours in that order have similar sizes, so the
    words taken stay near the target. Documents larger than `LARGE` of the target go first; the rate of
    the smaller ones then makes up for what the large ones took above or below their share. A document is
    taken at most `most` times (rounded up); one without words counts like any other. The order ends
    with `key`; rows that tie in source, size and key are alike.

    Places in the order come from a range-partitioned sort and one small table of partition counts, so a
    source may hold any share of the rows. Input columns with the names of results give way to them.
    """
    results = ("size", "source_size", "target", "copies")
    own = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in results])
    rows = docs.select(own.alias("row"), size.cast("long").alias("size"), source.alias("source"), key.alias("key"))
    order = ["source", "size", "key"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()).drop("key"))
    rows = rows.withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("place").alias("start"), F.sum("size").alias("size"))
    sources = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    plan = target_sizes(weights(sources), most).select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"))
    plan = stored(parts.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of").toDF("of", "at", "shift", "source_size", "target", "rate"))
    rows = rows.join(plan, (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("place") + F.col("shift")

    def crossed(rate: Column) -> Column:
        return F.floor(offset + rate * (place + 1)) - F.floor(offset + rate * place)

    large = F.col("size") > F.col("target") * LARGE
    drawn = rows.groupBy("source").agg(
        F.max("target").alias("target"),
        F.sum(F.when(large, F.col("size") * crossed(F.col("rate"))).otherwise(0)).alias("taken"),
        F.sum(F.when(large, 0).otherwise(F.col("size"))).alias("rest"),
    )
    rest = F.least(F.greatest((F.col("target") - F.col("taken")) / F.col("rest"), F.lit(0.0)), F.lit(most))
    drawn = stored(drawn.select(F.col("source").alias("drawn"), F.when(F.col("rest") > 0, rest).alias("rest")))
    rows = rows.join(drawn, F.col("source").eqNullSafe(F.col("drawn")))
    copies = F.when(large, crossed(F.col("rate"))).otherwise(crossed(F.coalesce("rest", "rate")))
    return rows.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The mixed documents: every row as often as `plan_mix` takes it, numbered by `copy` from 1."""
    plan = plan_mix(docs, word_count(docs[text]), docs[source], docs[key], **options)
    own = [c for c in plan.columns if c.lower() not in ("copies", "copy")]
    return plan.where("copies > 0").select(*own, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
