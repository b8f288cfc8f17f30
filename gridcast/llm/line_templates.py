"""Drop boilerplate lines: templates of a log-parsing tree that recur in unrelated documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.texts import stored

STRETCHES = 4
ENDS = 6  # tokens at either end by which a line is known again when its middle was edited
FIELD = "0"
# Tokens without a letter are variable fields as a whole; in others only the digits are.
VARIABLE = r"(?<!\S)[^\s\p{L}]++(?!\S)|[0-9]++"


def line_templates(docs: DataFrame, lead: int = 2, text: str = "text") -> DataFrame:
    """Rows (document, place, share, templates, ends): one for each line with a token of every text.

    `document` is the hash of the whole text, `share` the line's part of its characters.
    `templates` has hashes of what the line may be an instance of. A tree of fixed depth parts lines by
    their number of tokens, then by the first `lead` tokens, where numbers are variable fields. At the leaf
    the other tokens are cut into four stretches. One template has all of them, and four more have one
    stretch as a variable field, if there are enough tokens. Templates that are nothing but fields are left
    out: lines of numbers have nothing in common. `ends` has hashes of the first and the last tokens.
    """
    share = F.length("line") / F.length("text")
    rows = docs.select(docs[text].alias("text"), F.posexplode(F.split(docs[text], "\n")).alias("place", "line"))
    rows = rows.select(F.xxhash64("text").alias("document"), "place", share.alias("share"), F.translate("line", "\t\r\f\v", "    ").alias("line"))
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", VARIABLE, FIELD)).otherwise(F.col("line"))
    rows = rows.where(F.trim("line") != "")
    keep = ["document", "place", "share"]
    rows = _made_once(rows, keep, F.array_remove(F.split(masked, " "), "").alias("tokens"))
    size = F.size("tokens")
    rest = size - lead
    edges = [F.floor(rest * k / STRETCHES).cast("int") for k in range(STRETCHES + 1)]
    slices = [F.slice("tokens", lead + 1 + a, b - a) for a, b in zip(edges[:-1], edges[1:])]
    first = F.slice("tokens", 1, lead)
    leaf = F.xxhash64(size, first)
    few = F.array(F.xxhash64(F.slice("tokens", F.lit(lead + 1), F.greatest(rest, F.lit(0)))))
    parts = F.when(rest >= 2 * STRETCHES, F.array(*[F.xxhash64(s) for s in slices])).otherwise(few)
    ends = F.array(F.xxhash64(F.slice("tokens", 1, ENDS)), F.xxhash64(F.slice("tokens", -F.least(size, F.lit(ENDS)), F.lit(ENDS)), F.lit(1)))
    # Where the text of a line is: nowhere, in one stretch only, or in more than one place.
    texts = F.array(_has_text(first), *[_has_text(s) for s in slices])
    plain = F.array_position("tokens", FIELD) == 0
    where = F.when(plain, F.lit(None)).when(rest >= 2 * STRETCHES, texts).otherwise(F.array(_has_text(F.col("tokens"))))
    rows = _made_once(rows, keep, leaf.alias("leaf"), parts.alias("parts"), ends.alias("ends"), where.alias("where"))
    field = F.lit(FIELD)
    whole = F.when(F.col("where").isNull() | F.array_contains("where", True), F.xxhash64("leaf", "parts"))
    fields = []
    for k in range(STRETCHES):
        others = F.array(*[F.get("where", F.lit(j)) for j in range(STRETCHES + 1) if j != k + 1])
        template = F.xxhash64("leaf", *[field if j == k else F.get("parts", F.lit(j)) for j in range(STRETCHES)])
        fields.append(F.when(F.col("where").isNull() | F.array_contains(others, True), template))
    templates = F.when(F.size("parts") == 1, F.array(whole)).otherwise(F.array(whole, *fields))
    return rows.select(*keep, F.array_compact(templates).alias("templates"), "ends")


def _has_text(tokens: Column) -> Column:
    return F.size(F.array_remove(tokens, FIELD)) > 0


def _made_once(rows: DataFrame, keep: list[str], *columns: Column) -> DataFrame:
    """Add columns through a generator: a plain projection is merged into, and repeated by, all later uses."""
    return rows.select(*keep, F.inline(F.array(F.struct(*columns))))


def unrelated_documents(lines: DataFrame, own: float = 1 / 9) -> DataFrame:
    """The documents (column `document`) with at least the share `own` of text that no other document has.

    A line is a document's own if neither its beginning nor its end occurs in another one. Two near copies
    of a similarity of 0.8 or more have each less than a ninth of text of their own; pages that share
    boilerplate have more, however long the boilerplate is.
    """
    ends = lines.select("document", "place", "share", F.explode("ends").alias("end"))
    once = ends.groupBy("end").agg(F.min("document").alias("document"), F.max("document").alias("last"), F.min(F.struct("place", "share")).alias("line"))
    # A line whose two ends are its own comes twice.
    once = once.where("document = last").groupBy("document", "line").count().where("count = 2")
    return once.groupBy("document").agg(F.sum("line.share").alias("own")).where(F.col("own") >= own).select("document")


def drop_boilerplate(docs: DataFrame, least: int = 5, lead: int = 2, text: str = "text") -> DataFrame:
    """`docs` without the lines whose templates recur across documents; other columns stay as they are.

    A template is boilerplate if at least `least` unrelated documents have it, whatever surrounds it there.
    Documents with hardly any text of their own, such as near copies, count as one all together, so what only
    copies share stays whole for near-duplicate removal to judge. All instances of a boilerplate template go.
    A text that loses every line is empty; null texts stay null, and an empty table stays empty.
    """
    lines = stored(line_templates(docs, lead, text))
    instances = lines.select("document", "place", F.explode("templates").alias("template"))
    common = stored(instances.groupBy("template").count().where(F.col("count") >= least).select("template"))
    # A merge join at every size: what a broadcast would hold grows with the documents.
    holders = instances.join(common.hint("merge"), "template").select("template", "document").distinct()
    unrelated = unrelated_documents(lines).withColumn("unrelated", F.lit(True))
    holders = holders.join(unrelated, "document", "left")
    spread = holders.groupBy("template").agg((F.count("unrelated") + F.max(F.col("unrelated").isNull().cast("int"))).alias("documents"))
    boilerplate = stored(spread.where(F.col("documents") >= least).select("template"))
    dropped = instances.join(boilerplate, "template").groupBy("document").agg(F.collect_set("place").alias("dropped"))
    joined = docs.join(dropped, F.xxhash64(docs[text]) == dropped["document"], "left")
    kept = F.filter(F.split(docs[text], "\n"), lambda line, i: ~F.array_contains(dropped["dropped"], i))
    cleaned = F.when(dropped["dropped"].isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[cleaned.alias(c) if c.lower() == text.lower() else docs[f"`{c}`"] for c in docs.columns])
