"""Training-data jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    alignment,
    byte_pairs,
    decontaminate,
    lattice,
    licenses,
    line_templates,
    mixing,
    phrases,
    quality_rules,
    quality_votes,
    repeats,
    simhash,
    urls,
)
from gridcast.llm.texts import stored

# Hosts and paths that the page filter lists, with what happens to pages below them.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(parts: int) -> Column:
    """A document's part among `parts`, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in 200-byte strings that also occur elsewhere, and what is left."""
    docs = _table(spark, folder, "documents")
    return repeats.remove_repeats(docs, length=200, keep=["doc_id"], kept_text=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one in four ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = quality_votes.fit_votes(docs, _table(spark, folder, "labels").where(_share(4) != 2))
    scored = quality_votes.score_quality(docs, model, keep=["doc_id"])
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", (_share(4) == 2).alias("held_out"), "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = _table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(docs.text).alias("words")))
    plan = mixing.plan_mix(sizes, sizes.words, sizes.source, sizes.doc_id)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents, one row for each document and licence."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.notices(spark), keep=["doc_id"])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, their texts without the lines whose templates recur across documents."""
    return line_templates.drop_boilerplate(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, bits=4, keep=["doc_id"])
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten words in a row of a benchmark item, and how much of them is such text."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("longest.words").alias("longest_match"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it passes them and is no outlier among its like."""
    counted = quality_rules.count_statistics(_table(spark, folder, "documents"), keep=["doc_id", "lang", "source"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = quality_rules.reject_outliers(counted, usable=~failed)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*counts, failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one in seven ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    scored = lattice.score_texts(docs, _share(7) != 2, lattice.vocabulary(), keep=["doc_id"])
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", (_share(7) == 2).alias("held_out"), *columns)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that stand together most for how often their parts occur."""
    return phrases.collocations(_table(spark, folder, "documents"), longest=3, least=10, inside=50, top=2000)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and back: their number and checksums of both."""
    pairs = byte_pairs.load_pairs()
    encoded = byte_pairs.encode_texts(_table(spark, folder, "documents"), pairs, keep=["doc_id"])
    encoded = encoded.withColumns({"n_tokens": (F.length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)})
    decoded = byte_pairs.decode_ids(encoded, pairs)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the pairs of ids are that they link."""
    vocabularies = byte_pairs.load_pairs(plain=True), alignment.load_pieces()
    documents, _ = alignment.align_tokens(_table(spark, folder, "documents"), *vocabularies, keep=["doc_id"], digest=True)
    return documents.withColumnRenamed("groups", "groups_sha256")
