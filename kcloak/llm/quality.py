r"""Quality rules for documents: plain counts, then the likelihood of hashed word runs.

Words are runs of characters other than ASCII white space.  A document fails
the base rules if it has under 20 words, or if more than 30% of its words lie
in runs of eight words that occur twice or more in it.

The rest is judged by what it is made of.  Runs of letters, digits or signs
are cut apart, each of these and each pair of neighbours is hashed into one of
4,096 buckets, and the buckets of documents known to be good are compared with
those of the whole corpus: the score is the mean log-likelihood ratio of a
document's buckets between the two multinomials.  The mean makes long and
short documents comparable.  A document is kept if its score reaches the
threshold, the same for every document and every corpus.

The corpus counts cover every document; only the counts, one row per bucket,
are gathered, never texts.  The good documents are learnt from a sample whose
size ``GOOD_SAMPLE`` bounds.  A null text counts as empty and fails; repeated
rows are judged alike; without good documents to learn from, every score is 0
and the base rules alone decide.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
LEAST_SCORE = -0.1
GOOD_SAMPLE = 20_000
RUN = 8


def _buckets(tokens: Column) -> Column:
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    return F.concat(F.transform(tokens, lambda t: bucket(t)),
                    F.transform(tokens, lambda t, i: bucket(t, F.get(tokens, i + 1))))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"), F.lit(0))


def bucket_weights(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = GOOD_SAMPLE) -> list[float]:
    """Log-likelihood ratio of each bucket between good documents and all documents.

    ``good`` lists ids of good documents in a column ``doc_id``; at most ``sample`` of them are learnt from.
    """
    chosen = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    marked = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left")
    counts = marked.select("good", _tokens(F.col("text")).alias("tokens")) \
        .select("good", F.explode(_buckets(F.col("tokens"))).alias("bucket")) \
        .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("good").alias("good")).collect()
    corpus, target = sum(r["corpus"] for r in counts), sum(r["good"] for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts if target else []:
        weights[r["bucket"]] = math.log((r["good"] + 1) / (target + BUCKETS) * (corpus + BUCKETS) / (r["corpus"] + 1))
    return weights


def _repeated_words(placed: Column) -> Column:
    """Words under repeated runs, each counted once; ``placed`` has (hash, position) of every run, sorted.

    Equal runs are neighbours there; their positions, sorted again, give the words that they cover.
    """
    def repeated(r: Column, k: Column) -> Column:
        return F.coalesce(F.get(placed, k - 1)["h"] == r["h"], F.lit(False)) | F.coalesce(F.get(placed, k + 1)["h"] == r["h"], F.lit(False))

    at = F.sort_array(F.transform(F.filter(placed, repeated), lambda r: r["i"]))
    return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-RUN).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(RUN), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])


def assess(docs: DataFrame, weights: list[float], least: float = LEAST_SCORE, text_col: str = "text") -> DataFrame:
    """Every row as a struct ``document`` beside its counts, ``score``, ``base_failed`` and ``kept``.

    To filter by these columns, write the result first or use ``keep_good``: Spark would move the filter below the steps
    that cut texts into words and repeat them for every run of words.
    """
    text, words, runs = F.col("text"), F.col("words"), F.col("runs")
    space = r"[ \t-\r]+"
    cut = docs.select(F.struct("*").alias("document"), F.coalesce(text_col, F.lit("")).alias("text")).select(
        "document", "text", F.filter(F.split(text, space), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"), _tokens(text).alias("tokens"))
    hashed = cut.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
    # ``hashes`` is read twice on purpose: Spark then computes it once instead of anew for every run.
    every_run = F.transform(F.sequence(F.lit(1), F.size("hashes") - RUN + 1), lambda i: F.xxhash64(F.slice("hashes", i, RUN)))
    counted = hashed.select(
        "document", F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("hashes") > RUN, every_run).otherwise(F.array().cast("array<bigint>")).alias("runs"),
        _buckets(F.col("tokens")).alias("buckets"))
    # Most texts repeat nothing, which a count of distinct runs tells; only the others are sorted.
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    total = F.aggregate("buckets", F.lit(0.0), lambda s, b: s + F.get(table, b))
    scored = counted.withColumn("placed", F.when(F.size(F.array_distinct(runs)) < F.size(runs), placed)) \
        .withColumn("n_repeat_words", F.coalesce(F.when(F.col("placed").isNotNull(), _repeated_words(F.col("placed"))), F.lit(0))) \
        .withColumn("score", F.coalesce(F.try_divide(total, F.size("buckets")), F.lit(0.0)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select("document", *[F.col(n).cast("long").alias(n) for n in names], "score", failed.alias("base_failed")) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))


def keep_good(docs: DataFrame, weights: list[float], least: float = LEAST_SCORE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns."""
    # The row number keeps Spark from moving the filter below the steps that it depends on, where it would
    # work out the words of a text anew for every run of eight.
    found = assess(docs, weights, least, text_col).withColumn("row_no", F.monotonically_increasing_id())
    return found.filter("kept and row_no >= 0").select("document.*")
