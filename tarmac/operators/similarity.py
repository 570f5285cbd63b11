"""Exact entity resolution at scale: character n-gram TF-IDF, a prefix-filtered cosine
similarity join, token-sort verification and greedy leader clustering.

None of these builds an all-pairs matrix. The similarity join is exact: prefix filtering
(Bayardo, Ma and Srikant, WWW 2007) only prunes pairs that cannot reach the threshold. The
clustering is the greedy maximal independent set in priority order, computed in parallel
rounds (Blelloch, Fineman and Shun, SPAA 2012), which gives exactly the sequential result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.names import token_sort, token_sort_lcs

# Tolerance for floating-point sums when a bound is compared with the threshold.
BOUND_SLACK = 1e-9
# Decimals a cosine is rounded to before it is compared with the threshold.
COSINE_DECIMALS = 12


def char_ngrams(text: Column, min_n: int = 2, max_n: int = 4) -> Column:
    """Character n-grams within words: each lower-cased word is padded with one space on each
    side, and every substring of length ``min_n`` .. ``max_n`` is emitted (a padded word shorter
    than n yields none for that n; one exactly n long yields itself)."""
    words = F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")

    def grams_of(w: Column) -> Column:
        p = F.concat(F.lit(" "), w, F.lit(" "))
        top = F.least(F.lit(max_n), F.length(p))
        return F.flatten(F.transform(
            F.sequence(F.lit(min_n), F.greatest(top, F.lit(min_n))),
            lambda n: F.when(
                n <= F.length(p),
                F.transform(F.sequence(F.lit(0), F.length(p) - n), lambda o: F.substring(p, o + 1, n)),
            ).otherwise(F.array().cast("array<string>")),
        ))

    return F.flatten(F.transform(words, grams_of))


def char_tfidf(docs: DataFrame, col: str, min_n: int = 2, max_n: int = 4) -> DataFrame:
    """L2-normalised TF-IDF of character n-grams over the distinct values of ``col``.

    weight = tf * (ln((1 + N) / (1 + df)) + 1), N counting every distinct value (even one
    without grams). Returns ``(col, gram, weight, df)``; a value without grams has no rows.
    """
    names = docs.select(col).distinct()
    n_docs = names.count()
    grams = names.select(col, F.explode(char_ngrams(F.col(col), min_n, max_n)).alias("gram"))
    tf = grams.groupBy(col, "gram").agg(F.count(F.lit(1)).alias("tf"))
    dfreq = tf.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    raw = tf.join(dfreq, "gram").withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    )
    norms = raw.groupBy(col).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return raw.join(norms, col).select(
        col, "gram", (F.col("w") / F.col("_norm")).alias("weight"), "df"
    )


def similarity_join(vectors: DataFrame, col: str, threshold: float = 0.80) -> DataFrame:
    """Every unordered pair of distinct values whose cosine, rounded to 12 decimals, is strictly
    above ``threshold``; ``a < b`` in code-point order.

    Each vector's grams are ordered rarest first; ``rest`` is the norm of a gram and all later
    ones. A pair's cosine is at most ``rest_a * rest_b`` at its first shared gram, so joining on
    the grams whose ``rest`` exceeds the threshold, with ``rest_a * rest_b`` above it, finds every
    qualifying pair. Candidates then get their exact dot product.
    """
    w = Window.partitionBy(col).orderBy(F.col("df").asc(), F.col("gram").asc()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    indexed = vectors.withColumn("rest", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(w)))
    prefix = indexed.where(F.col("rest") > threshold - BOUND_SLACK).select(col, "gram", "rest")
    pa = prefix.select(F.col(col).alias("a"), "gram", F.col("rest").alias("rest_a"))
    pb = prefix.select(F.col(col).alias("b"), "gram", F.col("rest").alias("rest_b"))
    candidates = (
        pa.join(pb, "gram")
        .where((F.col("a") < F.col("b")) & (F.col("rest_a") * F.col("rest_b") > threshold - BOUND_SLACK))
        .select("a", "b")
        .distinct()
    )
    va = vectors.select(F.col(col).alias("a"), "gram", F.col("weight").alias("wa"))
    vb = vectors.select(F.col(col).alias("b"), "gram", F.col("weight").alias("wb"))
    scored = (
        candidates.join(va, "a")
        .join(vb, ["b", "gram"])
        .groupBy("a", "b")
        .agg(F.round(F.sum(F.col("wa") * F.col("wb")), COSINE_DECIMALS).alias("cosine"))
    )
    return scored.where(F.col("cosine") > threshold).select("a", "b", "cosine")


def verify_pairs(pairs: DataFrame, threshold: float = 80) -> DataFrame:
    """Keep pairs whose token-sort ratio 200 * LCS / (len_a + len_b) is strictly above
    ``threshold`` (compared in integers when the threshold is 80: 5 * LCS > 2 * total)."""
    s, t = token_sort(F.col("a")), token_sort(F.col("b"))
    total = F.length(s) + F.length(t)
    scored = pairs.withColumn("_lcs", token_sort_lcs(F.col("a"), F.col("b"))).withColumn("_total", total)
    ratio = F.when(F.col("_total") > 0, F.lit(200.0) * F.col("_lcs") / F.col("_total")).otherwise(F.lit(100.0))
    if threshold == 80:
        keep = (F.col("_total") == 0) | (F.lit(5) * F.col("_lcs") > F.lit(2) * F.col("_total"))
    else:
        keep = ratio > threshold
    return scored.withColumn("ratio", ratio).where(keep).drop("_lcs", "_total")


def name_priority(c: Column) -> Column:
    """Clustering priority of a name: shorter first, then by code points."""
    return F.struct(F.length(c).alias("len"), c.alias("name"))


def leader_cluster(names: DataFrame, col: str, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Greedy leader clustering: in priority order, an unclaimed name becomes a leader and
    claims its unclaimed neighbours. Returns ``(col, leader)`` for every name.

    Parallel rounds: an undecided name with no undecided neighbour of higher priority becomes a
    leader; its undecided neighbours are decided as members. The state is checkpointed every
    round. When no name is undecided, each member joins its highest-priority adjacent leader.
    Not transitive: in a chain A-B-C, A claims B and C leads itself.
    """
    e = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    e = e.checkpoint(eager=True)
    undecided = e.select(F.col("u").alias("n")).distinct().checkpoint(eager=True)
    leaders = None
    rounds = 0
    while undecided.count() > 0:
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"leader clustering did not settle within {max_rounds} rounds")
        live = (
            e.join(undecided.select(F.col("n").alias("u")), "u", "left_semi")
            .join(undecided.select(F.col("n").alias("v")), "v", "left_semi")
        )
        blocked = live.where(name_priority(F.col("v")) < name_priority(F.col("u"))).select(
            F.col("u").alias("n")
        ).distinct()
        new_leaders = undecided.join(blocked, "n", "left_anti").checkpoint(eager=True)
        covered = live.join(new_leaders.select(F.col("n").alias("v")), "v", "left_semi").select(
            F.col("u").alias("n")
        ).distinct()
        undecided = undecided.join(new_leaders, "n", "left_anti").join(covered, "n", "left_anti").checkpoint(eager=True)
        leaders = new_leaders if leaders is None else leaders.unionByName(new_leaders).checkpoint(eager=True)
    spark = names.sparkSession
    if leaders is None:
        leaders = spark.createDataFrame([], "n string")
    members = (
        e.join(leaders.select(F.col("n").alias("v")), "v", "left_semi")
        .join(leaders.select(F.col("n").alias("u")), "u", "left_anti")
        .groupBy("u")
        .agg(F.min(name_priority(F.col("v"))).alias("_lead"))
        .select(F.col("u").alias(col), F.col("_lead.name").alias("leader"))
    )
    all_names = names.select(col).distinct()
    return (
        all_names.join(members, col, "left")
        .select(col, F.coalesce(F.col("leader"), F.col(col)).alias("leader"))
    )
