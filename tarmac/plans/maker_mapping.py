"""Manufacturer-name mapping: every raw maker spelling of both registries to one canonical name.

Keyword rules resolve most names; the unresolved tail is reduced to base names, compared by
character n-gram TF-IDF cosine (exact similarity join), verified by token-sort ratio and
clustered around the shortest names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.names import match_keywords, strip_company_suffixes
from tarmac.functions.text import strip_whitespace
from tarmac.operators.dimensional import union_all, union_distinct
from tarmac.operators.similarity import char_tfidf, leader_cluster, similarity_join, verify_pairs

COSINE_THRESHOLD = 0.80
RATIO_THRESHOLD = 80
MAPPING_SCHEMA = "MFR_RAW string, MFR_CLEAN string"


def maker_name_corpus(raw_faa: DataFrame, raw_db: DataFrame) -> DataFrame:
    """Distinct ``upper(strip(name))`` over registry maker names (the open database's full name,
    else its maker code); NULL and missing-value tokens are left out."""
    faa = raw_faa.select(F.col("MFR").alias("x"))
    db = raw_db.select(F.coalesce(F.col("manufacturername"), F.col("manufacturericao")).alias("x"))
    names = union_distinct(
        *[d.where(F.col("x").isNotNull()).select(F.upper(strip_whitespace(F.col("x"))).alias("MFR_RAW")) for d in (faa, db)]
    )
    return names


def maker_keyword_matches(corpus: DataFrame) -> DataFrame:
    """Each corpus name with the label of the first keyword rule it matches (NULL if none)."""
    return corpus.select("MFR_RAW", match_keywords(F.col("MFR_RAW")).alias("label"))


def maker_base_names(matches: DataFrame) -> DataFrame:
    """Base names of the unresolved names: legal suffixes and punctuation stripped."""
    return matches.where(F.col("label").isNull()).select(
        "MFR_RAW", strip_company_suffixes(F.col("MFR_RAW")).alias("base")
    )


@dataclass
class MakerResolution:
    """All intermediate tables of one mapping build (lazy DataFrames)."""

    corpus: DataFrame
    matches: DataFrame
    bases: DataFrame
    tfidf: DataFrame
    similar: DataFrame
    verified: DataFrame
    leaders: DataFrame
    mapping: DataFrame


def resolve_makers(raw_faa: DataFrame, raw_db: DataFrame, cosine_threshold: float = COSINE_THRESHOLD,
                   ratio_threshold: float = RATIO_THRESHOLD, upto: str = "mapping") -> MakerResolution:
    """Build the mapping and its intermediate tables.

    ``upto`` stops early (``tfidf``, ``similar``, ``verified``) for callers that only need a
    prefix of the chain; later fields are then None.
    """
    corpus = maker_name_corpus(raw_faa, raw_db).checkpoint(eager=True)
    matches = maker_keyword_matches(corpus).checkpoint(eager=True)
    bases = maker_base_names(matches)
    base_values = bases.select("base").distinct().checkpoint(eager=True)
    vectors = char_tfidf(base_values, "base").checkpoint(eager=True)
    tfidf = vectors.select("base", "gram", "weight")
    res = MakerResolution(corpus, matches, bases, tfidf, None, None, None, None)
    if upto == "tfidf":
        return res
    res.similar = similarity_join(vectors, "base", cosine_threshold).checkpoint(eager=True)
    if upto == "similar":
        return res
    res.verified = verify_pairs(res.similar, ratio_threshold).checkpoint(eager=True)
    if upto == "verified":
        return res
    res.leaders = leader_cluster(base_values, "base", res.verified).checkpoint(eager=True)
    resolved = matches.where(F.col("label").isNotNull()).select("MFR_RAW", F.col("label").alias("MFR_CLEAN"))
    tail = bases.join(res.leaders, "base", "left").select(
        "MFR_RAW", F.coalesce(F.col("leader"), F.col("base")).alias("MFR_CLEAN")
    )
    res.mapping = union_all(resolved, tail)
    return res


def build_maker_mapping(raw_faa: DataFrame, raw_db: DataFrame) -> DataFrame:
    """``(MFR_RAW, MFR_CLEAN)``, one row per corpus name; MFR_CLEAN is never NULL."""
    return resolve_makers(raw_faa, raw_db).mapping


def maker_mapping_stats(mapping: DataFrame, matches: DataFrame) -> DataFrame:
    """Counts of raw names, rule-resolved names, unresolved names and distinct canonical names."""
    labelled = mapping.join(matches.select("MFR_RAW", "label"), "MFR_RAW", "left")
    return labelled.agg(
        F.count(F.lit(1)).alias("raw_names"),
        F.count_if(F.col("label").isNotNull()).alias("rule_resolved"),
        F.count_if(F.col("label").isNull()).alias("tail_names"),
        F.count_distinct(F.col("MFR_CLEAN")).alias("canonical_names"),
    )
