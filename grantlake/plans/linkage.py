"""Link institutions to the outside college catalogue and to patent assignees.

Institutions are the keys of the funding summary (trimmed UEI or raw name)
with their usual name. The catalogue is a lookup, so each institution is
searched in all of it, block by block, and takes the most similar entry: by
shared 3-grams, or by the cosine of name vectors. Patent assignees grow like
the institutions do, so they meet in a similarity join instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.similarity import (
    best_match,
    edit_score,
    encode_with,
    hashed_ngram_vectors,
    match_key,
    most_alike,
    name_sets,
    nearest_sets,
    similar_names,
)
from grantlake.plans.institutions import summarize_institutions
from grantlake.sources.landing import read_awards
from grantlake.sources.storage import shared_dir
from grantlake.sources.tables import read_table

EMBEDDING_MATCH = 0.99
# Assignee names are linked by edit score; pairs that share fewer 3-grams than this aren't scored.
ASSIGNEE_SIMILARITY = 0.6
ASSIGNEE_SCORE = 85.0
# Catalogue names in a block, which an index searches.
INDEXED_ROWS = 10_000


# Award fields the institution names are built from.
NAME_FIELDS = ["Institution_OrgUEINum", "Institution_Name", "AwardAmount"]


def institution_names(awards: DataFrame) -> DataFrame:
    """``(id, name)``: each institution key with its most frequent clean name.

    The similarity joins read this table in several branches of one plan,
    so it is written once to the shared checkpoint folder (one row per
    institution) and the award documents are parsed once, not per branch.
    """
    shared_dir(awards.sparkSession)
    names = summarize_institutions(awards).select(
        F.col("Institution_OrgUEINum_C").alias("id"), F.col("Institution_Name_C").alias("name")
    )
    return names.checkpoint(eager=True)


def catalogue_names(scorecard: DataFrame) -> DataFrame:
    """``(id, name)`` of the catalogue: UNITID and institution name."""
    return scorecard.select(F.col("UNITID").alias("id"), F.col("INSTNM").alias("name"))


def _tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = read_table(spark, data_dir, "research_tiers")
    per = tiers.groupBy(F.col("Institution_OrgUEINum").alias("_uei")).agg(F.min("Research").alias("Research"))
    return per


def fuzzy_crosswalk(institutions: DataFrame, scorecard: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each institution key with its best catalogue entry and research tier.

    The best entry has the most similar set of 3-grams (``similarity``, 0 to
    1); ``score`` (0 to 100) is the edit-distance ratio of the two names. Every
    institution with a name gets an entry, so a caller picks the limit.
    """
    best = most_alike(name_sets(institutions), name_sets(catalogue_names(scorecard)), nearest_sets, entry_rows=INDEXED_ROWS)
    out = (
        institutions.join(best, "id", "left")
        .join(scorecard, F.col("match_id") == scorecard["UNITID"], "left")
        .join(tiers, F.col("id") == F.col("_uei"), "left")
        .withColumns({"_name": match_key(F.col("name")), "_entry": match_key(F.col("INSTNM"))})
    )
    return out.select(
        F.col("id").alias("institution_key"),
        F.col("name").alias("Institution_Name"),
        "UNITID", "INSTNM", "OPEID", "OPEID6", "CITY", "STABBR",
        F.col("likeness").alias("similarity"),
        edit_score("_name", "_entry").alias("score"),
        "Research",
    )


def link_institutions_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk from institution key to catalogue id by fuzzy name similarity."""
    return fuzzy_crosswalk(
        institution_names(read_awards(spark, data_dir, NAME_FIELDS)), read_table(spark, data_dir, "scorecard"), _tiers(spark, data_dir)
    )


def vectors(names: DataFrame, load_model: Callable[[], object] | None = None, dim: int | None = None) -> DataFrame:
    """Name vectors from ``load_model`` when given, else hashed 3-grams."""
    if load_model is None:
        return hashed_ngram_vectors(names)
    return encode_with(names, load_model, dim)


def embedding_crosswalk(
    institutions: DataFrame, scorecard: DataFrame, load_model: Callable[[], object] | None = None, dim: int | None = None
) -> DataFrame:
    """Each institution's nearest catalogue name by cosine similarity; Match
    is 1 at ``EMBEDDING_MATCH`` or more, else null."""
    values = lambda names: vectors(names, load_model, dim).withColumnRenamed("vector", "value")
    nearest = most_alike(values(institutions), values(catalogue_names(scorecard)), entry_rows=INDEXED_ROWS)
    out = institutions.join(nearest, "id", "left").join(scorecard, F.col("match_id") == scorecard["UNITID"], "left")
    return out.select(
        F.col("id").alias("institution_key"),
        F.col("name").alias("Institution_Name"),
        "UNITID",
        "INSTNM",
        F.round("likeness", 6).alias("cosine"),
        F.when(F.col("likeness") >= F.lit(EMBEDDING_MATCH), F.lit(1)).alias("Match"),
    )


def link_institutions_embedding(
    spark: SparkSession, data_dir: str, load_model: Callable[[], object] | None = None, dim: int | None = None
) -> DataFrame:
    """Crosswalk from institution names to catalogue names by similarity of
    their embeddings, from a sentence model of ``dim`` dimensions when given."""
    names = institution_names(read_awards(spark, data_dir, NAME_FIELDS))
    return embedding_crosswalk(names, read_table(spark, data_dir, "scorecard"), load_model, dim)


def name_embeddings(
    spark: SparkSession, data_dir: str, load_model: Callable[[], object] | None = None, dim: int | None = None
) -> DataFrame:
    """A vector for each distinct institution and catalogue name, from a
    sentence model of ``dim`` dimensions when given."""
    inst = read_awards(spark, data_dir, ["Institution_Name"]).select(F.lit("institution").alias("kind"), F.col("Institution_Name").alias("name"))
    cat = read_table(spark, data_dir, "scorecard").select(F.lit("catalogue").alias("kind"), F.col("INSTNM").alias("name"))
    names = inst.unionByName(cat).where("name is not null").distinct()
    found = vectors(names.select(F.struct("kind", "name").alias("id"), "name"), load_model, dim)
    return found.select("id.kind", "id.name", "vector")


def assignee_matches(
    patents: DataFrame, institutions: DataFrame, similarity: float = ASSIGNEE_SIMILARITY, score: float = ASSIGNEE_SCORE
) -> DataFrame:
    """Patents per funded institution, by the names of their assignees.

    Each assignee name links to the institution with the best edit-distance
    score of at least ``score`` (0 to 100), so that a wrong letter in a short
    name loses no link. Both sides grow, so only pairs whose 3-gram sets are at
    least ``similarity`` alike are scored. Returns ``institution_key``,
    ``Institution_Name``, ``patents`` (distinct ids), ``assignee_names`` and
    ``lowest_score``, the edit-distance score of the least certain link.
    """
    # Spellings that fold to one name are compared once.
    named = patents.select("patent_id", "ee_name", match_key(F.col("ee_name")).alias("lid"))
    assignees = named.select(F.col("lid").alias("id"), F.col("lid").alias("name")).where("id is not null").distinct()
    best = best_match(similar_names(assignees, institutions, similarity).where(F.col("score") >= score))
    per = named.join(best, "lid").groupBy(F.col("rid").alias("id")).agg(
        F.count_distinct("patent_id").alias("patents"), F.count_distinct("ee_name").alias("assignee_names"), F.min("score").alias("lowest_score")
    )
    return per.join(institutions, "id").select(
        F.col("id").alias("institution_key"), F.col("name").alias("Institution_Name"), "patents", "assignee_names", "lowest_score"
    )


def patent_assignee_institution_match(
    spark: SparkSession, data_dir: str, similarity: float = ASSIGNEE_SIMILARITY, score: float = ASSIGNEE_SCORE
) -> DataFrame:
    """Patents per funded institution, linking assignee names by fuzzy similarity."""
    names = institution_names(read_awards(spark, data_dir, NAME_FIELDS))
    return assignee_matches(read_table(spark, data_dir, "patent_assignees"), names, similarity, score)
