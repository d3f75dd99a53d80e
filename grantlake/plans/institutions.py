"""Institution reports over the current awards (one row per award id).

The institution key is the trimmed UEI, or the raw institution name when
the UEI is null or blank. One institution holds about a tenth of all
awards, so every per-institution result is a grouped aggregation (combined
map-side before the shuffle), and joins of such results back to award rows
spread the rows of heavy institutions over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.columns import (
    is_blank,
    location,
    normalize_name,
    pad5,
    squash_name,
    strip,
    to_money,
    zip_pad,
    zip_prefix,
)
from grantlake.operators.graph import bipartite_components
from grantlake.operators.lookup import is_member, one_per_key
from grantlake.sources.landing import read_awards
from grantlake.sources.storage import job_dir, shared_dir
from grantlake.sources.tables import read_table


# Award columns the institution key is built from.
KEY_FIELDS = ["Institution_OrgUEINum", "Institution_Name"]


def institution_key(uei: Column | str = "Institution_OrgUEINum", name: Column | str = "Institution_Name") -> Column:
    """Trimmed UEI, or the raw name when the UEI is null or blank."""
    uei = F.col(uei) if isinstance(uei, str) else uei
    name = F.col(name) if isinstance(name, str) else name
    return F.when(is_blank(uei), name).otherwise(strip(uei))


def summarize_institutions(awards: DataFrame) -> DataFrame:
    """Per institution key: Sum and Count of amounts that parse as money
    (Sum 0 when none) and the most frequent clean name (trimmed name, or the
    key when blank; ties to the smallest). Ordered by Sum descending."""
    keyed = awards.select(
        institution_key().alias("key"),
        F.col("Institution_Name"),
        to_money("AwardAmount").alias("amount"),
    ).where(F.col("key").isNotNull())
    keyed = keyed.withColumn("clean", F.when(is_blank("Institution_Name"), F.col("key")).otherwise(strip("Institution_Name")))
    # One pass over the awards: partial sums per (key, clean name), then per key.
    per_name = keyed.groupBy("key", "clean").agg(
        F.count("*").alias("n"), F.sum("amount").alias("s"), F.count("amount").alias("c")
    )
    return (
        per_name.groupBy("key")
        .agg(
            F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(18,2)").alias("Sum"),
            F.sum("c").cast("bigint").alias("Count"),
            F.min(F.struct((-F.col("n")).alias("n"), F.col("clean").alias("v"))).getField("v").alias("name"),
        )
        .select(
            F.col("key").alias("Institution_OrgUEINum_C"),
            "Sum",
            "Count",
            F.col("name").alias("Institution_Name_C"),
        )
        .orderBy(F.col("Sum").desc(), F.col("Institution_OrgUEINum_C"))
    )


def institution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding per institution: total, count of numeric amounts and usual name."""
    return summarize_institutions(read_awards(spark, data_dir, KEY_FIELDS + ["AwardAmount"]))


def top_institutions(awards: DataFrame, k: int = 10) -> DataFrame:
    """Per award year, the ``k`` institutions with the largest total
    numeric amount (ties by key). The per-year ranking runs on per-(year,
    key) totals, and Spark keeps only the top ``k`` per task before the
    shuffle (window group limit)."""
    totals = (
        awards.select("Year", institution_key().alias("institution_key"), to_money("AwardAmount").alias("amount"))
        .where(F.col("institution_key").isNotNull())
        .groupBy("Year", "institution_key")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("total"), F.count("*").alias("awards"))
    )
    w = Window.partitionBy("Year").orderBy(F.col("total").desc_nulls_last(), F.col("institution_key"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("Year", F.col("rank").cast("int").alias("rank"), "institution_key", "total", "awards")


def top_institutions_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` institutions by total award amount in each award year."""
    return top_institutions(read_awards(spark, data_dir, KEY_FIELDS + ["AwardAmount"]), k)


def _tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = read_table(spark, data_dir, "research_tiers").select(
        F.col("Institution_OrgUEINum").alias("_uei"), F.col("Research")
    )
    # The sheet is unique by UEI; keep one row per UEI all the same.
    return one_per_key(tiers, ["_uei"], ["Research"])


def research_tier_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research tier and award count per institution key."""
    counts = (
        read_awards(spark, data_dir, KEY_FIELDS)
        .select(institution_key().alias("institution_key"))
        .where(F.col("institution_key").isNotNull())
        .groupBy("institution_key")
        .agg(F.count("*").alias("awards"))
    )
    tiers = _tiers(spark, data_dir)
    out = counts.join(tiers, counts["institution_key"] == tiers["_uei"], "left")
    return out.select("institution_key", "Research", "awards")


def institution_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (UEI, name, tier) of tiered institutions, sorted by name."""
    awards = read_awards(spark, data_dir, KEY_FIELDS).select(
        strip("Institution_OrgUEINum").alias("Institution_OrgUEINum"),
        strip("Institution_Name").alias("Institution_Name"),
    ).distinct()
    tiers = _tiers(spark, data_dir)
    out = awards.join(tiers, awards["Institution_OrgUEINum"] == tiers["_uei"])
    return (
        out.select("Institution_OrgUEINum", "Institution_Name", "Research")
        .where(F.col("Research").isNotNull())
        .distinct()
        .orderBy(F.col("Institution_Name").asc_nulls_first(), "Institution_OrgUEINum")
    )


def uei_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UEIs that appear under two or more distinct names, one row per name."""
    pairs = (
        read_awards(spark, data_dir, KEY_FIELDS)
        .select(strip("Institution_OrgUEINum").alias("uei"), F.col("Institution_Name").alias("name"))
        .where((F.col("uei") != "") & F.col("name").isNotNull())
        .groupBy("uei", "name")
        .agg(F.count("*").alias("awards"))
    )
    names = pairs.groupBy("uei").agg(F.count("*").alias("names")).where(F.col("names") >= 2)
    return pairs.join(names, "uei").select("uei", "name", "awards", "names")


def unique_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct institution (city, state) pairs with award counts."""
    return (
        read_awards(spark, data_dir, ["Institution_City", "Institution_State"])
        .groupBy(F.col("Institution_City").alias("city"), F.col("Institution_State").alias("state"))
        .agg(F.count("*").alias("awards"))
        .select("city", "state", location("city", "state").alias("location"), "awards")
    )


def zip_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards per exact institution ZIP text, most frequent first."""
    return (
        read_awards(spark, data_dir, ["Institution_Zip"])
        .where(F.col("Institution_Zip").isNotNull())
        .groupBy(F.col("Institution_Zip").alias("zip"))
        .agg(F.count("*").alias("awards"))
        .orderBy(F.col("awards").desc(), "zip")
    )


ADDRESS_FIELDS = [
    ("Institution_City", "Institution_City_C"),
    ("Institution_State", "Institution_State_C"),
    ("Institution_Zip", "Institution_Zip_C"),
]


def heavy_groups(rows: DataFrame, group: str) -> DataFrame:
    """Groups that hold over a quarter of an even task's share of ``rows``,
    with the number of ``_slices``, each an eighth of a share, to cut them into.

    However many rows there are, at most four groups per shuffle partition can
    be so large. ``rows`` is read twice and should be a stored table.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = rows.count() / tasks
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.count("*").alias("_n"))
    return sizes.where(F.col("_n") > F.lit(share / 4)).select(group, F.ceil(F.col("_n") * 8 / F.lit(share or 1.0)).cast("int").alias("_slices"))


def fill_from_group(df: DataFrame, group: str, fields: list[str], heavy: DataFrame, key: str = "AwardID") -> DataFrame:
    """Fill nulls of the string ``fields`` with the most frequent non-null
    value of the same field among rows of the same ``group`` (ties to the
    smallest value; null groups fill nothing).

    All fields are unpivoted and counted in one aggregation per (group,
    field, value), combined map-side, then reduced to the best value per
    group. The rows of the groups that ``heavy_groups`` found, and those
    without a group, are spread over slices by the hash of their ``key`` for
    the join with these values, so that no task gets a whole heavy group.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    long = (
        df.where(F.col(group).isNotNull())
        .select(group, F.inline(pairs))
        .where(F.col("value").isNotNull())
    )
    counts = long.groupBy(group, "field", "value").agg(F.count("*").alias("_n"))
    best = counts.groupBy(group).agg(
        *[
            F.min(F.when(F.col("field") == f, F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v"))))
            .getField("v")
            .alias(f"_mode_{f}")
            for f in fields
        ]
    )
    # The table of heavy groups has a proven bound: a few per shuffle partition.
    slices = F.coalesce("_slices", F.lit(1))
    best = best.join(F.broadcast(heavy), group, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.pmod(F.xxhash64(key), F.when(F.col(group).isNull(), F.lit(8 * tasks)).otherwise(slices)).cast("int")
    rows = df.join(F.broadcast(heavy), group, "left").withColumn("_slice", place).drop("_slices")
    out = rows.join(best.drop("_slices"), [group, "_slice"], "left").drop("_slice")
    for f in fields:
        out = out.withColumn(f, F.coalesce(F.col(f), F.col(f"_mode_{f}"))).drop(f"_mode_{f}")
    return out


def fill_addresses(df: DataFrame, awards: DataFrame, fields: list[str]) -> DataFrame:
    """``df`` with its ``fields`` filled in two passes: among awards of the
    same trimmed, non-blank UEI, then of the same institution name.

    ``{field}_uei`` keeps each value as the first pass left it. ``df`` has a row
    per award of the stored table ``awards``, in which the heavy institutions
    are looked up.
    """
    uei = F.when(~is_blank("Institution_OrgUEINum"), strip("Institution_OrgUEINum"))
    keyed = awards.select("Institution_Name", uei.alias("_uei"))
    first = fill_from_group(df.withColumn("_uei", uei), "_uei", fields, heavy_groups(keyed, "_uei")).drop("_uei")
    first = first.withColumns({f"{f}_uei": F.col(f) for f in fields})
    return fill_from_group(first, "Institution_Name", fields, heavy_groups(keyed, "Institution_Name"))


def impute_addresses(awards: DataFrame) -> DataFrame:
    """City, state and ZIP of each of the stored ``awards``, gaps filled in two passes."""
    filled = fill_addresses(awards, awards, [f for f, _ in ADDRESS_FIELDS])
    return filled.select("AwardID", *[F.col(f).alias(c) for f, c in ADDRESS_FIELDS])


def address_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution city, state and ZIP with gaps filled from the same UEI, then name."""
    shared_dir(spark)
    # Kept, as the awards and their fill values are read from it.
    return impute_addresses(read_awards(spark, data_dir, KEY_FIELDS + [f for f, _ in ADDRESS_FIELDS]).checkpoint())


# Address fields of an award: its institution's and the place of performance's.
ALL_ADDRESS_FIELDS = [
    "Institution_City", "Institution_State", "Institution_Zip", "Institution_Country", "Institution_StreetAddress1",
    "Performance_Institution_City", "Performance_Institution_State", "Performance_Institution_Zip",
    "Performance_Institution_StreetAddress",
]


def complete_addresses(awards: DataFrame) -> DataFrame:
    """``AwardID`` of the stored ``awards`` and, for each of ``ALL_ADDRESS_FIELDS``, the raw value, the
    completed one (``_C``) and the step that filled it (``_by``: ``uei``,
    ``name``, or null if nothing did)."""
    raw = awards.withColumns({f"{f}_raw": F.col(f) for f in ALL_ADDRESS_FIELDS})
    both = fill_addresses(raw, awards, ALL_ADDRESS_FIELDS)
    columns = []
    for f in ALL_ADDRESS_FIELDS:
        step = F.when(F.col(f"{f}_raw").isNotNull() | F.col(f).isNull(), None).when(F.col(f"{f}_uei").isNotNull(), "uei").otherwise("name")
        columns += [F.col(f"{f}_raw").alias(f), F.col(f).alias(f"{f}_C"), step.alias(f"{f}_by")]
    return both.select("AwardID", *columns)


def address_gaps(completed: DataFrame) -> DataFrame:
    """Per address field of ``complete_addresses``: gaps at first, closed by each step, and left."""
    counts = completed.agg(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.count_if(F.col(f).isNull()).alias("missing"),
                F.count_if(F.col(f"{f}_by") == "uei").alias("filled_by_uei"),
                F.count_if(F.col(f"{f}_by") == "name").alias("filled_by_name"),
                F.count_if(F.col(f"{f}_C").isNull()).alias("left"),
            ).alias(f)
            for f in ALL_ADDRESS_FIELDS
        ]
    )
    return counts.select(F.inline(F.array(*ALL_ADDRESS_FIELDS)))


def address_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every award with its completed address fields, and count the gaps that each step closed."""
    folder = job_dir(spark, "addresses")
    complete_addresses(read_awards(spark, data_dir, KEY_FIELDS + ALL_ADDRESS_FIELDS).checkpoint()).write.parquet(folder)
    return address_gaps(spark.read.parquet(folder))


def correct_city_state(awards: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add Institution_City_C / Institution_State_C from the correction sheet
    keyed by (exact name, lower city, lower state), else the lower-cased
    originals. A repeated key applies its greatest correction."""
    sheet = corrections.select(
        F.col("Institution_Name").alias("_n"),
        F.lower("Institution_City").alias("_c"),
        F.lower("Institution_State").alias("_s"),
        "Corrected_City",
        "Corrected_State",
    )
    sheet = one_per_key(sheet, ["_n", "_c", "_s"], ["Corrected_City", "Corrected_State"]).withColumn("_hit", F.lit(True))
    cond = (
        (F.col("Institution_Name") == F.col("_n"))
        & (F.lower("Institution_City") == F.col("_c"))
        & (F.lower("Institution_State") == F.col("_s"))
    )
    out = awards.join(sheet, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.withColumn(
        "Institution_City_C", F.when(hit, F.col("Corrected_City")).otherwise(F.lower("Institution_City"))
    ).withColumn(
        "Institution_State_C", F.when(hit, F.col("Corrected_State")).otherwise(F.lower("Institution_State"))
    ).drop("_n", "_c", "_s", "_hit", "Corrected_City", "Corrected_State")


def city_state_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected institution city and state per award."""
    out = correct_city_state(read_awards(spark, data_dir, ["Institution_Name", "Institution_City", "Institution_State"]), read_table(spark, data_dir, "corrections"))
    return out.select("AwardID", "Institution_City_C", "Institution_State_C")


def check_zips(awards: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Add zip5, zip_padded and valid (padded zip5 is a listed postal code)."""
    codes = postal_codes.select(pad5("ZipCode").alias("_code"))
    out = awards.withColumn("zip5", zip_prefix("Institution_Zip")).withColumn("zip_padded", zip_pad("Institution_Zip"))
    return is_member(out, pad5("zip5"), codes, "_code", "valid")


def zip_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution ZIPs normalised two ways and checked against the postal list."""
    out = check_zips(read_awards(spark, data_dir, ["Institution_Zip"]), read_table(spark, data_dir, "postal_codes"))
    return out.select("AwardID", "Institution_Zip", "zip5", "zip_padded", "valid")


def valid_zip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many awards, and what share, have a valid institution ZIP."""
    out = check_zips(read_awards(spark, data_dir, ["Institution_Zip"]), read_table(spark, data_dir, "postal_codes"))
    return out.agg(F.count("*").alias("awards"), F.count_if("valid").alias("valid_count")).select(
        "awards", "valid_count", F.try_divide(F.col("valid_count").cast("double"), F.col("awards")).alias("valid_share")
    )


def assign_hubs(awards: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``hub``: the smallest hub whose roster name (alias when given)
    matches the normalised institution name; 'NOHUB' when none; null for a
    null or blank name."""
    members = roster.select(
        normalize_name(F.coalesce(F.col("alias"), F.col("name"))).alias("_key"), F.col("hub").alias("_hub")
    ).where(F.col("_key").isNotNull())
    members = members.groupBy("_key").agg(F.min("_hub").alias("_hub"))
    out = awards.join(members, normalize_name("Institution_Name") == F.col("_key"), "left")
    hub = F.when(is_blank("Institution_Name"), F.lit(None).cast("string")).otherwise(F.coalesce(F.col("_hub"), F.lit("NOHUB")))
    return out.withColumn("hub", hub).drop("_key", "_hub")


def hub_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional hub of each award's institution."""
    out = assign_hubs(read_awards(spark, data_dir, ["Institution_Name"]), read_table(spark, data_dir, "hub_roster"))
    return out.select("AwardID", "Institution_Name", "hub")


def catalogue_zip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries sharing each institution key's five-digit ZIP and state."""
    keys = (
        read_awards(spark, data_dir, [*KEY_FIELDS, "Institution_Zip", "Institution_State"])
        .select(
            institution_key().alias("institution_key"),
            pad5(zip_prefix("Institution_Zip")).alias("zip5"),
            F.upper(strip("Institution_State")).alias("state"),
        )
        .where(F.col("institution_key").isNotNull())
        .distinct()
    )
    cat = read_table(spark, data_dir, "scorecard").select(
        pad5(F.substring_index("ZIP", "-", 1)).alias("_zip"), F.col("STABBR").alias("_state"), "UNITID", "INSTNM"
    )
    matched = keys.join(cat, (F.col("zip5") == F.col("_zip")) & (F.col("state") == F.col("_state"))).select(
        "institution_key", "zip5", "state", "UNITID", "INSTNM"
    )
    # Keys without any agreeing entry are listed once per ZIP and state seen, with no entry.
    unmatched = keys.join(matched.select("institution_key"), "institution_key", "left_anti").select(
        "institution_key", "zip5", "state", F.lit(None).cast("bigint").alias("UNITID"), F.lit(None).cast("string").alias("INSTNM")
    )
    return matched.distinct().unionByName(unmatched)


def entity_clusters(awards: DataFrame) -> DataFrame:
    """UEIs and normalised names grouped into entities (connected through
    shared awards). entity: smallest UEI of the component, or the name
    itself when the component has no UEI; size: UEIs in the component."""
    nodes = awards.select(
        F.when(~is_blank("Institution_OrgUEINum"), strip("Institution_OrgUEINum")).alias("uei"),
        F.when(~is_blank("Institution_Name"), squash_name("Institution_Name")).alias("name"),
    )
    edges = nodes.where(F.col("uei").isNotNull() & F.col("name").isNotNull())
    uei_labels, name_labels = bipartite_components(edges, "uei", "name")
    all_ueis = nodes.where(F.col("uei").isNotNull()).select(F.col("uei").alias("node")).distinct()
    all_names = nodes.where(F.col("name").isNotNull()).select(F.col("name").alias("node")).distinct()
    ueis = all_ueis.join(uei_labels, "node", "left").select(
        F.lit("uei").alias("kind"), F.col("node").alias("value"), F.coalesce("label", "node").alias("entity"),
        F.lit(True).alias("_is_uei"),
    )
    names = all_names.join(name_labels, "node", "left").select(
        F.lit("name").alias("kind"), F.col("node").alias("value"), F.coalesce("label", "node").alias("entity"),
        F.lit(False).alias("_is_uei"),
    )
    allnodes = ueis.unionByName(names)
    sizes = allnodes.groupBy("entity").agg(F.count_if("_is_uei").alias("size"))
    return allnodes.join(sizes, "entity").select("kind", "value", "entity", "size")


def institution_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution entities: UEIs and names linked through awards, transitively."""
    return entity_clusters(read_awards(spark, data_dir, KEY_FIELDS))
