"""District services jobs: schools, hospitals, metro entrances, rent prices.

The raw sources are validated and rolled up per district before any join, so
every join in the profile meets only small per-district (or per-postcode)
aggregates, whatever the size of the school register or the open-data feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import fold_accents, integer_text, name_key, strip_ws, decimal_comma_number
from tessera.operators.keyed import assign_ids, insert_with_parent, pick_per_key
from tessera.operators.spatial import assign_polygon
from tessera.sources.html import cell, first_table_rows
from tessera.sources.tables import read_table
from tessera.sources.versions import StoredTable, open_table

NO_DISTRICT = "Sin distrito"
NO_FUNDING = "No especificado"
# The three canonical school regimes.
REGIMES = ("PÚBLICO", "PRIVADO", "CONCERTADO")


# ---------------------------------------------------------------- bridge ---

def postcode_bridge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the bridge table: distinct (postcode, district_id) pairs from each district's list."""
    stored = open_table(spark, table, "postcode_bridge")
    stored.replace(bridge_from(read_table(spark, root, "districts")))
    return stored.read()


def bridge_from(districts: DataFrame) -> DataFrame:
    return (districts.select(F.explode("postcodes").alias("postcode"), "district_id")
            .distinct())


# --------------------------------------------------------------- schools ---

def split_school_register(schools: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate school rows and keep the current row per school.

    Returns ``(clean, rejects)``.  A row needs a name and a postcode that are
    non-empty after trimming; rejects keep the original values and a
    ``reason``.  Of accepted rows the latest ``loaded_at`` wins per school,
    ties going to the greatest (name, postcode, regime).
    """
    name_t = strip_ws("name")
    post_t = strip_ws("postcode")
    reason = (F.when(F.col("name").isNull() | (name_t == ""), F.lit("missing_name"))
              .when(F.col("postcode").isNull() | (post_t == ""), F.lit("missing_postcode")))
    tagged = schools.withColumn("reason", reason)
    rejects = tagged.where(F.col("reason").isNotNull())
    accepted = (tagged.where(F.col("reason").isNull())
                .select("school_id", name_t.alias("name"), post_t.alias("postcode"), "regime", "loaded_at"))
    clean = pick_per_key(accepted, ["school_id"], ["loaded_at", "name", "postcode", "regime"], latest=True)
    return clean, rejects


def school_register_clean(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replace the school table by the current, validated row per school; the other rows go to ``<table>/rejects``."""
    stored = open_table(spark, table, "schools")
    clean, rejects = split_school_register(read_table(spark, root, "schools"))
    StoredTable(spark, f"{stored.path}/rejects").replace(rejects)
    stored.replace(clean)
    return stored.read()


def school_register_rejects(spark: SparkSession, root: str) -> DataFrame:
    """School rows that fail validation, with the reason."""
    return split_school_register(read_table(spark, root, "schools"))[1]


def school_first_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Insert-ignore load of the register, batches applied by ``loaded_at``.

    Applying insert-ignore batches in ascending order keeps, per key, the
    first row of the earliest batch; that closed form is one partial hash
    aggregate instead of one job per batch.
    """
    stored = open_table(spark, table, "schools")
    stored.insert_ignore(read_table(spark, root, "schools"), ["school_id"], ["loaded_at", "name", "postcode", "regime"])
    return stored.read()


def school_latest_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert load of the register: the latest row per school replaces the stored one."""
    stored = open_table(spark, table, "schools")
    stored.upsert(read_table(spark, root, "schools"), ["school_id"], ["loaded_at", "name", "postcode", "regime"])
    return stored.read()


def split_school_parents(schools: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Schools whose trimmed postcode is a district postcode, and orphans."""
    parents = districts.select(F.explode("postcodes").alias("postcode"))
    accepted, orphans = insert_with_parent(schools, parents, strip_ws("postcode"), "postcode")
    accepted = accepted.withColumn("postcode", F.col("_fk")).drop("_fk")
    return accepted.select(*schools.columns), orphans.drop("_fk")


def school_postcode_parent_check(spark: SparkSession, root: str, orphans: str | None = None) -> DataFrame:
    """Accepted school rows (postcode trimmed); the others replace the table ``orphans``."""
    accepted, lost = split_school_parents(read_table(spark, root, "schools"), read_table(spark, root, "districts"))
    open_table(spark, orphans, "orphan_schools").replace(lost)
    return accepted


def school_serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """SERIAL-style ids over the clean register in (loaded_at, school_id) order."""
    return assign_ids(split_school_register(read_table(spark, root, "schools"))[0], ["loaded_at", "school_id"])


def regime_code(c: str = "regime"):
    """Canonical regime: accents and case ignored, inner spaces kept."""
    folded = fold_accents(F.upper(strip_ws(c)))
    expr = F.lit(None).cast("string")
    for canon in reversed(REGIMES):
        expr = F.when(folded == fold_accents(F.lit(canon)), F.lit(canon)).otherwise(expr)
    return expr


def school_regime_recode(spark: SparkSession, root: str) -> DataFrame:
    schools = read_table(spark, root, "schools")
    return schools.select("school_id", "loaded_at", "regime", regime_code("regime").alias("regime_code"))


def district_school_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per postcode, the clean schools there as a list sorted by school_id."""
    clean, _ = split_school_register(read_table(spark, root, "schools"))
    return (clean.groupBy("postcode")
            .agg(F.sort_array(F.collect_list(F.struct("school_id", "name", "regime"))).alias("schools"))
            .select("postcode", F.size("schools").cast("bigint").alias("count"), "schools"))


# ------------------------------------------------------------- hospitals ---

def hospital_rollup_from(places: DataFrame) -> DataFrame:
    """Per district code: hospital count, names in arrival order, and the
    distinct funding kinds in order of first appearance."""
    hosp = (places.where((F.col("dataset") == "hospitals") & (F.col("kind") == "Hospital"))
            .withColumn("district_id", integer_text("district_code"))
            .where(F.col("district_id").isNotNull())
            .withColumn("funding_kind", F.when(F.col("funding").isNull() | (F.col("funding") == ""),
                                               F.lit(NO_FUNDING)).otherwise(F.col("funding"))))
    names = hosp.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.array_sort(F.collect_list(F.struct("record_no", "name"))).alias("_names"))
    # First appearance of each funding kind, aggregated before collecting so
    # the per-district list holds each kind once.
    kinds = (hosp.groupBy("district_id", "funding_kind").agg(F.min("record_no").alias("_first"))
             .groupBy("district_id")
             .agg(F.array_sort(F.collect_list(F.struct("_first", "funding_kind"))).alias("_kinds")))
    return names.join(kinds, "district_id").select(
        "district_id", "hospitals",
        F.array_join(F.transform("_names", lambda s: s["name"]), ", ").alias("hospital_names"),
        F.array_join(F.transform("_kinds", lambda s: s["funding_kind"]), ", ").alias("funding_types"))


def hospital_rollup(spark: SparkSession, root: str) -> DataFrame:
    return hospital_rollup_from(read_table(spark, root, "places"))


def facility_district_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every hospital row with its text code read as a district id."""
    places = read_table(spark, root, "places").where(F.col("dataset") == "hospitals")
    districts = read_table(spark, root, "districts").select(
        F.col("district_id").alias("_did"), F.col("name").alias("district_name"))
    coded = places.select("record_no", "district_code", integer_text("district_code").alias("code_value"))
    joined = coded.join(districts, coded["code_value"] == districts["_did"], "left")
    return joined.select("record_no", "district_code", "code_value",
                         F.col("_did").alias("district_id"), "district_name")


# ----------------------------------------------------------------- metro ---

def entrance_districts_from(places: DataFrame, districts: DataFrame, cell: float = 0.05) -> DataFrame:
    """Each metro entrance with the first district (by id) that contains it."""
    entrances = (places.where(F.col("dataset") == "metro_entrances")
                 .select("record_no", "name", F.col("geo_point.lon").alias("longitude"),
                         F.col("geo_point.lat").alias("latitude"))
                 .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()))
    assigned = assign_polygon(entrances, "longitude", "latitude", districts, "district_id", "name", "shape",
                              cell=cell)
    return assigned.select(
        "record_no", "name", F.col("poly_ordinal").alias("district_id"),
        F.coalesce(F.col("poly_name"), F.lit(NO_DISTRICT)).alias("district_name"),
        "latitude", "longitude")


def entrance_districts(spark: SparkSession, root: str) -> DataFrame:
    return entrance_districts_from(read_table(spark, root, "places"), read_table(spark, root, "districts"))


# ---------------------------------------------------------------- prices ---

PRICE_TEXT_COLUMNS = ("price_m2_text", "change_month", "change_quarter", "change_annual", "max_price",
                      "change_percentile")


def price_change_from(pages: DataFrame) -> DataFrame:
    """District rows of each page's first HTML table, text and parsed."""
    rows = first_table_rows(pages.select("page_id", "fetched_at", "html"), "html")
    out = rows.select(
        "page_id", "fetched_at", "row_no", cell(0).alias("name"),
        *[cell(i + 1).alias(c) for i, c in enumerate(PRICE_TEXT_COLUMNS)])
    return out.select(
        "page_id", "fetched_at", "row_no", "name", name_key("name").alias("name_key"), *PRICE_TEXT_COLUMNS,
        decimal_comma_number("price_m2_text").alias("price_m2"),
        decimal_comma_number("change_annual").alias("annual_change_pct"))


def price_change_table(spark: SparkSession, root: str) -> DataFrame:
    return price_change_from(read_table(spark, root, "price_pages"))


def latest_price_rows(prices: DataFrame) -> DataFrame:
    """The newest row per district name key (latest fetch, then page id)."""
    return pick_per_key(prices.select("name_key", "fetched_at", "page_id", "row_no", "change_annual"),
                        ["name_key"], ["fetched_at", "page_id", "row_no"], latest=True)


def district_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Rent price per district and day, its change since the day before it and the day's ranking of rises."""
    return price_history_from(price_change_table(spark, root), read_table(spark, root, "districts"))


def price_history_from(prices: DataFrame, districts: DataFrame) -> DataFrame:
    """The last page of a UTC day that prices a district decides; within a page its first row does."""
    named = districts.select("district_id", "name", name_key("name").alias("name_key")).distinct()
    day = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    daily = (prices.where("price_m2 IS NOT NULL AND fetched_at IS NOT NULL").groupBy("name_key", day.alias("day"))
             .agg(F.max_by("price_m2", F.struct("fetched_at", "page_id", -F.col("row_no"))).alias("price_m2")))
    previous = F.lag("price_m2").over(Window.partitionBy("district_id").orderBy("day"))
    change = 100 * (F.col("price_m2") - F.col("previous_price_m2")) / F.nullif("previous_price_m2", F.lit(0.0))
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.round("change_pct", 6).desc_nulls_last()))
    return (daily.join(named, "name_key").withColumn("previous_price_m2", previous).withColumn("change_pct", change)
            .select("district_id", "day", "name", "price_m2", "previous_price_m2", "change_pct",
                    F.when(F.col("change_pct").isNotNull(), rank).alias("rise_rank")))


# --------------------------------------------------------------- profile ---

def profile_from(districts: DataFrame, schools: DataFrame, places: DataFrame,
                 pages: DataFrame) -> DataFrame:
    """One row per district: rent, price change, hospitals, metro, schools."""
    clean, _ = split_school_register(schools)
    bridge = bridge_from(districts)
    per_postcode = clean.groupBy("postcode").agg(
        *[F.count_if(F.col("regime") == r).alias(a)
          for r, a in zip(REGIMES, ("public_schools", "private_schools", "concerted_schools"))])
    per_district = (per_postcode.join(bridge, "postcode").groupBy("district_id")
                    .agg(*[F.sum(c).alias(c) for c in ("public_schools", "private_schools", "concerted_schools")]))
    hospitals = hospital_rollup_from(places).select("district_id", "hospitals", "funding_types")
    metro = (entrance_districts_from(places, districts).where(F.col("district_id").isNotNull())
             .groupBy("district_id").agg(F.count(F.lit(1)).alias("metro_entrances")))
    prices = latest_price_rows(price_change_from(pages)).select("name_key", F.col("change_annual").alias("annual_change"))
    base = districts.select("district_id", "name", "rent_monthly", name_key("name").alias("name_key"))
    prof = (base.join(prices, "name_key", "left")
            .join(hospitals, "district_id", "left")
            .join(metro, "district_id", "left")
            .join(per_district, "district_id", "left"))
    return prof.select(
        "district_id", "name", "rent_monthly", "annual_change",
        F.col("hospitals").cast("bigint").alias("hospitals"), "funding_types",
        F.coalesce(F.col("metro_entrances"), F.lit(0)).cast("bigint").alias("metro_entrances"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("public_schools", "private_schools", "concerted_schools")])


def district_profile(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the profile table, replacing the previous one."""
    stored = open_table(spark, table, "district_profile")
    stored.replace(current_profile(spark, root))
    return stored.read()


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_from(read_table(spark, root, "districts"), read_table(spark, root, "schools"),
                        read_table(spark, root, "places"), read_table(spark, root, "price_pages"))


def affordable_from(profile: DataFrame, incomes: DataFrame, ratio: float = 0.4) -> DataFrame:
    """(income, district) rows with ``rent_monthly <= ratio * income``.

    ``incomes`` has one double column ``income``.  The condition is a theta
    join; the income list is the broadcast side of a nested-loop join, the
    profile (one row per district) streams.
    """
    inc = incomes.select(F.col("income").cast("double").alias("income"),
                         (F.col("income").cast("double") * F.lit(ratio)).alias("threshold"))
    joined = profile.join(F.broadcast(inc), profile["rent_monthly"] <= inc["threshold"], "inner")
    return joined.select("income", "district_id", "name", "rent_monthly", "threshold")


def affordable_districts(spark: SparkSession, root: str, incomes: Sequence[float] = (2000.0,),
                         ratio: float = 0.4) -> DataFrame:
    incomes_df = spark.createDataFrame([(float(i),) for i in incomes], "income double")
    return affordable_from(current_profile(spark, root), incomes_df, ratio)


FEATURE_PROPS = ("district_id", "name", "rent_monthly", "annual_change", "hospitals", "metro_entrances",
                 "public_schools", "private_schools", "concerted_schools", "affordable")


def map_features_from(profile: DataFrame, districts: DataFrame, income: float, ratio: float = 0.4) -> DataFrame:
    """Profile metrics with an affordability flag and a GeoJSON Feature text."""
    flagged = profile.drop("funding_types").withColumn(
        "affordable", F.coalesce(F.col("rent_monthly") <= F.lit(income * ratio), F.lit(False)))
    shapes = districts.select("district_id", "shape")
    rows = flagged.join(shapes, "district_id", "left")
    feature = F.to_json(
        F.struct(F.lit("Feature").alias("type"),
                 F.struct(F.lit("MultiPolygon").alias("type"), F.col("shape").alias("coordinates")).alias("geometry"),
                 F.struct(*FEATURE_PROPS).alias("properties")),
        {"ignoreNullFields": "false"})
    return rows.select(*FEATURE_PROPS, feature.alias("feature"))


def write_feature_collection(features: DataFrame, folder: str) -> str:
    """Write the ``feature`` texts as one GeoJSON document and return its path.

    All tasks write lines, and the lines of the sorted files, read in the order of
    their names, are the document: its opening, one feature each with a comma
    before all but the first, and its end.
    """
    numbered = assign_ids(features.select("district_id", "feature"), ["district_id"], 0, "no")
    lines = numbered.select("no", F.concat(F.when(F.col("no") > 0, F.lit(",")).otherwise(F.lit("")), "feature").alias("line"))
    frame = features.sparkSession.createDataFrame(
        [(-1, '{"type": "FeatureCollection", "features": ['), ((1 << 62), "]}")], "no long, line string")
    path = f"{folder.rstrip('/')}/features.geojson"
    lines.unionByName(frame).repartitionByRange("no").sortWithinPartitions("no").select("line").write.text(path)
    return path


def district_map_features(spark: SparkSession, root: str, income: float = 2000.0, ratio: float = 0.4,
                          folder: str | None = None) -> DataFrame:
    """Map features of all districts, also written as a FeatureCollection below ``folder``."""
    rows = map_features_from(current_profile(spark, root), read_table(spark, root, "districts"), income, ratio)
    stored = open_table(spark, None, "map_features")
    stored.replace(rows)
    write_feature_collection(stored.read(), folder or stored.path)
    return stored.read()
