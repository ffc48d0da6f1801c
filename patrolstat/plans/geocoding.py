"""Reverse geocoding: the ZIP lookup, incidents with their ZIP, the income
lookup, observed income ZIPs and their extremes, match rates and per-ZIP
summaries.

Incidents find their ZIP by exact equality of both coordinates with geocode
rows. A point listed twice in geocode pairs with both rows, and NULL
coordinates never match.

Scale. Many incidents share a point (busy addresses recur across the whole
record), so every aggregate report first reduces the incidents to counts per
point (``groupBy`` with map-side partial aggregation) and joins those counts,
not the rows, to the lookup. A hot address then costs one row per task
instead of one row per incident, and the join input shrinks to the number of
distinct points. Only :func:`incidents_with_zip`, which returns one row per
incident, joins row by row; there adaptive execution broadcasts a small lookup
and splits skewed partitions of a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from patrolstat.functions.codes import first_token, parse_currency
from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.aggregates import count_by, top_k
from patrolstat.operators.joins import enrich, observed
from patrolstat.sources.tables import read_table

POINT = ["lat", "lon"]


def geocode_first_zip(geocode: DataFrame) -> DataFrame:
    """One row per geocode row: the point and its main ZIP (text before the first ``;``, untrimmed)."""
    return geocode.select("lat", "lon", first_token(F.col("zip_raw")).alias("zip"))


def geocode_zip_expansion(geocode: DataFrame) -> DataFrame:
    """One row per ZIP listed by each geocode row, with its 1-based position; NULL lists give no row.

    ``split`` with limit -1 keeps empty items, including a trailing one.
    """
    items = geocode.select("lat", "lon", F.posexplode(F.split(F.col("zip_raw"), ";", -1)).alias("pos", "zip"))
    return items.select("lat", "lon", (F.col("pos") + 1).cast("int").alias("position"), "zip")


def income_parsed(income: DataFrame) -> DataFrame:
    """Income rows with the currency text as whole dollars (NULL where it is not an integer amount)."""
    return income.select("zip", "community", parse_currency(F.col("income_raw")).alias("income"))


def incidents_with_zip(incidents: DataFrame, geocode: DataFrame, strategy: str = "auto") -> DataFrame:
    """Every incident row with the main ZIP of each geocode row at exactly its point (left join)."""
    facts = incidents.select("dr_no", "date_occ", "vict_descent", "lat", "lon")
    joined = enrich(facts, geocode_first_zip(geocode), POINT, how="left", strategy=strategy)
    return joined.select("dr_no", "date_occ", "vict_descent", "lat", "lon", "zip")


def point_counts(incidents: DataFrame, *keys: str | Column) -> DataFrame:
    """Incident rows per (keys..., lat, lon), for points with both coordinates present."""
    located = incidents.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return count_by(located, *keys, "lat", "lon", name="n")


def zip_pairs(counts: DataFrame, geocode: DataFrame, strategy: str = "auto") -> DataFrame:
    """Point counts joined to every geocode row of the point, keeping pairs with a non-NULL ZIP."""
    lookup = geocode_first_zip(geocode).where(F.col("zip").isNotNull())
    return enrich(counts, lookup, POINT, how="inner", strategy=strategy)


def observed_zips(incidents: DataFrame, geocode: DataFrame) -> DataFrame:
    """Distinct non-NULL main ZIPs of geocode rows whose point some incident has."""
    points = incidents.select(*POINT).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    located = observed(geocode_first_zip(geocode), points, POINT)
    return located.where(F.col("zip").isNotNull()).select("zip").distinct()


def observed_income_zips(incidents: DataFrame, geocode: DataFrame, income: DataFrame) -> DataFrame:
    """Income rows (parsed) whose ZIP some incident was located in; each row once."""
    return observed(income_parsed(income), observed_zips(incidents, geocode), "zip")


def _ranked(candidates: DataFrame, orders: list[Column], k: int) -> DataFrame:
    top = top_k(candidates, orders, k)
    w = Window.orderBy(*orders)
    return top.select(F.row_number().over(w).alias("rank"), "zip", "community", "income")


def top_income_zips(incidents: DataFrame, geocode: DataFrame, income: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` observed income rows of highest income (NULL last), ties by ZIP then community."""
    orders = [F.desc_nulls_last("income"), F.asc("zip"), F.asc("community")]
    return _ranked(observed_income_zips(incidents, geocode, income), orders, k)


def bottom_income_zips(incidents: DataFrame, geocode: DataFrame, income: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` observed income rows of lowest income, unknown incomes first, ties by ZIP then community."""
    orders = [F.asc_nulls_first("income"), F.asc("zip"), F.asc("community")]
    return _ranked(observed_income_zips(incidents, geocode, income), orders, k)


def geocode_match_rate(incidents: DataFrame, geocode: DataFrame) -> DataFrame:
    """Per area text: incident rows, and those matching no, exactly one, or several geocode rows."""
    matches = count_by(geocode.select(*POINT), *POINT, name="k")
    counts = count_by(incidents.select("area", *POINT), "area", *POINT, name="n")
    joined = enrich(counts, matches, POINT, how="left")
    n, k = F.col("n"), F.col("k")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return joined.groupBy("area").agg(
        F.sum(n).cast("bigint").alias("incidents"),
        total(k.isNull()).alias("unmatched"),
        total(k == 1).alias("single"),
        total(k >= 2).alias("multiple"),
    )


def zip_incident_income(incidents: DataFrame, geocode: DataFrame, income: DataFrame) -> DataFrame:
    """Per ZIP located by some incident: incident-geocode pairs, income rows of the ZIP and their largest income."""
    pairs = zip_pairs(point_counts(incidents.select(*POINT)), geocode)
    per_zip = pairs.groupBy("zip").agg(F.sum("n").cast("bigint").alias("incidents"))
    incomes = income_parsed(income).groupBy("zip").agg(
        F.count(F.lit(1)).alias("income_rows"), F.max("income").alias("max_income")
    )
    joined = enrich(per_zip, incomes, "zip", how="left")
    return joined.select(
        "zip",
        "incidents",
        F.coalesce("income_rows", F.lit(0)).cast("bigint").alias("income_rows"),
        "max_income",
    )


def approx_distinct_zips_by_year(incidents: DataFrame, geocode: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per occurrence year (NULL is one group), an estimate of the distinct ZIPs incidents were located in.

    Incidents are reduced to distinct (year, point) first; a HyperLogLog++
    sketch per year then counts the ZIPs of the joined points.
    """
    dated = incidents.select(F.year(as_timestamp(incidents, "date_occ")).alias("year"), *POINT)
    pairs = zip_pairs(point_counts(dated, "year"), geocode)
    return pairs.groupBy("year").agg(F.approx_count_distinct("zip", rsd).cast("bigint").alias("zips"))


# Jobs over the tables of a folder.


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def geocode_first_zip_job(spark: SparkSession, folder: str) -> DataFrame:
    return geocode_first_zip(read_table(spark, folder, "geocode"))


def geocode_zip_expansion_job(spark: SparkSession, folder: str) -> DataFrame:
    return geocode_zip_expansion(read_table(spark, folder, "geocode"))


def income_parsed_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_parsed(read_table(spark, folder, "income"))


def incidents_with_zip_job(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_with_zip(*_tables(spark, folder, "incidents", "geocode"))


def observed_income_zips_job(spark: SparkSession, folder: str) -> DataFrame:
    return observed_income_zips(*_tables(spark, folder, "incidents", "geocode", "income"))


def top_income_zips_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_income_zips(*_tables(spark, folder, "incidents", "geocode", "income"))


def bottom_income_zips_job(spark: SparkSession, folder: str) -> DataFrame:
    return bottom_income_zips(*_tables(spark, folder, "incidents", "geocode", "income"))


def geocode_match_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return geocode_match_rate(*_tables(spark, folder, "incidents", "geocode"))


def zip_incident_income_job(spark: SparkSession, folder: str) -> DataFrame:
    return zip_incident_income(*_tables(spark, folder, "incidents", "geocode", "income"))


def approx_distinct_zips_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_zips_by_year(*_tables(spark, folder, "incidents", "geocode"))


# DuckDB SQL stating each report's rows, over views named after the tables.

DUCK_FIRST_ZIP = "CASE WHEN zip_raw IS NULL THEN NULL ELSE split_part(zip_raw, ';', 1) END"
DUCK_CURRENCY = (
    "CASE WHEN regexp_full_match(regexp_replace(income_raw, '[$,]', '', 'g'), '[+-]?[0-9]+') "
    "THEN TRY_CAST(regexp_replace(income_raw, '[$,]', '', 'g') AS INTEGER) END"
)

GEOCODE_FIRST_ZIP_SQL = f"""
SELECT lat, lon, {DUCK_FIRST_ZIP} AS zip FROM geocode
"""

GEOCODE_ZIP_EXPANSION_SQL = """
SELECT lat, lon, CAST(position AS INTEGER) AS position, zip
FROM (
    SELECT lat, lon, generate_subscripts(parts, 1) AS position, unnest(parts) AS zip
    FROM (SELECT lat, lon, string_split(zip_raw, ';') AS parts FROM geocode WHERE zip_raw IS NOT NULL)
)
"""

INCOME_PARSED_SQL = f"""
SELECT zip, community, {DUCK_CURRENCY} AS income FROM income
"""

INCIDENTS_WITH_ZIP_SQL = f"""
SELECT i.dr_no, i.date_occ, i.vict_descent, i.lat, i.lon, g.zip
FROM incidents i LEFT JOIN ({GEOCODE_FIRST_ZIP_SQL}) g ON i.lat = g.lat AND i.lon = g.lon
"""

_DUCK_OBSERVED = f"""
SELECT DISTINCT g.zip
FROM ({GEOCODE_FIRST_ZIP_SQL}) g JOIN (SELECT DISTINCT lat, lon FROM incidents) i
  ON i.lat = g.lat AND i.lon = g.lon
WHERE g.zip IS NOT NULL
"""

OBSERVED_INCOME_ZIPS_SQL = f"""
SELECT * FROM ({INCOME_PARSED_SQL}) WHERE zip IN ({_DUCK_OBSERVED})
"""

TOP_INCOME_ZIPS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY income DESC NULLS LAST, zip, community) AS INTEGER) AS rank,
       zip, community, income
FROM ({OBSERVED_INCOME_ZIPS_SQL})
QUALIFY rank <= 3
"""

BOTTOM_INCOME_ZIPS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY income ASC NULLS FIRST, zip, community) AS INTEGER) AS rank,
       zip, community, income
FROM ({OBSERVED_INCOME_ZIPS_SQL})
QUALIFY rank <= 3
"""

GEOCODE_MATCH_RATE_SQL = """
SELECT area, COUNT(*) AS incidents,
       COUNT(*) FILTER (WHERE k IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE k = 1) AS single,
       COUNT(*) FILTER (WHERE k >= 2) AS multiple
FROM incidents i
LEFT JOIN (SELECT lat, lon, COUNT(*) AS k FROM geocode GROUP BY lat, lon) g ON i.lat = g.lat AND i.lon = g.lon
GROUP BY area
"""

ZIP_INCIDENT_INCOME_SQL = f"""
SELECT p.zip, p.incidents, COALESCE(m.income_rows, 0) AS income_rows, m.max_income
FROM (
    SELECT g.zip, COUNT(*) AS incidents
    FROM incidents i JOIN ({GEOCODE_FIRST_ZIP_SQL}) g ON i.lat = g.lat AND i.lon = g.lon
    WHERE g.zip IS NOT NULL
    GROUP BY g.zip
) p
LEFT JOIN (SELECT zip, COUNT(*) AS income_rows, MAX(income) AS max_income FROM ({INCOME_PARSED_SQL}) GROUP BY zip) m
  ON p.zip = m.zip
"""
