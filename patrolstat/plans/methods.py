"""Ways of working: combinations of modus operandi codes that often occur together."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.sources.tables import read_table

# A combination is listed if it occurs in at least one of this many incidents.
ONE_IN = 10_000
# Incidents whose codes a task holds while sets are searched for.
INCIDENTS_PER_TASK = 250_000


@contextmanager
def _fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Without adaptive plans, which run a shuffle each time a table is turned into an RDD, even just to count its partitions."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, False)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def mo_code_patterns(incidents: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sets of two or more codes that one in ``one_in`` incidents with codes holds, and their ``lift`` over chance.

    Codes are exact text, and each counts once per incident. Spark's FP-growth finds
    the sets without listing the combinations of each incident. Runs jobs while it is built.
    """
    codes = F.array_distinct(F.array_remove(F.split("mocodes", " "), ""))
    # Texts without codes hold spaces only, so rows can be counted without splitting them.
    facts = incidents.where(F.trim("mocodes") != "").select(codes.alias("codes"))
    n = facts.count()
    # Half an incident below the least count, so that rounding of the share can't raise it.
    share = (-(-n // one_in) - 0.5) / n if n else 1.0
    shared_out = facts.repartition(max(n // INCIDENTS_PER_TASK + 1, facts.sparkSession.sparkContext.defaultParallelism))
    with _fixed_plans(facts.sparkSession):
        found = FPGrowth(itemsCol="codes", minSupport=share).fit(shared_out).freqItemsets
    found = found.select(F.array_sort("items").alias("codes"), F.col("freq").alias("incidents"))
    alone = found.where(F.size("codes") == 1).select(F.col("codes")[0].alias("code"), F.col("incidents").alias("holders"))
    sets = found.where(F.size("codes") > 1)
    shares = sets.withColumn("code", F.explode("codes")).join(alone, "code").groupBy("codes", "incidents")
    chance = F.aggregate(F.array_sort(F.collect_list("holders")), F.lit(1.0), lambda product, held: product * held / n)
    return shares.agg((F.col("incidents") / n / chance).alias("lift"))


def mo_code_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return mo_code_patterns(read_table(spark, folder, "incidents"))


MO_CODE_PATTERNS_SQL = """
WITH facts AS (
    SELECT * FROM (SELECT list_sort(list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> ''))) AS codes FROM incidents)
    WHERE len(codes) > 0
), sets AS (
    SELECT list_filter(codes, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS codes
    FROM (SELECT codes, unnest(range(1, CAST(pow(2, len(codes)) AS BIGINT))) AS mask FROM facts)
), counts AS (
    SELECT codes, COUNT(*) AS incidents, (SELECT COUNT(*) FROM facts) AS n FROM sets GROUP BY codes
)
SELECT s.codes, s.incidents, s.incidents / s.n / list_reduce(list_sort(list(CAST(a.incidents AS DOUBLE))), lambda p, held: p * held / s.n, 1.0) AS lift
FROM (SELECT *, unnest(codes) AS code FROM counts WHERE len(codes) > 1 AND 10000 * incidents >= n) s
JOIN counts a ON len(a.codes) = 1 AND a.codes[1] = s.code
GROUP BY s.codes, s.incidents, s.n
"""
