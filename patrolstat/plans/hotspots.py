"""Hot and cold spots: a Getis-Ord Gi* score for every grid cell and year.

Incidents are counted per cell first. Each cell then adds its count to the
nine cells around it, so the neighbourhood sums are one aggregate over cells
rather than a join of cells with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.aggregates import count_by
from patrolstat.operators.filters import valid_coordinates
from patrolstat.plans.profiles import DUCK_DATE_OCC
from patrolstat.sources.tables import read_table

# Cells per degree; coordinates have four decimals, of which a cell spans the last two.
CELLS_PER_DEGREE = 100


def grid_cell(degrees: Column) -> Column:
    """Number of the grid row or column that a coordinate lies in, counted in whole ten-thousandths of a degree."""
    return F.floor(F.round(degrees * 10_000) / (10_000 / CELLS_PER_DEGREE)).cast("int")


def hot_spot_cells(incidents: DataFrame) -> DataFrame:
    """Per occurrence year and cell with incidents: their number and how far the 3 x 3 block around it departs from chance.

    ``z_score`` is NULL where it isn't defined: in a year with one cell, with
    equal counts in all cells, or where the block holds all of the year's cells.
    """
    facts = valid_coordinates(incidents.select("date_occ", "lat", "lon"))
    year = F.year(as_timestamp(facts, "date_occ"))
    facts = facts.select(year.alias("year"), grid_cell(F.col("lat")).alias("cell_row"), grid_cell(F.col("lon")).alias("cell_col"))
    cells = count_by(facts.where("year is not null"), "year", "cell_row", "cell_col", name="incidents")

    steps = F.array(*(F.struct(F.lit(i).alias("row"), F.lit(j).alias("col")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    given = cells.withColumn("step", F.explode(steps))
    own = (F.col("step.row") == 0) & (F.col("step.col") == 0)
    blocks = given.groupBy(
        "year", (F.col("cell_row") + F.col("step.row")).alias("cell_row"), (F.col("cell_col") + F.col("step.col")).alias("cell_col")
    ).agg(
        F.max(F.when(own, F.col("incidents"))).alias("incidents"),
        F.sum("incidents").alias("block_incidents"),
        F.count(F.lit(1)).alias("block_cells"),
    )
    # Decimals keep the variance exact, so that equal counts give exactly zero.
    count = F.col("incidents").cast("decimal(18,0)")
    years = cells.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("incidents").alias("total"),
        F.sum(count * count).cast("decimal(26,0)").alias("squares"),
    )
    n, k = F.col("n"), F.col("block_cells")
    total = F.col("total").cast("decimal(18,0)")
    spread = (n.cast("decimal(11,0)") * F.col("squares") - total * total).cast("double")
    root = F.sqrt(spread * k * (n - k) / F.when(n > 1, n - 1))
    score = (n.cast("double") * F.col("block_incidents") - k.cast("double") * F.col("total")) / F.when(root > 0, root)
    found = blocks.where("incidents is not null").join(years, "year")
    return found.select("year", "cell_row", "cell_col", "incidents", score.alias("z_score"))


def hot_spot_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_spot_cells(read_table(spark, folder, "incidents"))


HOT_SPOT_CELLS_SQL = f"""
WITH cells AS (
    SELECT CAST(year({DUCK_DATE_OCC}) AS INTEGER) AS year, CAST(floor(round(lat * 10000) / 100) AS INTEGER) AS r,
           CAST(floor(round(lon * 10000) / 100) AS INTEGER) AS c, COUNT(*) AS incidents
    FROM incidents WHERE {DUCK_DATE_OCC} IS NOT NULL AND lat <> 0 AND lon <> 0
    GROUP BY 1, 2, 3
), years AS (
    SELECT year, COUNT(*) AS n, SUM(incidents) AS t, SUM(incidents * incidents) AS q FROM cells GROUP BY year
), blocks AS (
    SELECT a.year, a.r, a.c, ANY_VALUE(a.incidents) AS incidents, COUNT(*) AS k, SUM(b.incidents) AS b
    FROM cells a JOIN cells b ON a.year = b.year AND abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1
    GROUP BY a.year, a.r, a.c
)
SELECT year, r, c, incidents,
       CASE WHEN n > 1 AND n > k AND n * q > t * t
            THEN CAST(n * b - k * t AS DOUBLE) / sqrt(CAST(n * q - t * t AS DOUBLE) * k * (n - k) / (n - 1)) END
FROM blocks JOIN years USING (year)
"""
