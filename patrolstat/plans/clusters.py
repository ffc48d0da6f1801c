"""Recent space-time clusters: where offences of a kind have piled up beyond chance, with their significance.

A scan statistic scores every window of neighbouring grid cells and last days.
Its significance comes from random replications in which the days are
shuffled among an offence's records. Only counts per cell and stretch of days
matter for both, so a task needs one row per offence, as long as the list of its
cells, however many records there are. Blocks of replications run as separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import in_year
from patrolstat.plans.hotspots import grid_cell
from patrolstat.plans.series import dated_records
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import materialise

# Widths of the blocks of cells, and numbers of last days, that windows have.
WIDTHS = (1, 2, 3, 4, 5)
LAST_DAYS = (7, 14, 21, 28)
# Shuffles that significance is estimated from: its standard error is 0.016 at most.
REPLICATIONS = 999
BLOCK = 111


class Grid:
    """The cells of one offence and the windows that can hold some of them.

    Rows and columns without cells are left out, but for those that a window may begin in.
    """

    def __init__(self, rows: np.ndarray, cols: np.ndarray, totals: np.ndarray, recent: np.ndarray):
        reach = np.arange(max(WIDTHS))
        self.rows, self.cols = (np.unique(axis[:, None] - reach) for axis in (rows, cols))
        self.at = np.searchsorted(self.rows, rows), np.searchsorted(self.cols, cols)
        self.n = int(totals.sum())
        self.recent = np.cumsum(recent)  # facts in the last days, for each of LAST_DAYS
        whole = self.blocks(totals)
        self.expected = whole[:, None] * self.recent[:, None, None] / self.n

    def blocks(self, counts: np.ndarray) -> np.ndarray:
        """Sums over all blocks, by width: ``counts`` has cells last, the result the block's lowest row and column."""
        grid = np.zeros((*counts.shape[:-1], len(self.rows) + max(WIDTHS), len(self.cols) + max(WIDTHS)), dtype=np.int64)
        grid[..., self.at[0] + 1, self.at[1] + 1] = counts
        sums = grid.cumsum(axis=-2).cumsum(axis=-1)
        n, m = len(self.rows), len(self.cols)
        ends = lambda a, b: sums[..., a : a + n, b : b + m]
        return np.stack([ends(k, k) - ends(0, k) - ends(k, 0) + ends(0, 0) for k in WIDTHS])

    def score(self, found: np.ndarray) -> np.ndarray:
        """Score of each window (by width, last days, row and column) if it held ``found`` records; -1 without an excess."""
        excess = (found > self.expected + 1e-9) & (self.expected > 0)
        found, expected = np.where(excess, found, 0.0), np.where(excess, self.expected, 1.0)
        rest, expected_rest = self.n - found, np.where(excess, self.n - expected, 1.0)
        inside = found * np.log(np.where(found > 0, found, 1.0) / expected)
        return np.where(excess, inside + rest * np.log(np.where(rest > 0, rest, 1.0) / expected_rest), -1.0)

    def reaching(self, score: float) -> np.ndarray:
        """The least number of records with which each window has at least ``score``; more than there are if none will do."""
        low, high = np.floor(self.expected).astype(np.int64), np.full(self.expected.shape, self.n + 1)
        while (high - low > 1).any():
            middle = (low + high) // 2
            enough = self.score(middle) >= score
            low, high = np.where(enough, low, middle), np.where(enough, middle, high)
        return high

    def shuffled(self, rng: np.random.Generator, totals: np.ndarray, recent: np.ndarray) -> np.ndarray:
        """One random way to deal the days among the facts, as counts per stretch of days and cell."""
        left, dealt = totals.copy(), np.zeros((len(recent), len(totals)), dtype=np.int64)
        for k, facts in enumerate(recent):
            dealt[k] = rng.multivariate_hypergeometric(left, facts, method="marginals")
            left -= dealt[k]
        return dealt


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: the best window of each row's offence, and how many of a block of replications reach its score."""
    for batch in batches:
        found = []
        for crm_cd, cells, block in batch.itertuples(index=False):
            cells = sorted(cells, key=lambda cell: (cell["cell_row"], cell["cell_col"]))
            rows, cols, totals = (np.array([cell[name] for cell in cells], dtype=np.int64) for name in ("cell_row", "cell_col", "n"))
            counts = np.array([list(cell["recent"]) for cell in cells], dtype=np.int64).T
            recent = counts.sum(axis=1)
            grid = Grid(rows, cols, totals, recent)
            held = grid.blocks(counts.cumsum(axis=0))
            scores = grid.score(held)
            best = scores.max()
            if best < 0:
                continue
            at = tuple(np.argwhere(scores >= best - 1e-9)[0])
            window = (WIDTHS[at[0]], LAST_DAYS[at[1]], int(grid.rows[at[2]]), int(grid.cols[at[3]]))
            rng, enough = np.random.default_rng([crm_cd & 0xFFFFFFFF, block]), grid.reaching(best - 1e-9)
            reached = sum(bool((grid.blocks(grid.shuffled(rng, totals, recent).cumsum(axis=0)) >= enough).any()) for _ in range(BLOCK))
            found.append((crm_cd, *window, int(held[at]), float(grid.expected[at]), float(best), reached))
        yield pd.DataFrame(found, columns=["crm_cd", "k", "d", "cell_row", "cell_col", "incidents", "expected", "score", "reached"])


def emerging_clusters(incidents: DataFrame, year: int = 2024) -> DataFrame:
    """Per offence the window of ``k`` x ``k`` cells and the last ``d`` days of ``year`` that departs most from chance.

    ``cell_row``, ``cell_col`` name its lowest cell, ``incidents`` are in it where ``expected`` would be if place and
    day were unrelated, and ``p_value`` is the share of shuffles whose best window scores as high. Equal scores go to the
    smallest window, then the lowest cell. Offences without any excess have no row. A cell counts once for its
    ``n`` records of the year, whatever their number.
    """
    facts = dated_records(incidents).where(in_year(F.col("day").cast("timestamp"), year))
    before_end = F.datediff(F.lit(f"{year}-12-31").cast("date"), "day")
    cells = facts.groupBy("crm_cd", grid_cell(F.col("lat")).alias("cell_row"), grid_cell(F.col("lon")).alias("cell_col")).agg(
        F.count("*").alias("n"),
        F.array(*(F.count_if(before_end.between(d - 7, d - 1)) for d in LAST_DAYS)).alias("recent"),
    )
    offences = cells.groupBy("crm_cd").agg(F.collect_list(F.struct("cell_row", "cell_col", "n", "recent")).alias("cells"))
    offences = materialise(offences, "offence-cells")
    blocks = offences.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(REPLICATIONS // BLOCK - 1))))
    schema = "crm_cd int, k int, d int, cell_row int, cell_col int, incidents long, expected double, score double, reached long"
    # A given number keeps these few but costly rows from being merged into one task.
    tasks = 4 * incidents.sparkSession.sparkContext.defaultParallelism
    found = blocks.repartition(tasks, "crm_cd", "block").mapInPandas(_scan, schema)
    window = ("crm_cd", "cell_row", "cell_col", "k", "d", "incidents")
    found = found.groupBy(*window).agg(F.first("expected").alias("expected"), F.first("score").alias("score"), F.sum("reached").alias("reached"))
    return found.select(*window, "expected", "score", ((F.col("reached") + 1) / (REPLICATIONS + 1)).alias("p_value"))


def emerging_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return emerging_clusters(read_table(spark, folder, "incidents"))
