"""Where species live, judged by their sightings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscape.operators.cover import greedy_cover
from threatscape.plans.dataset import KEY, published_dataset
from threatscape.plans.sightings import grid_cell
from threatscape.sources.exports import load_occurrences
from threatscape.sources.tables import read_table

EARTH_RADIUS = 6371.0  # km
SQUARE = 2.0  # km, side of the squares that the area of occupancy counts
CROWD = 50  # rows of one species in a batch from which on only the corners are passed on


def located(sightings: DataFrame) -> DataFrame:
    """Sightings on the globe; 0/0 stands for missing coordinates and is left out."""
    return sightings.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
                           & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def corners(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Positions of the corners of the smallest convex polygon round some points, anticlockwise."""
    order = np.lexsort((y, x))
    if len(order) < 3:
        return order
    px, py, around = x.tolist(), y.tolist(), []
    for walk in (order.tolist(), order[::-1].tolist()):  # below, then above
        side = []
        for i in walk:
            while len(side) > 1 and ((px[side[-1]] - px[side[-2]]) * (py[i] - py[side[-2]])
                                     <= (py[side[-1]] - py[side[-2]]) * (px[i] - px[side[-2]])):
                side.pop()
            side.append(i)
        around += side[:-1]
    return np.array(around, dtype=int)


def _only_corners(batches):
    """Passes on of each crowded species in a batch only the points that can be corners."""
    for batch in batches:
        crowded = batch.groupby(KEY)[KEY].transform("size") > CROWD
        kept = [batch[~crowded]]
        for _, points in batch[crowded].groupby(KEY):
            kept.append(points.iloc[corners(points["x"].to_numpy(), points["y"].to_numpy())])
        yield pd.concat(kept)


def _whole_species(batches):
    """Batches of rows sorted by species, cut anew so that no species is in two of them."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        if len(rows):
            numbers = pd.factorize(rows[KEY], use_na_sentinel=False)[0]
            last = int(np.argmax(numbers == numbers[-1]))
            if last:
                yield rows.iloc[:last]
            held = rows.iloc[last:]
    if held is not None:
        yield held


def _polygon_areas(batches):
    for rows in _whole_species(batches):
        starts = np.flatnonzero(np.diff(pd.factorize(rows[KEY], use_na_sentinel=False)[0], prepend=-1))
        all_x, all_y, areas = rows["x"].to_numpy(), rows["y"].to_numpy(), np.zeros(len(starts))
        for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(rows)])):
            if end - start > 2:
                x, y = all_x[start:end], all_y[start:end]
                at = corners(x, y)
                x, y = x[at] - x[at[0]], y[at] - y[at[0]]
                areas[i] = abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))) / 2
        yield pd.DataFrame({KEY: rows[KEY].to_numpy()[starts], "polygon_km2": areas})


def occurrence_range_estimates(sightings: DataFrame) -> DataFrame:
    """Extent of occurrence and area of occupancy of every species that was seen, in km2.

    Points lie on a cylindrical equal-area map.  The area of occupancy counts 2 by 2 km squares
    with a point; the extent is the smallest convex polygon round all points, and at least the
    former.  A corner of all points is a corner of any part of them as well, so tasks drop all
    other points of a batch before the shuffle, again per strip of the map after it, and a
    species' last task gets corners only.
    """
    points = located(sightings).select(KEY, (F.radians("longitude") * EARTH_RADIUS).alias("x"),
                                       (F.sin(F.radians("latitude")) * EARTH_RADIUS).alias("y"))
    squares = points.groupBy(KEY, F.floor(F.col("x") / SQUARE).alias("column"), F.floor(F.col("y") / SQUARE).alias("row")).agg(
        F.count("*").alias("n"))
    occupied = squares.groupBy(KEY).agg(F.sum("n").alias("n_records"), (F.count("*") * SQUARE**2).alias("aoo_km2"))
    strips = points.mapInPandas(_only_corners, points.schema).repartition(KEY, F.floor(F.col("x") / 100)).sortWithinPartitions(KEY)
    polygons = strips.mapInPandas(_only_corners, points.schema).repartition(KEY).sortWithinPartitions(KEY).mapInPandas(
        _polygon_areas, f"{KEY} string, polygon_km2 double")
    return occupied.join(polygons, KEY).select(KEY, "n_records", F.greatest("polygon_km2", "aoo_km2").alias("eoo_km2"), "aoo_km2")


def _fragments(batches):
    """Joins touching cells of each species; it has at most 64,800 cells, however many sightings."""
    for cells in _whole_species(batches):
        numbers, names = pd.factorize(cells[KEY], use_na_sentinel=False)
        records = dict(zip(zip(numbers.tolist(), cells["cell_lat"].tolist(), cells["cell_lon"].tolist()), cells["n"].tolist()))
        found = []
        for start in list(records):  # sorted as the rows are
            if start not in records:
                continue
            species, n_cells, n_records, reached = start[0], 0, records.pop(start), [start[1:]]
            while reached:
                lat, lon = reached.pop()
                n_cells += 1
                for near in ((lat + i, (lon + j + 180) % 360 - 180) for i in (-1, 0, 1) for j in (-1, 0, 1)):
                    if (species, *near) in records:
                        n_records += records.pop((species, *near))
                        reached.append(near)
            found.append((*start, n_cells, n_records))
        joined = pd.DataFrame(found, columns=[KEY, "cell_lat", "cell_lon", "n_cells", "n_records"])
        yield joined.assign(**{KEY: names.take(joined[KEY])})


def population_fragments(sightings: DataFrame) -> DataFrame:
    """Each species' separate populations: one-degree cells with sightings that touch, also across the date line.

    A fragment is named by its first cell from the south, then from the west.
    """
    cells = located(sightings).groupBy(KEY, *grid_cell()).agg(F.count("*").alias("n"))
    return cells.repartition(KEY).sortWithinPartitions(KEY, "cell_lat", "cell_lon").mapInPandas(
        _fragments, f"{KEY} string, cell_lat int, cell_lon int, n_cells bigint, n_records bigint")


def reserve_selection(sightings: DataFrame, dataset: DataFrame) -> DataFrame:
    """One-degree cells to protect, most useful first, until each threatened species seen is held by one."""
    threatened = dataset.where("threatened = 1").select(KEY).distinct()
    seen = located(sightings).select(KEY, *grid_cell()).distinct().join(threatened, KEY, "left_semi")
    return greedy_cover(seen, ["cell_lat", "cell_lon"], KEY).withColumnRenamed("n_items", "n_threatened")


def occurrence_range_estimates_job(spark, data_dir):
    """How far each species spreads and how much ground it occupies, by its sightings."""
    return occurrence_range_estimates(load_occurrences(read_table(spark, data_dir, "occurrences")))


def population_fragments_job(spark, data_dir):
    """Each species' sightings split into separate populations."""
    return population_fragments(load_occurrences(read_table(spark, data_dir, "occurrences")))


def reserve_selection_job(spark, data_dir):
    """Sites that together hold every threatened species that has been seen."""
    return reserve_selection(load_occurrences(read_table(spark, data_dir, "occurrences")), published_dataset(spark, data_dir))
