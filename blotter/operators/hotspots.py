"""Where crime gathers: emerging clusters, the risk of repeats, and hotspots of any shape.

Spark reduces incidents to counts per map cell and day, or to places, before
any of them meet.  What a single task then holds is bounded by a city's map and
the calendar, not by its incidents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.graph import components
from blotter.sources.files import read_back, run_folder, write_parquet

GROUP = ["city", "crime_category"]
CELL = ["cell_lat", "cell_lon"]
AS_OF = dt.date(2024, 12, 31)
#: Windows of the cluster scan: squares up to so many cells wide, up to so many days long.
WIDEST = 5
LONGEST = 28
FEWEST = 3
#: Random orders of the dates that a cluster's score is compared with, in blocks of a task's size.
ORDERS = 1000
ORDERS_PER_BLOCK = 100
EARTH_RADIUS = 6_371_000.0


def usable_position() -> Column:
    """Whether latitude and longitude are a place on Earth; both 0 stands for an unknown one."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def cell_days(enriched: DataFrame, as_of: dt.date, cells_per_degree: int = 100) -> DataFrame:
    """(city, crime_category, cell_lat, cell_lon, days_ago, n): incidents per map cell and day up to `as_of`.

    Rows of one case with the same day and cell are one incident.
    """
    days_ago = F.date_diff(F.lit(as_of), "occurred_date").alias("days_ago")
    return enriched.where(usable_position() & (F.col("occurred_date") <= F.lit(as_of))).select(
        *GROUP, "case_id", days_ago, F.floor(F.col("latitude") * cells_per_degree).alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_lon")).distinct().groupBy(
        *GROUP, *CELL, "days_ago").agg(F.count("*").alias("n"))


class WindowScan:
    """All windows over one group's cells: squares of cells times the last days."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, total: np.ndarray) -> None:
        steps = np.array([(width, y, x) for width in range(1, WIDEST + 1) for y in range(width) for x in range(width)])
        corners = np.stack(np.broadcast_arrays(steps[:, 0], lat[:, None] - steps[:, 1], lon[:, None] - steps[:, 2]), axis=-1)
        self.squares, inverse = np.unique(corners.reshape(-1, 3), axis=0, return_inverse=True)
        #: The squares that each cell lies in.
        self.around = inverse.reshape(len(lat), len(steps))
        self.held = np.bincount(inverse.ravel(), np.repeat(total, len(steps)))
        self.incidents = int(total.sum())

    def best(self, cells: np.ndarray, days: np.ndarray, counts: np.ndarray) -> tuple[float, int, int, int, float]:
        """Score, square, days, incidents and expected ones of the best window, given the recent incidents per cell and day."""
        squares, place = np.unique(self.around[cells], return_inverse=True)
        found = np.bincount(place.reshape(len(cells), -1).ravel() * LONGEST + np.repeat(days, self.around.shape[1]),
                            np.repeat(counts, self.around.shape[1]), len(squares) * LONGEST).reshape(-1, LONGEST).cumsum(axis=1)
        enough = found[:, -1] >= FEWEST
        squares, found = squares[enough], found[enough]
        if not len(squares):
            return 0.0, 0, 0, 0, 0.0
        all_recent = np.bincount(days, counts, LONGEST).cumsum()
        expected = self.held[squares, None] * all_recent / self.incidents
        counted = (found >= FEWEST) & (found > expected)
        n, e, rest = found[counted], expected[counted], self.incidents - found[counted]
        if not len(n):
            return 0.0, 0, 0, 0, 0.0
        score = n * np.log(n / e) + rest * np.log(np.where(rest > 0, rest, 1) / np.where(rest > 0, self.incidents - e, 1))
        at = int(score.argmax())
        square, day = np.argwhere(counted)[at]
        return float(score[at]), int(squares[square]), int(day) + 1, int(n[at]), float(e[at])


def scan_group(group: pd.Series) -> tuple:
    """The best window of a group, and how many random orders of its dates give one as good."""
    lat, lon, total = (np.array([cell[name] for cell in group.cells]) for name in ("cell_lat", "cell_lon", "total"))
    recent = [(i, day["days_ago"], day["n"]) for i, cell in enumerate(group.cells) for day in cell["recent"]]
    if not recent:
        return (0.0,) + (0,) * 7
    scan, (cells, days, counts) = WindowScan(lat, lon, total), map(np.array, zip(*recent))
    score, square, length, n, expected = scan.best(cells, days, counts)
    as_good = 0
    if score > 0:
        # A random order gives the recent dates to other incidents, wherever these lie.
        pick = np.random.default_rng([int(group.block), len(lat), scan.incidents])
        recent_days, last_of_cell = np.repeat(days, counts), total.cumsum()
        for _ in range(ORDERS_PER_BLOCK):
            chosen = np.searchsorted(last_of_cell, pick.choice(scan.incidents, len(recent_days), replace=False), side="right")
            places, often = np.unique(chosen * LONGEST + recent_days, return_counts=True)
            as_good += scan.best(places // LONGEST, places % LONGEST, often)[0] >= score - 1e-9
    width, cell_lat, cell_lon = scan.squares[square].tolist()
    return score, cell_lat, cell_lon, width, length, n, expected, as_good


def emerging_clusters(enriched: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Where each offence category of a city has lately been most unusually frequent, and how likely by chance.

    A scan statistic: every square of up to 5 by 5 map cells, over every number
    of last days up to 28, is compared with what the square's share of all
    incidents lets expect.  The best window of each group is reported with its
    log likelihood ratio.  Its p-value is the share of random orders of the
    group's dates whose best window scores as high.
    """
    cells = cell_days(enriched, as_of).groupBy(*GROUP, *CELL).agg(
        F.sum("n").alias("total"), F.collect_list(F.when(F.col("days_ago") < LONGEST, F.struct("days_ago", "n"))).alias("recent"))
    groups = cells.groupBy(*GROUP).agg(F.collect_list(F.struct(*CELL, "total", "recent")).alias("cells")).where(
        F.exists("cells", lambda cell: F.size(cell["recent"]) > 0))
    blocks = ORDERS // ORDERS_PER_BLOCK
    tasks = groups.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(blocks)))).repartition(
        2 * enriched.sparkSession.sparkContext.defaultParallelism, *GROUP, "block")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["score", *CELL, "width", "days", "n", "expected", "as_good"]
        for batch in batches:
            found = pd.DataFrame([scan_group(group) for group in batch.itertuples()], columns=names)
            yield pd.concat([batch[GROUP].reset_index(drop=True), found], axis=1)

    window = ["cell_lat", "cell_lon", "width", "days", "n", "expected", "score"]
    return tasks.mapInPandas(scan, "city string, crime_category string, score double, cell_lat long, cell_lon long, width int, days int, "
                                   "n long, expected double, as_good long").where("score > 0").groupBy(*GROUP).agg(
        F.first(F.struct(*window)).alias("window"), ((1 + F.sum("as_good")) / (1 + ORDERS)).alias("p_value")).select(
        *GROUP, "window.*", "p_value")


def echoes(cell: np.ndarray, day: np.ndarray, n: np.ndarray, decay: float, until: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the earlier incidents of its cell for each day with incidents, and of all of them for the day `until` per cell.

    Rows are sorted by cell and day.  An incident weighs `decay` on the next day
    and the share 1 - decay of it on each day that follows.
    """
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    size = np.diff(np.append(first, len(cell)))
    weight, keep = np.zeros(len(cell)), 1 - decay
    # The k-th days of all cells are handled at once.
    by_size = np.argsort(-size, kind="stable")
    starts, sizes = first[by_size], size[by_size]
    for k in range(1, int(size.max())):
        at = starts[:np.searchsorted(-sizes, -k, side="left")] + k
        gap = day[at] - day[at - 1]
        weight[at] = weight[at - 1] * keep ** gap + n[at - 1] * decay * keep ** (gap - 1)
    last = first + size - 1
    gap = until - day[last]
    return weight, weight[last] * keep ** gap + n[last] * decay * keep ** (gap - 1)


def fit_repeats(cell: np.ndarray, day: np.ndarray, n: np.ndarray, until: int) -> tuple[float, float, float]:
    """background, echo and decay with the highest likelihood for the incidents before the day `until`."""
    total, days = n.sum(), until - day.min()
    steady = np.bincount(cell, n)[cell] / days

    def best_share(decay: float) -> tuple[float, float, float]:
        """Log likelihood, share of echoes among the incidents, and echo, for one decay."""
        echoed = float((n * (1 - (1 - decay) ** (until - 1 - day))).sum())
        if not echoed:
            return float((n * np.log(steady)).sum()), 0.0, 0.0
        repeats = echoes(cell, day, n, decay, until)[0] * total / echoed
        # The likelihood is concave in the share, so its slope has one zero.
        low, high = 0.0, 1.0
        for _ in range(50):
            share = (low + high) / 2
            slope = (n * (repeats - steady) / ((1 - share) * steady + share * repeats)).sum()
            low, high = (share, high) if slope > 0 else (low, share)
        return float((n * np.log((1 - low) * steady + low * repeats)).sum()), low, low * total / echoed

    grid = np.linspace(-6, 0, 49)
    found = [best_share(10 ** at)[0] for at in grid]
    center, step = grid[int(np.argmax(found))], grid[1] - grid[0]
    while step > 1e-4:
        step /= 2
        center = max((center - step, center, min(0.0, center + step)), key=lambda at: best_share(10 ** at)[0])
    decay = float(10 ** center)
    _, share, echo = best_share(decay)
    return float((1 - share) * total / days), float(echo), decay


def near_repeat_risk(enriched: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Incidents expected in each map cell on the day after `as_of`, from its steady level and the echo of recent ones.

    Each city and offence category has a background, shared out by the cells'
    incidents, and an echo that fades by `decay` a day.  The three values make
    the incidents seen so far most likely.
    """
    schema = ("city string, crime_category string, cell_lat long, cell_lon long, n long, background double, echo double, "
              "decay double, expected double")

    def fit(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([(name, "ascending") for name in CELL])
        days, counts = (cells[name].combine_chunks() for name in ("day", "n"))
        cell = np.repeat(np.arange(len(cells), dtype=np.int32), pc.list_value_length(days).to_numpy(zero_copy_only=False))
        day, n = days.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.float64)
        until = 1 - int(day.min())
        day = day - day.min()
        background, echo, decay = fit_repeats(cell, day, n, until)
        total = np.bincount(cell, n)
        expected = background * total / n.sum() + echo * echoes(cell, day, n, decay, until)[1]
        found = {"n": total.astype(np.int64), **{name: np.full(len(cells), value) for name, value in (
            ("background", background), ("echo", echo), ("decay", decay))}, "expected": expected}
        return pa.table({**{name: cells[name] for name in (*GROUP, *CELL)}, **found})

    # A cell's days come as two short-typed lists, as a task holds all of a group at once.
    day = F.struct((-F.col("days_ago")).cast("int").alias("day"), F.col("n").cast("int").alias("n"))
    cells = cell_days(enriched, as_of).groupBy(*GROUP, *CELL).agg(F.sort_array(F.collect_list(day)).alias("days")).select(
        *GROUP, *CELL, "days.day", "days.n")
    # The lists are small, but fitting takes long, so groups are not to gather in few tasks.
    tasks = 2 * enriched.sparkSession.sparkContext.defaultParallelism
    return cells.repartition(tasks, *GROUP).groupBy(*GROUP).applyInArrow(fit, schema)


def on_globe(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Points in metres from the centre of the Earth, one column each."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    return EARTH_RADIUS * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


class Places:
    """Places on one part of the globe, to tell which of them have enough around.

    They are laid on a plane that touches the globe amid them and counted by the
    squares of a grid.  Whole squares settle what lies clearly within the radius
    of a place or beyond it, so only places near the rim are measured one by one.
    """

    def __init__(self, latitude: np.ndarray, longitude: np.ndarray, radius: float) -> None:
        self.at = on_globe(latitude, longitude)
        self.reach = 2 * EARTH_RADIUS * np.sin(min(radius / EARTH_RADIUS, np.pi) / 2)
        up = self.at.mean(axis=1)
        axes = np.linalg.svd(up[None])[2]
        height, *self.flat = axes @ self.at
        # A distance on the plane is shorter than the real one, but at most by this factor.
        lowest = np.abs(height).min() / EARTH_RADIUS if (height > 0).all() or (height < 0).all() else 0.0
        self.shrink = lowest * (1 - 1e-9)

    def near(self, at: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether each point of the globe has the place named beside it within the radius."""
        return sum((point - axis[others]) ** 2 for point, axis in zip(at, self.at)) <= self.reach ** 2

    def pairs(self, asked: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of an asked place and another one within the radius, in parts that hold all pairs of a place."""
        grid = Grid(self, others, 8)
        for part, place, other in grid.rim(asked, whole=True):
            near = self.near(self.at[:, asked[part][place]], other)
            yield asked[part][place[near]], other[near]

    def enough(self, asked: np.ndarray, others: np.ndarray, weight: np.ndarray, need: float) -> np.ndarray:
        """Whether the others within the radius of each asked place weigh at least `need` together."""
        found = np.zeros(len(asked), dtype=bool)
        left, fine = np.arange(len(asked)), 8
        while len(left) and len(others):
            grid = Grid(self, others, fine)
            inside, touched = grid.bounds(asked[left], weight)
            found[left[inside >= need]] = True
            open_ = (inside < need) & (touched >= need)
            left, inside = left[open_], inside[open_]
            # Finer squares pay until most hold a few places only.
            if fine >= 128 or len(others) <= 4 * grid.filled:
                for part, place, other in grid.rim(asked[left]):
                    near = self.near(self.at[:, asked[left[part]][place]], other)
                    more = np.bincount(place[near], weight[other[near]], minlength=len(left[part]))
                    found[left[part]] = inside[part] + more >= need
                break
            fine *= 4
        return found


class Grid:
    """Some places by the squares of a grid, `fine` of them to a radius."""

    def __init__(self, places: Places, members: np.ndarray, fine: int) -> None:
        self.places, self.side = places, places.reach / fine
        self.low = [axis[members].min() if len(members) else 0.0 for axis in places.flat]
        row, col = self.squares(members)
        self.rows, self.cols = (int(v.max(initial=0)) + 1 for v in (row, col))
        square = row * self.cols + col
        order = np.argsort(square, kind="stable")
        self.members = members[order]
        held = np.bincount(square, minlength=self.rows * self.cols)
        self.filled = np.count_nonzero(held)
        self.starts = np.concatenate([[0], np.cumsum(held)])
        away = np.arange(-fine - 1, fine + 2)
        closest, farthest = np.maximum(np.abs(away) - 1, 0), np.abs(away) + 1
        # Squares of a row that may hold something within the radius, and those that lie within it as a whole.
        self.away = away
        self.touched = np.floor(np.sqrt(fine ** 2 - closest ** 2) + 1e-6).astype(np.int64) + 1
        whole = (fine * places.shrink) ** 2 - farthest ** 2
        self.inside = np.where(whole >= 1, np.floor(np.sqrt(np.maximum(whole, 0)) - 1e-6), 0).astype(np.int64) - 1

    def squares(self, of: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(np.floor((axis[of] - low) / self.side).astype(np.int64) for axis, low in zip(self.places.flat, self.low))

    def span(self, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the members in squares first to last of a row start and end."""
        on = (row >= 0) & (row < self.rows) & (last >= first)
        base = np.where(on, row, 0) * self.cols
        start, end = (self.starts[base + np.clip(v, 0, self.cols)] for v in (first, last + 1))
        return start, np.where(on, end, start)

    def bounds(self, asked: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight that surely lies within the radius of each asked place, and that may lie there."""
        row, col = self.squares(asked)
        low = col.min(initial=0)
        wide = col.max(initial=0) - low + 1
        square, place = np.unique(row * wide + col - low, return_inverse=True)
        row, col = square // wide, square % wide + low
        running = np.concatenate([[0], np.cumsum(weight[self.members])])
        sums = []
        for reach in (self.inside, self.touched):
            total = np.zeros(len(square), dtype=running.dtype)
            for away, across in zip(self.away, reach):
                start, end = self.span(row + away, col - across, col + across)
                total += running[end] - running[start]
            sums.append(total[place])
        return sums[0], sums[1]

    def rim(self, asked: np.ndarray, whole: bool = False) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Members to be measured for parts of the asked places: the part, numbers in it, and a member for each.

        They are those that may be within the radius, without those surely there unless `whole`.
        """
        inside = np.full_like(self.inside, -1) if whole else self.inside
        at, step = 0, 64
        while at < len(asked):
            part = slice(at, at + step)
            row, col = (v[:, None] for v in self.squares(asked[part]))
            # Left and right of what is surely inside; where nothing is, the left part has the middle.
            left = self.span(row + self.away, col - self.touched, np.where(inside < 0, col, col - inside - 1))
            right = self.span(row + self.away, col + np.maximum(inside, 0) + 1, col + self.touched)
            start, end = (np.concatenate([a, b], axis=1).ravel() for a, b in zip(left, right))
            length = end - start
            place = np.repeat(np.arange(len(length)) // (2 * len(self.away)), length)
            before = np.cumsum(length) - length
            yield part, place, self.members[np.arange(len(place)) + np.repeat(start - before, length)]
            # As many places at a time as make about a million pairs.
            at, step = at + step, int(np.clip(step * 1_000_000 / max(len(place), len(length)), 1, 4 * step))


def meet_nearby(places: DataFrame, radius: float, reduce: Callable, schema: str) -> DataFrame:
    """What `reduce` makes of the places in each cube eight radii wide, given those around it too.

    Cubes work at any latitude.  `reduce` gets the rows as columns by name, with
    `own` for those in the cube, and as :class:`Places`.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    wide = 8 * radius
    placed = places
    for axis, value in zip("xyz", (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))):
        low, high = (F.floor((value * EARTH_RADIUS + off) / wide) for off in (-radius, radius))
        placed = placed.withColumns({f"_{axis}": F.floor(value * EARTH_RADIUS / wide), axis: F.explode(F.sequence(low, high))})
    placed = placed.withColumn("own", F.expr("x = _x AND y = _y AND z = _z")).drop("_x", "_y", "_z")

    def meet(rows: pa.Table) -> pa.Table:
        lat, lon = (rows[name].to_numpy() for name in ("latitude", "longitude"))
        return reduce(rows, Places(lat, lon, radius))

    return placed.groupBy("city", "x", "y", "z").applyInArrow(meet, schema)


def cases_nearby(rows: pa.Table, places: Places) -> pa.Table:
    """(kind, other, n, need): cases near the places, as far as it takes to tell whether they are enough.

    A kind with one place is settled here and comes only if it has enough.  One
    with several places gets a number from each; kinds with several places, which
    could count twice, are named in `other`.
    """
    kind, n, several, own = (rows[name].to_numpy() for name in ("kind", "n", "several", "own"))
    need, everyone = rows["need"][0].as_py(), np.arange(len(rows))
    asked = np.flatnonzero(own & ~several)
    dense = places.enough(asked, np.flatnonzero(~several), n, need)
    found = [pd.DataFrame({"kind": kind[asked[dense]], "n": int(np.ceil(need))})]
    if several.any():
        _, first, number = np.unique(kind, return_index=True, return_inverse=True)
        same = first[number]
        unsure = asked[~dense]
        for here, there in places.pairs(unsure[places.enough(unsure, everyone, n, need)], everyone):
            here, there = np.divmod(np.unique(here * len(rows) + same[there]), len(rows))
            found.append(pd.DataFrame({"kind": kind[here], "n": n[there]}).groupby("kind", as_index=False).sum().query("n >= @need"))
        before = dict(zip(np.flatnonzero(several), rows["before"].filter(rows["several"]).to_pylist()))
        for here, there in places.pairs(np.flatnonzero(own & several), everyone):
            twice = several[there]
            found.append(pd.DataFrame({"kind": kind[here], "other": kind[there], "n": n[there]})[twice].drop_duplicates())
            here, there = here[~twice], there[~twice]
            # A case near several places of this one counts at the first of them.
            for place in np.unique(here):
                met = there[here == place]
                for earlier in before[place]:
                    met = met[~places.near(on_globe(earlier["latitude"], earlier["longitude"]), met)]
                found.append(pd.DataFrame({"kind": kind[[place]], "n": n[met].sum()}))
    table = pd.concat(found, ignore_index=True).assign(need=need).reindex(columns=["kind", "other", "n", "need"])
    return pa.table({"kind": pa.array(table.kind, pa.int64()), "other": pa.array(table.other.astype("Int64"), pa.int64()),
                     "n": pa.array(table.n, pa.int64()), "need": pa.array(table.need, pa.float64())})


def dense_tiles(rows: pa.Table, places: Places) -> pa.Table:
    """(city, kind, dense, tiles, n): cases by the tiles that have dense cases near them; kind only for those with several places."""
    kind, n, several, own, tile, dense = (rows[name].to_numpy() for name in ("kind", "n", "several", "own", "tile", "dense"))
    across, along = places.flat
    asked = np.flatnonzero(own)
    asked = asked[np.argsort(across[asked])]
    members = np.flatnonzero(dense)
    members = members[np.argsort(tile[members], kind="stable")]
    tiles, starts = np.unique(tile[members], return_index=True)
    # The sum of the tiles' random numbers tells sets of tiles apart.
    total, near = np.zeros(len(asked), dtype=np.int64), []
    for number, inside in zip(tiles, np.split(members, starts[1:])):
        low, high = np.searchsorted(across[asked], [across[inside].min() - places.reach, across[inside].max() + places.reach])
        around = low + np.flatnonzero((along[asked[low:high]] >= along[inside].min() - places.reach)
                                      & (along[asked[low:high]] <= along[inside].max() + places.reach))
        near.append(around[places.enough(asked[around], inside, np.ones(len(rows), dtype=np.int64), 1)])
        total[near[-1]] += number
    sets = pd.DataFrame({"total": total, "dense": dense[asked], "kind": np.where(several[asked], kind[asked], 0), "several": several[asked]})
    group = sets.groupby(list(sets), sort=False).ngroup().to_numpy()
    _, first = np.unique(group, return_index=True)
    chosen = np.zeros(len(asked), dtype=bool)
    chosen[first] = True
    of = [group[found[chosen[found]]] for found in near]
    owner = np.concatenate([np.zeros(0, dtype=np.int64), *of])
    values = np.repeat(tiles, [len(part) for part in of])[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner, minlength=len(first)))
    picked = sets.iloc[first]
    # Several places of one case are still one case.
    cases = np.where(picked.several, n[asked][first], np.bincount(group, n[asked], minlength=len(first))).astype(np.int64)
    return pa.table({
        "city": pa.array([rows["city"][0].as_py()] * len(first), pa.string()),
        "kind": pa.array(picked.kind.to_numpy(), pa.int64(), mask=~picked.several.to_numpy()),
        "dense": pa.array(picked.dense.to_numpy(), pa.bool_()),
        "tiles": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values, pa.int64())),
        "n": pa.array(cases, pa.int64())})


def density_hotspots(enriched: DataFrame, folder: str, radius: float = 500.0, min_cases: int = 5, min_share: float = 0.002) -> DataFrame:
    """(city, first_case_id, n_dense, n_cases) of hotspots of any shape, and one row per city for the cases outside all.

    A case is dense if enough cases of its city lie within the radius.  Dense
    cases within the radius of each other belong to one hotspot.  Every dense
    case is written with its hotspot to ``folder/dense_cases``.

    Cases with the same places are one kind until the end.  Whether a place has
    enough around it is mostly settled by counts per map square, and what lies
    near it is kept as a set of map tiles with dense cases.  So neither time nor
    what is written grows with the pairs of cases, however dense they lie.
    """
    spark = enriched.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        return read_back(spark, table, write_parquet(table, f"{folder}/{name}"))

    # Places in one tile are within the radius of each other.
    side = float(np.degrees(radius / EARTH_RADIUS)) * 0.7

    def tile(at: Column) -> Column:
        return F.xxhash64("city", F.floor(at["latitude"] / side), F.floor(at["longitude"] / side)).alias("tile")

    rows = enriched.where(usable_position() & F.col("case_id").isNotNull()).select(
        "city", "case_id", F.struct("latitude", "longitude").alias("at"))
    cases = kept(rows.groupBy("city", "case_id").agg(F.sort_array(F.collect_set("at")).alias("places")).withColumn(
        "kind", F.xxhash64("city", "places")), "case_places")
    kinds = kept(cases.groupBy("city", "kind", "places").agg(F.count("*").alias("n")), "kinds")
    totals = cases.groupBy("city").agg(F.count("*").alias("in_city"))
    places = kinds.select("city", "kind", "n", "places", (F.size("places") > 1).alias("several"), F.posexplode("places").alias("k", "at")).select(
        "city", "kind", "n", "several", F.when(F.col("several"), F.slice("places", 1, F.col("k"))).alias("before"), "at.*")

    needed = totals.select("city", F.greatest(F.lit(float(min_cases)), min_share * F.col("in_city")).alias("need"))
    near = kept(meet_nearby(places.join(F.broadcast(needed), "city"), radius, cases_nearby,
                            "kind long, other long, n long, need double"), "nearby")
    dense = kept(near.where("other IS NULL").union(near.where("other IS NOT NULL").distinct()).groupBy("kind").agg(
        F.sum("n").alias("near"), F.max("need").alias("need")).where("near >= need").select("kind", F.lit(True).alias("dense")), "dense_kinds")
    flagged = places.drop("before").withColumn("tile", tile(F.struct("latitude", "longitude"))).join(dense, "kind", "left").withColumn("dense", F.coalesce("dense", F.lit(False)))
    tiles = kept(meet_nearby(flagged, radius, dense_tiles, "city string, kind long, dense boolean, tiles array<long>, n long"), "dense_tiles")
    # A case with several places has the tiles near any of them.
    joined = tiles.where("kind IS NOT NULL").groupBy("city", "kind").agg(
        F.first("dense").alias("dense"), F.array_distinct(F.flatten(F.collect_list("tiles"))).alias("tiles"), F.max("n").alias("n"))
    sets = tiles.where("kind IS NULL").select("city", "dense", "tiles", "n").union(joined.select("city", "dense", "tiles", "n")).groupBy(
        "city", "dense", F.sort_array("tiles").alias("tiles")).agg(F.sum("n").alias("n"))
    sets = kept(sets, "tile_sets")

    # Everything dense near a dense case is in its own hotspot.
    linked = components(sets.where("dense").select(F.get("tiles", F.lit(0)).alias("a"), F.explode("tiles").alias("b")).distinct())
    roots = linked.toDF("tile", "root")
    hotspot = F.coalesce("root", "tile").alias("hotspot")
    members = cases.join(dense, "kind", "left_semi").select("city", "case_id", tile(F.get("places", F.lit(0)))).join(
        roots, "tile", "left").select("city", "case_id", hotspot)
    named = kept(members.groupBy("city", "hotspot").agg(F.min("case_id").alias("first_case_id"), F.count("*").alias("n_dense")), "hotspots")
    write_parquet(members.join(named.select("hotspot", "first_case_id"), "hotspot").select(
        "city", "case_id", "first_case_id"), f"{folder}/dense_cases")
    sizes = sets.select("dense", "tiles", "n", F.explode("tiles").alias("tile")).join(roots, "tile", "left").select(
        "dense", "tiles", "n", hotspot).distinct().groupBy("hotspot").agg(F.sum("n").alias("n_cases"))
    outside = sets.where(F.size("tiles") == 0).groupBy("city").agg(F.sum("n").alias("outside"))
    scattered = totals.join(outside, "city", "left").select(
        "city", F.lit(None).cast("string").alias("first_case_id"), F.lit(0).cast("long").alias("n_dense"),
        F.coalesce("outside", F.lit(0)).cast("long").alias("n_cases"))
    return named.join(sizes, "hotspot").select("city", "first_case_id", "n_dense", "n_cases").union(scattered)
