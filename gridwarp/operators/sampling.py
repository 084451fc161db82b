"""Reading warped cells from tiles, one box of output cells at a time.

The cells of a box come as a stream of points in row-major order.  Its first row also carries the tile, the
others only their position, so pixels travel once.  Cells whose source pixels all lie on the tile are finished
here; the others leave partial sums, which are merged with those of the neighbouring tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import chebvander

from gridwarp.operators.blocks import PLACE, SIDE, piece

RADIUS = {"nearest": 0, "bilinear": 1, "cubic": 2, "cubic_spline": 2, "lanczos": 3, "average": 0, "mode": 0}
FOOTPRINT = ("average", "mode")

#: What is said of a box, in this order: its place on the output grid, its tile's place and size, the raster's size and the
#: pixels around the globe, if that matters.
BOX = ("c_lo", "r_lo", "cols", "rows", "col0", "row0", "wide", "high", "width", "height", "turn")

#: Cells or pairs of a cell and a pixel that are handled at once.
PART = 1 << 18

#: Where a projection is smooth, the positions of NODES x NODES points tell those of all cells of a box.
NODES = 8
#: How far such positions may be off, in source pixels.
PRECISION = 1e-7
#: The points reach a little beyond the box, which lies between -INSIDE and INSIDE.
INSIDE = 8 / 9
_NODES, _CHECKS = np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES), np.cos(np.pi * np.arange(NODES + 1) / NODES)
#: All points by column and row: the nodes, then those between them where interpolation is worst.
POINTS = [[float(x) for part in (_NODES, _CHECKS) for x in spread(part, len(part))] for spread in (np.tile, np.repeat)]


def _weights(at: np.ndarray) -> np.ndarray:
    """What each node counts for at the places ``at``, by Chebyshev interpolation."""
    return chebvander(at, NODES - 1) @ (chebvander(_NODES, NODES - 1) * np.r_[1, np.full(NODES - 1, 2)] / NODES).T


def lattices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each box instead of one for each of its :data:`POINTS`, with their u and v.

    ``lattice`` holds u and then v of the nodes, and nothing if they don't tell the positions between them.
    """
    count, nodes, checks, rest = len(POINTS[0]), NODES * NODES, _weights(_CHECKS), []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        boxes = table.num_rows // count
        rest = table.slice(boxes * count).to_batches()
        if not boxes:
            continue
        uv = np.stack([table.column(k).to_numpy()[:boxes * count].reshape(boxes, count) for k in "uv"], 1)
        known = uv[:, :, :nodes].reshape(boxes, 2, NODES, NODES)
        error = np.abs((checks @ known @ checks.T).reshape(boxes, 2, -1) - uv[:, :, nodes:]).max((1, 2))
        smooth = error <= PRECISION
        lists = pa.ListArray.from_arrays(np.cumsum([0, *smooth * 2 * nodes]).astype(np.int32), pa.array(known[smooth].ravel()))
        heads = table.drop_columns(["u", "v"]).take(np.arange(boxes) * count).append_column("lattice", lists)
        yield from heads.combine_chunks().to_batches()


def _positions(lattice: np.ndarray, tile: dict) -> Iterator[np.ndarray]:
    """u and v of all cells of a box from its lattice."""
    cols, rows = (_weights(((np.arange(n) + 0.5) / n * 2 - 1) * INSIDE) for n in (tile["cols"], tile["rows"]))
    return ((rows @ x @ cols.T).ravel() for x in lattice.reshape(2, NODES, NODES))


def kernel_weight(method: str, t: np.ndarray) -> np.ndarray:
    """Separable resampling kernel K(t) for t >= 0, zero from t = radius."""
    if method == "bilinear":
        return np.where(t < 1, 1 - t, 0.0)
    if method == "cubic":
        return np.where(t <= 1, 1.5 * t**3 - 2.5 * t**2 + 1, np.where(t < 2, -0.5 * t**3 + 2.5 * t**2 - 4 * t + 2, 0.0))
    if method == "cubic_spline":
        return np.where(t <= 1, (3 * t**3 - 6 * t**2 + 4) / 6, np.where(t < 2, (2 - t) ** 3 / 6, 0.0))
    if method == "lanczos":
        return np.where(t < 3, np.sinc(t) * np.sinc(t / 3), 0.0)
    raise ValueError(f"no kernel for {method!r}")


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each box's first row with u and v of all its points, which may be spread over several batches."""
    head, us, vs = None, [], []
    for batch in batches:
        u, v = (batch.column(k).to_numpy(zero_copy_only=False) for k in "uv")
        cuts = [*np.flatnonzero(np.diff(batch.column("box").offsets.to_numpy())).tolist(), len(u)]
        us.append(u[:cuts[0]])
        vs.append(v[:cuts[0]])
        for start, stop in zip(cuts, cuts[1:]):
            if head is not None:
                yield head, np.concatenate(us), np.concatenate(vs)
            head, us, vs = batch.slice(start, 1), [u[start:stop]], [v[start:stop]]
    if head is not None:
        yield head, np.concatenate(us), np.concatenate(vs)


def _nearest(px: np.ndarray, tile: dict, u: np.ndarray, v: np.ndarray) -> dict:
    """Cells k whose source pixel is on the tile and has a value."""
    col, row = np.floor(u) - tile["col0"], np.floor(v) - tile["row0"]
    k = np.flatnonzero((col >= 0) & (col < px.shape[1]) & (row >= 0) & (row < px.shape[0]))
    value = px[row[k].astype(int), col[k].astype(int)]
    known = ~np.isnan(value)
    return {"k": k[known], "value": value[known]}


def _kernel(method: str, px: np.ndarray, tile: dict, u: np.ndarray, v: np.ndarray) -> dict:
    """Weighted means of 2r x 2r pixels; sums of values and weights where some of them lie on other tiles."""
    radius, (high, wide) = RADIUS[method], px.shape
    # Positions count from the tile's corner; the last row and column stand for all that is not on the tile.
    framed = np.full((high + 1, wide + 1), np.nan)
    framed[:high, :wide] = px
    k = np.flatnonzero((np.abs(u - tile["col0"] - wide / 2) < wide / 2 + radius + 1) & (np.abs(v - tile["row0"] - high / 2) < high / 2 + radius + 1))
    places, weights, home, whole = [], [], [], np.ones(len(k), bool)
    for x, start, size, full in ((u[k], tile["col0"], wide, tile["width"]), (v[k], tile["row0"], high, tile["height"])):
        taps = np.floor(x - 0.5)[:, None] + np.arange(1 - radius, radius + 1)
        weights.append(kernel_weight(method, np.abs(taps + 0.5 - x[:, None])))
        whole &= (np.maximum(taps[:, 0], 0) >= start) & (np.minimum(taps[:, -1], full - 1) < start + size)
        for at, out in ((taps, places), (np.floor(x), home)):
            out.append(np.where((at >= start) & (at < start + size), at - start, size).astype(int))
    (cols, rows), (wx, wy) = places, weights
    weight, total, met = np.zeros(len(k)), np.zeros(len(k)), np.zeros(len(k), bool)
    for j in range(2 * radius):
        values = framed[rows[:, j, None], cols]
        known = ~np.isnan(values)
        met |= known.any(1)
        weight += wy[:, j] * np.where(known, wx, 0.0).sum(1)
        total += wy[:, j] * np.where(known, wx * values, 0.0).sum(1)
    centre = ~np.isnan(framed[home[1], home[0]])
    done, part = whole & centre & (weight >= 1e-6), ~whole & met
    return {"k": k[done], "value": total[done] / weight[done], "part_k": k[part], "part_value": total[part], "part_weight": weight[part], "part_centre": centre[part]}


def _cell_extents(tile: dict, u: np.ndarray, v: np.ndarray) -> list[np.ndarray]:
    """umin, umax, vmin, vmax of each cell, from the lattice of all corners in the box.

    Cells at the edge of the projection's domain span their defined corners; those without any get NaN.
    """
    lattice = [x.reshape(tile["rows"] + 1, tile["cols"] + 1) for x in (u, v)]
    us, vs = (np.stack([x[:-1, :-1], x[:-1, 1:], x[1:, :-1], x[1:, 1:]]).reshape(4, -1) for x in lattice)
    if tile["turn"]:
        # Corners on either side of the meridian where longitudes start again belong to one small cell.
        first = us[0].copy()
        for other in us[1:]:
            first = np.where(np.isnan(first), other, first)
        turns = (us - first) / tile["turn"]
        us = us - np.sign(turns) * np.floor(np.abs(turns) + 0.5) * tile["turn"]
    return [f.reduce(x) for x in (us, vs) for f in (np.fmin, np.fmax)]


def _footprint(method: str, px: np.ndarray, tile: dict, u: np.ndarray, v: np.ndarray) -> dict:
    """Means or most frequent values of the pixels under each cell; counts where some of them lie on other tiles."""
    eps, (umin, umax, vmin, vmax) = 1e-9, _cell_extents(tile, u, v)
    firsts, sizes, whole = [], [], True
    for low, high, start, size, full in ((umin, umax, tile["col0"], px.shape[1], tile["width"]), (vmin, vmax, tile["row0"], px.shape[0], tile["height"])):
        first = np.floor(low + eps)
        last = np.minimum(np.maximum(first, np.ceil(high - eps) - 1), full - 1)
        first = np.maximum(first, 0)
        whole = whole & (first >= start) & (last < start + size)
        firsts.append(np.maximum(first, start) - start)
        sizes.append(np.minimum(last, start + size - 1) - start - firsts[-1] + 1)
    k = np.flatnonzero((sizes[0] > 0) & (sizes[1] > 0))
    if not len(k):
        return {"k": k}
    (col, row), (wide, high), whole = (x[k].astype(int) for x in firsts), (x[k].astype(int) for x in sizes), whole[k]
    found, area = [], wide * high
    parts = np.cumsum(area) // PART
    for at in np.split(np.arange(len(k)), np.flatnonzero(np.diff(parts)) + 1):
        cell = np.repeat(at, area[at])
        j = np.arange(len(cell)) - np.repeat(np.cumsum(area[at]) - area[at], area[at])
        value = px[row[cell] + j // wide[cell], col[cell] + j % wide[cell]]
        cell, value = cell[~np.isnan(value)], value[~np.isnan(value)]
        if method == "average":
            count, total = (np.bincount(cell - at[0], x, len(at)) for x in (None, value))
            found.append((at[count > 0], total[count > 0], count[count > 0]))
            continue
        order = np.lexsort((value, cell))
        cell, value = cell[order], value[order]
        starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (value[1:] != value[:-1])][:len(cell)])
        count = np.diff(np.r_[starts, len(cell)])
        found.append((cell[starts], value[starts], count))
    cell, value, count = (np.concatenate(x) for x in zip(*found))
    done = whole[cell]
    part = {"part_k": k[cell[~done]], "part_value": value[~done], "part_weight": count[~done], "part_centre": np.ones((~done).sum(), bool)}
    cell, value, count = cell[done], value[done], count[done]
    if method == "average":
        return {"k": k[cell], "value": value / count, **part}
    # The most frequent value of each cell, the smallest among equals.
    order = np.lexsort((value, -count, cell))
    best = order[np.flatnonzero(np.r_[True, np.diff(cell[order]) != 0][:len(cell)])]
    return {"k": k[cell[best]], "value": value[best], **part}


def _sampled(method: str, keys: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict]]:
    """What is known of each box, and its cells with a value."""
    for head, u, v in _boxes(batches):
        tile = {k: head.column(k)[0].as_py() for k in keys}
        turn = (box := head.column("box")[0].as_py())[-1]
        tile.update(zip(BOX, [*map(int, box[:-1]), turn]))
        stored, px = head.column("pixels")[0].values.to_numpy(zero_copy_only=False), np.full(tile["high"] * tile["wide"], np.nan)
        px[:len(stored)] = stored[:len(px)]
        px = px.reshape(tile["high"], tile["wide"])[:max(0, tile["height"] - tile["row0"]), :max(0, tile["width"] - tile["col0"])]
        if "lattice" in head.schema.names and len(lattice := head.column("lattice")[0].values.to_numpy()):
            u, v = _positions(lattice, tile)
        if method in FOOTPRINT:
            cells = _footprint(method, px, tile, u, v)
        elif method == "nearest":
            cells = _nearest(px, tile, u, v)
        else:
            pieces = [{k: x + at if k.endswith("k") else x for k, x in _kernel(method, px, tile, u[at:at + PART], v[at:at + PART]).items()} for at in range(0, len(u), PART)]
            cells = {k: np.concatenate([p[k] for p in pieces]) for k in pieces[0]}
        yield tile, cells


def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest pixels of each box, as pieces of the blocks of output cells that it meets."""
    for tile, cells in _sampled("nearest", ["raster_id", "band"], batches):
        row, col = tile["r_lo"] + cells["k"] // tile["cols"], tile["c_lo"] + cells["k"] % tile["cols"]
        y, x, i = row // SIDE, col // SIDE, row % SIDE * SIDE + col % SIDE
        order = np.argsort((y << 32) + x, kind="stable")
        y, x, i, value = y[order], x[order], i[order], cells["value"][order]
        starts = np.flatnonzero(np.r_[True, (np.diff(y) != 0) | (np.diff(x) != 0)][:len(y)])
        found = [(x[a], y[a], b - a, piece(i[a:b], value[a:b])) for a, b in zip(starts, [*starts[1:], len(y)])]
        if found:
            xs, ys, sizes, data = zip(*found)
            columns = [pa.array([tile["raster_id"]] * len(found), pa.string()), *(pa.array(c, pa.int32()) for c in ([tile["band"]] * len(found), xs, ys, sizes))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], [*PLACE, "n", "data"])


def sample(method: str, keys: list[str], schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per box that has a value, with its cells in lists; ``keys`` are taken over from its first row."""
    rows, size = [], 0
    empty = {field.name: np.array([]) for field in schema if pa.types.is_list(field.type)}

    def packed() -> pa.RecordBatch:
        columns = []
        for field in schema:
            values = [row[field.name] for row in rows]
            if pa.types.is_list(field.type):
                offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values)).cast(field.type.value_type)))
            else:
                columns.append(pa.array(values, field.type))
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for tile, cells in _sampled(method, keys, batches):
        count = len(cells["k"]) + len(cells.get("part_k", ()))
        if count:
            rows.append({**empty, **{k: tile[k] for k in schema.names if k in tile}, **cells})
            size += count
        if size > PART:
            yield packed()
            rows, size = [], 0
    if rows:
        yield packed()
