import numpy as np
import pyarrow as pa
import pytest

from gridwarp.operators.blocks import SIDE, block_values
from gridwarp.operators.sampling import BOX, INSIDE, NODES, POINTS, _positions, lattices, sample, sample_blocks

LISTS = {"k": pa.int32(), "value": pa.float64(), "part_k": pa.int32(), "part_value": pa.float64(), "part_weight": pa.float64(), "part_centre": pa.bool_()}


@pytest.mark.parametrize("method, radius, points", [("bilinear", 1, 8), ("cubic", 2, 8), ("lanczos", 3, 8), ("average", 0, 9), ("mode", 0, 9)])
def test_only_cells_that_reach_other_tiles_leave_partial_sums(method, radius, points):
    """Each output cell lies a little off the pixel of the same place; the tile is the second of three in its row."""
    rows, cols = (x.ravel() for x in np.mgrid[:points, :points])
    shift = 0.25 if radius else 0.0
    u, v = cols + 8.5 + shift if radius else cols + 8.0, rows + 0.5 + shift if radius else rows + 0.0
    box = dict(zip(BOX, (0, 0, 8, 8, 8, 0, 8, 8, 24, 8, 0)))
    lists = [[float(box[k]) for k in BOX]] + [[]] * (len(u) - 1), [[3.0] * 64] + [[]] * (len(u) - 1)
    columns = {"raster_id": pa.array(["r"] + [None] * (len(u) - 1)), "box": pa.array(lists[0], pa.list_(pa.float64())), "pixels": pa.array(lists[1], pa.list_(pa.float64())), "u": u, "v": v}
    whole = pa.RecordBatch.from_pydict(columns)
    schema = pa.schema([("raster_id", pa.string()), *((k, pa.list_(t)) for k, t in LISTS.items())])
    got = [r for b in sample(method, ["raster_id"], schema, iter([whole.slice(0, 13), whole.slice(13)])) for r in b.to_pylist()]
    assert len(got) == 1 and np.allclose(got[0]["value"], 3.0)
    # A kernel reaches radius - 1 pixels to the left and radius to the right of the one under the cell.
    inner = {r * 8 + c for r in range(8) for c in range(max(0, radius - 1), 8 - radius)}
    assert set(got[0]["k"]) == inner and set(got[0]["part_k"]) == set(range(64)) - inner


def test_positions_follow_from_a_few_points_only_where_they_are_smooth():
    side = 2 * INSIDE
    x, y = (np.array(p) / side for p in POINTS)
    bent = np.abs(x - 0.2)
    for u, smooth in ((10 * np.sin(x) * np.exp(y), True), (100 * bent, False), (np.where((x > 0.4) & (y > 0.4), np.nan, x), False)):
        table = pa.table({"id": ["a", *[None] * (len(x) - 1)] * 2, "u": np.tile(u, 2), "v": np.tile(x + y, 2)})
        boxes = pa.Table.from_batches(lattices(iter(table.to_batches(max_chunksize=100))))
        assert boxes.column("id").to_pylist() == ["a", "a"]
        lattice = boxes.column("lattice")[1].values.to_numpy()
        assert len(lattice) == (2 * NODES * NODES if smooth else 0)
        if smooth:
            got = _positions(lattice, {"cols": 70, "rows": 90})
            rows, cols = np.mgrid[:90, :70]
            cx, cy = (cols + 0.5) / 70 - 0.5, (rows + 0.5) / 90 - 0.5
            for found, want in zip(got, (10 * np.sin(cx) * np.exp(cy), cx + cy)):
                assert np.abs(found - want.ravel()).max() < 1e-7


def test_cells_become_pieces_of_the_blocks_they_are_in():
    """A box of 20 x 30 cells around the corner of four blocks; each cell takes the pixel of its own place."""
    rows, cols = (x.ravel() for x in np.mgrid[:20, :30])
    pixels = np.arange(600.0)
    pixels[7] = np.nan
    box = dict(zip(BOX, (250, 500, 30, 20, 0, 0, 30, 20, 30, 20, 0)))
    rest = [[]] * 599
    columns = {"raster_id": pa.array(["r"] + [None] * 599), "band": pa.array([1] + [None] * 599, pa.int32()), "u": cols + 0.5, "v": rows + 0.5,
               "box": pa.array([[float(box[k]) for k in BOX], *rest], pa.list_(pa.float64())), "pixels": pa.array([pixels, *rest], pa.list_(pa.float64()))}
    pieces = pa.Table.from_batches(sample_blocks(iter([pa.RecordBatch.from_pydict(columns)]))).to_pylist()
    assert [(p["x"], p["y"]) for p in pieces] == [(0, 1), (1, 1), (0, 2), (1, 2)]
    whole = np.full((3 * SIDE, 2 * SIDE), np.nan)
    for p in pieces:
        values = block_values(pa.scalar([{"n": p["n"], "data": p["data"]}]))
        whole[p["y"] * SIDE:, p["x"] * SIDE:][:SIDE, :SIDE] = values.reshape(SIDE, SIDE)
    assert np.array_equal(whole[500:520, 250:280].ravel(), pixels, equal_nan=True)
    assert sum(p["n"] for p in pieces) == (~np.isnan(whole)).sum() == 599
