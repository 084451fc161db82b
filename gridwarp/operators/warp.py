"""Warping rasters onto output grids: seven resampling methods as joins and aggregations.

The plan is driven by the stored source tiles, so its work grows with the data
that exists rather than with the area of the output grid:

1. Tiles are deduplicated by key, hash-partitioned by tile position (the one
   shuffle of pixels), and joined to the small per-raster table of source and grid
   parameters.
2. For every tile position, points along the boundary of its source window are
   projected into the output grid; their bounding box, widened by a margin, holds
   every output cell whose sample can fall on the tile.
3. The centres (or corners) of those candidate cells are inverse-projected to continuous source pixel
   coordinates (u, v).  For nearest sampling, centres are interpolated between a few exact points where the
   projection is smooth, to a ten-millionth of a pixel; all others are exact.
4. Tasks read the cells of a box from the tile's pixels (:mod:`gridwarp.operators.sampling`).  Most cells
   are finished there.  Only those whose source pixels lie on several tiles leave partial sums, which one
   aggregation per output cell merges.

Definitions follow the usual formulas: (u, v) is the output cell centre in source
pixel units; nearest reads (floor(u), floor(v)); a kernel of radius r reads columns
floor(u - 0.5) - r + 1 .. floor(u - 0.5) + r with weight K(|col + 0.5 - u|) *
K(|row + 0.5 - v|), drops outside or masked taps and renormalises, and is NULL when
the centre cell is outside or masked or the weight sum is under 1e-6; average and
mode take the valid pixels of the footprint spanned by the inverse-projected
corners of the output cell.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwarp.functions import crs as C
from gridwarp.functions.nodata import is_masked, round_to_dtype
from gridwarp.operators.blocks import PIECES, collected
from gridwarp.operators.extent import inverse_affine
from gridwarp.operators.sampling import BOX, FOOTPRINT, INSIDE, POINTS, RADIUS, lattices, sample, sample_blocks
from gridwarp.plans.joins import attach_small, broadcast_limit, estimated_bytes
from gridwarp.session import checkpoint_dir, scratch_table_path, ship_package
from gridwarp.sources.lake import TILE_COLUMNS

METHODS = tuple(RADIUS)

# Boundary samples per edge of a tile's source window, and the margin in output cells
# added around their projected bounding box.
EDGE_SAMPLES = 16
MARGIN = 2
# Latitude clamp used only while bounding candidate cells, so poles stay finite.
BOUND_LAT = 89.999999
# Degrees of longitude by which a projection's reach is widened for the same purpose; more than any datum shift.
SLACK = 0.01
# Candidate boxes of more cells are searched part by part.
LARGE_BOX = 1 << 20


def _check_method(method: str) -> None:
    if method not in RADIUS:
        raise ValueError(f"method must be one of {', '.join(METHODS)}, not {method!r}")


def candidate_windows(
    positions: DataFrame, tile_size: int, radius: int, keys: list[str], fams: tuple[frozenset, frozenset] | None = None
) -> DataFrame:
    """Bounding box in output cells of every output cell that may sample each tile position.

    ``positions`` holds the tile position, the raster and grid parameters.  Returns
    ``keys`` plus c_lo, c_hi, r_lo, r_hi (inclusive; empty boxes removed).
    """
    ts = float(tile_size)
    p = positions.withColumns(
        {
            "_u0": F.greatest(F.lit(0.0), F.col("tile_col") * ts - radius),
            "_u1": F.least(F.col("width").cast("double"), F.col("tile_col") * ts + F.col("tw") + radius),
            "_v0": F.greatest(F.lit(0.0), F.col("tile_row") * ts - radius),
            "_v1": F.least(F.col("height").cast("double"), F.col("tile_row") * ts + F.col("th") + radius),
        }
    )
    # Where the target plane is cut open inside the window, both banks of the cut are sampled too.
    n = EDGE_SAMPLES
    seam = F.when(F.col("b") == 0, (C.seam_x(F.col("src_code"), F.col("dst_code")) - F.col("c")) / F.col("a"))
    p = p.withColumn("_seam", F.when((seam > F.col("_u0")) & (seam < F.col("_u1")), seam))
    p = p.withColumn("_k", F.explode(F.sequence(F.lit(0), F.when(F.col("_seam").isNull(), 4 * n - 1).otherwise(6 * n + 1))))
    on_seam, k = F.col("_k") >= 4 * n, F.col("_k") - 4 * n
    edge = F.when(on_seam, 4).otherwise(F.floor(F.col("_k") / n))
    s = F.when(on_seam, F.floor(k / 2)).otherwise(F.col("_k") % n) / float(n)
    u0, u1, v0, v1 = F.col("_u0"), F.col("_u1"), F.col("_v0"), F.col("_v1")
    su = F.when(edge == 0, u0 + s * (u1 - u0)).when(edge == 1, u1).when(edge == 2, u1 - s * (u1 - u0)).when(edge == 3, u0)
    su = su.otherwise(F.col("_seam") + F.when(k % 2 == 0, -1e-6).otherwise(1e-6))
    sv = F.when(edge == 0, v0).when(edge == 1, v0 + s * (v1 - v0)).when(edge == 2, v1).when(edge == 3, v1 - s * (v1 - v0)).otherwise(v0 + s * (v1 - v0))
    a, b, c, d, e, f = (F.col(k) for k in "abcdef")
    p = p.withColumns({"_su": su, "_sv": sv})
    p = p.withColumns(
        {"_sx": a * F.col("_su") + b * F.col("_sv") + c, "_sy": d * F.col("_su") + e * F.col("_sv") + f}
    )
    same = C.same_crs(F.col("src_code"), F.col("dst_code"))
    src_f, dst_f = fams or (None, None)
    p = C.to_lonlat(p, "src_code", "_sx", "_sy", "_lon", "_lat", active=~same, families=src_f)
    p = p.withColumn("_lat", F.least(F.greatest(F.col("_lat"), F.lit(-BOUND_LAT)), F.lit(BOUND_LAT)))
    p = C.clamp_to_reach(p, "dst_code", "_lon", "_side", SLACK)
    p = C.from_lonlat(p, "dst_code", "_lon", "_lat", "_px", "_py", active=~same, families=dst_f, slack=SLACK)
    p = p.withColumns(
        {
            "_tx": F.when(same, F.col("_sx")).otherwise(F.col("_px")),
            "_ty": F.when(same, F.col("_sy")).otherwise(F.col("_py")),
        }
    )
    gu, gv = inverse_affine(*(F.col(k) for k in ("ga", "gb", "gc", "gd", "ge", "gf")), F.col("_tx"), F.col("_ty"))
    p = p.withColumns({"_gu": gu, "_gv": gv})
    box = p.groupBy(*keys).agg(
        F.min("_gu").alias("_gu0"),
        F.max("_gu").alias("_gu1"),
        F.min("_gv").alias("_gv0"),
        F.max("_gv").alias("_gv1"),
        F.sum(F.when(F.col("_gu").isNull() | F.col("_gv").isNull(), 1).otherwise(0)).alias("_undef"),
        F.count(F.lit(1)).alias("_samples"),
        F.min("_side").alias("_west"),
        F.max("_side").alias("_east"),
        F.first("gw").alias("gw"),
        F.first("gh").alias("gh"),
    )
    # All on one side of the target's reach: the window has no part in it.
    box = box.filter((F.col("_west") != F.col("_east")) | (F.col("_west") == 0))
    full = F.col("_undef") > 0
    box = box.withColumns(
        {
            "c_lo": F.when(full, F.lit(0)).otherwise(F.greatest(F.lit(0), F.floor(F.col("_gu0")) - MARGIN)),
            "c_hi": F.when(full, F.col("gw") - 1).otherwise(F.least(F.col("gw") - 1, F.floor(F.col("_gu1")) + MARGIN)),
            "r_lo": F.when(full, F.lit(0)).otherwise(F.greatest(F.lit(0), F.floor(F.col("_gv0")) - MARGIN)),
            "r_hi": F.when(full, F.col("gh") - 1).otherwise(F.least(F.col("gh") - 1, F.floor(F.col("_gv1")) + MARGIN)),
        }
    )
    box = box.filter(
        (F.col("_undef") < F.col("_samples")) & (F.col("c_lo") <= F.col("c_hi")) & (F.col("r_lo") <= F.col("r_hi"))
    )
    return box.select(
        *keys,
        F.col("c_lo").cast("int").alias("c_lo"),
        F.col("c_hi").cast("int").alias("c_hi"),
        F.col("r_lo").cast("int").alias("r_lo"),
        F.col("r_hi").cast("int").alias("r_hi"),
    )


def descend(boxes: DataFrame, info: DataFrame, keys: list[str], tile_size: int, radius: int, fams: tuple[frozenset, frozenset]) -> DataFrame:
    """Replace boxes of very many cells by those of their parts that can sample their tile.

    A tile at a point where the projection is undefined, or next to it, has a box of up to the whole grid.
    Such boxes are split like a quadtree's nodes, 64 parts at a time.  A part stays if points in and around
    it lead back near the tile.
    """
    gkeys = [k for k in keys if k not in ("raster_id", "tile_row", "tile_col")]
    cells = (F.col("c_hi") - F.col("c_lo") + 1).cast("long") * (F.col("r_hi") - F.col("r_lo") + 1)
    done, at = None, scratch_table_path(info.sparkSession, "boxes")
    boxes.write.parquet(at)
    while True:
        boxes = info.sparkSession.read.schema(boxes.schema).parquet(at)
        small, large = boxes.filter(cells <= LARGE_BOX), boxes.filter(cells > LARGE_BOX)
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        part = large.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(63))))
        for name, k in (("c", F.col("_part") % 8), ("r", F.floor(F.col("_part") / 8))):
            lo, n = F.col(f"{name}_lo"), F.col(f"{name}_hi") - F.col(f"{name}_lo") + 1
            part = part.withColumns({f"_{name}0": (lo + F.floor(n * k / 8)).cast("int"), f"_{name}1": (lo + F.floor(n * (k + 1) / 8) - 1).cast("int")})
        part = part.filter("_c0 <= _c1 AND _r0 <= _r1").select(*keys, *[F.col(f"_{k}{i}").alias(f"{k}_{'lo' if i == 0 else 'hi'}") for k in "cr" for i in (0, 1)])
        # Seven by seven points, the outer ones beyond the part, so that no corner of the domain lies between them.
        point = part.join(F.broadcast(info.select("raster_id", *gkeys, *"abcdef", *["g" + k for k in "abcdef"], "src_code", "dst_code")), ["raster_id", *gkeys])
        point = point.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(48))))
        along = lambda name, k: F.col(f"{name}_lo") + (k - 1) / 4 * (F.col(f"{name}_hi") - F.col(f"{name}_lo") + 1)
        cc, rr = along("c", F.col("_k") % 7), along("r", F.floor(F.col("_k") / 7))
        point = point.withColumns({"_ox": F.col("ga") * cc + F.col("gb") * rr + F.col("gc"), "_oy": F.col("gd") * cc + F.col("ge") * rr + F.col("gf")})
        point = _inverse(point, "_ox", "_oy", "_sx", "_sy", fams)
        u, v = inverse_affine(*(F.col(k) for k in "abcdef"), F.col("_sx"), F.col("_sy"))
        seen = point.withColumns({"_u": u, "_v": v}).groupBy(*keys, "c_lo", "c_hi", "r_lo", "r_hi").agg(
            F.min("_u").alias("u0"), F.max("_u").alias("u1"), F.min("_v").alias("v0"), F.max("_v").alias("v1"), F.count("_u").alias("defined"))
        near = F.lit(True)
        for first, last, tile in (("u0", "u1", "tile_col"), ("v0", "v1", "tile_row")):
            reach = (F.col(last) - F.col(first)) * F.when(F.col("defined") == 49, 0.25).otherwise(1.0) + radius + F.when(F.col("defined") == 49, 1).otherwise(tile_size)
            near = near & (F.col(first) - reach < (F.col(tile) + 1) * tile_size) & (F.col(last) + reach > F.col(tile) * tile_size)
        at = scratch_table_path(info.sparkSession, "boxes")
        seen.filter(near).select(*boxes.columns).write.parquet(at)


def _inverse(df: DataFrame, x: str, y: str, tx: str, ty: str, fams) -> DataFrame:
    """Output-CRS points back to the source CRS (the inverse direction of the warp)."""
    src_f, dst_f = fams or (None, None)
    return C.transform_points(df, "dst_code", x, y, "src_code", tx, ty, src_families=dst_f, dst_families=src_f)


def _source_position(df: DataFrame, fams=None, centre: float = 0.5) -> DataFrame:
    """Add u, v: the centre of the output cell (out_row, out_col), or its corner, in continuous source pixel units."""
    ga, gb, gc, gd, ge, gf = (F.col(k) for k in ("ga", "gb", "gc", "gd", "ge", "gf"))
    cc, rr = F.col("out_col") + centre, F.col("out_row") + centre
    df = df.withColumns({"_ox": ga * cc + gb * rr + gc, "_oy": gd * cc + ge * rr + gf})
    df = _inverse(df, "_ox", "_oy", "_sx", "_sy", fams)
    u, v = inverse_affine(*(F.col(k) for k in "abcdef"), F.col("_sx"), F.col("_sy"))
    return df.withColumns({"u": u, "v": v}).drop("_ox", "_oy", "_sx", "_sy")


def _with_info(boxes: DataFrame, info: DataFrame, n_info: int) -> DataFrame:
    """Boxes with the parameters of their raster and grid."""
    keys = [k for k in info.columns if k in boxes.columns]
    return boxes.join(F.broadcast(info) if estimated_bytes(info, n_info) <= broadcast_limit(info.sparkSession) else info, keys)


def _with_lattices(boxes: DataFrame, info: DataFrame, n_info: int, fams: tuple[frozenset, frozenset]) -> DataFrame:
    """Add ``lattice``: positions from which those of all cells in the box follow, if there are any.

    Within one crs there are none, since cells often meet pixel edges there, which takes exact positions.
    """
    at = boxes.select(*boxes.columns, F.posexplode(F.lit(POINTS[0])).alias("_k", "_x")).withColumn("_y", F.get(F.lit(POINTS[1]), F.col("_k")))
    for name, k in (("out_col", "c"), ("out_row", "r")):
        lo, n = F.col(f"{k}_lo"), F.col(f"{k}_hi") - F.col(f"{k}_lo") + 1
        at = at.withColumn(name, lo + n / 2 * (1 + F.col("_x" if k == "c" else "_y") / INSIDE))
    at = _source_position(_with_info(at, info, n_info), fams, centre=0.0)
    other = ~C.same_crs(F.col("src_code"), F.col("dst_code"))
    head = [F.when(F.col("_k") == 0, F.col(k)).alias(k) for k in boxes.columns]
    schema = StructType([*at.select(*head).schema, *StructType.fromDDL("lattice array<double>")])
    return at.select(*head, *[F.when(other, F.col(k)).alias(k) for k in "uv"]).mapInArrow(lattices, schema)


def _keep(df: DataFrame, first: Column, keys: list[str]) -> DataFrame:
    """Leave ``keys`` and the lists ``box``, ``pixels`` and ``lattice`` on rows that are ``first`` only, so that the others stay short.

    The others' lists are empty instead of missing, which takes Spark much less time to hand over to Python.
    """
    none = F.array().cast("array<double>")
    return df.withColumns({**{k: F.when(first, F.col(k)) for k in keys}, **{k: F.when(first, F.col(k)).otherwise(none) for k in ("box", "pixels", "lattice")}})


def _points(boxes: DataFrame, keys: list[str], more: int) -> DataFrame:
    """Add out_row, out_col: one row for every cell of the boxes c_lo..c_hi, r_lo..r_hi, in row-major order.

    With ``more`` at 1 there is one row and column more, for the corners of all cells.  Boxes with a lattice need one row only.
    """
    across = F.col("c_hi") - F.col("c_lo") + 1 + more
    last = F.when(F.size("lattice") > 0, 0).otherwise(across * (F.col("r_hi") - F.col("r_lo") + 1 + more) - 1)
    boxes = boxes.withColumn("_k", F.explode(F.sequence(F.lit(0), last)))
    row, col = F.col("r_lo") + F.floor(F.col("_k") / across).cast("int"), F.col("c_lo") + F.col("_k") % across
    return _keep(boxes.withColumns({"out_row": row, "out_col": col}), F.col("_k") == 0, keys).drop("_k")


def _listed(boxes: DataFrame, numbers: str, values: dict[str, str], keys: list[str]) -> DataFrame:
    """One row for every cell that boxes hold in lists: ``keys``, row, col and the named ``values``."""
    cells = boxes.select(*keys, "c_lo", "r_lo", "cols", *values, F.posexplode(numbers).alias("_i", "_k"))
    row, col = F.col("r_lo") + F.floor(F.col("_k") / F.col("cols")), F.col("c_lo") + F.col("_k") % F.col("cols")
    return cells.select(*keys, row.cast("int").alias("row"), col.cast("int").alias("col"), *[F.get(k, F.col("_i")).alias(name) for k, name in values.items()])


def _approx_rows(df: DataFrame, tolerance: float, fams=None) -> DataFrame:
    """(u, v) per candidate cell, interpolated linearly along each output row segment.

    Each (tile, output row) segment is projected exactly at its ends and its
    midpoint, where the error of linear interpolation along a smooth transform
    peaks; where the interpolation misses the midpoint by at most half the
    tolerance, cells are interpolated, otherwise projected exactly.
    """
    ga, gb, gc, gd, ge, gf = (F.col(k) for k in ("ga", "gb", "gc", "gd", "ge", "gf"))
    fracs = (0.0, 0.5, 1.0)
    names = []
    rr = F.col("out_row") + 0.5
    for i, fr in enumerate(fracs):
        cc = F.col("c_lo") + 0.5 + fr * (F.col("c_hi") - F.col("c_lo"))
        df = df.withColumns({f"_ax{i}": ga * cc + gb * rr + gc, f"_ay{i}": gd * cc + ge * rr + gf})
        df = _inverse(df, f"_ax{i}", f"_ay{i}", f"_bx{i}", f"_by{i}", fams)
        u, v = inverse_affine(*(F.col(k) for k in "abcdef"), F.col(f"_bx{i}"), F.col(f"_by{i}"))
        df = df.withColumns({f"_pu{i}": u, f"_pv{i}": v})
        names += [f"_ax{i}", f"_ay{i}", f"_bx{i}", f"_by{i}", f"_pu{i}", f"_pv{i}"]
    last = len(fracs) - 1
    u_a, u_b, v_a, v_b = F.col("_pu0"), F.col(f"_pu{last}"), F.col("_pv0"), F.col(f"_pv{last}")
    ok = F.lit(True)
    for i, fr in enumerate(fracs):
        lin_u, lin_v = u_a + fr * (u_b - u_a), v_a + fr * (v_b - v_a)
        ok = ok & (F.abs(lin_u - F.col(f"_pu{i}")) <= tolerance / 2) & (F.abs(lin_v - F.col(f"_pv{i}")) <= tolerance / 2)
    df = df.withColumn("_lin", F.coalesce(ok, F.lit(False)))
    df = df.withColumns({"_ua": u_a, "_ub": u_b, "_va": v_a, "_vb": v_b}).drop(*names)
    df = df.withColumn("out_col", F.explode(F.sequence(F.col("c_lo"), F.col("c_hi"))))
    span = F.greatest(F.col("c_hi") - F.col("c_lo"), F.lit(1))
    fr = (F.col("out_col") - F.col("c_lo")) / span
    df = df.withColumns({"_iu": F.col("_ua") + fr * (F.col("_ub") - F.col("_ua")), "_iv": F.col("_va") + fr * (F.col("_vb") - F.col("_va"))})
    cc = F.col("out_col") + 0.5
    df = df.withColumns({"_ex": ga * cc + gb * rr + gc, "_ey": gd * cc + ge * rr + gf})
    df = df.withColumns({"_exa": F.when(~F.col("_lin"), F.col("_ex")), "_eya": F.when(~F.col("_lin"), F.col("_ey"))})
    df = _inverse(df, "_exa", "_eya", "_esx", "_esy", fams)
    eu, ev = inverse_affine(*(F.col(k) for k in "abcdef"), F.col("_esx"), F.col("_esy"))
    df = df.withColumns(
        {
            "u": F.when(F.col("_lin"), F.col("_iu")).otherwise(eu),
            "v": F.when(F.col("_lin"), F.col("_iv")).otherwise(ev),
        }
    )
    return df.drop("_lin", "_ua", "_ub", "_va", "_vb", "_iu", "_iv", "_ex", "_ey", "_exa", "_eya", "_esx", "_esy")


def warp(
    rasters: DataFrame,
    grids: DataFrame,
    tiles: DataFrame,
    method: str = "nearest",
    tile_size: int = 64,
    grid_key: str | None = None,
    approx: float | None = None,
    round_values: bool = True,
    unique: bool = False,
    blocks: bool = False,
) -> DataFrame:
    """Resample every band of every raster onto its grid(s).

    rasters: raster_id, src_code, a..f, width, height, band_count, dtype, nodata (effective).
    grids: raster_id, [grid_key], dst_code, ga..gf, gw, gh; a raster may have several grids.
    tiles: ``tile_size`` pixels square; copies that retried writes left count once.
    unique: whether no tile occurs twice, which saves comparing them.
    approx: for nearest only, the largest allowed shift of the sample in source pixels,
    trading exact projection of every cell for interpolation along row segments.
    blocks: for nearest with one grid a raster only, return cells gathered into blocks, as
    :func:`gridwarp.operators.blocks.gather` does, without ever making a row of each cell.

    Returns raster_id, [grid_key], band, row, col, value for every output cell with a value.
    """
    _check_method(method)
    if approx is not None and method != "nearest":
        raise ValueError("approximate transforms are offered for nearest sampling only")
    if blocks and (method != "nearest" or grid_key):
        raise ValueError("blocks are offered for nearest sampling onto one grid a raster only")
    radius = RADIUS[method]
    gkeys = [grid_key] if grid_key else []
    info = rasters.select(
        "raster_id", "src_code", *"abcdef", "width", "height", "dtype", "nodata"
    ).join(grids.select("raster_id", *gkeys, "dst_code", "ga", "gb", "gc", "gd", "ge", "gf", "gw", "gh"), "raster_id")
    info = info.filter(C.is_supported(F.col("src_code")) & C.is_supported(F.col("dst_code")))
    # The per-raster table is small; materialise it once so the grid planning behind it
    # runs once, then read the few projection families it uses.
    checkpoint_dir(info.sparkSession)
    info = info.checkpoint(eager=True)
    src_f, dst_f, n_info = C.family_counts(info, "src_code", "dst_code")
    fams = (src_f, dst_f)
    pos_keys = ["raster_id", *gkeys, "tile_row", "tile_col"]
    # Positions come from the tiles' narrow columns, so that pixels are read and shuffled once.
    positions = tiles.groupBy("raster_id", "tile_row", "tile_col").agg(F.max("tile_width").alias("tw"), F.max("tile_height").alias("th"))
    positions = attach_small(positions, info, "raster_id", rows=n_info)
    boxes = descend(candidate_windows(positions, tile_size, radius, pos_keys, fams), info, pos_keys, tile_size, radius, fams)
    footprint = method in FOOTPRINT
    ship_package(info.sparkSession)
    boxes = _with_lattices(boxes, info, n_info, fams) if method == "nearest" and approx is None else boxes.withColumn("lattice", F.array().cast("array<double>"))
    # A fixed number of partitions: tiles are small next to the cells that come from them.
    partitions = int(info.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = tiles.select(*TILE_COLUMNS).repartition(partitions, "raster_id", "tile_row", "tile_col")
    # Boxes meet the tiles by position alone, so that pixels move once however many grids there are.
    t = (spread if unique else spread.distinct()).join(_with_info(boxes, info, n_info).hint("shuffle_hash"), ["raster_id", "tile_row", "tile_col"])
    keys = ["raster_id", *gkeys, "band", "dtype"]
    box = {
        "c_lo": F.col("c_lo"), "r_lo": F.col("r_lo"), "cols": F.col("c_hi") - F.col("c_lo") + 1, "rows": F.col("r_hi") - F.col("r_lo") + 1,
        "col0": F.col("tile_col") * tile_size, "row0": F.col("tile_row") * tile_size, "wide": F.col("tile_width"), "high": F.col("tile_height"),
        "width": F.col("width"), "height": F.col("height"), "turn": F.coalesce(C.full_turn(F.col("src_code")) / F.abs(F.col("a")), F.lit(0.0)),
    }
    pixels = F.transform("pixels", lambda x: F.when(~is_masked(x, F.col("nodata")), x))
    placing = ["src_code", "dst_code", *"abcdef", *["g" + k for k in "abcdef"], "c_lo", "c_hi", "r_lo", "r_hi"]
    t = t.select(*placing, *keys, F.array(*[box[name].cast("double") for name in BOX]).alias("box"), pixels.alias("pixels"), "lattice")
    if approx is None:
        points = _source_position(_points(t, keys, int(footprint)), fams, centre=0.0 if footprint else 0.5)
    else:
        rows = _keep(t.withColumn("out_row", F.explode(F.sequence("r_lo", "r_hi"))), F.col("out_row") == F.col("r_lo"), keys)
        points = _keep(_approx_rows(rows, approx, fams), F.col("out_col") == F.col("c_lo"), keys)

    points = points.select(*keys, "box", "pixels", "lattice", "u", "v")
    if blocks:
        return collected(points.mapInArrow(sample_blocks, PIECES))
    lists = "c_lo int, r_lo int, cols int, k array<int>, value array<double>"
    if method != "nearest":
        lists += ", part_k array<int>, part_value array<double>, part_weight array<double>, part_centre array<boolean>"
    schema = StructType([*t.select(*keys).schema, *StructType.fromDDL(lists)])
    boxes = points.mapInArrow(partial(sample, method, keys, to_arrow_schema(schema)), schema)
    out_cols = ["raster_id", *gkeys, "band", "row", "col"]
    if method == "nearest":
        return _listed(boxes, "k", {"value": "value"}, keys).select(*out_cols, "value")

    # Finished cells and partial sums are read separately, so they are kept in a table.
    at = scratch_table_path(info.sparkSession, "sampled")
    boxes.write.parquet(at)
    boxes = info.sparkSession.read.schema(schema).parquet(at)
    done = _listed(boxes, "k", {"value": "value"}, keys)
    part = _listed(boxes, "part_k", {"part_value": "value", "part_weight": "weight", "part_centre": "centre"}, keys)
    cell = [*keys, "row", "col"]
    if method == "mode":
        counts = part.groupBy(*cell, "value").agg(F.sum("weight").alias("weight"))
        merged = counts.groupBy(*cell).agg(F.max(F.struct("weight", (-F.col("value")).alias("low"))).alias("best")).select(*cell, (-F.col("best.low")).alias("value"))
    else:
        sums = part.groupBy(*cell).agg(F.sum("value").alias("value"), F.sum("weight").alias("weight"), F.max("centre").alias("centre"))
        merged = sums.filter(F.col("centre") & (F.col("weight") >= 1e-6)).select(*cell, (F.col("value") / F.col("weight")).alias("value"))
    res = done.unionByName(merged)
    value = round_to_dtype(F.col("value"), F.col("dtype")) if round_values and method != "mode" else F.col("value")
    return res.select(*out_cols, value.alias("value"))
