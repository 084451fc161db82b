"""Coordinate reference systems as Spark column expressions.

Supported codes: EPSG:4326 and EPSG:4269 (geographic degrees, treated as one
datum), EPSG:3857 (Web Mercator on the sphere of radius 6378137 m), EPSG:5070
(CONUS Albers equal-area conic on GRS80) and the WGS84 UTM zones EPSG:32601-32660
(north) and EPSG:32701-32760 (south).  Callers add others by their parameters,
for the plans built inside ``with supplied([...])``.

Every projection goes through longitude and latitude.  The functions here take
a DataFrame and column names and add result columns, staging intermediate
values in separate projections so that long formulas are not copied into each
other.  Results that are undefined or not finite are NULL.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwarp.functions.projections import WGS84, Projection, Steps, by_code, number as _d

# Web Mercator sphere radius and ellipsoid semi-major axis, metres.
R = 6378137.0

GEOGRAPHIC_CODES = (4326, 4269)
WEB_MERCATOR = 3857
ALBERS_CONUS = 5070

CONUS = Projection(ALBERS_CONUS, "albers", -96.0, 23.0, 29.5, 45.5)
ALB_N, ALB_C, ALB_RHO0 = CONUS.cone()
ALB_QP = CONUS.q(math.pi / 2)
#: What all UTM zones share; their central meridians and false northings follow from the codes.
UTM = Projection(32600, "transverse_mercator", 0.0, scale=0.9996, false_easting=500000.0, semi_major=WGS84[0], semi_minor=WGS84[1])
UTM_NORTHING_SOUTH = 10000000.0

_supplied: ContextVar[dict[int, Projection]] = ContextVar("supplied", default={})


@contextmanager
def supplied(definitions: Iterable[Projection]) -> Iterator[None]:
    """Accept further projections, as source and target, in every plan that is built inside the block."""
    extra = by_code(definitions)
    for code in extra:
        if code in (*GEOGRAPHIC_CODES, WEB_MERCATOR, ALBERS_CONUS) or 32601 <= code <= 32660 or 32701 <= code <= 32760:
            raise ValueError(f"EPSG:{code} is built in")
    token = _supplied.set({**_supplied.get(), **extra})
    try:
        yield
    finally:
        _supplied.reset(token)


_counter = itertools.count()


def _tmp() -> str:
    return f"_crs{next(_counter)}_"


def epsg_code(crs: Column) -> Column:
    """Integer EPSG code of ``EPSG:<code>`` text, compared case-insensitively after trimming."""
    s = F.upper(F.trim(crs))
    return F.when(s.rlike(r"^EPSG:[0-9]{1,9}$"), F.substring(s, 6, 12).try_cast("int"))


def is_utm(code: Column) -> Column:
    return code.between(32601, 32660) | code.between(32701, 32760)


def is_geographic(code: Column) -> Column:
    return code.isin(*GEOGRAPHIC_CODES)


def is_supported(code: Column) -> Column:
    """True for codes this engine can project; NULL codes give false."""
    return F.coalesce(code.isin(*GEOGRAPHIC_CODES, WEB_MERCATOR, ALBERS_CONUS, *_supplied.get()) | is_utm(code), F.lit(False))


def family(code: Column) -> Column:
    """The group of codes that share a formula: one of the built-in groups, or a supplied code by itself."""
    out = (
        F.when(is_geographic(code), "geo")
        .when(code == WEB_MERCATOR, "merc")
        .when(code == ALBERS_CONUS, "albers")
        .when(is_utm(code), "utm")
    )
    for extra in _supplied.get():
        out = out.when(code == extra, str(extra))
    return out


def finite(c: Column) -> Column:
    """NULL for NaN and infinite values."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def settle(df: DataFrame, names: list[str]) -> DataFrame:
    """Fix computed columns as plain values for the operators that follow.

    The columns pass through a one-element ``inline`` (a Generate node), so later
    filters refer to them instead of having the long projection formulas copied
    into every predicate pushed down by the optimizer.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))


def all_families() -> frozenset[str]:
    return frozenset({"geo", "merc", "albers", "utm", *map(str, _supplied.get())})


def families_present(df: DataFrame, *codes: str) -> frozenset[str]:
    """The projection families used by the code columns of a small DataFrame.

    Only these few distinct values reach the driver; formulas for absent families
    are then left out of the plan.
    """
    found: set[str] = set()
    for code in codes:
        found |= {r[0] for r in df.select(family(F.col(code))).distinct().collect() if r[0] is not None}
    return frozenset(found)


def family_counts(df: DataFrame, src: str, dst: str) -> tuple[frozenset[str], frozenset[str], int]:
    """Source and target projection families of a small table, and its row count, in one job."""
    rows = df.groupBy(family(F.col(src)).alias("s"), family(F.col(dst)).alias("d")).count().collect()
    return (
        frozenset(r["s"] for r in rows if r["s"] is not None),
        frozenset(r["d"] for r in rows if r["d"] is not None),
        sum(r["count"] for r in rows),
    )


def _q(name: str) -> str:
    return f"`{name}`"


def _namer(prefix: str):
    def name(key: str) -> str:
        return _q(prefix + key)

    return name


def _family_sql(code: str) -> str:
    return (
        f"CASE WHEN {code} IN (4326, 4269) THEN 'geo' WHEN {code} = 3857 THEN 'merc' WHEN {code} = 5070 THEN 'albers' "
        f"WHEN {code} BETWEEN 32601 AND 32660 OR {code} BETWEEN 32701 AND 32760 THEN 'utm' "
        + "".join(f"WHEN {code} = {extra} THEN '{extra}' " for extra in _supplied.get()) + "END"
    )


def _case(branches: list[tuple[str, str, str]], fams: frozenset[str]) -> str:
    parts = [f"WHEN {cond} THEN {value}" for name, cond, value in branches if name in fams]
    return f"CASE {' '.join(parts)} END" if parts else "CAST(NULL AS DOUBLE)"


def _finite_sql(e: str) -> str:
    return f"CASE WHEN NOT isnan({e}) AND abs({e}) != double('inf') THEN {e} END"


def _stage(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({k: F.expr(v) for k, v in exprs.items()})


def _family_column(df: DataFrame, t: str, code: str, active: Column | None) -> tuple[DataFrame, str]:
    fam = _family_sql(_q(code))
    if active is not None:
        df = df.withColumn(t + "act", active)
        fam = f"CASE WHEN {_q(t + 'act')} THEN {fam} END"
    return df.withColumn(t + "fam", F.expr(fam)), _q(t + "fam")


def _zone(code: str) -> tuple[str, str]:
    """Central meridian in radians and false northing of a UTM code."""
    return f"radians(({code} % 100) * 6 - 183)", f"(CASE WHEN {code} >= 32701 THEN {_d(UTM_NORTHING_SOUTH)} ELSE {_d(0.0)} END)"


def _project(df: DataFrame, t: str, code: str, fm: str, fams: frozenset[str], first: str, second: str, inverse: bool, slack: float = 0.0):
    """Both coordinates in every conic and transverse family of ``fams``, as CASE branches."""
    one, two = [], []
    for fam in sorted(fams - {"geo", "merc"}):
        step = Steps(df, f"{t}{fam}_")
        p, q = step(p=f"CASE WHEN {fm} = '{fam}' THEN {first} END", q=f"CASE WHEN {fm} = '{fam}' THEN {second} END")
        if fam == "utm":
            u, v = (UTM.mercator_inverse if inverse else UTM.mercator_forward)(step, p, q, *_zone(code))
        else:
            projection = CONUS if fam == "albers" else _supplied.get()[int(fam)]
            u, v = projection.inverse(step, p, q) if inverse else projection.forward(step, p, q, slack)
        df = step.df
        one.append((fam, f"{fm} = '{fam}'", u))
        two.append((fam, f"{fm} = '{fam}'", v))
    return df, one, two


def to_lonlat(
    df: DataFrame, code: str, x: str, y: str, lon: str, lat: str, active: Column | None = None,
    families: frozenset[str] | None = None,
) -> DataFrame:
    """Add ``lon``/``lat`` (degrees) for map coordinates ``x``/``y`` in CRS ``code``.

    ``active`` optionally limits the work to rows where it is true; others get NULL.
    ``families`` optionally names the projection families that can occur, so the
    formulas of the others stay out of the plan.
    """
    fams = all_families() if families is None else families
    t = _tmp()
    X, Y = _q(x), _q(y)
    df, fm = _family_column(df, t, code, active)
    n = _namer(t)
    df, lon_b, lat_b = _project(df, t, _q(code), fm, fams, X, Y, inverse=True)
    lon_b = [("geo", f"{fm} = 'geo'", X), ("merc", f"{fm} = 'merc'", f"degrees({X} / {_d(R)})"), *lon_b]
    lat_b = [
        ("geo", f"{fm} = 'geo'", Y),
        ("merc", f"{fm} = 'merc'", f"degrees(2 * atan(exp({Y} / {_d(R)})) - {_d(math.pi / 2)})"),
        *lat_b,
    ]
    df = _stage(df, {t + "lon": _case(lon_b, fams), t + "lat": _case(lat_b, fams)})
    df = _stage(df, {t + "flon": _finite_sql(n("lon")), t + "flat": _finite_sql(n("lat"))})
    df = _stage(df, {
        lon: f"CASE WHEN {n('flat')} IS NOT NULL THEN {n('flon')} END",
        lat: f"CASE WHEN {n('flon')} IS NOT NULL THEN {n('flat')} END",
    })
    return settle(df.drop(*[k for k in df.columns if k.startswith(t)]), [lon, lat])


def from_lonlat(
    df: DataFrame, code: str, lon: str, lat: str, x: str, y: str, active: Column | None = None,
    families: frozenset[str] | None = None, slack: float = 0.0,
) -> DataFrame:
    """Add map coordinates ``x``/``y`` in CRS ``code`` for ``lon``/``lat`` in degrees.

    ``slack`` lets projections of limited reach go on for as many degrees of longitude beyond it.
    """
    fams = all_families() if families is None else families
    t = _tmp()
    LON, LAT = _q(lon), _q(lat)
    df, fm = _family_column(df, t, code, active)
    n = _namer(t)
    df, x_b, y_b = _project(df, t, _q(code), fm, fams, LON, LAT, inverse=False, slack=slack)
    merc_y = f"CASE WHEN abs({LAT}) < 90 THEN {_d(R)} * ln(tan({_d(math.pi / 4)} + radians({LAT}) / 2)) END"
    x_b = [("geo", f"{fm} = 'geo'", LON), ("merc", f"{fm} = 'merc'", f"{_d(R)} * radians({LON})"), *x_b]
    y_b = [("geo", f"{fm} = 'geo'", LAT), ("merc", f"{fm} = 'merc'", merc_y), *y_b]
    df = _stage(df, {t + "x": _case(x_b, fams), t + "y": _case(y_b, fams)})
    df = _stage(df, {t + "fx": _finite_sql(n("x")), t + "fy": _finite_sql(n("y"))})
    df = _stage(df, {
        x: f"CASE WHEN {n('fy')} IS NOT NULL THEN {n('fx')} END",
        y: f"CASE WHEN {n('fx')} IS NOT NULL THEN {n('fy')} END",
    })
    return settle(df.drop(*[k for k in df.columns if k.startswith(t)]), [x, y])


def clamp_to_reach(df: DataFrame, code: str, lon: str, side: str, slack: float) -> DataFrame:
    """Move longitudes beyond the reach of projection ``code`` to just outside its edge.

    ``side`` tells where they came from: -1 west of it, 1 east, 0 inside or without such a limit.
    """
    moved, where = F.col(lon), F.lit(0)
    for p in _supplied.get().values():
        if p.reach < 180:
            away, here = F.expr(p.away(_q(lon))), F.col(code) == p.code
            where = F.when(here, F.when(away > p.reach + slack, 1).when(away < -p.reach - slack, -1).otherwise(0)).otherwise(where)
            limit = p.reach + slack / 2
            moved = F.when(here & (F.abs(away) > limit), p.central_meridian + F.signum(away) * limit).otherwise(moved)
    return df.withColumns({side: where, lon: moved})


def seam_x(src: Column, dst: Column) -> Column:
    """Map x in ``src`` of the meridian where the plane of ``dst`` is cut open, or NULL where none matters.

    Left and right of it, neighbouring points lie on opposite sides of an Albers map.  UTM sources are
    too narrow to reach far from their own zone, and other targets are cut where sources end anyway.
    """
    out = None
    for p in (CONUS, *_supplied.get().values()):
        if p.method == "albers" and p.reach >= 180:
            seam = (p.central_meridian + 360.0) % 360.0 - 180.0
            x = F.when(is_geographic(src), F.lit(seam)).when(src == WEB_MERCATOR, F.lit(R * math.radians(seam)))
            out = F.when(dst == p.code, x) if out is None else out.when(dst == p.code, x)
    return out


def full_turn(src: Column) -> Column:
    """Length of the whole equator in map units of ``src``, for CRSs in which x is proportional to longitude."""
    return F.when(is_geographic(src), F.lit(360.0)).when(src == WEB_MERCATOR, F.lit(2 * math.pi * R))


def same_crs(src: Column, dst: Column) -> Column:
    """True when no projection is needed between the two codes."""
    return (src == dst) | (is_geographic(src) & is_geographic(dst))


def transform_points(
    df: DataFrame, src_code: str, x: str, y: str, dst_code: str, tx: str, ty: str,
    src_families: frozenset[str] | None = None, dst_families: frozenset[str] | None = None,
) -> DataFrame:
    """Add ``tx``/``ty``: points ``x``/``y`` moved from ``src_code`` to ``dst_code`` via lon/lat."""
    t = _tmp()
    s_, d_ = _q(src_code), _q(dst_code)
    same = f"({s_} = {d_} OR ({s_} IN (4326, 4269) AND {d_} IN (4326, 4269)))"
    df = df.withColumn(t + "same", F.expr(f"coalesce({same}, false)"))
    active = ~F.col(t + "same")
    df = to_lonlat(df, src_code, x, y, t + "lon", t + "lat", active=active, families=src_families)
    df = from_lonlat(df, dst_code, t + "lon", t + "lat", t + "x", t + "y", active=active, families=dst_families)
    ok = f"({_family_sql(s_)}) IS NOT NULL AND ({_family_sql(d_)}) IS NOT NULL"
    sm = _q(t + "same")
    df = _stage(df, {
        tx: f"CASE WHEN {ok} THEN CASE WHEN {sm} THEN {_finite_sql(_q(x))} ELSE {_q(t + 'x')} END END",
        ty: f"CASE WHEN {ok} THEN CASE WHEN {sm} THEN {_finite_sql(_q(y))} ELSE {_q(t + 'y')} END END",
    })
    return settle(df.drop(*[k for k in df.columns if k.startswith(t)]), [tx, ty])
