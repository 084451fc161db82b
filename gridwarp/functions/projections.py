"""Albers and transverse Mercator projections given by their parameters, as SQL formulas.

A :class:`Projection` is one coordinate reference system.  Its formulas go through intermediate
columns (:class:`Steps`), so that long expressions are not copied into each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Semi-axes in metres.
GRS80 = (6378137.0, 6378137.0 * (1 - 1 / 298.257222101))
WGS84 = (6378137.0, 6378137.0 * (1 - 1 / 298.257223563))


def number(v: float) -> str:
    """A double literal for SQL text."""
    return f"({float(v)!r}D)"


def wrapped(angle: str) -> str:
    """An angle in radians as one from -pi up to pi."""
    return f"({angle} - floor(({angle} + {number(math.pi)}) / {number(2 * math.pi)}) * {number(2 * math.pi)})"


class Steps:
    """Adds intermediate columns to ``df`` and returns their quoted names."""

    def __init__(self, df: DataFrame, prefix: str):
        self.df, self.prefix = df, prefix

    def __call__(self, **formulas: str) -> list[str]:
        self.df = self.df.withColumns({self.prefix + name: F.expr(text) for name, text in formulas.items()})
        return [f"`{self.prefix}{name}`" for name in formulas]


@dataclass(frozen=True)
class Projection:
    """Parameters of a projected CRS: angles in degrees, lengths in metres.

    ``method`` is ``albers``, which needs both parallels, or ``transverse_mercator``, which uses
    ``scale``.  Points further than ``reach`` from the central meridian are undefined.  ``to_wgs84``
    is the position vector shift of a datum of its own: three metres, three arc seconds, parts per
    million; without it longitude and latitude are taken as they are.
    """

    code: int
    method: str
    central_meridian: float
    latitude_of_origin: float = 0.0
    parallel_1: float | None = None
    parallel_2: float | None = None
    scale: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    reach: float = 180.0
    semi_major: float = GRS80[0]
    semi_minor: float = GRS80[1]
    to_wgs84: tuple[float, ...] | None = None

    def __post_init__(self) -> None:
        if self.method not in ("albers", "transverse_mercator"):
            raise ValueError(f"EPSG:{self.code}: unknown method {self.method!r}")
        if self.method == "albers" and (self.parallel_1 is None or self.parallel_2 is None):
            raise ValueError(f"EPSG:{self.code}: an Albers projection needs two parallels")
        if self.to_wgs84 and len(self.to_wgs84) != 7:
            raise ValueError(f"EPSG:{self.code}: a datum shift has seven parameters")

    @property
    def e2(self) -> float:
        return 1 - (self.semi_minor / self.semi_major) ** 2

    # Albers equal-area conic (Snyder 1987, section 14).

    def q(self, phi: float) -> float:
        s, e = math.sin(phi), math.sqrt(self.e2)
        return (1 - self.e2) * (s / (1 - self.e2 * s * s) + math.atanh(e * s) / e)

    def cone(self) -> tuple[float, float, float]:
        """n, C and the radius of the parallel of origin."""
        p1, p2 = math.radians(self.parallel_1), math.radians(self.parallel_2)
        m1, m2 = (math.cos(p) ** 2 / (1 - self.e2 * math.sin(p) ** 2) for p in (p1, p2))
        n = math.sin(p1) if p1 == p2 else (m1 - m2) / (self.q(p2) - self.q(p1))
        c = m1 + n * self.q(p1)
        return n, c, self.semi_major * math.sqrt(c - n * self.q(math.radians(self.latitude_of_origin))) / n

    def albers_forward(self, step: Steps, lon: str, lat: str) -> tuple[str, str]:
        n, c, rho0 = self.cone()
        e, e2 = number(math.sqrt(self.e2)), number(self.e2)
        s, dl = step(s=f"sin(radians({lat}))", dl=wrapped(f"(radians({lon}) - {number(math.radians(self.central_meridian))})"))
        q = f"({number(1 - self.e2)} * ({s} / (1 - {e2} * {s} * {s}) - ln((1 - {e} * {s}) / (1 + {e} * {s})) / (2 * {e})))"
        rho, theta = step(rho=f"{number(self.semi_major / n)} * sqrt({number(c)} - {number(n)} * {q})", theta=f"{number(n)} * {dl}")
        return f"{number(self.false_easting)} + {rho} * sin({theta})", f"{number(self.false_northing + rho0)} - {rho} * cos({theta})"

    def albers_inverse(self, step: Steps, x: str, y: str) -> tuple[str, str]:
        n, c, rho0 = self.cone()
        e, e2, qp = number(math.sqrt(self.e2)), number(self.e2), self.q(math.pi / 2)
        side = 1 if n > 0 else -1
        east, north = f"{side} * ({x} - {number(self.false_easting)})", f"{side} * ({number(rho0 + self.false_northing)} - {y})"
        rho, theta = step(rho=f"hypot({east}, {north})", theta=f"atan2({east}, {north})")
        ratio = f"(({number(c)} - pow({rho} * {number(n / self.semi_major)}, 2)) / {number(n * qp)})"
        (ratio,) = step(ratio=f"CASE WHEN abs({ratio}) <= 1.0D THEN {ratio} WHEN abs({ratio}) <= {number(1 + 1e-12)} THEN signum({ratio}) END")
        (b,) = step(b=f"asin({ratio})")
        # Series from authalic to geodetic latitude (eq. 3-18), then one Newton step on q (eq. 3-16).
        k = self.e2
        series = (k / 3 + 31 * k**2 / 180 + 517 * k**3 / 5040, 23 * k**2 / 360 + 251 * k**3 / 3780, 761 * k**3 / 45360)
        (p,) = step(p=f"{b} " + " ".join(f"+ {number(v)} * sin({2 * j} * {b})" for j, v in enumerate(series, 1)))
        (s,) = step(sp=f"sin({p})")
        w = f"(1 - {e2} * {s} * {s})"
        newton = (
            f"{p} + {w} * {w} / (2 * cos({p})) * ({ratio} * {number(qp / (1 - self.e2))} - {s} / {w} "
            f"+ ln((1 - {e} * {s}) / (1 + {e} * {s})) / (2 * {e}))"
        )
        lon = f"CASE WHEN abs({theta}) <= {number(abs(n) * math.pi)} THEN {wrapped(f'({number(math.radians(self.central_meridian))} + {theta} / {number(n)})')} END"
        return f"degrees({lon})", f"degrees(CASE WHEN abs({p}) < {number(math.pi / 2 - 1e-9)} THEN {newton} ELSE {p} END)"

    # Transverse Mercator by Krueger's series to fourth order in the third flattening.

    @property
    def flattening(self) -> float:
        return (self.semi_major - self.semi_minor) / (self.semi_major + self.semi_minor)

    @property
    def radius(self) -> float:
        """Scale times the radius of the circle as long as a meridian."""
        n = self.flattening
        return self.scale * self.semi_major / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    def series(self) -> tuple[tuple[float, ...], ...]:
        """Coefficients of the forward, the inverse and the latitude series."""
        n = self.flattening
        return (
            (n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180, 13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
             61 * n**3 / 240 - 103 * n**4 / 140, 49561 * n**4 / 161280),
            (n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360, n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
             17 * n**3 / 480 - 37 * n**4 / 840, 4397 * n**4 / 161280),
            (2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45, 7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
             56 * n**3 / 15 - 136 * n**4 / 35, 4279 * n**4 / 630),
        )

    def northing_of_equator(self) -> float:
        """The y of the equator on the central meridian."""
        s, c = math.sin(math.radians(self.latitude_of_origin)), 2 * math.sqrt(self.flattening) / (1 + self.flattening)
        xi = math.atan(math.sinh(math.atanh(s) - c * math.atanh(c * s)))
        xi += sum(a * math.sin(2 * j * xi) for j, a in enumerate(self.series()[0], 1))
        return self.false_northing - self.radius * xi

    def mercator_forward(self, step: Steps, lon: str, lat: str, meridian: str, equator: str) -> tuple[str, str]:
        """``meridian`` (radians) and ``equator`` (the y there) may be SQL text, for zones that share the rest."""
        c = number(2 * math.sqrt(self.flattening) / (1 + self.flattening))
        s, dl = step(s=f"sin(radians({lat}))", dl=wrapped(f"(radians({lon}) - {meridian})"))
        (t,) = step(t=f"sinh(atanh({s}) - {c} * atanh({c} * {s}))")
        xi, eta = step(xi=f"atan2({t}, cos({dl}))", eta=f"atanh(sin({dl}) / sqrt(1 + {t} * {t}))")
        alpha = [(2 * j, number(a)) for j, a in enumerate(self.series()[0], 1)]
        east = f"{eta} " + " ".join(f"+ {a} * cos({j} * {xi}) * sinh({j} * {eta})" for j, a in alpha)
        north = f"{xi} " + " ".join(f"+ {a} * sin({j} * {xi}) * cosh({j} * {eta})" for j, a in alpha)
        return f"{number(self.false_easting)} + {number(self.radius)} * ({east})", f"{equator} + {number(self.radius)} * ({north})"

    def mercator_inverse(self, step: Steps, x: str, y: str, meridian: str, equator: str) -> tuple[str, str]:
        _, beta, delta = self.series()
        xi, eta = step(xi=f"({y} - {equator}) / {number(self.radius)}", eta=f"({x} - {number(self.false_easting)}) / {number(self.radius)}")
        beta = [(2 * j, number(b)) for j, b in enumerate(beta, 1)]
        xi, eta = step(
            xip=f"{xi} " + " ".join(f"- {b} * sin({j} * {xi}) * cosh({j} * {eta})" for j, b in beta),
            etap=f"{eta} " + " ".join(f"- {b} * cos({j} * {xi}) * sinh({j} * {eta})" for j, b in beta),
        )
        chi, lam = step(chi=f"asin(sin({xi}) / cosh({eta}))", lam=f"{meridian} + atan2(sinh({eta}), cos({xi}))")
        return f"degrees({lam})", f"degrees({chi} " + " ".join(f"+ {number(d)} * sin({2 * j} * {chi})" for j, d in enumerate(delta, 1)) + ")"

    # The whole way between WGS84 longitude and latitude and the map.

    def shift(self, back: bool) -> tuple[np.ndarray, np.ndarray]:
        """Matrix and offset that take geocentric metres to WGS84, or ``back`` from there."""
        tx, ty, tz, *turns, ppm = self.to_wgs84
        rx, ry, rz = (math.radians(t / 3600) for t in turns)
        matrix, offset = (1 + ppm * 1e-6) * np.array([[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]), np.array([tx, ty, tz])
        return (np.linalg.inv(matrix), -np.linalg.inv(matrix) @ offset) if back else (matrix, offset)

    def change_datum(self, step: Steps, lon: str, lat: str, back: bool) -> tuple[str, str]:
        """Between this datum and WGS84, at height zero, by way of geocentric coordinates."""
        own = (self.semi_major, self.semi_minor)
        (a, b), (a2, b2) = (WGS84, own) if back else (own, WGS84)
        matrix, offset = self.shift(back)
        way = "back" if back else "away"
        (v,) = step(**{way + "v": f"{number(a * a)} / sqrt({number(a * a)} * pow(cos(radians({lat})), 2) + {number(b * b)} * pow(sin(radians({lat})), 2))"})
        flat = f"{v} * cos(radians({lat}))"
        at = step(**{way + "x": f"{flat} * cos(radians({lon}))", way + "y": f"{flat} * sin(radians({lon}))",
                     way + "z": f"{v} * {number((b / a) ** 2)} * sin(radians({lat}))"})
        x, y, z = step(**{f"{way}{k}": " + ".join([number(offset[k]), *(f"{number(m)} * {c}" for m, c in zip(matrix[k], at))]) for k in range(3)})
        # Bowring's formula, exact to far below a millimetre near the ground.
        e2, second = 1 - (b2 / a2) ** 2, (a2 / b2) ** 2 - 1
        (beta,) = step(**{way + "beta": f"atan2({number(a2)} * {z}, {number(b2)} * hypot({x}, {y}))"})
        phi = f"atan2({z} + {number(second * b2)} * pow(sin({beta}), 3), hypot({x}, {y}) - {number(e2 * a2)} * pow(cos({beta}), 3))"
        return tuple(step(**{way + "lon": f"degrees(atan2({y}, {x}))", way + "lat": f"degrees({phi})"}))

    def away(self, lon: str) -> str:
        """Degrees of longitude east of the central meridian, negative to its west."""
        return f"degrees({wrapped(f'radians({lon} - {number(self.central_meridian)})')})"

    def forward(self, step: Steps, lon: str, lat: str, slack: float = 0.0) -> tuple[str, str]:
        """Map coordinates of WGS84 points; ``slack`` widens the reach by as many degrees."""
        if self.to_wgs84:
            lon, lat = self.change_datum(step, lon, lat, back=True)
        if self.reach < 180:
            (lon,) = step(near=f"CASE WHEN abs({self.away(lon)}) <= {number(self.reach + slack)} THEN {lon} END")
        if self.method == "albers":
            return self.albers_forward(step, lon, lat)
        return self.mercator_forward(step, lon, lat, number(math.radians(self.central_meridian)), number(self.northing_of_equator()))

    def inverse(self, step: Steps, x: str, y: str) -> tuple[str, str]:
        """WGS84 longitude, from -180 up to 180, and latitude of points on the map."""
        if self.method == "albers":
            lon, lat = self.albers_inverse(step, x, y)
        else:
            lon, lat = self.mercator_inverse(step, x, y, number(math.radians(self.central_meridian)), number(self.northing_of_equator()))
        lon, lat = step(lon=lon, lat=lat)
        if self.reach < 180:
            (lon,) = step(near=f"CASE WHEN abs({self.away(lon)}) <= {number(self.reach)} THEN {lon} END")
        if self.to_wgs84:
            lon, lat = self.change_datum(step, lon, lat, back=False)
        return f"degrees({wrapped(f'radians({lon})')})", lat


def projections(rows: DataFrame) -> list[Projection]:
    """Projections from a parameter table with the columns of :class:`Projection`; missing or NULL ones take their defaults."""
    names = [f.name for f in fields(Projection) if f.name in rows.columns]
    return [Projection(**{k: v for k, v in r.asDict().items() if v is not None}) for r in rows.select(*names).toLocalIterator()]


def by_code(definitions: Iterable[Projection]) -> dict[int, Projection]:
    return {p.code: p for p in definitions}
