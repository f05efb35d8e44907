"""Planar geometry as column expressions.

Coordinates arrive as WGS84 degrees; distances, buffers and areas are
measured in a transverse Mercator projection (UTM zone 10N by default).
The projection is the Krüger series to sixth order in the third
flattening (Karney 2011, "Transverse Mercator with an accuracy of a few
nanometres", J. Geodesy 85), written with built-in math functions so it
runs inside generated code on the executors.  NAD83 and WGS84 are treated
as one datum (GRS80 ellipsoid).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 semi-major axis (metres) and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator projection on GRS80."""

    central_meridian: float = -123.0
    scale: float = 0.9996
    false_easting: float = 500000.0
    false_northing: float = 0.0

    @property
    def _series(self):
        f = 1.0 / GRS80_INV_F
        n = f / (2.0 - f)
        e = math.sqrt(f * (2.0 - f))
        n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
        big_a = GRS80_A / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
        alpha = [
            n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
            13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
            61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
            49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
            34729 * n5 / 80640 - 3418889 * n6 / 1995840,
            212378941 * n6 / 319334400,
        ]
        beta = [
            n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
            n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
            17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
            4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
            4583 * n5 / 161280 - 108847 * n6 / 3991680,
            20648693 * n6 / 638668800,
        ]
        return e, big_a, alpha, beta

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """(x, y) metres of (lon, lat) degrees."""
        e, big_a, alpha, _ = self._series
        phi = F.radians(lat)
        lam = F.radians(lon - F.lit(self.central_meridian))
        tau = F.tan(phi)
        sigma = F.sinh(F.lit(e) * F.atanh(F.lit(e) * tau / F.sqrt(1 + tau * tau)))
        taup = tau * F.sqrt(1 + sigma * sigma) - sigma * F.sqrt(1 + tau * tau)
        xip = F.atan2(taup, F.cos(lam))
        etap = F.asinh(F.sin(lam) / F.sqrt(taup * taup + F.cos(lam) * F.cos(lam)))
        xi = xip
        eta = etap
        for j, a in enumerate(alpha, start=1):
            xi = xi + F.lit(a) * F.sin(2 * j * xip) * F.cosh(2 * j * etap)
            eta = eta + F.lit(a) * F.cos(2 * j * xip) * F.sinh(2 * j * etap)
        k = self.scale * big_a
        x = F.lit(self.false_easting) + F.lit(k) * eta
        y = F.lit(self.false_northing) + F.lit(k) * xi
        return x, y

    def inverse_columns(self, df, x: str, y: str, lon: str, lat: str, newton_steps: int = 3):
        """Add ``lon``/``lat`` degrees of the ``x``/``y`` metre columns of ``df``.

        The latitude comes from Newton steps on the conformal latitude; each
        step is its own column so the expression stays linear in size.
        """
        e, big_a, _, beta = self._series
        k = self.scale * big_a
        t = "__tm_"
        df = df.withColumns(
            {
                f"{t}xi": (F.col(y) - F.lit(self.false_northing)) / F.lit(k),
                f"{t}eta": (F.col(x) - F.lit(self.false_easting)) / F.lit(k),
            }
        )
        xi, eta = F.col(f"{t}xi"), F.col(f"{t}eta")
        xip, etap = xi, eta
        for j, b in enumerate(beta, start=1):
            xip = xip - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            etap = etap - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        df = df.withColumns({f"{t}xip": xip, f"{t}etap": etap})
        xip, etap = F.col(f"{t}xip"), F.col(f"{t}etap")
        df = df.withColumns(
            {
                f"{t}taup": F.sin(xip) / F.sqrt(F.sinh(etap) * F.sinh(etap) + F.cos(xip) * F.cos(xip)),
                f"{t}lam": F.atan2(F.sinh(etap), F.cos(xip)),
            }
        )
        taup = F.col(f"{t}taup")
        e2m = 1.0 - e * e
        df = df.withColumn(f"{t}tau0", taup)
        for i in range(newton_steps):
            tau = F.col(f"{t}tau{i}")
            df = df.withColumn(f"{t}s{i}", F.sinh(F.lit(e) * F.atanh(F.lit(e) * tau / F.sqrt(1 + tau * tau))))
            sigma = F.col(f"{t}s{i}")
            df = df.withColumn(f"{t}ti{i}", tau * F.sqrt(1 + sigma * sigma) - sigma * F.sqrt(1 + tau * tau))
            taui = F.col(f"{t}ti{i}")
            dtau = (
                (taup - taui)
                / F.sqrt(1 + taui * taui)
                * (1 + F.lit(e2m) * tau * tau)
                / (F.lit(e2m) * F.sqrt(1 + tau * tau))
            )
            df = df.withColumn(f"{t}tau{i + 1}", tau + dtau)
        df = df.withColumns(
            {
                lat: F.degrees(F.atan(F.col(f"{t}tau{newton_steps}"))),
                lon: F.degrees(F.col(f"{t}lam")) + F.lit(self.central_meridian),
            }
        )
        return df.drop(*[c for c in df.columns if c.startswith(t)])


UTM10N = TransverseMercator()


def project(lon: Column | str, lat: Column | str, crs: TransverseMercator = UTM10N) -> tuple[Column, Column]:
    """Project WGS84 lon/lat columns to metres."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    return crs.forward(lo, la)


def with_unprojection(df, x: str, y: str, lon: str, lat: str, crs: TransverseMercator = UTM10N):
    """Add WGS84 ``lon``/``lat`` columns computed from metre columns ``x``/``y``."""
    return crs.inverse_columns(df, x, y, lon, lat)


def with_projection(df, lon: str, lat: str, x: str = "x", y: str = "y", crs: TransverseMercator = UTM10N):
    """Add projected ``x``/``y`` columns (null when either input is null), computed once per row.

    The finished values pass through a one-row generator.  Without it the
    optimizer copies the whole series into later filters, join keys and
    array steps, which then project every point many times over.
    """
    px, py = project(lon, lat, crs)
    projected = df.withColumns({x: px, y: py})
    return projected.select(*[c for c in projected.columns if c not in (x, y)], F.inline(F.array(F.struct(x, y))))


def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance from a point to a segment; a degenerate segment is a point."""
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - x1) * dx + (py - y1) * dy) / len2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    qx = x1 + t * dx
    qy = y1 + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
