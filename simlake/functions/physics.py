"""Derived quantities of a body state, as JVM-side column expressions.

NaN and infinities propagate through the arithmetic as IEEE doubles do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def distance(x: str | Column = "pos_x", y: str | Column = "pos_y") -> Column:
    """Distance from the origin, sqrt(x² + y²)."""
    x, y = _c(x), _c(y)
    return F.sqrt(x * x + y * y)


def speed(vx: str | Column = "vel_x", vy: str | Column = "vel_y") -> Column:
    """Speed, sqrt(vx² + vy²)."""
    vx, vy = _c(vx), _c(vy)
    return F.sqrt(vx * vx + vy * vy)


def kinetic_energy(m: str | Column = "mass", vx: str | Column = "vel_x",
                   vy: str | Column = "vel_y") -> Column:
    """Kinetic energy, 0.5·m·(vx² + vy²)."""
    m, vx, vy = _c(m), _c(vx), _c(vy)
    return F.lit(0.5) * m * (vx * vx + vy * vy)


def angular_momentum(m: str | Column = "mass", x: str | Column = "pos_x", y: str | Column = "pos_y",
                     vx: str | Column = "vel_x", vy: str | Column = "vel_y") -> Column:
    """Angular momentum about the origin (the z component), m·(x·vy − y·vx)."""
    m, x, y, vx, vy = _c(m), _c(x), _c(y), _c(vx), _c(vy)
    return m * (x * vy - y * vx)


def finite(c: str | Column) -> Column:
    """True when the value is neither NaN nor infinite (null stays null)."""
    c = _c(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
