"""Column expressions shared by the jobs.

Everything here builds a Catalyst expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date the handling fee rose from 5 to 19; splits "pre" and "post" periods.
FEE_CHANGE_AT = "2026-04-15 00:00:00"

# Unicode white space, as a Java regular expression.
_WS = r"(?U)\s"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP literal (UTC session)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def date_lit(value: str | _dt.date) -> Column:
    return F.to_date(F.lit(str(value)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in the (UTC) session zone."""
    return F.to_date(col(ts))


def week_start(ts: str | Column) -> Column:
    """Monday on or before the date of ``ts``."""
    return F.trunc(F.to_date(col(ts)), "week")


def month_start(ts: str | Column) -> Column:
    """First day of the month of ``ts``."""
    return F.trunc(F.to_date(col(ts)), "month")


def plus_days(ts: str | Column, days: int) -> Column:
    return col(ts) + F.make_interval(days=F.lit(days))


def between_days(ts: str | Column, start: str | Column, days: int) -> Column:
    """``start <= ts <= start + days``, both ends included; null stays null."""
    t, s = col(ts), col(start)
    return (t >= s) & (t <= plus_days(s, days))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (microsecond exact)."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return micros.cast("double") / F.lit(1_000_000.0)


def norm_label(c: str | Column) -> Column:
    """Trimmed, lower-cased label so that case and padding do not split groups."""
    return F.lower(F.trim(col(c)))


def norm_text(c: str | Column) -> Column:
    """Unicode lower-case, outer white space removed, inner runs collapsed to one space."""
    stripped = F.regexp_replace(col(c), f"^{_WS}+|{_WS}+$", "")
    return F.lower(F.regexp_replace(stripped, f"{_WS}+", " "))


def period_label(ts: str | Column, cut: str = FEE_CHANGE_AT,
                 before: str = "pre_change", after: str = "post_change") -> Column:
    """Two-way period label: ``before`` strictly before ``cut``, else ``after``."""
    t = col(ts)
    return F.when(t < ts_lit(cut), F.lit(before)).when(t.isNotNull(), F.lit(after))


def band_left(value: str | Column, edges: Sequence[float] = (199, 399),
              labels: Sequence[str] = ("<199", "199-398", "399+")) -> Column:
    """Bands closed on the left: ``[edge_i, edge_{i+1})``."""
    v = col(value)
    expr = None
    for edge, label in zip(edges, labels):
        cond = v < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(v.isNotNull(), F.lit(labels[len(edges)]))


# Published cart-band labels, closed on the right (rupee sign, en dash).
RIGHT_CLOSED_CART_BANDS = ("<₹199", "₹199–398", "₹399+")


def band_right(value: str | Column, lower: float = -1, edges: Sequence[float] = (199, 399),
               labels: Sequence[str] = RIGHT_CLOSED_CART_BANDS) -> Column:
    """Bands closed on the right: ``(lower, e1], (e1, e2], (e2, inf)``; ``<= lower`` is null."""
    v = col(value)
    expr = F.when(v <= F.lit(lower), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(v <= F.lit(edge), F.lit(label))
    return expr.when(v.isNotNull(), F.lit(labels[len(edges)]))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def share_when(cond: Column) -> Column:
    """Share of rows where ``cond`` is true, null rows counting as false."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


# Upper-tail probability of the standard normal distribution, as a Column.
# Rational approximation of W. J. Cody as presented by G. West, "Better
# approximations to cumulative normal functions" (Wilmott, 2005), accurate to
# double precision. Coefficients from the highest power down.
_WEST_NUM = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
             112.079291497871, 221.213596169931, 220.206867912376)
_WEST_DEN = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
             296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)


def _horner(x: Column, coefs: Sequence[float]) -> Column:
    acc = F.lit(float(coefs[0]))
    for c in coefs[1:]:
        acc = acc * x + F.lit(float(c))
    return acc


def normal_upper_tail(x: str | Column) -> Column:
    """Q(x) = 1 - Phi(x) for x >= 0 (use ``abs`` for two-sided tests)."""
    v = col(x).cast("double")
    gauss = F.exp(-(v * v) / F.lit(2.0))
    rational = gauss * _horner(v, _WEST_NUM) / _horner(v, _WEST_DEN)
    frac = v + F.lit(1.0) / (v + F.lit(2.0) / (v + F.lit(3.0) / (v + F.lit(4.0) / (v + F.lit(0.65)))))
    continued = gauss / frac / F.lit(2.506628274631)
    return (F.when(v > F.lit(37.0), F.lit(0.0))
            .when(v < F.lit(7.07106781186547), rational)
            .otherwise(continued))


def two_sided_p(z: str | Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    return F.lit(2.0) * normal_upper_tail(F.abs(col(z)))


STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object_ok(text: str | Column) -> Column:
    """True iff the whole text is one JSON object; a name may occur twice in it.

    The parser stops after the first value, so the text is parsed as the only element of an array and as
    a value that another one follows. Text behind the object breaks one of the two.
    """
    alone = F.from_json(F.concat(F.lit("["), col(text), F.lit("]")), "ARRAY<MAP<STRING, STRING>>", STRICT_JSON)
    followed = F.from_json(F.concat(F.lit('{"v":'), col(text), F.lit(',"end":1}')), "v MAP<STRING, STRING>, end INT",
                           STRICT_JSON)
    return F.coalesce((F.size(alone) == 1) & followed["v"].isNotNull() & (followed["end"] == 1), F.lit(False))


def json_field(text: str | Column, name: str) -> Column:
    """The text of one field of a JSON object; null if the whole text isn't one object or lacks the field."""
    return F.when(json_object_ok(text), F.from_json(col(text), "MAP<STRING, STRING>", STRICT_JSON)[name])
