"""Association scores of a word pair from its counts.

``c12`` is the joint count of the ordered pair, ``c1`` the count of the first
word in first position, ``c2`` the count of the second word in second position
and ``n`` the period's total; all are 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from collospark.functions.text import _col

_EXACT = "decimal(38,0)"


def pmi(c12, c1, c2, n) -> Column:
    """ln c12 + ln n - ln c1 - ln c2, natural logs, summed in that order."""
    return F.log(_col(c12)) + F.log(_col(n)) - F.log(_col(c1)) - F.log(_col(c2))


def joint_probability(c12, n) -> Column:
    """c12 / n in floating point; null when n is 0."""
    return F.try_divide(_col(c12).cast("double"), _col(n).cast("double"))


def npmi(c12, c1, c2, n) -> Column:
    """Normalized PMI, pmi / -ln p, in [-1, 1] (Bouma, 2009)."""
    return F.try_divide(pmi(c12, c1, c2, n), -F.log(joint_probability(c12, n)))


def independent_counts(c12, c1, c2, n) -> Column:
    """True where c12 * n = c1 * c2 exactly, i.e. the pair's PMI is exactly 0.

    The products are taken in 38-digit decimals, which hold any product of two
    64-bit counts, so no rounding can hide or invent independence.
    """
    return (_col(c12).cast(_EXACT) * _col(n).cast(_EXACT)) == (
        _col(c1).cast(_EXACT) * _col(c2).cast(_EXACT))


def relative_npmi(score, total) -> Column:
    """A pair's share score / total of its period's NPMI sum.

    A zero total gives +/- infinity by the sign of the score and NaN for a zero
    score, as IEEE division would; ANSI mode would raise instead.
    """
    s, t = _col(score), _col(total)
    return (F.when(t != 0, s / t)
             .when(s > 0, F.lit(float("inf")))
             .when(s < 0, F.lit(float("-inf")))
             .otherwise(F.lit(float("nan"))))


def dice(c12, c1, c2) -> Column:
    """2 c12 / (c1 + c2), from 0 to 1."""
    return F.try_divide(2.0 * _col(c12), (_col(c1) + _col(c2)).cast("double"))


def t_score(c12, c1, c2, n) -> Column:
    """How many standard errors c12 lies above its expectation c1 c2 / n."""
    c12 = _col(c12).cast("double")
    return F.try_divide(c12 - _col(c1).cast("double") * _col(c2) / _col(n), F.sqrt(c12))


def log_likelihood(o11, row, column, total) -> Column:
    """Dunning's G2 of a two-by-two table, from one cell, its row's and column's sums and the table's total.

    2 * sum of O ln(O / E) over the four cells, O observed and E expected if
    rows and columns were independent; cells with O = 0 add 0.
    """
    o11, row, column, total = (_col(x).cast("double") for x in (o11, row, column, total))

    def cell(observed, r, c):
        return F.when(observed > 0, observed * F.log(observed * total / (r * c))).otherwise(0.0)

    return 2.0 * (cell(o11, row, column) + cell(row - o11, row, total - column)
                  + cell(column - o11, total - row, column) + cell(total - row - column + o11, total - row, total - column))


def significant(value, digits: int = 12) -> Column:
    """value rounded to so many significant digits: equal results of differently ordered sums become equal."""
    v = _col(value)
    scale = F.pow(F.lit(10.0), F.lit(digits - 1.0) - F.floor(F.log10(F.abs(v))))
    return F.when(v == 0, 0.0).otherwise(F.round(v * scale) / scale)
