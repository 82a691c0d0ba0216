"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, as a DATE.

    Works on the stored instant (microseconds since the epoch), so the result
    does not depend on the session time zone. Floor division keeps days
    before 1970 right.
    """
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    day_number = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(day_number.cast("int"))


def utc_year_start(year: int) -> Column:
    """Midnight UTC of January 1 of ``year``, as a timestamp literal."""
    seconds = int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def calendar_columns(ts: str = "date") -> dict[str, Column]:
    """Year, month and day of month of the UTC day of ``ts``, as INT columns."""
    day = utc_day(ts)
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
    }


def is_missing(c: str | Column) -> Column:
    """True for null, and for NaN in floating point columns."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def regression_metrics_by_name(label: str = "label", prediction: str = "prediction",
                               where: Column | None = None) -> dict[str, Column]:
    """Aggregate expressions for pooled regression metrics, in one pass.

    Only rows where both label and prediction are non-null (and ``where``
    holds, when given) are scored; their number is ``n`` and the others are
    counted in ``null_rows`` rather than silently skipped. With
    ``e = prediction - label``: ``mae`` is the mean of ``|e|``, ``mse`` the
    mean of ``e**2``, ``rmse`` its root and ``r2`` is ``1 - mse / var_pop(label)``,
    null when there is no row or the label is constant. ``var`` is the mean
    of ``(prediction - mean(label))**2``.
    """
    lab, pred = F.col(label), F.col(prediction)
    scope = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    valid = scope & lab.isNotNull() & pred.isNotNull()
    err = F.when(valid, pred - lab)
    scored_label = F.when(valid, lab)
    scored_pred = F.when(valid, pred)
    n = F.count(err)
    mse = F.avg(err * err)
    label_var = F.var_pop(scored_label)
    label_mean = F.avg(scored_label)
    spread = F.avg(scored_pred * scored_pred) - 2 * label_mean * F.avg(scored_pred) + label_mean * label_mean
    return {
        "n": n.cast("long"),
        "null_rows": F.count_if(scope & ~(lab.isNotNull() & pred.isNotNull())).cast("long"),
        "mae": F.avg(F.abs(err)),
        "rmse": F.sqrt(mse),
        "r2": F.when((n > 0) & (label_var != 0), 1 - mse / label_var),
        "mse": mse,
        "var": F.when(n > 0, spread),
    }


def regression_metric_columns(label: str = "label", prediction: str = "prediction",
                              where: Column | None = None,
                              names=("n", "null_rows", "mae", "rmse", "r2", "mse", "var"),
                              prefix: str = "") -> list[Column]:
    """The named metrics of :func:`regression_metrics_by_name`, aliased."""
    metrics = regression_metrics_by_name(label, prediction, where)
    return [metrics[name].alias(prefix + name) for name in names]
