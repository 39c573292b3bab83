"""Condition rules compiled to one CASE expression each.

Rules see the 2-decimal window averages.  Critical limits are strict, ideal
bands inclusive.  Missing data outranks everything, criticals outrank
warnings, and temperature is checked before humidity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hygrotherm import config as C
from hygrotherm.config import Bands, MetricBand


def _band_cols(band: MetricBand | dict) -> dict[str, Column]:
    """Limits as columns: literals for a fixed band, or columns for per-row bands."""
    if isinstance(band, MetricBand):
        return {k: F.lit(getattr(band, k)) for k in ("critical_low", "ideal_low", "ideal_high", "critical_high")}
    return band


def missing_status(t: Column, h: Column) -> Column:
    return (
        F.when(t.isNull() & h.isNull(), C.NO_DATA)
        .when(t.isNull(), C.TEMPERATURE_MISSING)
        .when(h.isNull(), C.HUMIDITY_MISSING)
    )


def critical_status(t: Column, h: Column, bands: Bands | None = None, tb=None, hb=None) -> Column:
    tb = _band_cols(tb if tb is not None else (bands or C.STANDARD_BANDS).temperature)
    hb = _band_cols(hb if hb is not None else (bands or C.STANDARD_BANDS).humidity)
    return (
        F.when((t > tb["critical_high"]) & (h > hb["critical_high"]), C.CRITICAL_HOT_HUMID)
        .when((t < tb["critical_low"]) & (h < hb["critical_low"]), C.CRITICAL_COLD_DRY)
    )


def warning_status(t: Column, h: Column, bands: Bands | None = None, tb=None, hb=None) -> Column:
    tb = _band_cols(tb if tb is not None else (bands or C.STANDARD_BANDS).temperature)
    hb = _band_cols(hb if hb is not None else (bands or C.STANDARD_BANDS).humidity)
    return (
        F.when(t > tb["critical_high"], C.WARNING_HOT)
        .when(t < tb["critical_low"], C.WARNING_COLD)
        .when(h > hb["critical_high"], C.WARNING_HUMID)
        .when(h < hb["critical_low"], C.WARNING_DRY)
    )


def is_ideal(t: Column, h: Column, bands: Bands | None = None, tb=None, hb=None) -> Column:
    tb = _band_cols(tb if tb is not None else (bands or C.STANDARD_BANDS).temperature)
    hb = _band_cols(hb if hb is not None else (bands or C.STANDARD_BANDS).humidity)
    inside = t.between(tb["ideal_low"], tb["ideal_high"]) & h.between(hb["ideal_low"], hb["ideal_high"])
    return F.coalesce(inside, F.lit(False))


def status(t: Column, h: Column, bands: Bands | None = None, tb=None, hb=None) -> Column:
    """The single status of a site-window: first matching rule wins."""
    return F.coalesce(
        missing_status(t, h),
        critical_status(t, h, bands, tb, hb),
        warning_status(t, h, bands, tb, hb),
        F.when(is_ideal(t, h, bands, tb, hb), C.OPTIMAL),
        F.lit(C.NEEDS_ATTENTION),
    )


def is_alert(status_col: Column) -> Column:
    return status_col.startswith("CRITICAL_") | status_col.startswith("WARNING_")


def is_critical(status_col: Column) -> Column:
    return status_col.startswith("CRITICAL_")
