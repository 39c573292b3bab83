"""Static configuration: metrics, window geometry, condition bands and statuses."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MetricSpec:
    """One sensor metric and how it travels on the wire."""

    name: str          # metric name used in every table: 'temperature' or 'humidity'
    value_field: str   # JSON field that carries the reading in a message
    topic: str         # default message-log topic for this metric
    unit: str


# Wire format of the two message kinds: the site id and event time fields are
# shared, the value field differs per metric.
SITE_FIELD = "id_lokasi"
TIME_FIELD = "timestamp_event"

TEMPERATURE = MetricSpec("temperature", "suhu_val", "site-temperature-readings", "°C")
HUMIDITY = MetricSpec("humidity", "kelembaban_val", "site-humidity-readings", "%")
METRICS: tuple[MetricSpec, ...] = (TEMPERATURE, HUMIDITY)
METRIC_BY_NAME = {m.name: m for m in METRICS}

FEED_TABLES = {"temperature": "temperature_feed", "humidity": "humidity_feed"}


@dataclass(frozen=True)
class WindowSpec:
    """Sliding event-time window geometry and the streaming lateness bound."""

    size_s: int = 15
    slide_s: int = 5
    delay_s: int = 20

    @property
    def size(self) -> str:
        return f"{self.size_s} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_s} seconds"

    @property
    def delay(self) -> str:
        return f"{self.delay_s} seconds"


DEFAULT_WINDOW = WindowSpec()


@dataclass(frozen=True)
class MetricBand:
    """Limits of one metric: strict critical limits and an inclusive ideal band."""

    critical_low: float
    ideal_low: float
    ideal_high: float
    critical_high: float

    @property
    def midpoint(self) -> float:
        return (self.ideal_low + self.ideal_high) / 2


@dataclass(frozen=True)
class Bands:
    """Condition limits for both metrics."""

    temperature: MetricBand
    humidity: MetricBand

    def for_metric(self, metric: str) -> MetricBand:
        return getattr(self, metric)


# The monitor's default limits: temperature 15 / 18-25 / 30 °C and
# humidity 40 / 50-65 / 75 %.
STANDARD_BANDS = Bands(
    temperature=MetricBand(critical_low=15.0, ideal_low=18.0, ideal_high=25.0, critical_high=30.0),
    humidity=MetricBand(critical_low=40.0, ideal_low=50.0, ideal_high=65.0, critical_high=75.0),
)

# Per-reading alert limits from the monitor's documentation (80 °C, 70 %).
# They differ from the window bands on purpose; see threshold_alerts.
DOCUMENTED_ALERT_LIMITS = {"temperature": 80.0, "humidity": 70.0}


# Status codes in rule order; the first matching rule wins.
NO_DATA = "NO_DATA"
TEMPERATURE_MISSING = "TEMPERATURE_MISSING"
HUMIDITY_MISSING = "HUMIDITY_MISSING"
CRITICAL_HOT_HUMID = "CRITICAL_HOT_HUMID"
CRITICAL_COLD_DRY = "CRITICAL_COLD_DRY"
WARNING_HOT = "WARNING_HOT"
WARNING_COLD = "WARNING_COLD"
WARNING_HUMID = "WARNING_HUMID"
WARNING_DRY = "WARNING_DRY"
OPTIMAL = "OPTIMAL"
NEEDS_ATTENTION = "NEEDS_ATTENTION"

STATUSES = (
    NO_DATA, TEMPERATURE_MISSING, HUMIDITY_MISSING,
    CRITICAL_HOT_HUMID, CRITICAL_COLD_DRY,
    WARNING_HOT, WARNING_COLD, WARNING_HUMID, WARNING_DRY,
    OPTIMAL, NEEDS_ATTENTION,
)
MISSING_STATUSES = (NO_DATA, TEMPERATURE_MISSING, HUMIDITY_MISSING)
CRITICAL_STATUSES = (CRITICAL_HOT_HUMID, CRITICAL_COLD_DRY)
WARNING_STATUSES = (WARNING_HOT, WARNING_COLD, WARNING_HUMID, WARNING_DRY)
# Alerting statuses from worst to mildest.
ALERT_STATUSES = CRITICAL_STATUSES + WARNING_STATUSES

# Optional display labels: Indonesian report texts, one per status code, in
# rule order.
INDONESIAN_LABELS = {
    NO_DATA: "Data Tidak Tersedia",
    TEMPERATURE_MISSING: "Data Suhu Hilang",
    HUMIDITY_MISSING: "Data Kelembaban Hilang",
    CRITICAL_HOT_HUMID: "KRITIS: Panas & Lembab Berlebih!",
    CRITICAL_COLD_DRY: "KRITIS: Dingin & Kering Berlebih!",
    WARNING_HOT: "PERINGATAN: Suhu Terlalu Panas!",
    WARNING_COLD: "PERINGATAN: Suhu Terlalu Dingin!",
    WARNING_HUMID: "PERINGATAN: Kelembaban Terlalu Tinggi!",
    WARNING_DRY: "PERINGATAN: Kelembaban Terlalu Rendah!",
    OPTIMAL: "Kondisi Optimal",
    NEEDS_ATTENTION: "Kondisi Perlu Perhatian",
}


@dataclass(frozen=True)
class MonitorConfig:
    """Everything a monitor run needs besides its sources and sink."""

    window: WindowSpec = DEFAULT_WINDOW
    bands: Bands = STANDARD_BANDS
    trigger: str = "10 seconds"
    topics: dict = field(default_factory=lambda: {m.name: m.topic for m in METRICS})
