"""Time expressions shared by joins, watermarks, reports and message encoding."""


def interval_micros(spec: str) -> int:
    """Length of a simple interval spec (``"<n> <unit>"``) in microseconds."""
    amount, unit = spec.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(amount) * scale)
