"""SQL expressions for metrics derived from a single test. `direction` is "up" or "down"."""

# True if shaping was detected in either direction, even if the other verdict is null.
SHAPED_EITHER = "(upshaper OR downshaper)"

# Like SHAPED_EITHER, but null if either verdict is null. Published rates use this form, since
# counting tests with a missing verdict only when they are shaped would inflate the rates.
SHAPED_EITHER_STRICT = (
    f"if(upshaper IS NULL OR downshaper IS NULL, NULL, {SHAPED_EITHER})"
)


def capacity(direction: str) -> str:
    """Return the link capacity in Kbps as a double."""
    return f"double({direction}capacity)"


def speed_reduction(direction: str) -> str:
    """Return the fraction of capacity lost to shaping, or null for unshaped tests."""
    return f"try_divide({capacity(direction)} - {direction}shapingrate, {capacity(direction)})"


def burst_midpoint(direction: str) -> str:
    """Return the midpoint of the probe's estimated burst size range, in KB."""
    return f"((double(min{direction}burstsize) + max{direction}burstsize) / 2)"


def to_hundredths(measure: str) -> str:
    """Scale a measure with at most two decimals to an integer for exact comparison and binning."""
    return f"bigint(rint(double({measure}) * 100))"


def share_true(flag: str) -> str:
    """Return an aggregate expression for the fraction of non-null values that are true."""
    return f"avg(double({flag}))"


# Metrics reported in the summaries.
CAPACITIES = {"up": capacity("up"), "down": capacity("down")}
MEASURES = {
    "up_capacity": capacity("up"),
    "down_capacity": capacity("down"),
    "up_burst": burst_midpoint("up"),
    "down_burst": burst_midpoint("down"),
}
