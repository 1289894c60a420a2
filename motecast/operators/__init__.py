"""Pure DataFrame transformations. They perform no I/O and never read the system clock.

All of them rely on two assumptions. Readings can be heavily skewed towards one device, so they are
pre-aggregated or split before any per-device operation. A device has at most one row per calendar
day, so windows and collected lists over its days are small.
"""
