"""DataFrame-to-DataFrame steps of the click jobs: parsing, counters, windows, serving-table resolution,
dashboard series, lateness, offsets, estimates and models."""
