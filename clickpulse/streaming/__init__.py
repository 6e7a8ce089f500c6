"""The long-running streaming jobs: click counters, the live count, enriched clicks and the app that runs
them side by side."""
