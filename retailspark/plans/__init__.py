"""The jobs: profiling, cleaning, marts, analyses and forecasts."""
