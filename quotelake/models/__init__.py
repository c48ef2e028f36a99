"""Models fitted to ticks and hourly prices."""
