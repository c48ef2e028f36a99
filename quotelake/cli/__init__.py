"""Command-line interface: ``python -m quotelake <job> ...``."""
