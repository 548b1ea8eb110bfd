"""Command-line options passed through to external stores and sources."""

from collections.abc import Sequence


def parse_options(pairs: Sequence[str]) -> dict[str, str]:
    """Parse KEY=VALUE arguments into a dictionary."""
    if not all("=" in pair for pair in pairs):
        raise SystemExit("options are written as KEY=VALUE")
    return dict(pair.split("=", 1) for pair in pairs)
