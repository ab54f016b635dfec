"""CLI entry point for ``python -m stockcast`` and ``spark-submit``."""

from stockcast.cli import main

main()
