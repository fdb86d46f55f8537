"""CLI entry point for ``python -m chartstats`` and ``spark-submit``."""

from chartstats.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
