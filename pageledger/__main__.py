"""CLI entry point for ``python -m pageledger`` and ``spark-submit``."""

from pageledger.cli import main

if __name__ == "__main__":
    main()
