"""CLI entry point for ``python -m spendgrid`` and ``spark-submit``."""

from spendgrid.cli import main

if __name__ == "__main__":
    main()
