"""CLI entry point for ``python -m daybeat`` and ``spark-submit``."""

from daybeat.cli import main

if __name__ == "__main__":
    main()
