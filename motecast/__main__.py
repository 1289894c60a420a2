"""CLI entry point for ``python -m motecast`` and ``spark-submit``."""

from motecast.cli import main

if __name__ == "__main__":
    main()
