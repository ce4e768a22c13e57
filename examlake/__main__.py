"""CLI entry point for ``python -m examlake`` and ``spark-submit``."""

from examlake.cli import main

if __name__ == "__main__":
    main()
