"""CLI entry point for ``python -m viewmill`` and ``spark-submit``."""

from viewmill.cli import main

if __name__ == "__main__":
    main()
