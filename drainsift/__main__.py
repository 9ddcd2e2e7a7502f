"""CLI entry point for ``python -m drainsift`` and ``spark-submit``."""

from drainsift.cli import main

if __name__ == "__main__":
    main()
