"""CLI entry point for ``python -m boursework`` and ``spark-submit``."""

from boursework.cli import main

if __name__ == "__main__":
    main()
