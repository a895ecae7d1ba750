"""CLI entry point for ``python -m matinee`` and ``spark-submit``."""

from matinee.cli import main

if __name__ == "__main__":
    main()
