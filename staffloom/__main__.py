"""CLI entry point for ``python -m staffloom`` and ``spark-submit``."""

from staffloom.cli import main

if __name__ == "__main__":
    main()
