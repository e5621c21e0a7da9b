"""CLI entry point for `python -m kithstar` and spark-submit."""

from kithstar.cli import main

if __name__ == "__main__":
    main()
